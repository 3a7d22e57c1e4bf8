"""Incrementally merge nightly dumps from all sites into a single orders table.

A failed transfer can arrive days late, after the adjacent dumps have been overwritten. Each order
line therefore stores a change ``history``: the dumps in which it was inserted, updated or deleted.
This is enough to reconstruct its state in every merged dump and apply late-arriving dumps in order.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    get,
    lag,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from wardledger.dumps.catalog import is_dump, recency_key, usable_dumps
from wardledger.dumps.history import restore_keyed_rows
from wardledger.dumps.outline import DumpText, ensure_outline
from wardledger.operators.skew import lookup_join
from wardledger.plans.runlog import logged_run
from wardledger.sources.files import join_path
from wardledger.sources.scratch import materialize, temporary_folder
from wardledger.sources.upserts import UpsertTable, site_partition

log = logging.getLogger(__name__)

DUMP_KEY = ["site_id", "file_id", "modified_at"]
ORDER_KEY = ["site_id", "order_entry_id"]


def merge_dumps(
    backup_files: DataFrame, dump_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Merge all usable, unprocessed dumps and return the current orders table.

    The table contains every order line ever seen, with its latest values, ``first_seen_at``, a count
    of ``revisions`` and ``is_deleted`` (absent from the site's latest dump). The result is independent
    of dump arrival order, and only the partitions of sites with new dumps are updated.

    Each run first logs its dumps in ``merged_dumps`` under a ``merge_no``, then upserts the orders
    atomically. If it fails between the two writes, the next run completes that merge first.
    """
    spark = backup_files.sparkSession
    merge_log = UpsertTable(spark, join_path(output_dir, "merged_dumps"), DUMP_KEY)
    orders = UpsertTable(
        spark, join_path(output_dir, "orders"), ORDER_KEY, partition=site_partition()
    )

    with logged_run(log, "order merge"), temporary_folder(
        spark, "merge"
    ) as scratch_dir:
        current_merge_no, unmerged_df = merge_log.step_count(), backup_files.filter(
            is_dump()
        )
        if current_merge_no:
            unmerged_df = unmerged_df.join(merge_log.read(), DUMP_KEY, "anti")
        dump_text = ensure_outline(dump_lines, scratch_dir)
        log_entries_df = usable_dumps(unmerged_df, dump_text).withColumn(
            "merge_no", lit(current_merge_no)
        )
        merge_log.upsert(log_entries_df, f"merge-{current_merge_no}")

        for merge_no in range(orders.step_count(), current_merge_no + 1):
            dumps_df = merge_log.read().filter(col("merge_no") <= merge_no)
            dumps_df = dumps_df.withColumns(
                {"dump": recency_key(), "is_new": col("merge_no") == merge_no}
            )
            new_dumps_df = dumps_df.filter("is_new").select(
                "site_id", "file_id", "dump"
            )
            existing_df = (
                orders.read(matching=new_dumps_df.select("site_id"))
                if merge_no
                else None
            )
            lines_df = materialize(
                _collect_observations(new_dumps_df, dump_text, existing_df),
                "sightings",
                scratch_dir,
            )
            lines_df = lookup_join(
                lines_df,
                materialize(_candidate_change_points(dumps_df), "points", scratch_dir),
                ["site_id"],
                "inner",
                ["order_entry_id"],
            )
            orders.upsert(_changed_histories(lines_df), f"merge-{merge_no}")
    return _latest_values(orders.read())


def _history_entry(dump: Column, content: Column) -> Column:
    """Build a history entry. Null ``content`` is a tombstone: the order line is absent from the dump."""
    return struct(dump.alias("dump"), content.alias("content"))


def _collect_observations(
    new_dumps_df: DataFrame, dump_text: DumpText, existing_df: DataFrame | None
) -> DataFrame:
    """Collect each order line's stored ``history`` and its observations in the new dumps (``sightings``)."""
    observations = array(_history_entry(col("dump"), col("content")))
    lines_df = restore_keyed_rows(new_dumps_df, dump_text, ["order_entries"]).select(
        "site_id",
        col("row_id").alias("order_entry_id"),
        observations.alias("sightings"),
        F.slice(observations, 1, 0).alias("history"),
    )
    if existing_df is not None:
        lines_df = lines_df.unionByName(existing_df, allowMissingColumns=True)
    return lines_df.groupBy(ORDER_KEY).agg(
        *[flatten(collect_list(name)).alias(name) for name in ("sightings", "history")]
    )


def _candidate_change_points(dumps_df: DataFrame) -> DataFrame:
    """Return the ``points`` per site where a history can change: each new dump and its successor."""
    follows_new = lag("is_new").over(Window.partitionBy("site_id").orderBy("dump"))
    return (
        dumps_df.withColumn("follows_new", follows_new)
        .filter("is_new OR follows_new")
        .groupBy("site_id")
        .agg(collect_list(struct("dump", "is_new")).alias("points"))
    )


def _drop_consecutive_duplicates(states_col: str) -> Column:
    """Filter a sorted array of states to those whose content differs from the previous state's."""
    return F.filter(
        states_col,
        lambda state, i: ~state.content.eqNullSafe(get(states_col, i - 1).content),
    )


def _changed_histories(lines_df: DataFrame) -> DataFrame:
    """Return the order lines whose history is changed by the new dumps, with the updated history."""

    def get_state_at(point: Column) -> Column:
        observed = get(F.filter("sightings", lambda state: state.dump == point.dump), 0)
        last_known = try_element_at(
            F.filter("history", lambda state: state.dump <= point.dump), lit(-1)
        )
        return _history_entry(
            point.dump, when(point.is_new, observed).otherwise(last_known).content
        )

    return (
        lines_df.withColumn(
            "states", sort_array(concat("history", transform("points", get_state_at)))
        )
        # Wrap the new history in a generator (explode) so Spark does not re-evaluate it for the filter.
        .withColumn("revised", explode(array(_drop_consecutive_duplicates("states"))))
        .filter(col("revised") != col("history"))
        .select(*ORDER_KEY, col("revised").alias("history"))
    )


def _latest_values(orders_df: DataFrame) -> DataFrame:
    return (
        orders_df.withColumn(
            "held", F.filter("history", lambda state: state.content.isNotNull())
        )
        .withColumn("content", element_at("held", -1).content)
        .select(
            *ORDER_KEY,
            "content.*",
            col("held")[0].dump.modified_at.alias("first_seen_at"),
            (size(_drop_consecutive_duplicates("held")) - 1).alias("revisions"),
            element_at("history", -1).content.isNull().alias("is_deleted"),
        )
    )
