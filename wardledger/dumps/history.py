"""Track data changes across a site's consecutive dumps.

Each job tracks individual rows across dumps by ID. Dumps are never compared pairwise, so each is
parsed only once and even the largest site is distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from wardledger.dumps.catalog import with_dump_sequence, select_dump, usable_dumps
from wardledger.dumps.outline import (
    DumpSource,
    DumpText,
    line_block,
    select_dump_text,
    ensure_outline,
)
from wardledger.dumps.restore import restored_rows
from wardledger.dumps.verify import find_intact_tables
from wardledger.functions.billing import money_total, zero_if_null
from wardledger.functions.periods import calendar_window, day_of
from wardledger.reports.revenue import billed_per_day
from wardledger.schemas import BILLING_SCHEMAS, ROW_ID_COLUMNS, project_schema
from wardledger.settings import ReportSettings
from wardledger.sources.scratch import materialize

# The only columns that must be restored to compute daily revenue.
REVENUE_COLUMNS = project_schema("order_entries", "cashier", "created_at", "full_price")


def build_dump_sequence(backup_files: DataFrame, dump_lines: DumpSource) -> DataFrame:
    """Apply `with_dump_sequence` to the usable dumps and materialize the result for reuse."""
    return materialize(
        with_dump_sequence(usable_dumps(backup_files, dump_lines)), "dumps"
    )


def _with_order_validity(dumps: DataFrame, text: DumpText) -> DataFrame:
    """Flag whether ``order_entries`` is intact in each dump and in the site's next dump."""
    intact = find_intact_tables(
        select_dump_text(dumps.select("file_id"), text), ["order_entries"]
    )
    flagged = dumps.join(intact, "file_id", "left").withColumn(
        "is_sound", col("table_name").isNotNull()
    )
    next_is_intact = lead("is_sound").over(
        Window.partitionBy("site_id").orderBy("dump_no")
    )
    return materialize(
        flagged.withColumn("next_is_sound", next_is_intact).drop("table_name"), "dumps"
    )


def restore_keyed_rows(
    dumps: DataFrame, dump_lines: DumpSource, tables: Sequence[str]
) -> DataFrame:
    """Restore one row per dump, ``table_name`` and ``row_id``, with the declared columns in ``content``.

    Each row also carries its dump's metadata columns. Rows with a null ID are dropped, and duplicate
    IDs within a dump keep the last row. Deduplication runs per block first, so a hot key cannot overload
    a task. The result is partitioned so that a row's versions across a site's dumps are co-located.
    """
    schemas = {table: _with_row_id(table) for table in tables}
    row_id = coalesce(
        *[
            when(col("table_name") == table, col(ROW_ID_COLUMNS[table]))
            for table in tables
        ]
    )
    content_cols = dict.fromkeys(
        name for table in tables for name in BILLING_SCHEMAS[table].names
    )
    metadata_cols = dumps.drop("file_id").columns
    text = select_dump_text(dumps, dump_lines)
    row_keys = ["site_id", "table_name", "row_id"]
    dedup_keys = list(dict.fromkeys([*row_keys, *metadata_cols, "file_id"]))
    rows = (
        restored_rows(text, schemas, keep=metadata_cols)
        .withColumns(
            {
                "row_id": row_id,
                "block": line_block(),
                "place": struct("line_no", "tuple_no"),
            }
        )
        .filter(col("row_id").isNotNull())
        .select(*dedup_keys, "block", "place", struct(*content_cols).alias("content"))
    )
    last_content = max_by("content", "place").alias("content")
    last_in_block = (
        text.spread(rows, "file_id", "table_name", "block")
        .groupBy(*dedup_keys, "block")
        .agg(last_content, F.max("place").alias("place"))
    )
    return text.spread(last_in_block, *row_keys).groupBy(dedup_keys).agg(last_content)


def _with_row_id(table: str) -> StructType:
    schema = BILLING_SCHEMAS[table]
    if ROW_ID_COLUMNS[table] in schema.names:
        return schema
    return StructType([*schema, StructField(ROW_ID_COLUMNS[table], LongType())])


def _row_history_window() -> WindowSpec:
    """Return a window over a row's versions across its site's dumps, in chronological order."""
    return Window.partitionBy("site_id", "table_name", "row_id").orderBy("dump_no")


def _content_at_offset(offset: int) -> Column:
    """Return a row's content in the next (1) or previous (-1) dump, or null if that dump lacks the row."""
    is_adjacent = (
        lead("dump_no", offset).over(_row_history_window()) == col("dump_no") + offset
    )
    return when(is_adjacent, lead("content", offset).over(_row_history_window()))


def snapshot_diff(backup_files: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Count inserted, deleted, changed and unchanged rows per billing table between consecutive usable dumps.

    Each row is compared only to its previous version. Deletions are derived from the previous row count.
    """
    dump_lines = ensure_outline(dump_lines)
    dumps = build_dump_sequence(backup_files, dump_lines)
    counts = (
        restore_keyed_rows(
            dumps.select("file_id", "site_id", "dump_no"),
            dump_lines,
            list(BILLING_SCHEMAS),
        )
        .withColumn("is_same", _content_at_offset(-1) == col("content"))
        .groupBy("file_id", "table_name")
        .agg(
            count("*").alias("rows"),
            count_if(~col("is_same")).alias("changed"),
            count_if("is_same").alias("unchanged"),
        )
    )
    previous_count = lag("rows").over(
        Window.partitionBy("site_id", "table_name").orderBy("dump_no")
    )
    matched_count = col("changed") + col("unchanged")
    return (
        dumps.withColumn("table_name", explode(lit(list(BILLING_SCHEMAS))))
        .join(counts, ["file_id", "table_name"], "left")
        .fillna(0, ["rows", "changed", "unchanged"])
        .select(
            "site_id",
            "file_id",
            "previous_file_id",
            "table_name",
            (col("rows") - matched_count).alias("inserted"),
            (previous_count - matched_count).alias("deleted"),
            "changed",
            "unchanged",
        )
        .filter(col("previous_file_id").isNotNull())
    )


def tariff_history(backup_files: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each site's tariffs, with ``valid_from`` and ``valid_to``.

    The source database keeps no history. A version spans consecutive usable dumps in which the tariff
    is unchanged. A tariff that disappears and reappears, or reverts to an earlier price, starts a new one.
    """
    dump_lines = ensure_outline(dump_lines)
    dumps = build_dump_sequence(backup_files, dump_lines).drop(
        "file_name", "previous_file_id"
    )
    version_no = F.sum("opens_version").over(_row_history_window()).cast("int")
    return (
        restore_keyed_rows(dumps, dump_lines, ["service_prices"])
        .withColumn(
            "opens_version",
            when(_content_at_offset(-1) == col("content"), 0).otherwise(1),
        )
        .select(
            "*",
            "content.*",
            col("row_id").alias("price_id"),
            version_no.alias("version_no"),
        )
        .groupBy(
            "site_id",
            "price_id",
            "version_no",
            *BILLING_SCHEMAS["service_prices"].names
        )
        .agg(
            F.min("modified_at").alias("valid_from"),
            max_by("next_modified_at", "dump_no").alias("valid_to"),
        )
    )


def withdrawn_payments(backup_files: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Aggregate payments reversed between consecutive dumps by site, cashier and ``change_kind``.

    A paid live order line may later be ``deleted``, ``voided`` or have its payment ``lowered``. The
    database keeps no audit trail, so only its backups reveal this. ``cashier`` is the cashier who took
    the payment, and ``last_noticed_at`` is the time of the latest dump with such a change. A line missing
    from a dump with corrupt order lines is not evidence of deletion and is marked ``unverifiable``.
    """
    text = ensure_outline(dump_lines)
    dumps = _with_order_validity(build_dump_sequence(backup_files, text), text)
    dumps = dumps.select(
        "site_id", "file_id", "dump_no", "next_modified_at", "next_is_sound"
    )
    before = col("content")
    after = col("next_content")
    paid_after = zero_if_null(when(after.voided == 0, after.amount_paid))
    missing_kind = when(col("next_is_sound"), "deleted").otherwise("unverifiable")
    change_kind = (
        when(after.isNull(), missing_kind)
        .when(after.voided == 0, "lowered")
        .otherwise("voided")
    )
    return (
        restore_keyed_rows(dumps, text, ["order_entries"])
        .withColumn("next_content", _content_at_offset(1))
        .filter(col("next_modified_at").isNotNull())
        .filter(
            (before.voided == 0)
            & (before.amount_paid > 0)
            & (before.amount_paid > paid_after)
        )
        .groupBy(
            "site_id", before.cashier.alias("cashier"), change_kind.alias("change_kind")
        )
        .agg(
            count("*").alias("changes"),
            money_total(before.amount_paid - paid_after).alias("amount_withdrawn"),
            F.max("next_modified_at").alias("last_noticed_at"),
        )
    )


def stale_dump_revenue_gap(
    backup_files: DataFrame, dump_lines: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Compare each site's daily revenue between the usable dump selected by name and the latest one.

    Parses only those two dumps per site, and only the three columns needed for revenue.
    """
    dump_lines = ensure_outline(dump_lines)
    selection_exprs = [
        select_dump(rule).file_id.alias(rule) for rule in ("name", "time")
    ]
    selected = (
        usable_dumps(backup_files, dump_lines).groupBy("site_id").agg(*selection_exprs)
    )
    selected = materialize(
        selected.unpivot("site_id", ["name", "time"], "rule", "file_id"), "picks"
    )

    lines = restored_rows(
        select_dump_text(selected.select("file_id").distinct(), dump_lines),
        REVENUE_COLUMNS,
    )
    return (
        billed_per_day(
            lines.filter(calendar_window("created_at", settings)), settings, "file_id"
        )
        .join(selected, "file_id")
        .groupBy("site_id", "transaction_date")
        .agg(
            money_total("total_collected", where=col("rule") == "name").alias(
                "by_name_total"
            ),
            money_total("total_collected", where=col("rule") == "time").alias(
                "newest_total"
            ),
        )
        .withColumn("difference", col("newest_total") - col("by_name_total"))
    )


def revenue_restatements(
    backup_files: DataFrame, dump_lines: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return the days that ended before a dump was taken and whose revenue differs in the site's next dump.

    These totals were reported to managers as final. A day with no order lines has a total of 0. ``cause``
    is ``change``, or ``damage`` if either dump has lost order lines, which may explain the whole difference.
    """
    dump_lines = ensure_outline(dump_lines)
    dump_keys = ["site_id", "dump_no"]
    dumps = _with_order_validity(
        build_dump_sequence(backup_files, dump_lines), dump_lines
    )
    lines = restored_rows(
        select_dump_text(dumps.select("file_id", *dump_keys), dump_lines),
        REVENUE_COLUMNS,
        keep=dump_keys,
    )
    reported = col("reported_total")
    restated = col("restated_total")
    dump_offset = col("dumps_back")
    return (
        billed_per_day(lines, settings, *dump_keys)
        # Each total is both the reported value for its own dump and the restated value for the previous one.
        .withColumn("dumps_back", explode(lit([0, 1])))
        .groupBy(
            "site_id",
            (col("dump_no") - dump_offset).alias("dump_no"),
            "transaction_date",
        )
        .agg(
            money_total("total_collected", where=dump_offset == 0).alias(
                "reported_total"
            ),
            money_total("total_collected", where=dump_offset == 1).alias(
                "restated_total"
            ),
        )
        .filter(reported != restated)
        .join(dumps.filter(col("next_modified_at").isNotNull()), dump_keys)
        .filter(col("transaction_date") < day_of("modified_at"))
        .select(
            "site_id",
            "file_id",
            "transaction_date",
            col("modified_at").alias("reported_at"),
            col("next_modified_at").alias("restated_at"),
            reported,
            restated,
            (restated - reported).alias("difference"),
            when(col("is_sound") & col("next_is_sound"), "change")
            .otherwise("damage")
            .alias("cause"),
        )
    )
