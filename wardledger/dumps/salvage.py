"""Recover a site's tables when its latest dumps are empty, truncated or damaged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from wardledger.dumps.catalog import with_dump_sequence, is_dump, with_line_summary
from wardledger.dumps.history import restore_keyed_rows
from wardledger.dumps.outline import DumpText, select_dump_text, ensure_outline
from wardledger.dumps.syntax import serialize_tuple
from wardledger.dumps.verify import find_intact_tables
from wardledger.operators.reshape import union_all
from wardledger.schemas import BILLING_SCHEMAS
from wardledger.sources.datasets import Dataset, open_dataset, writing_dataset
from wardledger.sources.scratch import materialize, temporary_folder

BASES_TABLE = "bases"
LINEAGE_COLUMNS = ("row_id", "file_id", "dumped_at", "from_newest")


def salvage_sites(
    backup_files: DataFrame, dump_lines: DataFrame, output_dir: str
) -> Dataset:
    """Store each site's latest recoverable billing tables, recording their base dumps in ``bases``.

    A table's base is the site's latest complete dump in which that table is intact, so rows deleted by
    then stay deleted. Readable rows from later dumps, or from all dumps if there is no base, are
    upserted on top, keeping the latest version of each row.
    """
    spark = backup_files.sparkSession
    tables = list(BILLING_SCHEMAS)
    with temporary_folder(spark, "salvage") as scratch:
        dump_text = ensure_outline(dump_lines, scratch)
        dumps = with_dump_sequence(
            with_line_summary(backup_files.filter(is_dump()), dump_text)
        )
        dumps = materialize(dumps, "dumps", scratch)
        with writing_dataset(
            spark, output_dir, tables=[BASES_TABLE, *tables]
        ) as writer:
            base_dumps = writer.add(BASES_TABLE, _find_base_dumps(dumps, dump_text))
            required_dumps = materialize(
                _dumps_since_base(dumps, base_dumps), "needed", scratch
            )
            columns = {
                name: ["site_id", *LINEAGE_COLUMNS, *schema.names]
                for name, schema in BILLING_SCHEMAS.items()
            }
            writer.add_routed(
                _latest(restore_keyed_rows(required_dumps, dump_text, tables)),
                "table_name",
                columns,
            )
    return open_dataset(spark, output_dir)


def salvaged_tuples(dataset: Dataset) -> DataFrame:
    """Return all recovered rows, serialized as dump tuples, with their lineage columns."""
    return union_all(
        dataset.table(name).select(
            "site_id",
            lit(name).alias("table_name"),
            *LINEAGE_COLUMNS,
            serialize_tuple(schema).alias("tuple_text")
        )
        for name, schema in BILLING_SCHEMAS.items()
    )


def _find_base_dumps(dumps: DataFrame, dump_text: DumpText) -> DataFrame:
    """Return the base dump's ``dump_no`` and ``file_id`` per site and table, or nulls if there is none."""
    tables = list(BILLING_SCHEMAS)
    intact_tables = find_intact_tables(
        select_dump_text(dumps.filter("is_complete").select("file_id"), dump_text),
        tables,
    )
    return (
        dumps.withColumn("table_name", explode(lit(tables)))
        .join(
            intact_tables.withColumn("is_sound", lit(True)),
            ["file_id", "table_name"],
            "left",
        )
        .groupBy("site_id", "table_name")
        .agg(F.max(when(col("is_sound"), struct("dump_no", "file_id"))).alias("base"))
        .select("site_id", "table_name", "base.*")
    )


def _latest(df: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each row, ignoring dumps older than its table's base."""
    table_index = array_position(lit(sorted(BILLING_SCHEMAS)), col("table_name")).cast(
        "int"
    )
    is_eligible = col("dump_no") >= element_at("firsts", table_index)
    latest = max_by(
        struct(*LINEAGE_COLUMNS[1:], "content.*"), when(is_eligible, col("dump_no"))
    )
    keys = ["site_id", "table_name", "row_id"]
    return (
        df.groupBy(keys)
        .agg(latest.alias("latest"))
        .dropna(subset="latest")
        .select(*keys, "latest.*")
    )


def _dumps_since_base(dumps: DataFrame, base_dumps: DataFrame) -> DataFrame:
    """Return the dumps required to recover at least one table.

    ``firsts`` holds each table's first required ``dump_no``, ordered by table name.
    """
    first_dump = struct("table_name", coalesce("dump_no", lit(1)).alias("dump_no"))
    first_dumps = base_dumps.groupBy("site_id").agg(
        sort_array(collect_list(first_dump)).dump_no.alias("firsts")
    )
    return (
        dumps.join(first_dumps, "site_id")
        .filter(col("dump_no") >= array_min("firsts"))
        .withColumns(
            {
                "dumped_at": col("modified_at"),
                "from_newest": col("next_modified_at").isNull(),
            }
        )
        .select("site_id", "dump_no", "firsts", *LINEAGE_COLUMNS[1:])
    )
