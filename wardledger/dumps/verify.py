"""Verify that each stored dump can be fully restored, since a failed backup can look valid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, size, when

from wardledger.dumps.catalog import is_dump, with_line_summary
from wardledger.dumps.definitions import parse_table_definitions
from wardledger.dumps.outline import DumpText, ensure_outline
from wardledger.dumps.tuples import parse_insert_lines, split_tuples
from wardledger.schemas import BILLING_SCHEMAS


def verify_dumps(backup_files: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Return each dump's status and counts of defined tables, valid and invalid tuples, and malformed lines.

    ``status`` is the first match, in order of severity, among ``empty``, ``cut_off``, ``missing_table``,
    ``damaged`` and ``ok``.
    """
    dump_lines = ensure_outline(dump_lines)
    table_counts = (
        parse_table_definitions(dump_lines)
        .filter(col("table_name").isin(*BILLING_SCHEMAS))
        .groupBy("file_id")
        .agg(size(collect_set("table_name")).alias("tables_defined"))
    )
    fault = col("fault")
    bad_tuple_count = when(fault == "field_count", 1).when(
        fault == "no_columns", col("line_tuples")
    )
    tuple_counts = (
        split_tuples(parse_insert_lines(dump_lines))
        .groupBy("file_id")
        .agg(
            count_if(fault.isNull()).alias("good_tuples"),
            F.sum(bad_tuple_count).alias("bad_tuples"),
            count_if(fault == "malformed_line").alias("bad_lines"),
        )
    )
    count_columns = [
        "line_count",
        "tables_defined",
        "good_tuples",
        "bad_tuples",
        "bad_lines",
    ]
    status = (
        when(col("line_count") == 0, "empty")
        .when(~col("is_complete"), "cut_off")
        .when(col("tables_defined") < len(BILLING_SCHEMAS), "missing_table")
        .when(col("bad_tuples") + col("bad_lines") > 0, "damaged")
        .otherwise("ok")
    )
    return (
        with_line_summary(backup_files.filter(is_dump()), dump_lines)
        .join(table_counts, "file_id", "left")
        .join(tuple_counts, "file_id", "left")
        .fillna(0, count_columns)
        .select("file_id", "site_id", *count_columns, status.alias("status"))
    )


def find_intact_tables(dump_text: DumpText, tables: Sequence[str]) -> DataFrame:
    """Return the ``file_id`` and ``table_name`` of each defined table with no rejected lines or tuples.

    A row missing from a dump can only be treated as deleted if its table is intact in that dump.
    """
    keys = ["file_id", "table_name"]
    is_requested = col("table_name").isin(*tables)
    defined_tables = (
        parse_table_definitions(dump_text).filter(is_requested).select(keys).distinct()
    )
    if dump_text.dumps is not None:
        defined_tables = defined_tables.join(
            dump_text.dumps.select("file_id"), "file_id", "semi"
        )
    fault_counts = (
        split_tuples(parse_insert_lines(dump_text).filter(is_requested))
        .groupBy(keys)
        .agg(count("fault").alias("faults"))
    )
    return defined_tables.join(fault_counts.filter(col("faults") > 0), keys, "anti")
