"""Read uncorrupted dump files directly into numbered lines using Spark's text reader."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64

from wardledger.operators.skew import lookup_join
from wardledger.session import lent_settings, filter_unset_settings
from wardledger.sources.scratch import materialize

LISTING_TASKS_PER_CORE = 4


def read_dump_lines(
    spark: SparkSession,
    root: str,
    name_pattern: str = "*.{sql,sql.gz}",
    scratch: str | None = None,
) -> DataFrame:
    """Read the matching files under ``root`` into the ``dump_lines`` table, plus a ``file_path`` column.

    A gzip file must be read by a single task, while plain text is read in parallel splits. Each file is
    scanned once and materialized as a compressed table in ``scratch``. Line numbers are then derived
    from per-split line counts, without sorting any text. A file that cannot be fully read fails the
    job; use `land_backup_folders` for folders that may contain such files.
    """
    text = _read_recursive(
        spark, root, "text", lineSep="\n", pathGlobFilter=name_pattern
    )
    raw_lines = text.select(
        _file_id("_metadata.file_path", "_metadata.file_modification_time"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        # Computed directly on the scan, so IDs are consecutive within a split and stable across retries.
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    lines = materialize(raw_lines, "lines", scratch)
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_id", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_id", "split", (cumulative_lines - col("last_serial")).alias("shift")
        )
    )
    return (
        lookup_join(
            lines,
            materialize(offsets, "shifts", scratch),
            ["file_id", "split"],
            spread_by=["serial"],
        )
        .withColumn("line_no", col("serial") + col("shift"))
        .select("file_id", "line_no", "line_text", "file_path")
    )


def _read_recursive(
    spark: SparkSession, root: str, file_format: str, **options: str | bool
) -> DataFrame:
    """Read ``root`` recursively, capping listing parallelism to avoid one task per small folder."""
    parallelism = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)
    }
    with lent_settings(spark, filter_unset_settings(spark, listing_conf)):
        return spark.read.load(
            str(root), file_format, recursiveFileLookup=True, **options
        )


def _file_id(path_col: str, modified_at_col: str) -> Column:
    """Hash the path and modification time, so a weekday slot gets a new ID on each weekly overwrite."""
    return xxhash64(path_col, modified_at_col).alias("file_id")
