"""Build dump outlines: the structural metadata that a job needs before parsing rows.

The outline is much smaller than the dump text. It is materialized in one pass and records dump
completeness and table definitions, so a job needs only one more scan of the text, for the data lines.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, octet_length, regexp_extract, when

from wardledger.dumps.syntax import (
    COLUMN_LINE,
    COMPLETION_MARKER,
    DATA_PREFIX,
    DEFINITION_START,
    QUOTED_NAME,
)
from wardledger.operators.skew import is_broadcastable
from wardledger.sources.scratch import materialize

# A data line can be a megabyte long, so one block is roughly the most a single task should parse.
LINES_PER_BLOCK = 64
# Target average bytes of dump text per task, whether it processes raw lines or parsed rows.
TASK_BYTES = 32 << 20


def line_block() -> Column:
    """Return a line's block number within its file. Work is partitioned by block, as one file can be huge."""
    return floor(col("line_no") / LINES_PER_BLOCK)


@dataclass(frozen=True)
class DumpText:
    """Dump lines and their materialized outline.

    Attributes:
        text_bytes: Size in bytes of the text that the outline was built from.
        dumps: Files to read, with metadata columns propagated to their rows. None selects all files.
        scratch: Directory for small intermediate tables. Defaults to the shared scratch directory.
    """

    lines: DataFrame
    outline: DataFrame
    text_bytes: int
    dumps: DataFrame | None = None
    scratch: str | None = None

    @property
    def is_large(self) -> bool:
        """Whether the text exceeds the target size for a single task."""
        return self.text_bytes > TASK_BYTES

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition lines or parsed rows by ``keys``, scaling the partition count with the text size.

        Spark sizes partitions by compressed bytes, which underestimates highly repetitive dump text.
        """
        if not self.is_large:
            return df.repartition(*keys)
        min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(
            max(min_partitions, math.ceil(self.text_bytes / TASK_BYTES)), *keys
        )

    def structure(self) -> DataFrame:
        """Return the parsed DDL lines that start or end a table definition or declare a column."""
        return self.outline.filter(col("line_no").isNotNull()).drop(
            "lines", "last_line", "last_mark"
        )

    def data_blocks(self) -> DataFrame:
        """Return each ``file_id``, ``table_name`` and ``block`` with data lines. The name may be empty."""
        return self.outline.filter(col("block").isNotNull()).select(
            "file_id", "table_name", "block"
        )

    def summary(self) -> DataFrame:
        """Return ``line_count`` and ``is_complete`` (based on the last line) for each non-empty file."""
        return self.outline.groupBy("file_id").agg(
            F.sum("lines").alias("line_count"),
            F.max("last_mark").eqNullSafe(F.max("last_line")).alias("is_complete"),
        )


DumpSource = DataFrame | DumpText


def last_mark() -> Column:
    """Return an aggregate expression for the line number of the last completion marker."""
    return F.max(when(col("line_text").startswith(COMPLETION_MARKER), col("line_no")))


def target_table() -> Column:
    """Extract the table name from a data line, or an empty string if there is none."""
    return regexp_extract("line_text", QUOTED_NAME, 1)


def ensure_outline(dump_lines: DumpSource, scratch: str | None = None) -> DumpText:
    """Build and materialize the outline of ``dump_lines``, unless it already has one."""
    if isinstance(dump_lines, DumpText):
        return dump_lines
    text = col("line_text")
    is_create, is_column, is_closing = (
        text.startswith(prefix) for prefix in ("CREATE TABLE `", "  `", ")")
    )
    is_data = text.startswith(DATA_PREFIX)
    table = when(is_create, regexp_extract(text, DEFINITION_START, 1)).when(
        is_data, target_table()
    )
    # Per file: one group per DDL line, one per table and block of data lines, and one for all other lines.
    groups = dump_lines.groupBy(
        "file_id",
        when(is_create | is_column | is_closing, col("line_no")).alias("place"),
        when(is_data, line_block()).alias("block"),
        table.alias("table_name"),
        when(is_column, regexp_extract(text, COLUMN_LINE, 1)).alias("name"),
        when(is_column, regexp_extract(text, COLUMN_LINE, 2)).alias("type"),
        when(is_closing, col("line_no")).alias("closed_at"),
    )
    outline = groups.agg(
        count("*").alias("lines"),
        F.max("line_no").alias("last_line"),
        last_mark().alias("last_mark"),
        F.sum(octet_length(text)).alias("bytes"),
    )
    size_observation = Observation()
    outline = outline.observe(size_observation, F.sum("bytes").alias("bytes")).drop(
        "bytes"
    )
    materialized = materialize(
        outline.withColumnRenamed("place", "line_no"), "outline", scratch
    )
    return DumpText(
        dump_lines, materialized, size_observation.get["bytes"] or 0, scratch=scratch
    )


def prefilter_lines(dumps: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Filter lines to ``dumps`` if a broadcast join can avoid a shuffle; otherwise return all lines."""
    file_ids = dumps.select("file_id")
    return (
        dump_lines.join(file_ids, "file_id", "semi")
        if is_broadcastable(file_ids)
        else dump_lines
    )


def select_dump_text(dumps: DataFrame, dump_lines: DumpSource) -> DumpText:
    """Return a `DumpText` restricted to ``dumps``, whose metadata columns propagate to the parsed rows."""
    if isinstance(dump_lines, DumpText):
        return replace(
            dump_lines, lines=prefilter_lines(dumps, dump_lines.lines), dumps=dumps
        )
    return replace(ensure_outline(prefilter_lines(dumps, dump_lines)), dumps=dumps)
