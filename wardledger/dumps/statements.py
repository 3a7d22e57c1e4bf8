"""Split dumps into SQL statements.

A statement can be as large as its file, so it is never assembled in memory. Its metrics are aggregated from
lines in any partition; only hashing a multiline statement requires streaming them through one task in order.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    left,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger.dumps.folders import read_dump_lines
from wardledger.dumps.outline import line_block
from wardledger.operators.ordered import running_total
from wardledger.operators.skew import lookup_join
from wardledger.shipping import ship_package
from wardledger.sources.datasets import store_table
from wardledger.sources.scratch import materialize, temporary_folder

STATEMENTS_PER_BATCH = 4096


def describe_statements(
    dump_lines: DataFrame, file_column: str = "file_id", scratch: str | None = None
) -> DataFrame:
    """Return each statement's verb, table, length and SHA-256, keyed by file and ``statement_no``.

    Empty lines and ``--`` comments are skipped. Only a semicolon at the end of a line terminates a
    statement, and it is excluded from the length and hash. Trailing text in a file forms a statement
    with ``terminated`` set to false. The result depends on tables materialized in ``scratch``.
    """
    keys = [file_column, "statement_no"]
    text = col("text")
    lines = materialize(
        _statement_lines(dump_lines, file_column), "statement-lines", scratch
    )
    quoted_line_no = when(text.contains("`"), col("line_no"))
    stats = lines.groupBy(*keys).agg(
        count("*").alias("lines"),
        count(quoted_line_no).alias("quoted_lines"),
        F.min(quoted_line_no).alias("name_from"),
        min_by(regexp_extract(text, "^[A-Za-z]*", 0), "line_no").alias("verb"),
        min_by(_extract_quoted_name(text), quoted_line_no).alias("name_in_line"),
        (F.sum(length(text)) + count("*") - 1).alias("char_count"),
        F.max(sha2(text, 256)).alias("line_sha256"),
        F.max("ends").alias("terminated"),
    )
    stats = materialize(stats, "measured-statements", scratch)
    multiline_statements = materialize(
        stats.where("lines > 1").select(keys), "long-statements", scratch
    )
    hashes = _hash_statements(
        lookup_join(lines, multiline_statements, keys, "semi", spread_by=["line_no"]),
        keys,
    )
    return (
        stats.join(
            _extract_multiline_table_names(lines, stats, keys, scratch), keys, "left"
        )
        .join(hashes, keys, "left")
        .select(
            *keys,
            nullif("verb", lit("")).alias("verb"),
            coalesce("name_in_line", "name_across_lines").alias("table_name"),
            "char_count",
            coalesce("sha256", "line_sha256").alias("sha256"),
            "terminated",
        )
    )


def _statement_lines(dump_lines: DataFrame, file_column: str) -> DataFrame:
    """Assign each SQL line a ``statement_no``, flag terminators in ``ends`` and strip them from ``text``."""
    line = col("line_text")
    has_terminator = line.endswith(";")
    sql_lines = dump_lines.select(file_column, "line_no", "line_text").where(
        (line != "") & ~line.startswith("--")
    )
    return running_total(
        sql_lines,
        [file_column],
        "line_no",
        line_block(),
        has_terminator.cast("int"),
        "ended",
    ).select(
        file_column,
        (col("ended") - has_terminator.cast("int") + 1).alias("statement_no"),
        "line_no",
        has_terminator.alias("ends"),
        when(has_terminator, left(line, length(line) - 1))
        .otherwise(line)
        .alias("text"),
    )


def _extract_quoted_name(text: Column) -> Column:
    """Extract the text between the first two backticks, or null if there are fewer than two."""
    prefix = substring_index(text, "`", 2)
    return when(prefix != text, substring_index(prefix, "`", -1))


def _extract_multiline_table_names(
    lines: DataFrame, stats: DataFrame, keys: list[str], scratch: str | None
) -> DataFrame:
    """Extract quoted table names that span multiple lines, collecting only the lines they span."""
    name_starts = stats.where("name_in_line IS NULL AND quoted_lines > 1").select(
        *keys, "name_from"
    )
    name_starts = materialize(name_starts, "opened-names", scratch)
    candidate_lines = lookup_join(
        lines, name_starts, keys, "inner", spread_by=["line_no"]
    ).where("line_no >= name_from")
    closing_lines = candidate_lines.where(
        (col("line_no") > col("name_from")) & col("text").contains("`")
    )
    name_ends = closing_lines.groupBy(*keys).agg(F.min("line_no").alias("name_to"))
    name_ends = materialize(name_ends, "closed-names", scratch)
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))["text"]
    return (
        lookup_join(candidate_lines, name_ends, keys, "inner", spread_by=["line_no"])
        .where("line_no <= name_to")
        .groupBy(*keys)
        .agg(
            _extract_quoted_name(array_join(sorted_lines, "\n")).alias(
                "name_across_lines"
            )
        )
    )


def _hash_statements(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each statement's ``sha256`` within a single task, since partial hashes cannot be merged."""
    ship_package(lines.sparkSession)
    schema = StructType([lines.schema[name] for name in keys]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            if len(batch)
            for chunk in _iter_statement_chunks(batch)
        )
        statements = groupby(chunks, key=lambda chunk: chunk[:2])
        hash_rows = (
            (*statement_key, _sha256(text for _, _, text in group))
            for statement_key, group in statements
        )
        while rows := list(islice(hash_rows, STATEMENTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    return (
        lines.repartition(*keys)
        .sortWithinPartitions(*keys, "line_no")
        .select(*keys, col("text").cast("binary"))
        .mapInArrow(hash_partition, schema)
    )


def _iter_statement_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Split a sorted batch into one ``(file, statement number, joined lines)`` chunk per statement."""
    files, statement_nos, texts = batch.columns
    is_boundary = pc.or_(
        pc.not_equal(files[1:], files[:-1]),
        pc.not_equal(statement_nos[1:], statement_nos[:-1]),
    )
    offsets = [0, *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist())]
    lines = pa.ListArray.from_arrays([*offsets, len(batch)], texts)
    chunks = pc.binary_join(lines, pa.scalar(b"\n", texts.type))
    return zip(
        files.take(offsets).to_pylist(),
        statement_nos.take(offsets).to_pylist(),
        chunks.to_pylist(),
    )


def _sha256(chunks: Iterable[bytes]) -> str:
    """Incrementally compute the SHA-256 of the chunks joined by newlines."""
    digest = hashlib.sha256()
    for index, chunk in enumerate(chunks):
        digest.update(b"\n" if index else b"")
        digest.update(chunk)
    return digest.hexdigest()


def index_statements(
    spark: SparkSession,
    root: str,
    output_dir: str,
    name_pattern: str = "*.{sql,sql.gz}",
) -> DataFrame:
    """Store and return `describe_statements`, keyed by ``file_path``, for the dump files under ``root``.

    The index shows what a dump would do to a database without running it. No copy of the text is retained.
    """
    with temporary_folder(spark, "statements") as scratch:
        lines = read_dump_lines(spark, root, name_pattern, scratch)
        return store_table(
            describe_statements(lines, "file_path", scratch), "statements", output_dir
        )
