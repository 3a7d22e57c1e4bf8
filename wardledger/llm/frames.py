"""DataFrame utilities shared by all corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
)

from wardledger.llm.arrays import release_memory, text_slices
from wardledger.operators.skew import lookup_join
from wardledger.session import lent_settings
from wardledger.shipping import ship_package
from wardledger.sources.scratch import materialize, temporary_folder
from wardledger.sources.tables import resolve_table_path

STEP_SETTINGS = {
    # Delete shuffle files once a step's output is written, without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers already process texts in slices, so larger batches would only use more memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Size of the id bitmap in bits, which caps its broadcast at about a million rows.
ID_BITMAP_BITS = 1 << 26

Store = Callable[[DataFrame, str], DataFrame]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(resolve_table_path(spark, folder, name))


def stored(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage, where they survive executor loss, and read them back."""
    with lent_settings(rows.sparkSession, STEP_SETTINGS):
        return materialize(rows, name, folder)


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    with temporary_folder(spark, purpose) as folder:
        yield lambda rows, name: stored(rows, name, folder)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_id(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Select ``key`` (cast to long) and ``value_col``, deduplicated by ``key``.

    Keeps the maximum value for each id, and every row with a null id. If there are no duplicates,
    only the ids are shuffled.
    """
    rows = rows.select(col(key).cast("long").alias(key), value_col)
    duplicates = (
        rows.dropna(subset=key).groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicates.count() == 0:
        return rows
    duplicates = stored(duplicates, "repeated-ids")
    merged = (
        lookup_join(rows, duplicates, [key], "semi")
        .groupBy(key)
        .agg(F.max(value_col).alias(value_col))
    )
    return lookup_join(rows, duplicates, [key], "anti").unionByName(merged)


def split_by_ids(
    rows: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``ids`` on the integer ``key``.

    Pre-filtering with a fixed-size bitmap avoids shuffling the non-matches in the subsequent exact join.
    """
    slot = pmod(coalesce(col(key).cast("long"), lit(0)), lit(ID_BITMAP_BITS))
    word = shiftright(slot, 6)
    bit = call_function("shiftleft", lit(1).cast("long"), slot.cast("int"))
    bitmap = broadcast(ids.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits")))
    in_bitmap = (word == col("word")) & (col("bits").bitwiseAND(bit) != 0)
    return rows.join(bitmap, in_bitmap, "semi"), rows.join(bitmap, in_bitmap, "anti")


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``compute`` in an Arrow UDF that calls it on one slice of complete texts at a time."""
    ship_package(spark)

    @arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays([compute(texts[rows]) for rows in text_slices(texts)])

    return lambda text: apply_in_slices(coalesce(text, lit("")))
