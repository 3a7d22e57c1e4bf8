"""Helpers for building small synthetic test corpora from random words."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id label key bucket spans score start length row content count host bytes lot value".split()


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def table(
    spark: SparkSession, rows: list[tuple], **dtypes: str | pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(dtypes.values())
    ]
    df = spark.createDataFrame(pa.table(columns, names=list(dtypes))).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES if name not in dtypes}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string")


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
