"""Selection of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, xxhash64


def lot(salt: str) -> Column:
    """Return a salted hash of ``doc_id`` for use as a deterministic pseudo-random sort key."""
    return xxhash64(col("doc_id").cast("long"), lit(salt))


def get_valid_labels(
    labels: DataFrame, label_col: str, documents: DataFrame
) -> DataFrame:
    """Return one ``doc_id``, ``label`` row for each of ``documents`` labelled 0 or 1, dropping conflicts."""
    return (
        labels.filter(col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("int")).alias("label"))
        .filter(col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
