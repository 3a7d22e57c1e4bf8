"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, mask, pack.

Each stage takes the Spark session, the previous stage's output and the directory containing the
other input tables. Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from wardledger.llm.decontamination import drop_contaminated
from wardledger.llm.frames import read_corpus_table, stored
from wardledger.llm.minhash import drop_near_duplicates
from wardledger.llm.packing import tokenize_into_chunks, pack_chunks
from wardledger.llm.pii import mask_pii
from wardledger.llm.quality import fit_quality_model
from wardledger.sources.scratch import shared_folder, temporary_folder, tidy_run


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on ``docs`` and the ``labels`` table."""
    return fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every document and recompute ``n_chars``."""
    masked_df = mask_pii(docs)
    return masked_df.withColumn("n_chars", length("text").cast("long")).select(
        docs.columns
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence."""
    return pack_chunks(tokenize_into_chunks(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    A stage's intermediate tables are deleted as soon as it finishes. Only the final output is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with temporary_folder(spark, "corpus") as staging_dir:
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            output_dir = (
                staging_dir if stage_number < len(STAGES) else shared_folder(spark)
            )
            with tidy_run(spark):
                docs = stored(stage(spark, docs, sf_dir), name, output_dir)
    return docs
