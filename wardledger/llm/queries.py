"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from wardledger.llm.decontamination import find_leaked_items
from wardledger.llm.embeddings import find_near_duplicate_vectors
from wardledger.llm.extraction import extract_main_text
from wardledger.llm.frames import read_corpus_table
from wardledger.llm.minhash import MinHashSettings, near_duplicate_groups
from wardledger.llm.packing import tokenize_into_chunks, pack_chunks
from wardledger.llm.pii import LEARNED_KIND, detect_pii
from wardledger.llm.pii_spans import PII_FORMATS
from wardledger.llm.quality import fit_quality_model
from wardledger.llm.sentence_spans import remove_repeated_spans
from wardledger.llm.suffix_dedup import remove_repeated_bytes
from wardledger.llm.toxicity import fit_toxicity_model


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's blended and per-view quality probabilities, and whether it passes the filter."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_corpus_table(spark, data_dir, "labels"))
    scores = documents.select("doc_id", model.score(documents).alias("scores")).select(
        "doc_id", "scores.*"
    )
    return scores.withColumn("kept", col("score") >= 0.5)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        MinHashSettings(shingle_words=4),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group and its number of neighbours with cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII count per known format, a digest of those spans, and all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(pii_format.kind) for pii_format in PII_FORMATS],
        sha2(
            serialize_spans(
                F.filter("spans", lambda span: span["kind"] != LEARNED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the minimum edit distance among them."""
    leaks = find_leaked_items(
        col("text"), read_corpus_table(spark, data_dir, "benchmark")
    )
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", leaks.alias("leaks"))
        .select(
            "doc_id",
            (size("leaks") > 0).alias("contaminated"),
            size("leaks").cast("long").alias("n_items"),
            array_min("leaks.distance").alias("min_distance"),
            array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        )
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings seen in an earlier document, and hash the rest."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences, returning each one's position and token id checksum."""
    chunks = tokenize_into_chunks(read_corpus_table(spark, data_dir, "documents"))
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A deterministic 20% of labels is held out for testing."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = documents.select(
        "doc_id", held_out.alias("held_out"), model.score(spark, "text").alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))
