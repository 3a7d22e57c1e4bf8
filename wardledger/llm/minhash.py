"""Near-duplicate detection with MinHash: LSH banding, star-shaped candidate edges and exact verification.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. In each bucket, members are compared only with the member that has the smallest id. The resulting
   star graph has fewer edges than the bucket has members, and connects nearly all near duplicates.
3. Two leaves of a star can be similar to each other but not to its centre, so leaves that are still in
   different components are also compared, in tiles of bounded size.

As a result, every similar pair that shares a bucket is connected, and every edge used is verified on
the full shingle sets.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    octet_length,
    struct,
)

from wardledger.llm.arrays import as_numpy, list_array, struct_array
from wardledger.llm.frames import (
    Store,
    deduplicate_by_id,
    make_text_udf,
    split_by_ids,
    stored,
    working_tables,
)
from wardledger.llm.shingles import ShingleSets, symmetric_difference_size
from wardledger.llm.tiles import compare_in_tiles, mixed_buckets
from wardledger.operators.components import connected_components
from wardledger.operators.skew import lookup_join

# Fixed weight added to each document's shingle count, to limit the number of short documents per tile.
DOCUMENT_WEIGHT = 256
SKETCH_TYPE = "n_shingles long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, in percent, for two documents to match.
        bands: Number of LSH bands, each giving one bucket per document. With the defaults, a pair at
            80% similarity shares no bucket about 3 times in a million.
        band_size: Number of signature bins per band.
        tile_shingles: Approximate number of shingles on each side of a tile. Does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_size: int = 5
    tile_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "sizes must be positive, and min_percent between 1 and 100"
            )

    def is_link(
        self, diff_sizes: np.ndarray | int, total_sizes: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given two sets' symmetric difference size and summed sizes."""
        return diff_sizes * (100 + self.min_percent) <= total_sizes * (
            100 - self.min_percent
        )


def near_duplicate_groups(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each component is identified by its smallest id, and that document is kept. Words are split on ASCII
    whitespace. A text that is null or has no words has no shingles and matches nothing. Rows with the
    same id are deduplicated, keeping the greatest text. A row with a null id matches nothing, has a null
    component and is kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = deduplicate_by_id(documents, "doc_id", "text")
    sketch = make_text_udf(spark, partial(_compute_sketches, settings), SKETCH_TYPE)(
        "text"
    ).alias("sketch")
    with working_tables(spark, "minhash") as store:
        sketches = store(
            documents.select("doc_id", sketch).select("doc_id", "sketch.*"), "sketches"
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        duplicate_edges = store(
            _build_star_edges(
                valid_sketches.select("doc_id", col("digest").alias("key")), store
            ),
            "copies",
        )
        unique_sketches = valid_sketches.join(
            duplicate_edges, col("doc_id") == col("leaf"), "anti"
        )
        star_edges = _build_star_edges(
            unique_sketches.select("doc_id", explode("buckets").alias("key")), store
        ).distinct()
        roots = _find_component_roots(
            documents, store(star_edges, "stars"), settings, store
        )

        doc_nodes = sketches.join(
            duplicate_edges, col("doc_id") == col("leaf"), "left"
        ).select("doc_id", "n_shingles", coalesce("centre", "doc_id").alias("node"))
        component_id = coalesce("root", "node")
        groups = lookup_join(doc_nodes, roots, ["node"], spread_by=["doc_id"]).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return stored(groups, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups`, deduplicated by id and with all their columns."""
    groups = near_duplicate_groups(documents, settings)
    full_rows = documents.select(
        "doc_id", struct("text", struct("*").alias("row")).alias("content")
    )
    duplicate_ids = stored(groups.filter("NOT kept").select("doc_id"), "dropped")
    candidates, non_candidates = split_by_ids(
        deduplicate_by_id(full_rows, "doc_id", "content"), duplicate_ids, "doc_id"
    )
    return (
        candidates.join(duplicate_ids, "doc_id", "anti")
        .union(non_candidates)
        .select("content.row.*")
    )


def _compute_sketches(settings: MinHashSettings, texts: pa.Array) -> pa.Array:
    shingle_sets = ShingleSets.of_texts(texts, settings.shingle_words)
    band_keys = shingle_sets.band_keys(settings.bands, settings.band_size)
    return struct_array(
        n_shingles=shingle_sets.sizes,
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(shingle_sets[row].tobytes())
                for row in range(len(texts))
            ]
        ),
        buckets=list_array(band_keys.ravel(), np.full(len(texts), settings.bands)),
    )


def _serialise_shingle_sets(settings: MinHashSettings, texts: pa.Array) -> pa.Array:
    return ShingleSets.of_texts(texts, settings.shingle_words).to_binary()


def _build_star_edges(members: DataFrame, store: Store) -> DataFrame:
    """For each ``key``, build an edge from the smallest ``doc_id`` (``centre``) to every other (``leaf``)."""
    centres = (
        members.groupBy("key")
        .agg(F.min("doc_id").alias("centre"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    joined = lookup_join(
        members, store(centres, "centres"), ["key"], "inner", spread_by=["doc_id"]
    )
    return joined.filter("doc_id != centre").select(
        "centre", col("doc_id").alias("leaf")
    )


def _find_component_roots(
    documents: DataFrame, star_edges: DataFrame, settings: MinHashSettings, store: Store
) -> DataFrame:
    """Return ``node`` and ``root`` for each candidate document that verified edges connect to a smaller id."""
    shingle_udf = make_text_udf(
        documents.sparkSession, partial(_serialise_shingle_sets, settings), "binary"
    )
    endpoint_ids = star_edges.select(explode(array("centre", "leaf")).alias("doc_id"))
    candidates = split_by_ids(documents, endpoint_ids, "doc_id")[0].join(
        endpoint_ids.distinct(), "doc_id", "semi"
    )
    shingle_sets = store(
        candidates.select(
            col("doc_id").alias("id"), shingle_udf("text").alias("shingles")
        ),
        "sets",
    )
    roots = connected_components(
        _verify_edges(star_edges, shingle_sets, settings), "centre", "leaf"
    )

    leaves = star_edges.join(roots, col("leaf") == col("node"), "left").select(
        col("centre").alias("bucket"),
        col("leaf").alias("id"),
        coalesce("root", "leaf").alias("label"),
    )
    unresolved = _find_unresolved_leaves(leaves, shingle_sets, settings, store).join(
        shingle_sets, "id"
    )
    bridge_edges = compare_in_tiles(
        unresolved, partial(_find_spanning_edges, settings), "node long, root long"
    )
    bridge_edges = store(bridge_edges, "bridges")
    return (
        roots
        if bridge_edges.isEmpty()
        else connected_components(roots.unionByName(bridge_edges), "node", "root")
    )


def _verify_edges(
    star_edges: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the edges whose endpoints meet the similarity threshold on their full shingle sets."""

    @arrow_udf("boolean")
    def is_similar(leaves: pa.Array, centres: pa.Array) -> pa.Array:
        left = ShingleSets.from_binary(leaves)
        right = ShingleSets.from_binary(centres)
        diff_sizes = np.array(
            [
                symmetric_difference_size(left[row], right[row])
                for row in range(len(leaves))
            ]
        )
        return pa.array(settings.is_link(diff_sizes, left.sizes + right.sizes))

    with_centre_shingles = lookup_join(
        star_edges,
        shingle_sets.toDF("centre", "centre_shingles"),
        ["centre"],
        "inner",
        spread_by=["leaf"],
    )
    pairs = with_centre_shingles.join(
        shingle_sets.toDF("leaf", "leaf_shingles"), "leaf"
    )
    return pairs.filter(is_similar("leaf_shingles", "centre_shingles")).select(
        "centre", "leaf"
    )


def _find_unresolved_leaves(
    leaves: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings, store: Store
) -> DataFrame:
    """Return the leaves that may still match another leaf of their star, prepared for tiling.

    A passage shared by many documents produces very large stars of unrelated leaves. Because the tile
    count grows quadratically, leaves that provably have no match are pruned from those stars first.
    """
    weights = shingle_sets.select(
        "id", (octet_length("shingles") / 8 + DOCUMENT_WEIGHT).alias("weight")
    )
    members = store(leaves.join(weights, "id"), "leaves")
    mixed_members = store(
        mixed_buckets(members, settings.tile_shingles, store), "mixed"
    )
    large_bucket_members = mixed_members.filter("outsider_blocks > 1").select(
        "id", "label"
    )
    if large_bucket_members.isEmpty():
        return mixed_members
    isolated = _find_isolated_sets(
        large_bucket_members.distinct().join(shingle_sets, "id"), settings, store
    )
    remaining = mixed_members.join(
        isolated, (col("id") == col("loner")) & (col("outsider_blocks") > 1), "anti"
    )
    return mixed_buckets(
        store(remaining.select(members.columns), "leaves"),
        settings.tile_shingles,
        store,
    )


def _find_isolated_sets(
    shingle_sets: DataFrame, settings: MinHashSettings, store: Store
) -> DataFrame:
    """Return the sets whose overlap with the union of all differently labelled sets is too small to match."""

    @arrow_udf("array<long>")
    def unpack_shingles(column: pa.Array) -> pa.Array:
        unpacked = ShingleSets.from_binary(column)
        return list_array(unpacked.hashes.view(np.int64), unpacked.sizes)

    shingles = store(
        shingle_sets.select(
            "id", "label", explode(unpack_shingles("shingles")).alias("shingle")
        ),
        "shingles",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("shared"))
        .filter("shared")
    )
    return (
        lookup_join(
            shingles,
            store(shared_shingles, "widespread"),
            ["shingle"],
            spread_by=["id"],
        )
        .groupBy(col("id").alias("loner"))
        .agg((100 * count("shared") < settings.min_percent * count("*")).alias("alone"))
        .filter("alone")
    )


def _find_spanning_edges(
    settings: MinHashSettings, outsiders: pa.RecordBatch, members: pa.RecordBatch
) -> pa.RecordBatch:
    """Return a minimal set of label pairs that connects all components with a match within a tile."""
    left, right = (
        ShingleSets.from_binary(side["shingles"]) for side in (outsiders, members)
    )
    # Bitmaps with 16 bits per shingle filter out nearly all dissimilar pairs, with no false negatives.
    bitmap_words = 1 + (len(left.hashes) + len(right.hashes)) // (
        4 * (len(outsiders) + len(members))
    )
    left_parities = left.parities(bitmap_words)
    right_parities = right.parities(bitmap_words)
    labels = np.concatenate([as_numpy(outsiders["label"]), as_numpy(members["label"])])
    left_labels = labels[: len(outsiders)]
    right_labels = labels[len(outsiders) :]
    edges = []
    for i in range(len(outsiders)):
        total_sizes = right.sizes + left.sizes[i]
        min_diff_sizes = np.bitwise_count(right_parities ^ left_parities[i]).sum(
            axis=1, dtype=np.int64
        )
        min_diff_sizes = np.maximum(min_diff_sizes, np.abs(right.sizes - left.sizes[i]))
        for j in np.flatnonzero(
            settings.is_link(min_diff_sizes, total_sizes)
            & (right_labels != left_labels[i])
        ):
            left_label = left_labels[i]
            right_label = right_labels[j]
            if left_label != right_label and settings.is_link(
                symmetric_difference_size(left[i], right[j]), total_sizes[j]
            ):
                edges.append((left_label, right_label))
                labels[labels == left_label] = right_label
    nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "root": roots})
