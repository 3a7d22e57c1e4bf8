"""Near-duplicate embedding detection: E8 lattice LSH candidates, verified by cosine similarity.

By the triangle inequality, vectors within half the threshold angle of the same leader form a clique.
Its edges are counted without pairwise comparisons, so a large group of duplicates has linear cost.
All other vectors that share a cell are compared in tiles of bounded size, and each pair is counted
only in the first hash table where it collides. Candidate pairs are never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    count,
    floor,
    lit,
    posexplode,
    zip_with,
)

from wardledger.llm.arrays import as_numpy, list_array
from wardledger.llm.frames import Store, deduplicate_by_id, stored, working_tables
from wardledger.llm.lattice import LatticeHash, plan_lattice
from wardledger.llm.tiles import compare_in_tiles, mixed_buckets
from wardledger.operators.components import connected_components
from wardledger.operators.skew import lookup_join
from wardledger.shipping import ship_package

HASH_BATCH_SIZE = 2048
# Margin that keeps every pair in a clique above the threshold despite floating-point error.
ROUNDING_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    tile_rows: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (its component's minimum id) and ``kept`` per vector.

    Pairs below ``min_cosine`` (in double precision) are never linked. Pairs at the threshold are found
    with probability ``recall``, and more similar pairs with higher probability. ``tile_rows`` bounds
    the task size and does not affect results.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Rows are deduplicated by id, keeping the maximum vector. Rows
    with a null id are kept, with no links and a null component. Columns other than ``vec_id`` and
    ``embedding`` are ignored.
    """
    spark = embeddings.sparkSession
    vectors = deduplicate_by_id(embeddings, "vec_id", "embedding")
    ship_package(spark)
    lattice = plan_lattice(vectors.count(), min_cosine, recall)
    with working_tables(spark, "embeddings") as store:
        non_null = vectors.dropna().withColumn(
            "embedding", col("embedding").cast("array<double>")
        )
        hashed = non_null.mapInArrow(
            partial(_hash_vectors, lattice),
            "id long, unit array<double>, cells array<long>",
        )
        hashed = store(hashed, "hashed")
        labels = store(_clique_labels(hashed, lattice, min_cosine, store), "cliques")
        labelled = hashed.join(labels, "id")

        probes = _visits(labelled, lattice, "label").withColumn("weight", lit(1))
        buckets = mixed_buckets(
            store(_filter_multi_clique_cells(probes, store), "visits"), tile_rows, store
        )
        compare = partial(_find_tile_edges, lattice, min_cosine)
        matches = compare_in_tiles(
            buckets.join(hashed, "id"), compare, "id long, n_links long, partner long"
        )
        clique_sizes = store(
            labels.groupBy("label").count().filter("count > 1"), "clique-sizes"
        )
        clique_members = lookup_join(
            labels, clique_sizes, ["label"], "inner", spread_by=["id"]
        )
        edges = store(
            matches.union(clique_members.select("id", col("count") - 1, "label")),
            "links",
        )

        degrees = edges.groupBy(col("id").alias("vec_id")).agg(
            F.sum("n_links").alias("n_links")
        )
        roots = connected_components(edges, "id", "partner").withColumnRenamed(
            "node", "vec_id"
        )
        component_id = coalesce("root", "vec_id")
        result = (
            vectors.join(degrees, "vec_id", "left")
            .join(roots, "vec_id", "left")
            .select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )
        return stored(result, "near-vectors")


def _to_matrix(column: pa.Array) -> np.ndarray:
    return as_numpy(column.flatten()).reshape(len(column), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.full(len(matrix), math.prod(matrix.shape[1:])))


def _hash_vectors(
    lattice: LatticeHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """L2-normalise each finite, non-zero vector and compute the lattice cells it probes."""
    for chunk in (
        batch.slice(i, HASH_BATCH_SIZE)
        for batch in batches
        for i in range(0, len(batch), HASH_BATCH_SIZE)
    ):
        dims = as_numpy(chunk["embedding"].value_lengths())
        for dim in np.unique(dims[dims > 0]):
            same_dim = chunk.filter(dims == dim)
            values = _to_matrix(same_dim["embedding"])
            max_abs = np.abs(values).max(axis=1)
            is_valid = np.isfinite(max_abs) & (max_abs > 0)
            normed = values[is_valid] / max_abs[is_valid, None]
            normed /= np.linalg.norm(normed, axis=1, keepdims=True)
            ids = same_dim["vec_id"].filter(is_valid)
            yield pa.record_batch(
                {
                    "id": ids,
                    "unit": _to_list_array(normed),
                    "cells": _to_list_array(lattice.cells(normed)),
                }
            )


def _visits(hashed: DataFrame, lattice: LatticeHash, *extra_cols: str) -> DataFrame:
    """Explode to one row per vector, hash ``table`` and ``bucket``; ``at_home`` marks the primary cell."""
    cells_per_table = 1 + lattice.probes
    return hashed.select(
        "id", *extra_cols, posexplode("cells").alias("place", "bucket")
    ).select(
        "id",
        *extra_cols,
        "bucket",
        floor(col("place") / cells_per_table).cast("int").alias("table"),
        (col("place") % cells_per_table == 0).alias("at_home"),
    )


def _clique_labels(
    hashed: DataFrame, lattice: LatticeHash, min_cosine: float, store: Store
) -> DataFrame:
    """Assign each vector a clique ``label``.

    The label is the smallest id among the leaders of the vector's primary cells that lie within half
    the threshold angle of it, or the vector's own id if there are none.
    """
    primary_cells = _visits(hashed, lattice).filter("at_home").select("id", "bucket")
    leaders = primary_cells.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("residents")
    )
    leaders = store(leaders.filter("residents > 1").drop("residents"), "leaders")
    pairs = lookup_join(
        primary_cells, leaders, ["bucket"], "inner", spread_by=["id"]
    ).filter("leader < id")
    pairs = store(pairs.select("id", "leader").distinct(), "stars")
    normed = hashed.select("id", "unit")

    cosine = aggregate(
        zip_with("unit", "leader_unit", lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    clique_members = (
        lookup_join(
            pairs,
            normed.toDF("leader", "leader_unit"),
            ["leader"],
            "inner",
            spread_by=["id"],
        )
        .join(normed, "id")
        .filter(cosine >= math.cos(math.acos(min_cosine) / 2) + ROUNDING_TOLERANCE)
        .select("id", "leader")
    )
    return (
        clique_members.union(hashed.select("id", "id"))
        .groupBy("id")
        .agg(F.min("leader").alias("label"))
    )


def _filter_multi_clique_cells(probes: DataFrame, store: Store) -> DataFrame:
    """Keep probes of cells that are some vector's primary cell and are probed by multiple cliques."""
    is_candidate = bool_or("at_home") & (F.min("label") < F.max("label"))
    cells = (
        probes.groupBy("bucket")
        .agg(is_candidate.alias("contested"))
        .filter("contested")
        .select("bucket")
    )
    return lookup_join(
        probes, store(cells, "cells"), ["bucket"], "semi", spread_by=["id"]
    )


def _find_tile_edges(
    lattice: LatticeHash,
    min_cosine: float,
    outsiders: pa.RecordBatch,
    members: pa.RecordBatch,
) -> pa.RecordBatch:
    """Return each linked vector's degree and minimum reachable id, over the edges counted in this tile."""
    similar = (
        _to_matrix(outsiders["unit"]) @ _to_matrix(members["unit"]).T >= min_cosine
    )
    rows, cols = np.nonzero(
        similar & (as_numpy(outsiders["label"])[:, None] != as_numpy(members["label"]))
    )
    if len(rows) == 0:
        return pa.record_batch({"id": rows, "n_links": rows, "partner": rows})

    tile = pa.concat_batches([outsiders, members])
    ids = as_numpy(tile["id"])
    cols = cols + len(outsiders)
    ascending = ids[rows] < ids[cols]
    # A pair counts when its smaller id probes the larger id's primary cell. Outsider pairs appear twice.
    queries = np.where(ascending, rows, cols)
    targets = np.where(ascending, cols, rows)
    keep_mask = as_numpy(tile["at_home"])[targets] & (
        ascending | ~as_numpy(tile["outsider"])[cols]
    )
    cells = _to_matrix(tile["cells"]).reshape(len(tile), lattice.tables, -1)
    for prev_table in range(tile["table"][0].as_py()):
        queries = queries[keep_mask]
        targets = targets[keep_mask]
        keep_mask = (cells[queries, prev_table] != cells[targets, prev_table, :1]).all(
            axis=1
        )

    endpoints = np.concatenate([ids[queries[keep_mask]], ids[targets[keep_mask]]])
    node_ids, endpoints, degrees = np.unique(
        endpoints, return_inverse=True, return_counts=True
    )
    roots = node_ids[_label_components(len(node_ids), *np.split(endpoints, 2))]
    return pa.record_batch({"id": node_ids, "n_links": degrees, "partner": roots})


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` of a small graph with their connected component's minimum node."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    return labels
