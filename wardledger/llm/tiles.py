"""Exact pairwise comparison within hash buckets, tiled to bound task size.

Near-duplicate detection first resolves most pairs through star comparisons and assigns matched members
the same label. This leaves the pairs within a bucket that have different labels. Each such pair
includes an *outsider*, a member without the bucket's dominant label, so only outsiders are compared
with the other members. A bucket with a billion duplicates and three outsiders needs three comparisons
per duplicate, and a bucket with a single label needs none.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wardledger.llm.arrays import iter_groups
from wardledger.llm.frames import Store, shuffle_partitions
from wardledger.operators.skew import lookup_join

TILES_PER_BATCH = 256

TileComparator = Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch]


def mixed_buckets(members: DataFrame, tile_weight: int, store: Store) -> DataFrame:
    """Filter ``members`` (``bucket``, ``id``, ``label``, ``weight``) to buckets with multiple labels.

    Adds an ``outsider`` flag, plus ``member_blocks`` and ``outsider_blocks``: the number of blocks of
    about ``tile_weight`` needed for the bucket's members and outsiders respectively.
    """
    dominant = F.max(struct("weight", "label"))
    total_weight = F.sum("weight")
    bucket_stats = (
        members.groupBy("bucket", "label")
        .agg(total_weight.alias("weight"))
        .groupBy("bucket")
        .agg(
            dominant["label"].alias("dominant"),
            ceil(total_weight / tile_weight).alias("member_blocks"),
            ceil((total_weight - dominant["weight"]) / tile_weight).alias(
                "outsider_blocks"
            ),
        )
        .filter("outsider_blocks > 0")
    )
    mixed_members = lookup_join(
        members,
        store(bucket_stats, "mixed-buckets"),
        ["bucket"],
        "inner",
        spread_by=["id"],
    )
    return mixed_members.withColumn("outsider", col("label") != col("dominant")).drop(
        "dominant"
    )


def compare_in_tiles(
    mixed_members: DataFrame, compare: TileComparator, schema: str
) -> DataFrame:
    """Apply ``compare(outsiders, members)`` to every pair of outsider and member blocks in each bucket.

    ``mixed_members`` is the output of `mixed_buckets`. Extra columns are passed through to ``compare``.
    Each outsider is paired exactly once with every member of its bucket, including itself.
    """

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("id"), col(count_col))

    def list_blocks(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def assign_tile(
        outsider_block: Column, member_block: Column, as_member: bool
    ) -> Column:
        tile_id = xxhash64("bucket", outsider_block, member_block)
        return struct(tile_id.alias("tile"), lit(as_member).alias("as_member"))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            (tile, tile["as_member"].false_count)
            for tile in iter_groups(batches, "tile")
        )
        results = (
            compare(tile[:split], tile[split:])
            for tile, split in tiles
            if 0 < split < len(tile)
        )
        while result_batches := list(islice(results, TILES_PER_BATCH)):
            yield pa.concat_batches(result_batches)

    member_tiles = transform(
        list_blocks("outsider_blocks"),
        lambda block: assign_tile(block, assign_block("member_blocks"), True),
    )
    outsider_tiles = transform(
        list_blocks("member_blocks"),
        lambda block: assign_tile(assign_block("outsider_blocks"), block, False),
    )
    tile_assignments = when(
        col("outsider"), concat(outsider_tiles, member_tiles)
    ).otherwise(member_tiles)
    return (
        mixed_members.select("*", inline(tile_assignments))
        .drop("member_blocks", "outsider_blocks", "weight")
        .repartition(shuffle_partitions(mixed_members), "tile")
        .sortWithinPartitions("tile", "as_member", "id")
        .mapInArrow(compare_tiles, schema)
    )
