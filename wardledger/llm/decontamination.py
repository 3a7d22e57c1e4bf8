"""Benchmark decontamination: find documents containing exact or fuzzy matches of test items.

The benchmark is broadcast in blocks of bounded size, so the documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from wardledger.llm.arrays import release_memory, text_slices
from wardledger.llm.item_index import ItemIndex
from wardledger.shipping import ship_package

LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))


@dataclass(frozen=True)
class LeakSettings:
    """Settings for matching benchmark items. Case, punctuation and whitespace are always ignored.

    Attributes:
        edit_percent: Maximum insertions, deletions and substitutions per 100 characters of an item.
        min_chars: Minimum item length. Shorter items, such as "yes", would match by chance.
        block_bytes: Approximate size of the benchmark block a task indexes at once. Does not affect results.
        max_bytes: Maximum benchmark size, enforced because every block is broadcast.
    """

    edit_percent: int = 10
    min_chars: int = 16
    block_bytes: int = 2 << 20
    max_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.edit_percent < 50 or self.min_chars < 1:
            raise ValueError(
                "edit_percent must be from 0 to 49, and min_chars positive"
            )


def find_leaked_items(
    text: Column, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> Column:
    """Find the items of ``benchmark`` (``item_id``, ``text``) in a text, with their minimum edit distances.

    Returns a sorted array of ``item_id`` and ``distance`` structs, empty for a null text or an empty
    benchmark. Null items never match, duplicate items count once, and a null id is reported as null.
    """
    blocks = _broadcast_blocks(benchmark, settings)

    def build_index(block: Broadcast) -> ItemIndex:
        items = block.value
        return ItemIndex(
            items["item_id"],
            pa.array(items["text"], pa.string()),
            settings.edit_percent,
            settings.min_chars,
        )

    @arrow_udf("array<struct<item_id: long, distance: int>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_index = lru_cache(maxsize=1)(build_index)
        for texts in batches:
            release_memory()
            matches = [[] for _ in range(len(texts))]
            for block, rows in product(blocks, text_slices(texts)):
                for row_matches, new_matches in zip(
                    matches[rows], get_index(block).search(texts[rows])
                ):
                    row_matches += new_matches
            yield pa.array(matches, LEAKS_TYPE)

    return sort_array(search(text))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents whose ``text`` contains a benchmark item, preserving the schema and duplicate rows."""
    return documents.filter(
        size(find_leaked_items(col("text"), benchmark, settings)) == 0
    )


def _broadcast_blocks(benchmark: DataFrame, settings: LeakSettings) -> list[Broadcast]:
    ship_package(benchmark.sparkSession)
    items = benchmark.select(col("item_id").cast("long"), "text").dropna(subset="text")
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    if total_bytes > settings.max_bytes:
        raise ValueError(
            f"the benchmark has {total_bytes} bytes; raise max_bytes or check it in parts"
        )
    num_blocks = math.ceil(total_bytes / settings.block_bytes)
    blocks = (
        items.filter(pmod(xxhash64("text"), lit(num_blocks)) == i)
        for i in range(num_blocks)
    )
    return [
        benchmark.sparkSession.sparkContext.broadcast(block.toArrow().to_pydict())
        for block in blocks
    ]
