"""Pack tokenised documents into training sequences with little padding.

A document is split into chunks only if it is longer than a sequence. The minimum bin slack heuristic
plans sequences from a histogram of chunk lengths, and each chunk is placed by its rank among chunks of
the same length. The driver holds only the histogram and the plan, both bounded in size by the capacity.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wardledger.llm.arrays import release_memory, text_slices
from wardledger.llm.bin_slack import plan_packing_patterns
from wardledger.llm.frames import deduplicate_by_id, shuffle_partitions, stored
from wardledger.llm.tokens import Encoder, read_tokenizer
from wardledger.operators.ordered import running_total
from wardledger.shipping import ship_package

DEFAULT_SEQUENCE_LENGTH = 2048
CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "start": "int64",
        "length": "int64",
        "doc_tokens": "int64",
        "ids": "binary",
    }
)
PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers). The tokenizer file only needs to exist on the driver. A null or empty text produces only
    ``end_id``. Rows with the same id are deduplicated, keeping the greatest text. Each row with a null id
    is treated as a separate document. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    ship_package(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    return deduplicate_by_id(documents, "doc_id", "text").mapInArrow(
        partial(_pieces, definition, capacity, end_id),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing ``sequence_id`` and
    ``offset`` columns are replaced; all others are preserved. Chunks of equal length are ordered by a row
    hash, which shuffles the corpus deterministically for a given number of shuffle partitions.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = chunks.groupBy(least("length", lit(capacity + 1))).count().collect()
    placements = chunks.sparkSession.createDataFrame(
        _plan_placements(dict(histogram), capacity)
    )

    # Rank in parallel blocks to avoid skew when most chunks have the same length, such as the full capacity.
    hashed_chunks = chunks.select(
        "length", xxhash64(*chunks.columns).alias("lot"), struct("*").alias("piece")
    )
    block_id = pmod(col("lot"), lit(math.ceil(shuffle_partitions(chunks) / 2)))
    ranked_chunks = running_total(
        hashed_chunks, ["length"], "lot", block_id, lit(1), "rank"
    ).withColumn("rank", col("rank") - 1)
    relative_rank = col("rank") - col("first_rank")
    return (
        ranked_chunks.join(broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "piece.*",
            (
                col("first_sequence")
                + call_function("div", relative_rank, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset")
                + relative_rank % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence.

    Returns ``sequence_id``, ``n_tokens`` (before padding), ``pieces`` and ``ids``. Each sequence is padded
    to ``capacity`` unless its length is already a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    num_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0).otherwise(capacity - num_tokens).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
            concat(
                aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
                padding,
            ).alias("ids"),
        )
    )


def _pieces(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    end_id_bytes = end_id.to_bytes(4, "little")
    release_memory()
    for sub_batch in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        chunks = []
        for doc_id, token_ids in zip(
            sub_batch["doc_id"].to_pylist(), encoder.encode(sub_batch["text"])
        ):
            token_bytes = token_ids.astype("<u4", copy=False).tobytes() + end_id_bytes
            num_tokens = len(token_ids) + 1
            for start in range(0, num_tokens, capacity):
                length = min(capacity, num_tokens - start)
                chunks.append(
                    (
                        doc_id,
                        start,
                        length,
                        num_tokens,
                        token_bytes[4 * start : 4 * (start + length)],
                    )
                )
        yield pa.record_batch([list(column) for column in zip(*chunks)], CHUNK_SCHEMA)


def _plan_placements(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Return the rank range and target positions for each packing pattern and chunk length."""
    rows = []
    next_rank = dict.fromkeys(histogram, 0)
    sequence_id = 0
    for pattern, num_sequences in plan_packing_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_sequences * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_sequences * count
            offset += length * count
        sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(PLACEMENT_COLUMNS)).T),
        names=PLACEMENT_COLUMNS,
    )
