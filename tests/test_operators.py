"""Tests for the generic operators against brute-force results and under key skew."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from tests.comparison import collect_row_counts, collect_rows, session_settings
from wardledger.concurrency import run_concurrently
from wardledger.operators.asof import join_next
from wardledger.operators.checksums import compare_copies
from wardledger.operators.components import connected_components
from wardledger.operators.ordered import (
    merge_spans,
    find_serial_gaps,
    running_total,
    time_spans,
)
from wardledger.operators.skew import lookup_join

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
keyed_minutes = st.tuples(st.integers(0, 1), st.integers(0, 90))
START = datetime(1969, 12, 31, 23, 15, 0, 500000)
TEN_MINUTES = timedelta(minutes=10)


def timestamp_at_minute(minute):
    return None if minute is None else START + timedelta(minutes=minute)


@few_examples
@given(st.dictionaries(keyed_minutes, st.integers(-3, 3), min_size=30))
def test_running_total_accumulates_across_blocks(spark, amounts):
    df = spark.createDataFrame(
        [(*keyed_minute, amount) for keyed_minute, amount in amounts.items()],
        "key int, at int, amount long",
    )
    result_df = running_total(
        df, ["key"], "at", floor(col("at") / 7), col("amount"), "total"
    )

    def sum_up_to(key, at):
        return sum(
            value
            for (row_key, row_at), value in amounts.items()
            if row_key == key and row_at <= at
        )

    assert collect_row_counts(result_df) == Counter(
        (key, at, amount, sum_up_to(key, at)) for (key, at), amount in amounts.items()
    )


@few_examples
@given(st.lists(keyed_minutes, min_size=12))
@example([(0, 0), (0, 10), (0, 10), (0, 21)])
def test_sessions_split_only_when_gap_exceeds_threshold(spark, events):
    expected = []
    for key, at in sorted(events):
        if expected and expected[-1][0] == key and at - expected[-1][2] <= 10:
            expected[-1][2:] = [at, expected[-1][3] + 1]
        else:
            expected.append([key, at, at, 1])

    df = spark.createDataFrame(
        [(key, timestamp_at_minute(at)) for key, at in events],
        "key int, at timestamp_ntz",
    )
    spans_df = time_spans(df, ["key"], "at", TEN_MINUTES, {"events": lit(1)})
    result_df = merge_spans(spans_df, ["key"], TEN_MINUTES, ["events"]).drop(
        "session_no"
    )
    assert collect_row_counts(result_df) == Counter(
        (key, timestamp_at_minute(start), timestamp_at_minute(end), count)
        for key, start, end, count in expected
    )


@few_examples
@given(st.lists(keyed_minutes, min_size=20), st.sets(keyed_minutes, min_size=8))
@example(
    [(0, 0), (0, 0), (0, 10), (0, 11), (None, 10), (0, None)],
    {(0, 10), (0, 22), (None, 10), (0, None)},
)
def test_join_next_matches_first_event_within_tolerance(spark, left_rows, events):
    def find_next_event(key, at):
        candidates = [
            event_at
            for event_key, event_at in events
            if None not in (key, at, event_at) and event_key == key
        ]
        return min(
            (event_at for event_at in candidates if at <= event_at <= at + 10),
            default=None,
        )

    left_df = spark.createDataFrame(
        [(key, timestamp_at_minute(at)) for key, at in left_rows],
        "key int, asked timestamp_ntz",
    )
    events_df = spark.createDataFrame(
        [(key, timestamp_at_minute(at)) for key, at in events],
        "key int, happened timestamp_ntz",
    )
    result_df = join_next(left_df, events_df, "key", "asked", "happened", TEN_MINUTES)
    assert collect_row_counts(result_df) == Counter(
        (key, timestamp_at_minute(at), timestamp_at_minute(find_next_event(key, at)))
        for key, at in left_rows
    )


def test_finds_serial_gaps_across_block_boundaries(spark):
    rng = random.Random(5)
    boundaries = [
        4,
        *[2**bits for bits in (12, 13, 21, 22, 29, 30, 42, 43, 46, 47)],
        2**63 - 5,
    ]
    serials = [
        boundary + rng.randint(-4, 4) for boundary in boundaries for _ in range(6)
    ]
    df = spark.createDataFrame(
        [("A", serial) for serial in serials] + [("B", 7)], "book string, serial long"
    )
    expected = [
        ("A", low + 1, high - 1)
        for low, high in pairwise(sorted(serials))
        if high - low > 1
    ]
    assert collect_row_counts(find_serial_gaps(df, ["book"], "serial")) == Counter(
        expected
    )


def test_connected_components_of_long_chain_hub_and_isolated_pairs(spark):
    chain = random.Random(3).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *[(5000, spoke) for spoke in range(1000, 1300)],
        (7001, 7000),
        (7000, 7001),
        (8000, 8000),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "one long, other long"), "one", "other"
    )
    chain_labels = dict.fromkeys(range(-99, 100), -100)
    hub_labels = dict.fromkeys([*range(1001, 1300), 5000], 1000)
    expected = chain_labels | hub_labels | {7001: 7000}
    assert sorted(collect_rows(result_df)) == sorted(expected.items())


def test_copies_are_identical_only_if_schema_and_row_multiset_match(spark):
    def make_df(*rows, columns="one int, other int"):
        return spark.createDataFrame(list(rows), columns).coalesce(1)

    pairs = {
        "reordered": (make_df((1, 2), (3, None)), make_df((3, None), (1, 2))),
        "empty": (make_df(), make_df()),
        "emptied": (make_df((1, 2)), make_df()),
        "null moved": (make_df((1, None)), make_df((None, 1))),
        "values swapped": (make_df((1, 2), (3, 4)), make_df((1, 4), (3, 2))),
        "other twins": (make_df((1, 2), (1, 2)), make_df((3, 4), (3, 4))),
        "retyped": (make_df((1, 2)), make_df((1, 2), columns="one int, other long")),
    }
    original = {name: pair[0] for name, pair in pairs.items()} | {"lost": make_df()}
    copy = {name: pair[1] for name, pair in pairs.items()} | {"stray": make_df()}
    assert {
        row[0]: row[1:] for row in collect_rows(compare_copies(original, copy))
    } == {
        "reordered": (2, 2, "identical"),
        "empty": (0, 0, "identical"),
        "emptied": (1, 0, "other_rows"),
        "null moved": (1, 1, "other_rows"),
        "values swapped": (2, 2, "other_rows"),
        "other twins": (2, 2, "other_rows"),
        "retyped": (1, 1, "other_columns"),
        "lost": (0, None, "missing"),
        "stray": (None, 0, "unexpected"),
    }


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame where half of the rows are duplicates with key 1 and a tenth have a null key."""
    key = when(col("id") % 2 == 0, 1).when(col("id") % 10 != 1, col("id"))
    return spark.range(8000, numPartitions=40).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, skewed_rows, how):
    lookup_df = spark.range(4000).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("value")
    )
    assert collect_row_counts(
        lookup_join(skewed_rows, lookup_df, ["key"], how)
    ) == collect_row_counts(skewed_rows.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_key_across_tasks(spark, skewed_rows):
    lookup_df = spark.range(8000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = lookup_join(skewed_rows, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = Counter(row.task for row in joined_df.collect())
    assert max(rows_per_task.values()) < 8000 / 4


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert list(run_concurrently(int, ["3", "1", "2"]).items()) == [
        ("3", 3),
        ("1", 1),
        ("2", 2),
    ]
    with pytest.raises(ValueError):
        run_concurrently(int, ["1", "x", *map(str, range(2, 50))], limit=2)
