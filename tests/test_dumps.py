"""Test reading and writing SQL dumps. All dumps are synthetic, and some are intentionally malformed."""

import gzip
import hashlib
import os
import random
from collections import Counter
from datetime import date, datetime

import pytest

from tests.awkward_data import create_table_lines, to_sql_literal
from tests.comparison import collect_row_counts, collect_rows, session_settings
from wardledger.dumps.catalog import select_snapshots
from wardledger.dumps.folders import read_dump_lines
from wardledger.dumps.outline import LINES_PER_BLOCK
from wardledger.dumps.statements import describe_statements
from wardledger.dumps.verify import verify_dumps
from wardledger.schemas import SCHEMAS

NOON = datetime(2024, 2, 14, 12)
SERVICES = create_table_lines("services", ["service_id", "name"])


def dump(spark, lines):
    rows = [(1, line_no, text) for line_no, text in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, SCHEMAS["dump_lines"])


def insert_line(services):
    tuples = ",".join(f"({key},{to_sql_literal(name)})" for key, name in services)
    return f"INSERT INTO `services` VALUES {tuples};"


def length_and_sha256(statement):
    return len(statement), hashlib.sha256(statement.encode()).hexdigest()


def test_statements_terminate_only_at_end_of_line(spark):
    long_body = ["x;y"] * (2 * LINES_PER_BLOCK)
    lines = [
        "-- note;",
        "SET a;",
        "",
        "CREATE (",
        "-- inside",
        *long_body,
        ");",
        ";",
        "SET a;",
        "INSERT cut",
    ]
    assert sorted(
        collect_rows(describe_statements(dump(spark, lines)).drop("file_id"))
    ) == [
        (1, "SET", None, *length_and_sha256("SET a"), True),
        (
            2,
            "CREATE",
            None,
            *length_and_sha256("\n".join(["CREATE (", *long_body, ")"])),
            True,
        ),
        (3, None, None, *length_and_sha256(""), True),
        (4, "SET", None, *length_and_sha256("SET a"), True),
        (5, "INSERT", None, *length_and_sha256("INSERT cut"), False),
    ]


def test_crlf_file_parses_as_single_unterminated_statement(spark):
    lines = [
        "LOCK `two",
        "lines`;\r",
        *[f"INSERT INTO `é` VALUES ({number});\r" for number in range(30_000)],
    ]
    assert collect_rows(describe_statements(dump(spark, lines))) == [
        (1, 1, "LOCK", "two\nlines", *length_and_sha256("\n".join(lines)), False)
    ]


def test_only_multiline_statements_use_map_in_arrow(spark, monkeypatch):
    lines_df = dump(
        spark, ["DROP `a`;", "CREATE `b` (", "`c` int);", "SET é;;", "INSERT `cut"]
    )
    input_row_counts = []
    map_in_arrow = type(lines_df).mapInArrow

    def map_in_arrow_spy(df, *args):
        input_row_counts.append(df.count())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(lines_df), "mapInArrow", map_in_arrow_spy)
    assert sorted(collect_rows(describe_statements(lines_df).drop("file_id"))) == [
        (1, "DROP", "a", *length_and_sha256("DROP `a`"), True),
        (2, "CREATE", "b", *length_and_sha256("CREATE `b` (\n`c` int)"), True),
        (3, "SET", None, *length_and_sha256("SET é;"), True),
        (4, "INSERT", None, *length_and_sha256("INSERT `cut"), False),
    ]
    assert input_row_counts == [2]


def test_table_name_is_parsed_from_first_backtick_pair_across_lines(spark):
    long_name = "\n".join(["x"] * (2 * LINES_PER_BLOCK))
    expected_tables = {
        "USE\n`a` `b`\n`c`": "a",
        "USE `` `b`": "",
        "USE `\n`": "\n",
        "USE\n`a\n😀\nb` `c`\n`d`": "a\n😀\nb",
        "USE `never\nclosed": None,
        f"USE `{long_name}`": long_name,
    }
    lines = [line for text in expected_tables for line in f"{text};".split("\n")]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = sorted(
            collect_rows(describe_statements(dump(spark, lines)).drop("file_id"))
        )
    assert actual == [
        (number, "USE", table, *length_and_sha256(text), True)
        for number, (text, table) in enumerate(expected_tables.items(), start=1)
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [
        f"line {number}\r{'é' * (number % 40)}" if number % 9 else ""
        for number in range(1, 2001)
    ]
    text = ("\n".join(lines) + "\n").encode()
    (tmp_path / "plain.sql").write_bytes(text)
    (tmp_path / "packed.sql.gz").write_bytes(gzip.compress(text))
    (tmp_path / "nightly.log").write_text("not a dump")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_split_conf):
        actual = collect_row_counts(
            read_dump_lines(spark, tmp_path).select("line_no", "line_text")
        )
    assert actual == Counter(list(enumerate(lines, start=1)) * 2)
