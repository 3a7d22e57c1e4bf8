"""Small synthetic cases with hand-calculated expected results. Some dumps are deliberately corrupt."""

from datetime import date, datetime

import pytest

from tests.awkward_data import create_table_lines, write_tables
from tests.comparison import collect_row_counts, collect_rows
from wardledger.catalog import named_queries

ORDER_COLUMNS = [
    "order_entry_id",
    "cashier",
    "full_price",
    "amount_paid",
    "voided",
    "created_at",
]
MORNING = datetime(2024, 2, 1, 9)


def night_timestamp(day):
    return datetime(2024, 2, day, 22)


def orders(*rows):
    values = ",".join(f"({row},'{MORNING}')" for row in rows)
    return [
        *create_table_lines("order_entries", ORDER_COLUMNS),
        f"INSERT INTO `order_entries` VALUES {values};",
    ]


def price_list_inserts(price):
    return [
        "INSERT INTO `services` (`service_id`, `name`) VALUES (1,'Lab');",
        "INSERT INTO `service_prices` (`price_id`, `service_id`, `price`, `price_type`, `voided`) "
        f"VALUES (7,1,{price},'standard',0);",
    ]


def result(spark, query_name, data_dir, *columns):
    df = named_queries()[query_name](spark, data_dir)
    return sorted(collect_rows(df.select(*columns or ["*"])), key=repr)


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    """Write dumps for two sites. Site 1 has one real deletion, one reduced payment and two corrupt dumps."""
    order_1 = "1,'1',500,500,0"
    order_2 = "2,'8',300,300,0"
    order_3 = "3,'9',40,40,0"
    dumps = {
        (1, 7): orders(order_1, order_2, order_3) + price_list_inserts(10),
        (1, 8): orders(f"{order_1},'surplus'", order_2, order_3)
        + price_list_inserts(10),
        (1, 9): orders(order_1, order_2, order_3) + price_list_inserts(12),
        (1, 10): orders(order_1, "3,'9',40,15,0") + price_list_inserts(12),
        (1, 11): price_list_inserts(12),
        (2, 13): orders("1,'1',80,20,0", "2,'1',0,0,0", "3,'1',5,5,1")
        + price_list_inserts(30),
    }
    backup_files = [
        (day, site, f"db_{day}.sql.gz", night_timestamp(day), 1) for site, day in dumps
    ]
    lines = [
        (day, *numbered_line)
        for (_, day), dump in dumps.items()
        for numbered_line in enumerate([*dump, "-- Dump completed"], 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("week"),
        {"backup_files": backup_files, "dump_lines": lines},
    )


def test_deletion_is_confirmed_only_by_valid_dump(spark, week):
    assert result(spark, "withdrawn_payments", week) == [
        (1, "1", "unverifiable", 2, 1000, night_timestamp(11)),
        (1, "8", "deleted", 1, 300, night_timestamp(10)),
        (1, "9", "lowered", 1, 25, night_timestamp(10)),
        (1, "9", "unverifiable", 1, 15, night_timestamp(11)),
    ]


def test_restatements_distinguish_corruption_from_data_changes(spark, week):
    columns = "file_id", "reported_total", "restated_total", "cause"
    assert sorted(result(spark, "revenue_restatements", week, *columns)) == [
        (7, 840, 340, "damage"),
        (8, 340, 840, "damage"),
        (9, 840, 540, "change"),
        (10, 540, 0, "damage"),
    ]


def test_snapshot_diff_counts_row_changes(spark, week):
    diff = named_queries()["snapshot_diff"](spark, week).filter(
        "table_name = 'order_entries'"
    )
    counts = collect_rows(
        diff.orderBy("file_id").select("inserted", "deleted", "changed", "unchanged")
    )
    assert counts == [(0, 1, 0, 2), (1, 0, 0, 2), (0, 1, 1, 1), (0, 2, 0, 0)]


def test_salvage_starts_from_latest_valid_dump(spark, week):
    recovered = named_queries()["salvage_site_databases"](spark, week).filter(
        "site_id = 1"
    )
    assert set(
        collect_row_counts(
            recovered.select("table_name", "row_id", "file_id", "from_newest")
        )
    ) == {
        ("order_entries", 1, 10, False),
        ("order_entries", 3, 10, False),
        ("services", 1, 11, True),
        ("service_prices", 7, 11, True),
    }


def test_tariff_history_tracks_price_versions(spark, week):
    columns = "site_id", "version_no", "price", "valid_from", "valid_to"
    assert result(spark, "tariff_history", week, *columns) == [
        (1, 1, 10, night_timestamp(7), night_timestamp(9)),
        (1, 2, 12, night_timestamp(9), None),
        (2, 1, 30, night_timestamp(13), None),
    ]


def test_schema_drift_reports_all_columns_of_missing_table_as_dropped(spark, week):
    drift = result(
        spark,
        "dump_schema_drift",
        week,
        "old_position",
        "column_name",
        "file_id",
        "change_kind",
    )
    assert drift == [(*column, 11, "dropped") for column in enumerate(ORDER_COLUMNS, 1)]


def test_cross_site_comparisons(spark, week):
    assert result(spark, "backup_coverage", week) == [
        (1, 5, 0, 2, night_timestamp(11), 62),
        (2, 1, 0, 6, night_timestamp(13), 14),
    ]
    assert result(spark, "site_collection_rates", week) == [
        (2, 13, 2, 1, 1, 80, 20, 0.25)
    ]
    assert result(spark, "site_price_spread", week) == [
        ("Lab", "standard", 2, 12, 12, 30, 1, 2)
    ]


def test_unmatched_reversals_and_hourly_workload(spark, tmp_path):
    charge, reversal = (
        (1, 1, sign, 50 * sign, 0, MORNING, MORNING, cashier, 0)
        for sign, cashier in [(1, "1"), (-1, "2")]
    )
    data_dir = write_tables(tmp_path, {"order_entries": [charge, *[reversal] * 3]})
    assert result(spark, "unmatched_reversals", data_dir) == [
        (1, 1, 50, 3, MORNING, 1, 100)
    ]
    assert result(spark, "hourly_workload", data_dir) == [
        ("Thursday", 9, 1, 4, 4, 2, 2)
    ]
