"""Test column expressions on boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, concat, lit
from pyspark.sql.types import TimestampNTZType

from wardledger.functions import ages, display, periods
from wardledger.settings import DEFAULT_SETTINGS


def evaluate(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("on", "expected"),
    [(date(2025, 2, 28), [4, 0, None]), (date(2025, 3, 1), [5, 0, None])],
)
def test_age_for_leap_day_future_and_null_birthdates(spark, on, expected):
    birthdates = [date(2020, 2, 29), date(2031, 1, 1), None]
    assert evaluate(spark, ages.age_years("value", on), birthdates, "date") == expected


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            ages.FIVE_YEAR_BANDS,
            ["Under 5", "5-9", "5-9", "10-14", "20-24", "Other", "Other", "Other"],
        ),
        (
            ages.LIFE_STAGE_BANDS,
            [
                "Under 5",
                "Unknown",
                "6-17",
                "6-17",
                "18-35",
                "36-50",
                "Above 50",
                "Unknown",
            ],
        ),
        (
            ages.CHILD_ADULT_BANDS,
            ["under_five", "under_thirteen", "under_thirteen", *["adult"] * 5],
        ),
    ],
)
def test_age_bands(spark, bands, expected):
    assert (
        evaluate(spark, bands.label("value"), [4, 5, 6, 13, 24, 50, 51, None], "int")
        == expected
    )


def test_calendar_and_rolling_window_boundaries(spark):
    timestamp_strings = [
        "01-14 23:59:59.9",
        "01-15 00:00:00",
        "01-15 12:00:00",
        "02-14 12:00:00",
        "02-14 23:59:59",
        "02-14 23:59:59.5",
    ]
    timestamp = concat(lit("2024-"), "value").cast("timestamp_ntz")
    window_flags = array(
        periods.calendar_window(timestamp, DEFAULT_SETTINGS),
        periods.rolling_window(timestamp, DEFAULT_SETTINGS),
    )
    in_calendar, in_rolling = zip(
        *evaluate(spark, window_flags, timestamp_strings, "string")
    )
    assert in_calendar == (False, True, True, True, True, False)
    assert in_rolling == (False, False, True, True, False, False)


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    expressions = [
        display.as_text("value", TimestampNTZType()),
        periods.weekday_name("value"),
        periods.month_name("value"),
    ]
    timestamps = [datetime(2017, 10, 15, 0, 30, 0, 250000), None]
    assert evaluate(spark, array(*expressions), timestamps, "timestamp_ntz") == [
        ["2017-10-15 00:30:00.250000", "Sunday", "October"],
        [None, None, None],
    ]


def test_format_money_preserves_precision(spark):
    amounts = [Decimal(0), Decimal("-1234.5"), Decimal("12345678901234567890.12"), None]
    assert evaluate(
        spark, display.format_money("value", "MWK"), amounts, "decimal(38,2)"
    ) == [
        "MWK 0.00",
        "MWK -1,234.50",
        "MWK 12,345,678,901,234,567,890.12",
        None,
    ]


def test_display_headers():
    names = ["number_of_visits", "service_id", "patients_with_balance"]
    headers = [display.display_header(name) for name in names]
    assert headers == [
        "Number of Visits",
        "Service ID",
        "Patients With Outstanding Balance",
    ]


@pytest.mark.parametrize("length", [timedelta(0), timedelta(seconds=1.5)])
def test_time_bucket_requires_positive_whole_seconds(length):
    with pytest.raises(ValueError):
        periods.time_bucket("value", length)
