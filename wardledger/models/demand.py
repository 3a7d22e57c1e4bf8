"""Forecast demand per service from a linear trend and weekly seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    weekday,
)

from wardledger.functions.billing import is_live, zero_if_null
from wardledger.functions.periods import day_of, in_date_range
from wardledger.settings import ReportSettings
from wardledger.sources.tables import BillingTables


def forecast_demand(
    tables: BillingTables,
    settings: ReportSettings,
    weeks: int = 52,
    horizon_days: int = 30,
) -> DataFrame:
    """Forecast daily line counts and billed amounts per service, starting on the report date.

    Fits least squares to the preceding ``weeks``, with an intercept per weekday and a shared slope.
    Days without lines count as 0. Whole weeks give a closed-form solution: each intercept is its
    weekday's mean, and the slope comes from the values weighted by their centred week offset. All
    services can therefore be fitted by aggregation in a single scan, without filling in missing dates.
    """
    if weeks < 2:
        raise ValueError(f"a trend needs at least two weeks, got {weeks}")
    start_date = settings.days_ago(7 * weeks)
    series = {"lines": lit(1), "billed": zero_if_null("full_price")}

    def half_weeks_from_midpoint(date_col: str) -> Column:
        return 2 * floor(datediff(day_of(date_col), lit(start_date)) / 7) - (weeks - 1)

    offset = half_weeks_from_midpoint("order_date")
    per_weekday = (
        tables["order_entries"]
        .filter(
            is_live() & in_date_range("order_date", start_date, settings.days_ago(1))
        )
        .groupBy("service_id", weekday(day_of("order_date")).alias("weekday"))
        .agg(
            struct([F.sum(value).alias(name) for name, value in series.items()]).alias(
                "totals"
            ),
            *[F.sum(value * offset).alias(name) for name, value in series.items()],
        )
    )
    service_stats = per_weekday.groupBy("service_id").agg(
        map_from_entries(collect_list(struct("weekday", "totals"))).alias(
            "weekday_totals"
        ),
        *[F.sum(name).cast("double").alias(f"weighted_{name}") for name in series],
    )
    sum_squared_offsets = 7 * weeks * (weeks**2 - 1) / 3

    def predict(name: str) -> Column:
        total = try_element_at("weekday_totals", weekday("forecast_date"))[name]
        slope = col(f"weighted_{name}") / sum_squared_offsets
        return zero_if_null(total).cast(
            "double"
        ) / weeks + slope * half_weeks_from_midpoint("forecast_date")

    forecast_dates = sequence(
        lit(settings.today), date_add(lit(settings.today), horizon_days - 1)
    )
    return (
        service_stats.join(tables["services"], "service_id", "semi")
        .withColumn("forecast_date", explode(forecast_dates))
        .select(
            "service_id",
            "forecast_date",
            *[predict(name).alias(f"forecast_{name}") for name in series],
        )
    )
