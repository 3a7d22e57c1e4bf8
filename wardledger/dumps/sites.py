"""Cross-site comparisons of backup coverage, prices and collection rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    max_by,
    min_by,
    try_divide,
    when,
)

from wardledger.dumps.catalog import (
    is_dump,
    select_dump,
    usable_dumps,
    with_line_summary,
)
from wardledger.dumps.history import restore_keyed_rows
from wardledger.dumps.outline import select_dump_text
from wardledger.dumps.restore import restored_rows
from wardledger.functions.billing import is_free, is_live, money_total
from wardledger.functions.periods import (
    day_of,
    in_date_range,
    seconds_between,
    timestamp_ntz_literal,
)
from wardledger.operators.ordered import histogram_percentile, with_cumulative_counts
from wardledger.schemas import project_schema
from wardledger.settings import ReportSettings
from wardledger.sources.scratch import materialize


def backup_coverage(
    backup_files: DataFrame,
    dump_lines: DataFrame,
    settings: ReportSettings,
    nights: int = 7,
) -> DataFrame:
    """Count, per site, how many of the ``nights`` before the report date have no usable dump.

    ``hours_at_risk`` is the hours of billing data that a crash at the report time would lose. It is
    null for a site with no usable dump by then, which would lose everything.
    """
    is_usable = is_dump() & col("is_complete")
    is_recent = in_date_range(
        "modified_at", settings.days_ago(nights), settings.days_ago(1)
    )
    as_of = timestamp_ntz_literal(settings.as_of)
    latest_usable_at = F.max(
        when(is_usable & (col("modified_at") <= as_of), col("modified_at"))
    )
    nights_covered = count_distinct(when(is_usable & is_recent, day_of("modified_at")))
    return (
        with_line_summary(backup_files, dump_lines)
        .groupBy("site_id")
        .agg(
            count_if(is_usable).alias("usable_dumps"),
            count_if(is_dump() & ~col("is_complete")).alias("broken_dumps"),
            (nights - nights_covered).alias("nights_missed"),
            latest_usable_at.alias("newest_usable_at"),
            floor(seconds_between(latest_usable_at, as_of) / 3600).alias(
                "hours_at_risk"
            ),
        )
    )


def site_collection_rates(backup_files: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Aggregate live, free and voided line counts and billed and paid totals per site.

    Uses each site's latest usable dump and omits sites with no order lines in it.
    ``collection_rate`` is paid divided by billed over live lines, or null if billed is 0.
    """
    latest_dumps = _newest_dumps(backup_files, dump_lines)
    schema = project_schema("order_entries", "full_price", "amount_paid", "voided")
    return (
        restored_rows(
            select_dump_text(latest_dumps, dump_lines), schema, keep=["site_id"]
        )
        .groupBy("site_id", "file_id")
        .agg(
            count_if(is_live()).alias("live_lines"),
            count_if(is_live() & is_free()).alias("free_lines"),
            (count("*") - count_if(is_live())).alias("voided_lines"),
            money_total("full_price", where=is_live()).alias("billed"),
            money_total("amount_paid", where=is_live()).alias("paid"),
        )
        .withColumn("collection_rate", try_divide(col("paid").cast("double"), "billed"))
    )


def site_price_spread(backup_files: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Compute the spread of live prices across the sites' latest dumps, per service name and price type.

    IDs are local to a site, so services are matched by exact name. A site with several matching
    tariffs contributes its lowest price. Ties between sites are broken by the smallest site ID.
    """
    tables = ["services", "service_prices"]
    group_keys = ["service_name", "price_type"]
    latest_dumps = _newest_dumps(backup_files, dump_lines)
    rows = materialize(
        restore_keyed_rows(latest_dumps, dump_lines, tables), "price-lists"
    ).select("*", "content.*")
    services, tariffs = (rows.filter(col("table_name") == table) for table in tables)
    service_names = services.select(
        "site_id", "service_id", col("name").alias("service_name")
    ).dropna()
    histogram = (
        tariffs.filter(is_live() & col("price").isNotNull())
        .join(service_names, ["site_id", "service_id"])
        .groupBy("site_id", *group_keys)
        .agg(F.min("price").alias("price"))
        .groupBy(*group_keys, "price")
        .agg(count("*").alias("sites"), F.min("site_id").alias("site_id"))
    )
    return (
        with_cumulative_counts(histogram, group_keys, "price", "sites")
        .groupBy(group_keys)
        .agg(
            F.sum("sites").alias("sites"),
            F.min("price").alias("lowest_price"),
            histogram_percentile("price", 50).alias("median_price"),
            F.max("price").alias("highest_price"),
            min_by("site_id", "price").alias("cheapest_site_id"),
            max_by("site_id", "price").alias("dearest_site_id"),
        )
    )


def _newest_dumps(backup_files: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Materialize each ``site_id`` with the ``file_id`` of its latest usable dump to avoid recomputation."""
    dumps_by_site = usable_dumps(backup_files, dump_lines).groupBy("site_id")
    return materialize(
        dumps_by_site.agg(select_dump("time").file_id.alias("file_id")), "picks"
    )
