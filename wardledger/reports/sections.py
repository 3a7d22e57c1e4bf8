"""Management report layout: sections, titles and sort orders."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc
from pyspark.sql.types import DecimalType

from wardledger.functions.ages import FIVE_YEAR_BANDS
from wardledger.functions.display import format_money, label_position
from wardledger.functions.periods import MONTH_NAMES
from wardledger.reports import registrations, revenue, services, visits
from wardledger.settings import ReportSettings
from wardledger.sources.tables import BillingTables


@dataclass(frozen=True)
class Section:
    """A single table in the report.

    Attributes:
        title: Heading template; ``{first}`` and ``{last}`` are the report window's start and end dates.
        compute: Returns the section's rows, in any order.
        order: Returns the sort keys. They break all ties, so the output order is deterministic.
        sort_only: Columns used only for sorting and dropped from the output.
        plain_money: Whether amounts stay numeric instead of being formatted as currency strings.
    """

    name: str
    sheet_no: int
    title: str
    compute: Callable[[BillingTables, ReportSettings], DataFrame]
    order: Callable[[], list[Column | str]]
    sort_only: tuple[str, ...] = ()
    plain_money: bool = False

    def heading(self, settings: ReportSettings) -> str:
        """Format the title with the report window's dates."""
        return self.title.format(first=settings.window_start, last=settings.today)

    def rows(self, tables: BillingTables, settings: ReportSettings) -> DataFrame:
        """Return the typed, unformatted rows in report order."""
        return (
            self.compute(tables, settings)
            .orderBy(tables.by(*self.order()))
            .drop(*self.sort_only)
        )

    def page(self, tables: BillingTables, settings: ReportSettings) -> DataFrame:
        """Return the rows for display, with a per-site ``row_no`` and amounts formatted as currency.

        Each site is numbered in a single task; its row count depends only on the catalogue and calendar.
        """
        metrics_df = self.compute(tables, settings)
        row_number = F.row_number().over(
            Window.partitionBy(*tables.site_keys).orderBy(*self.order())
        )
        numbered_df = metrics_df.withColumn("row_no", row_number.cast("long"))
        output_columns = [
            (
                format_money(field.name, settings.currency).alias(field.name)
                if isinstance(field.dataType, DecimalType) and not self.plain_money
                else field.name
            )
            for field in metrics_df.drop(*tables.site_keys, *self.sort_only).schema
        ]
        return numbered_df.select(tables.by("row_no", *output_columns))


REGISTRATION_COUNTS = Section(
    "registration_counts",
    sheet_no=1,
    title="Registered Patients",
    compute=registrations.registration_counts,
    order=lambda: [label_position("metric", registrations.REGISTRATION_METRICS)],
)
PAYER_SEGMENTS = Section(
    "payer_segments",
    sheet_no=1,
    title="Paying vs. Non-Paying Patients",
    compute=revenue.payer_summary,
    order=lambda: [label_position("metric", list(revenue.PAYER_METRICS.values()))],
)
RECONCILIATION_TOTALS = Section(
    "reconciliation_totals",
    sheet_no=2,
    title="Order Entries",
    compute=lambda tables, _: services.reconciliation_totals(tables),
    order=lambda: [asc_nulls_last("service_id"), "service_name"],
)
RETURNING_DISTRIBUTION_TOTAL = Section(
    "returning_distribution_total",
    sheet_no=2,
    title="Returning Patients Distribution · {first} to {last}",
    compute=visits.returning_distribution_total,
    order=lambda: [asc_nulls_last("age_category"), "gender"],
    sort_only=("age_category", "gender"),
)
VISIT_FREQUENCY_TOTAL = Section(
    "visit_frequency_total",
    sheet_no=2,
    title="Frequency of The Returning Patients",
    compute=visits.visit_frequency_total,
    order=lambda: [asc_nulls_last("number_of_visits")],
)
REGISTRATIONS_BY_AGE_GENDER = Section(
    "registrations_by_age_gender",
    sheet_no=3,
    title="Registered Patient Age Groups",
    compute=registrations.registrations_by_age_gender,
    order=lambda: [
        label_position("age_group", FIVE_YEAR_BANDS.labels),
        asc_nulls_last("gender"),
    ],
)
REVENUE_BY_AGE_SERVICE = Section(
    "revenue_by_age_service",
    sheet_no=4,
    title="Service Profits By Age Group",
    compute=revenue.revenue_by_age_service,
    order=lambda: [desc("total_amount_paid"), "age_group", "service_name"],
)
POPULAR_SERVICES = Section(
    "popular_services",
    sheet_no=5,
    title="Popular Services",
    compute=lambda tables, _: services.popular_services(tables),
    order=lambda: [
        desc("total_quantity"),
        "service_name",
        "service_price",
        "price_type",
    ],
    plain_money=True,
)
MONTHLY_SERVICE_USAGE = Section(
    "monthly_service_usage",
    sheet_no=6,
    title="Services Used Per Month",
    compute=lambda tables, _: services.monthly_service_usage(tables),
    order=lambda: [
        desc("year"),
        label_position("month", MONTH_NAMES).desc(),
        "service_name",
    ],
)
DAILY_REVENUE = Section(
    "daily_revenue",
    sheet_no=7,
    title="Daily Money Trend",
    compute=revenue.daily_revenue,
    order=lambda: ["transaction_date"],
)
DAILY_VISITS = Section(
    "daily_visits",
    sheet_no=8,
    title="Daily Hospital Patient Visits",
    compute=visits.daily_visits,
    order=lambda: ["registration_date"],
)

SECTIONS = (
    REGISTRATION_COUNTS,
    PAYER_SEGMENTS,
    RECONCILIATION_TOTALS,
    RETURNING_DISTRIBUTION_TOTAL,
    VISIT_FREQUENCY_TOTAL,
    REGISTRATIONS_BY_AGE_GENDER,
    REVENUE_BY_AGE_SERVICE,
    POPULAR_SERVICES,
    MONTHLY_SERVICE_USAGE,
    DAILY_REVENUE,
    DAILY_VISITS,
)
