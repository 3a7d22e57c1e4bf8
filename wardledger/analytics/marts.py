"""Billing data marts: a fact table, a revenue cube and cashier activity aggregates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    hour,
    lag,
    lit,
    shiftright,
    try_divide,
    when,
    year,
)

from wardledger.functions.ages import LIFE_STAGE_BANDS
from wardledger.functions.billing import (
    is_live,
    line_balance,
    money_total,
    payment_flags,
)
from wardledger.functions.periods import day_of, period_start, weekday_name
from wardledger.operators.joins import (
    patient_demographics,
    service_names,
    with_demographics,
)
from wardledger.operators.skew import lookup_join
from wardledger.schemas import MONEY_TOTAL
from wardledger.settings import ReportSettings
from wardledger.sources.datasets import writing_dataset
from wardledger.sources.scratch import materialize, temporary_folder
from wardledger.sources.tables import BillingTables

FACT_TABLE = "billing_facts"


def billing_facts(
    tables: BillingTables, settings: ReportSettings, scratch_dir: str | None = None
) -> DataFrame:
    """Enrich non-voided order lines with service, demographics, calendar fields and payment flags.

    Lines with no lookup match are retained. The output is rebalanced by month for partitioned writes:
    a small month goes to one task and a large one is split across many. The remaining derived columns
    are added only after that shuffle.
    """
    base_columns = [
        "patient_id",
        "service_id",
        "order_date",
        "quantity",
        "full_price",
        "amount_paid",
    ]
    lines = tables["order_entries"].filter(is_live()).select(base_columns)
    enriched = lookup_join(lines, service_names(tables), ["service_id"])
    patients = patient_demographics(tables, settings.today).select(
        "patient_id", "gender", "age"
    )
    return (
        lookup_join(
            enriched, materialize(patients, "patients", scratch_dir), ["patient_id"]
        )
        .withColumn("month_start", period_start("order_date", "month"))
        .hint("rebalance", "month_start")
        .select(
            *base_columns,
            "service_name",
            "gender",
            LIFE_STAGE_BANDS.label("age").alias("age_group"),
            "month_start",
            period_start("order_date", "week").alias("week_start"),
            weekday_name("order_date").alias("weekday_name"),
            *[
                flag.alias(name)
                for name, flag in payment_flags(settings.paying_threshold).items()
            ],
            line_balance().cast(MONEY_TOTAL).alias("balance"),
        )
    )


def write_billing_facts(
    tables: BillingTables, settings: ReportSettings, output_dir: str
) -> DataFrame:
    """Write `billing_facts` partitioned by order month, overwriting any existing table, and return it."""
    spark = tables["order_entries"].sparkSession
    properties = {"as_of": settings.as_of}
    with temporary_folder(spark, "facts") as scratch_dir:
        facts = billing_facts(tables, settings, scratch_dir)
        with writing_dataset(spark, output_dir, properties) as writer:
            return writer.add(FACT_TABLE, facts, partition_by=["month_start"])


def revenue_cube(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Build a cube of line counts, exact distinct patients and amounts by year, service, age band and gender.

    ``rolled_up`` is the grouping ID: a bitmask with 8, 4, 2 and 1 set when the respective dimension is
    rolled up. A distinct count inside the cube would shuffle every row 16 times. Instead, each patient's
    first row is flagged per year and service, per year, per service and overall, and the cube sums the
    flags. These four grains suffice because a patient has only one age band and one gender.
    """
    sums = [
        F.sum(name).alias(name) for name in ("order_lines", "full_price", "amount_paid")
    ]
    patient_totals = (
        tables["order_entries"]
        .filter(is_live())
        .withColumn("order_lines", lit(1))
        .groupBy(
            "patient_id", "service_id", year(day_of("order_date")).alias("order_year")
        )
        .agg(*sums)
    )
    # Use the minimum service_id per name as a surrogate key for the name until after pre-aggregation.
    name_id = F.min("service_id").over(Window.partitionBy("service_name"))
    service_lookup = service_names(tables).withColumn("name_id", name_id)
    enriched = lookup_join(
        patient_totals, service_lookup.drop("service_name"), ["service_id"], "inner"
    )
    first_row_flags = _first_patient_row_flags()
    pre_aggregated = (
        with_demographics(enriched.withColumns(first_row_flags), tables, settings.today)
        .groupBy(
            "order_year",
            "name_id",
            LIFE_STAGE_BANDS.label("age").alias("age_group"),
            "gender",
        )
        .agg(*sums, *[count_if(name).alias(name) for name in first_row_flags])
        .join(service_lookup.filter(col("service_id") == col("name_id")), "name_id")
    )
    grouping_id = F.grouping_id().cast("int")
    cube = pre_aggregated.cube("order_year", "service_name", "age_group", "gender").agg(
        grouping_id.alias("rolled_up"),
        F.sum("order_lines").alias("order_lines"),
        get(array(*map(F.sum, first_row_flags)), shiftright(grouping_id, 2)).alias(
            "patients"
        ),
        money_total("full_price").alias("total_billed"),
        money_total("amount_paid").alias("total_paid"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def _first_patient_row_flags() -> dict[str, Column]:
    """Return flags marking each patient's first row at each grain, in grouping ID order."""
    year_window = Window.partitionBy("patient_id").orderBy("order_year", "name_id")
    service_window = Window.partitionBy("patient_id").orderBy("name_id")

    def is_first(window: WindowSpec, *grain: str) -> Column:
        key_changes = [
            ~lag(name).over(window).eqNullSafe(col(name))
            for name in ("patient_id", *grain)
        ]
        return reduce(or_, key_changes)

    return {
        "first_of_year_and_service": is_first(year_window, "order_year", "name_id"),
        "first_of_year": is_first(year_window, "order_year"),
        "first_of_service": is_first(service_window, "name_id"),
        "first_of_all": is_first(year_window),
    }


def cashier_daily_takings(order_entries: DataFrame) -> DataFrame:
    """Aggregate billing and payments per cashier and entry date, reporting voided lines separately."""
    is_active = coalesce(is_live(), lit(False))
    return (
        order_entries.filter(col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("transaction_date"), "cashier")
        .agg(
            count_if(is_active).alias("live_lines"),
            count_distinct(when(is_active, col("patient_id"))).alias("patients"),
            money_total("full_price", where=is_active).alias("billed"),
            money_total("amount_paid", where=is_active).alias("paid"),
            count_if(~is_active).alias("voided_lines"),
            money_total("full_price", where=~is_active).alias("voided_billed"),
        )
    )


def hourly_workload(order_entries: DataFrame) -> DataFrame:
    """Aggregate cashier workload by weekday and entry hour, over days with at least one line in that hour.

    Voided lines are included because they take just as long to enter.
    """
    return (
        order_entries.filter(col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("day"), hour("created_at").alias("hour"))
        .agg(count("*").alias("lines"), count_distinct("cashier").alias("cashiers"))
        .groupBy(weekday_name("day").alias("weekday"), "hour")
        .agg(
            count("*").alias("days_open"),
            avg("lines").alias("mean_lines"),
            F.max("lines").alias("peak_lines"),
            avg("cashiers").alias("mean_cashiers"),
            try_divide(F.sum("lines"), F.sum("cashiers")).alias("lines_per_cashier"),
        )
    )
