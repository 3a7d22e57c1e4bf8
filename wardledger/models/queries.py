"""Named queries that train a model on a directory of billing tables and return its results."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.models.demand import forecast_demand
from wardledger.models.outliers import audit_billing
from wardledger.models.return_visits import predict_returns
from wardledger.models.segments import cluster_patients
from wardledger.models.underpayment import predict_underpayment
from wardledger.settings import DEFAULT_SETTINGS, ReportSettings
from wardledger.sources.scratch import new_folder
from wardledger.sources.tables import read_billing_tables, read_table


def return_visit_model(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each existing patient's return probability for the report window, with the actual outcome."""
    dataset_dir = output_dir or new_folder(spark, "return-model")
    return predict_returns(read_billing_tables(spark, data_dir), settings, dataset_dir)


def underpayment_risk_model(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the underpayment probability of each visit in the report window, with the actual outcome."""
    dataset_dir = output_dir or new_folder(spark, "risk-model")
    return predict_underpayment(
        read_billing_tables(spark, data_dir), settings, dataset_dir
    )


def service_demand_forecast(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast daily line counts and billed amounts per service for the next 30 days."""
    return forecast_demand(read_billing_tables(spark, data_dir), settings)


def patient_usage_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster patients into five segments, returning their visit, billing and debt features and cluster."""
    dataset_dir = output_dir or new_folder(spark, "segments")
    return cluster_patients(
        read_table(spark, data_dir, "order_entries"), dataset_dir
    ).table("patients")


def unusual_billing_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an audit worklist of lines that are outliers for their service or cashier, highest score first."""
    dataset_dir = output_dir or new_folder(spark, "worklist")
    return (
        audit_billing(read_billing_tables(spark, data_dir), dataset_dir)
        .table("worklist")
        .orderBy("audit_rank")
    )
