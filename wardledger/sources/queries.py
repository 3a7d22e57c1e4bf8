"""Named queries that describe the stored billing tables."""

from pyspark.sql import DataFrame, SparkSession
from wardledger.sources.tables import read_billing_tables
