"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Concurrent file writers avoid a sort when writing to a small number of partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Parsing a dump takes far longer per byte than reading it, so keep even small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}
_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``.

    ``overrides`` and the cluster configuration take precedence over the recommended settings.
    """
    builder = SparkSession.builder.appName("wardledger").config(
        map={**STARTUP_SETTINGS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in filter_unset_settings(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``settings`` that are not already set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, holding a lock so each thread restores the original values."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
