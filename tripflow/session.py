"""Spark session setup for the CLI. Library functions accept any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run compiles more classes than the default codegen cache holds, and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column takes longer than processing a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster or the caller has set them.
TUNING_SETTINGS = {
    # Allow AQE to coalesce the partitions of cached aggregates.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep sketches per borough pair in a hash map instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Allow identical stages of an iterative job to reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str = "tripflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session or create one. ``master`` defaults to the value from ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in TUNING_SETTINGS.items():
        spark.conf.set(name, spark_conf.get(name, value))
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization, even if it adds a shuffle, unless the setting is already configured."""
    setting = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    spark.conf.set(setting, spark.conf.get(setting, "true"))


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)
