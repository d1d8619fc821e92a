"""Spark session setup, performance tuning and concurrent job execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Split skewed join partitions even if that introduces an extra shuffle.
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# These settings affect only performance, never results.
TUNING_CONF = {
    _FORCE_SKEW_JOIN_KEY: "true",
    # Above 2000 partitions Spark reports average block sizes, which would hide a skewed partition.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # Parquet has no min/max statistics for the default INT96, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A job has more stages than the default codegen cache holds, so each batch would recompile its code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session without the web UI. Master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return (
        SparkSession.builder.appName("afterbill")
        .config(map=defaults | TUNING_CONF | (settings or {}))
        .getOrCreate()
    )


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an existing session, unless the option is already set."""
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to use otherwise idle cores, and return their results in order.

    Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
