"""Spark session configuration and concurrent execution of independent Spark actions."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger("acequia")

SQL_DEFAULTS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JIT compiler skips larger methods, so wide rows run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Duplicate keys are valid JSON; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# For streams whose state grows with their input and must be stored off-heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Launch settings for a single machine and small tables, where memory allocation costs more than
# processing the rows: with Spark's default page size, every sort and aggregation zeroes up to 64 MB.
LOCAL_MODE_CONF = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms4g -Xmn2g "
        "-XX:ReservedCodeCacheSize=512m"
    ),
    "spark.driver.memory": "12g",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply each setting in `SQL_DEFAULTS` that is not already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the caller's config plus `overrides`, leaving the caller's session unchanged."""
    session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if session.conf.get(key, None) != value
    }
    for key, value in {**inherited, **overrides}.items():
        session.conf.set(key, value)
    return session


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. If `master` is omitted, the launcher's setting is used."""
    builder = (
        SparkSession.builder.appName("acequia")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the Python call site of every expression slows down building wide plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(config or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent actions concurrently, optionally limited to `max_workers`, and return their results in order."""
    with ThreadPoolExecutor(max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
