"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Feed timestamps are UTC with no offset; any other session time zone would change the row hashes.
    "spark.sql.session.timeZone": "UTC",
    # Unparseable timestamps must return null instead of raising a legacy parser error.
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    # Split skewed join partitions at runtime, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A refresh generates several hundred classes; the default cache size of 100 would recompile them on every load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, every stream restart would recompile all of its classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column operation takes longer than planning many of the small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus defaults for unset options. Called by every reader in this package."""
    defaults = {
        # Hot keys compress so well that Spark's default thresholds would leave tens of millions of rows in one task.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        # By default, Spark launches one file listing task per partition directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(8, spark.sparkContext.defaultParallelism)
        ),
    }
    if is_local(spark):
        # In local mode, launching a job to list a year of daily partitions only adds overhead.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "500"
    missing_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing_defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def open_session(
    app_name: str = "martwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment."""
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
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


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run `job` on a few independent items, one thread each, so small jobs use the cores that large ones leave idle.

    Results are returned in input order. If a job fails, the others finish before the error is raised.
    """
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
