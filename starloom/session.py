"""Spark session setup and concurrent execution of independent steps."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings don't affect results, so jobs can also run in an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default cache size of 100, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
MAX_CONCURRENT_STEPS = 8


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName("starloom")
    return builder.config(map=SETTINGS | (overrides or {})).getOrCreate()


def with_settings(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Return a new session with the config of `spark` plus `overrides`, leaving `spark` unchanged."""
    session = spark.newSession()
    runtime_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in (runtime_settings | overrides).items():
        session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    If a step fails, its exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
