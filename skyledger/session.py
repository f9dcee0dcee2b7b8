"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most streams never drop late data, so their state outgrows the heap and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Bytecode size above which the JVM interprets a method instead of JIT-compiling it.
HUGE_METHOD_LIMIT = 8_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; the jobs also run on any other session."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and override the given SQL settings without affecting other jobs."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def rebind_with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a cloned session so that ``settings`` apply to all downstream operations."""
    cloned_session = with_settings(df.sparkSession, settings)
    dataset_class = getattr(cloned_session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )


def tune_for_wide_rows(df: DataFrame) -> DataFrame:
    """Return ``df`` with code generation tuned for processing dozens of columns at once.

    For wide rows, whole-stage codegen produces methods too large to JIT-compile, which run several
    times slower. Queries built on the result skip whole-stage codegen for those stages.
    """
    config_key = "spark.sql.codegen.hugeMethodLimit"
    if df.isStreaming or int(df.sparkSession.conf.get(config_key)) <= HUGE_METHOD_LIMIT:
        return df
    return rebind_with_settings(df, {config_key: str(HUGE_METHOD_LIMIT)})


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
