"""Partitioning and broadcast decisions based on Spark's DataFrame size estimates."""

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.session import rebind_with_settings, with_settings

BYTES_PER_TASK = 16 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and tends to be too high after joins."""
    return _plan_size_bytes(_optimized_plan(df))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def is_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a scan with only filters, projections or generators, and so is cheap to recompute."""
    plan = _optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    return plan.children().isEmpty()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return a task count of at least one per core, scaling with input size up to the shuffle partition count.

    If the first source table is bucketed, return its bucket count, so that repartitioning by its key avoids a shuffle.
    """
    leaves = _optimized_plan(df).collectLeaves()
    if (
        leaves.head().nodeName() == "LogicalRelation"
        and (table := leaves.head().catalogTable()).isDefined()
    ):
        if (bucket_spec := table.get().bucketSpec()).isDefined():
            return bucket_spec.get().numBuckets()
    input_bytes = sum(
        _plan_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, min(shuffle_partitions(df), input_bytes // BYTES_PER_TASK))


def spread(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition by ``key`` with an explicit count, so that AQE does not coalesce compute-heavy partitions."""
    return df.repartition(task_count(df), *key)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` for expensive per-row work, but only if it has too few input splits to use every core."""
    spark = df.sparkSession
    bytes_per_split = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if estimated_bytes(df) < cores * bytes_per_split
        else df
    )


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with small input splits, for data that expands greatly when sorted or grouped."""
    return with_settings(spark, _small_task_settings(spark))


def rebind_with_small_tasks(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session with the ``with_small_tasks`` settings, which derived DataFrames inherit.

    The shuffle partition count scales with the size of ``df``, so post-shuffle tasks stay small too.
    """
    num_partitions = max(shuffle_partitions(df), estimated_bytes(df) // BYTES_PER_TASK)
    return rebind_with_settings(
        df,
        _small_task_settings(df.sparkSession)
        | {"spark.sql.shuffle.partitions": str(num_partitions)},
    )


def _small_task_settings(spark: SparkSession) -> dict[str, str]:
    bytes_per_split = min(
        BYTES_PER_TASK,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    sizes = {
        "spark.sql.files.maxPartitionBytes": bytes_per_split,
        "parquet.block.size": BYTES_PER_TASK,
    }
    return {name: str(size) for name, size in sizes.items()}


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
