"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlsplit
from urllib.request import url2pathname

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import HadoopFileSystem
from skyledger.sources.sizing import task_count


def session_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="skyledger-"))
    return f"{root or sc.getCheckpointDir()}/skyledger-{sc.applicationId}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's directory."""
    return f"{session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def local_scratch_folder(spark: SparkSession, prefix: str) -> str | None:
    """Create a scratch directory that tasks can access by local path. Return None on HDFS or an object store."""
    path = scratch_path(spark, prefix)
    fs = HadoopFileSystem(spark, path)
    uri = urlsplit(fs.uri(path))
    if uri.scheme != "file":
        return None
    fs.make_folder(path)
    return url2pathname(uri.path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    Unlike caching or checkpointing, this allows downstream column pruning and gives the
    optimizer accurate size statistics for choosing broadcast joins.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so that later windows and aggregations on that key avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"skyledger_{uuid.uuid4().hex}"
    num_buckets = task_count(df)
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(table_name, format="parquet", path=scratch_path(spark, "table"))
    bucketed_df = spark.table(table_name)
    # The table is external, so dropping it removes the catalog entry but keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions and the row order within each."""
    session_folder(df.sparkSession)
    return df.checkpoint()
