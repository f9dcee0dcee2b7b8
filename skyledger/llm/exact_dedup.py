"""Exact deduplication of incoming documents against a persistent index of all previously seen texts."""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import NULL_ID_RANK, collapse_whitespace
from skyledger.operators.joins import lookup_join
from skyledger.sources.files import HadoopFileSystem
from skyledger.sources.scratch import materialize


class DigestIndex:
    """Index from each known text's SHA-256 to its canonical id, stored as Parquet bucketed and sorted by digest.

    Each batch is shuffled to match the buckets and merge-joined, so the index itself is never shuffled.
    It is stored at ``path`` and needs no metastore: opening it registers the table in the session. The
    number of ``buckets`` defaults to the shuffle partition count and is fixed when the index is
    created. Only one job may write to an index at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        fs = HadoopFileSystem(spark, path)
        layout_path = f"{path}/layout.json"
        if not fs.exists(layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            fs.make_folder(f"{path}/digests")
            fs.write_text(layout_path, json.dumps({"buckets": buckets}))
        self.buckets: int = json.loads(fs.read_text(layout_path))["buckets"]
        self._spark = spark
        location = fs.absolute(f"{path}/digests")
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets:d} BUCKETS LOCATION {{location}}",
            location=location,
        )

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame, steps: int = 1) -> DataFrame:
        """Index a batch's new texts and return ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

        Texts are compared after collapsing ASCII whitespace runs to one space, with null treated as
        empty. ``keep_id`` is the smallest id (nulls last) in the first batch that contained the text.
        ``group_size`` counts the text's rows in this batch. Every row is returned, and at most one row
        with the same id and text is marked ``kept``. Empty input gives empty output, text length is
        limited only by Spark's maximum string size, and other columns are ignored.

        Adding a batch is idempotent and returns the same result, so a failed run can be retried.
        A large batch can be split into ``steps`` ascending id ranges, each checked against all earlier
        data and then appended. This bounds the size of each merge without changing the result.
        """
        digest = F.unhex(F.sha2(collapse_whitespace("text"), 256))
        digests = docs.select(F.col("doc_id").cast("bigint"), digest.alias("digest"))
        # Materialize so that the row id in `place`, which distinguishes identical rows, is stable across reads.
        digests = materialize(
            digests.withColumn("place", F.monotonically_increasing_id())
        )
        aggs = F.min("doc_id").alias("keep_id"), F.count("*").alias("copies")
        # Materialize the groups, or the optimizer may join unaggregated rows and skew one task with duplicates.
        groups = materialize(
            digests.groupBy(_step(digests, steps), "digest").agg(*aggs)
        )
        for step in range(steps):
            # Materialize first so that a retried append cannot read the index while it is being written.
            self._append(
                materialize(
                    self.unseen(
                        groups.filter(F.col("step") == step).select("digest", "keep_id")
                    )
                )
            )
        group_sizes = groups.groupBy("digest").agg(F.sum("copies").alias("group_size"))
        canonical_ids = materialize(
            group_sizes.join(self.entries().hint("merge"), "digest")
        )
        annotated = materialize(
            lookup_join(digests, canonical_ids, ["digest"], "place")
        )
        candidates = annotated.filter("group_size > 1 AND doc_id <=> keep_id").groupBy(
            "digest"
        )
        ties = candidates.agg(
            F.min("place").alias("keep_place"), F.count("*").alias("tied")
        ).filter("tied > 1")
        annotated = lookup_join(annotated, materialize(ties), ["digest"], "place")
        kept_sql = "doc_id <=> keep_id AND place = coalesce(keep_place, place) AS kept"
        return annotated.selectExpr(
            "doc_id", "digest", "keep_id", "group_size", kept_sql
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy to ``path`` with one sorted file per bucket instead of one per bucket and batch."""
        target = DigestIndex(self._spark, path, buckets or self.buckets)
        target._append(target.unseen(self.entries()))
        return target

    def _append(self, entries: DataFrame) -> None:
        entries.repartition(self.buckets, "digest").write.insertInto(self._table)


def _step(df: DataFrame, steps: int) -> Column:
    """Assign each row a zero-based step by approximate ``doc_id`` quantile, with null ids last."""
    bounds = (
        df.approxQuantile("doc_id", [step / steps for step in range(1, steps)], 0.01)
        if steps > 1
        else []
    )
    return sum(
        (
            (F.coalesce("doc_id", F.lit(NULL_ID_RANK)) > bound).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    ).alias("step")
