"""One-hot encoding for vocabularies of any size. Spark ML's indexer holds all labels in driver memory."""

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import build_label_index
from skyledger.sources.store import Version


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of ``size`` rows mapping each ``label`` to a zero-based ``slot`` index in code-point order.

    Two extra indices are reserved: ``size`` for unseen labels and ``size + 1`` for nulls.
    """

    slots: DataFrame
    size: int

    @classmethod
    def learn(cls, df: DataFrame, version: Version) -> "Vocabulary":
        """Build a vocabulary from the ``label`` column and save it to ``version``."""
        index_df = version.write_table(
            build_label_index(df.filter("label IS NOT NULL"), "label", "slot")
        )
        version.notes["size"] = index_df.count()
        return cls.load(version)

    @classmethod
    def load(cls, version: Version) -> "Vocabulary":
        return cls(version.table(), version.notes["size"])

    def encode(self, df: DataFrame, row_key: str) -> DataFrame:
        """Add the ``slot`` of each ``label``, the ``vector_size``, and the sparse Spark ML ``vector``.

        If the vocabulary is too large to broadcast, the join salts the most frequent labels by ``row_key``.
        """
        unseen_idx = self.size
        null_idx = self.size + 1
        size = self.size + 2
        joined_df = lookup_join(
            df,
            self.slots.withColumn("vector", _one_hot_vector(F.col("slot"), size)),
            ["label"],
            row_key,
        )
        is_null = F.col("label").isNull()
        fallback = F.when(is_null, _one_hot_vector(F.lit(null_idx), size)).otherwise(
            _one_hot_vector(F.lit(unseen_idx), size)
        )
        return joined_df.select(
            *df.columns,
            F.coalesce("slot", F.when(is_null, null_idx).otherwise(unseen_idx)).alias(
                "slot"
            ),
            F.lit(size).alias("vector_size"),
            F.coalesce("vector", fallback).alias("vector"),
        )


def _one_hot_vector(index: Column, size: int) -> Column:
    """Build a sparse one-hot vector by parsing JSON, the only built-in way. Runs per label, not per row."""
    vector_json = F.format_string(
        f'{{"v": {{"type": 0, "size": {size}, "indices": [%d], "values": [1]}}}}', index
    )
    return F.from_json(vector_json, StructType([StructField("v", VectorUDT())]))["v"]
