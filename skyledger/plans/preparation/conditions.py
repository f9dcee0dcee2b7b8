"""One-hot encoding of weather condition text as sparse vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import strip, title_case
from skyledger.operators.encoding import Vocabulary
from skyledger.sources.feed import parse_readings
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace

VOCABULARY_TABLE = "condition_vocabulary"


def with_condition_label(readings: DataFrame) -> DataFrame:
    """Replace ``condition_text`` with a trimmed, title-cased ``label``, which is null for blank text."""
    trimmed = readings.withColumn(
        "label", F.nullif(strip("condition_text"), F.lit(""))
    ).drop("condition_text")
    return trimmed.withColumn("label", title_case("label"))


def one_hot_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a condition vocabulary from stored readings, then one-hot encode stored and feed readings.

    Returns the non-zero index of each vector; the vectors themselves are saved to 'condition_vectors'.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    stored = workspace.source("observations").selectExpr(
        "'stored' AS origin", "row_id AS source_id", "condition_text"
    )
    distinct_conditions = stored.select("condition_text").distinct()
    with workspace.publish_model(VOCABULARY_TABLE) as version:
        Vocabulary.learn(
            materialize(with_condition_label(distinct_conditions)), version
        )

    vocabulary = Vocabulary.load(workspace.models.latest(VOCABULARY_TABLE))
    feed_readings = parse_readings(workspace.source("feed_lines")).selectExpr(
        "'feed'", "line_id", "condition_text"
    )
    encoded = vocabulary.encode(
        with_condition_label(stored.union(feed_readings)), "source_id"
    )
    return workspace.save("condition_vectors", encoded).drop("vector")
