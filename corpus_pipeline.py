"""Five-stage pipeline from raw documents to binary token shards. Each stage reads the previous stage's full output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. The first four
stages filter the rows of ``docs`` and preserve all of its columns, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import recipe
from skyledger.llm.decontamination import decontaminate
from skyledger.llm.documents import read_benchmark, read_documents, unpack_row, pack_row
from skyledger.llm.jobs import export_tokens
from skyledger.llm.language import LanguageModel
from skyledger.llm.mixing import mix_sources
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.text import CHUNK_BYTES
from skyledger.session import rebind_with_settings
from skyledger.sources.scratch import materialize

# Keep the tokenizer cache small, since earlier stages have already grown the executor heap to its maximum.
TOKEN_CACHE_BITS = 18


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap Arrow batches at half of ``CHUNK_BYTES``, since their buffers are off-heap and stay allocated."""
    return rebind_with_settings(
        docs, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES // 2)}
    )


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is ambiguous or whose text is null, empty or has no letters.

    The model is trained on labelled rows outside the holdout set; if there are none, the result is empty.
    Duplicate rows and rows with a null label or id are classified by their text like any other row.
    """
    docs = limit_arrow_batch_size(docs)
    return LanguageModel.fit(docs.filter(~recipe.is_held_out())).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group.

    Identical rows count as duplicates, and all texts with no words form a single group.
    """
    return drop_near_duplicates(limit_arrow_batch_size(docs))


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item.

    Matching uses only the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return decontaminate(limit_arrow_batch_size(docs), read_benchmark(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture for a single epoch, to avoid reintroducing duplicates.

    A null language or source is its own node in the mixture hierarchy. Texts with no words do not count
    toward the budget, and duplicate rows are kept or dropped together.
    """
    packed_df = docs.select("doc_id", "text", "lang", "source", pack_row())
    return unpack_row(
        mix_sources(
            packed_df, recipe.build_mixture_levels(), corpus_share=recipe.MIXTURE_SHARE
        )
    )


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token id shards, then read them back to return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    All rows are written in id order, nulls last. A null or empty text produces only the end-of-text token.
    """
    return export_tokens(
        limit_arrow_batch_size(docs), output_dir, cache_bits=TOKEN_CACHE_BITS
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_copies),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet.

    Shards are written to ``output_dir``, or under ``spark.checkpoint.dir`` if it is not given.
    """
    *filter_stages, (_, write_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output_dir)
