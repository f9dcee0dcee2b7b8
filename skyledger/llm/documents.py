"""Schemas, readers, row keys and text helpers for the corpus tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import table_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"

#: Sentinel rank that sorts null ids last. It must not be used as a document id.
NULL_ID_RANK = 2**63 - 1
KEY_COLUMNS = ["doc_rank", "text_hash"]

# Approximate token cost for a byte-level tokenizer, per character and per continuation byte,
# with per-character adjustments for two outlier scripts: Chinese ideographs and Thai.
_TOKENS_PER_CHARACTER = 1 / 3
_TOKENS_PER_FURTHER_BYTE = 0.75
_SCRIPT_TOKENS = {r"[\u3400-\u9FFF]": 0.75, r"[\u0E00-\u0E7F]": -0.75}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(
        table_path(data_dir, "benchmark")
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EMBEDDING_SCHEMA).parquet(
        table_path(data_dir, "embeddings")
    )


def key_columns() -> list[Column]:
    """Return the ``KEY_COLUMNS`` expressions: a non-null key that distinguishes different texts with the same id."""
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_RANK))
    return [rank.alias("doc_rank"), F.xxhash64("text").alias("text_hash")]


def rank_to_id(rank: Column | str) -> Column:
    return F.nullif(rank, F.lit(NULL_ID_RANK))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct from ``pack_row``, adding ``columns`` or replacing those with the same names."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse ASCII whitespace runs to one space and treat null as empty. Single spaces need no rewriting."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def estimate_tokens(text: Column | str) -> Column:
    """Estimate tokens from bytes and script, with no tokenizer. Unlike a word count, this suits scripts without spaces."""
    n_chars = F.length(text)
    continuation_bytes = F.octet_length(text) - F.length(text)
    script_adjustment = sum(
        tokens * F.regexp_count(text, F.lit(script))
        for script, tokens in _SCRIPT_TOKENS.items()
    )
    non_ascii_tokens = F.when(
        continuation_bytes > 0,
        _TOKENS_PER_FURTHER_BYTE * continuation_bytes + script_adjustment,
    ).otherwise(0)
    has_words = F.rlike(text, F.lit(r"[^\x20\x09-\x0D]"))
    return F.when(
        has_words, F.ceil(_TOKENS_PER_CHARACTER * n_chars + non_ascii_tokens)
    ).otherwise(0)
