"""Job entry points that run each corpus operator over its full input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import recipe
from skyledger.llm.benchmark_index import BenchmarkIndex
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.documents import (
    collapse_whitespace,
    read_benchmark,
    read_documents,
    read_embeddings,
)
from skyledger.llm.exact_dedup import DigestIndex
from skyledger.llm.language import LanguageModel
from skyledger.llm.lexical_search import SearchIndex
from skyledger.llm.line_dedup import remove_boilerplate
from skyledger.llm.mixing import mix_sources
from skyledger.llm.pii import KINDS, find_personal_data
from skyledger.llm.pretokens import read_tokenizer
from skyledger.llm.seeds import Sensitivity
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.spelling import group_variants, extract_words
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.token_files import read_tokens, write_tokens
from skyledger.llm.vector_search import find_nearest_neighbours
from skyledger.sources.scratch import scratch_path
from skyledger.sources.store import Store


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

    The four counts and ``base_sha256`` cover only unobfuscated matches. ``spans`` lists every match
    as ``kind:start:end``, and ``n_disguised`` counts those found only after deobfuscation.
    """

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("bigint").alias("n_disguised"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict the language of every document."""
    docs = read_documents(spark, data_dir).withColumn("held_out", recipe.is_held_out())
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def boilerplate_removal(
    spark: SparkSession, data_dir: str, *, min_sites: int = 10
) -> DataFrame:
    """Remove lines shared by many sources and return each text with its original and removed line counts."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(docs, min_sites=min_sites).select(
        "doc_id", "n_lines", "n_lines_removed", "text"
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of each document and flag those that exceed the context length."""
    tokenizer = read_tokenizer(recipe.COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > recipe.CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, steps: int = 3
) -> DataFrame:
    """Add the documents, oldest first, to the output folder's digest index and flag each as kept or duplicate."""
    index = DigestIndex(
        spark, f"{output_dir or scratch_path(spark, 'outputs')}/digest_index"
    )
    results = index.add(read_documents(spark, data_dir), steps)
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exact: bool = False,
) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and maximum similarity.

    ``matches`` lists individual items as ``item:start:end``. ``shared`` lists passages common to many items
    as ``entry:items:start:end``, and the output folder's 'shared_passage_items' table maps them to their items.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    index = BenchmarkIndex.build(
        read_benchmark(spark, data_dir), docs, Sensitivity(exact=exact)
    )
    if output_dir:
        Store(spark, output_dir).write_table(
            "shared_passage_items", index.members.filter("is_shared").drop("is_shared")
        )
    return find_contamination(docs, index).selectExpr(
        "doc_id",
        "size(matches) + size(shared) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(concat(matches.score, shared.score)), 0) AS alignment_score",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
        "array_join(transform(matches, m -> concat_ws(':', m.item_id, m.start, m.end)), ',') AS matches",
        "array_join(transform(shared, p -> concat_ws(':', p.entry, p.n_items, p.start, p.end)), ',') AS shared",
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus_share: float = recipe.MIXTURE_SHARE,
    max_epochs: int = 2,
) -> DataFrame:
    """Return the standard data mixture, with one row per document and epoch that uses it."""
    docs = read_documents(spark, data_dir)
    mixture = mix_sources(
        docs,
        recipe.build_mixture_levels(),
        corpus_share=corpus_share,
        max_epochs=max_epochs,
    )
    leaf_columns = [recipe.domain().alias("domain"), "lang", "source"]
    return mixture.select("doc_id", "epoch", *leaf_columns, "n_tokens", "leaf_budget")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    digest = F.sha2(F.trim(collapse_whitespace("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as binary token shards and return each document's offset, length and checksum."""
    return export_tokens(read_documents(spark, data_dir), output_dir, tokenizer_dir)


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the longer words in the corpus to their more frequent spelling variants."""
    return group_variants(extract_words(read_documents(spark, data_dir)))


def ranked_documents(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, ranked by shared terms."""
    items = read_benchmark(spark, data_dir)
    return (
        SearchIndex.build(read_documents(spark, data_dir), only_for=items)
        .with_pairs(items)
        .search(items, k)
    )


def export_tokens(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    **options: int,
) -> DataFrame:
    """Write ``docs`` as token shards, then read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    shard_dir = output_dir or scratch_path(docs.sparkSession, "outputs")
    write_tokens(
        docs,
        shard_dir,
        read_tokenizer(recipe.OUTPUT_TOKENIZER, tokenizer_dir),
        recipe.END_ID,
        **options,
    )
    stored = read_tokens(docs.sparkSession, shard_dir)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
