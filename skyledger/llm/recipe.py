"""Default training corpus configuration: data mixture, tokenizers and holdout split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.mixing import Level

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
OUTPUT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

#: Sources by domain. Unlisted sources default to ``web``.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7", "src8"],
}
DOMAIN_WEIGHTS = {"web": 0.55, "news": 0.25, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05
#: Mixture size as a fraction of the corpus. Below 1, the weights can be met without repeating documents.
MIXTURE_SHARE = 0.8


def domain() -> Column:
    cases = [
        F.when(F.col("source").isin(sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    ]
    return F.coalesce(*cases, F.lit("web"))


def build_mixture_levels() -> list[Level]:
    """Build the mixture hierarchy: weighted domains, then weighted languages, then equally weighted sources."""
    return [
        Level(domain(), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids to exclude from all training. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
