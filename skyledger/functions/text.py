"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import as_column

# Every character with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Normalize a name for comparison by trimming and lowercasing it."""
    return F.lower(strip(text))


def title_case(text: Column | str) -> Column:
    """Capitalise each run of letters. Unlike ``initcap``, this includes runs after a hyphen or digit."""

    def capitalise(word: Column) -> Column:
        initial = F.substring(word, 1, 1)
        return F.concat(
            F.upper(initial), F.substr(F.lower(word), F.length(F.lower(initial)) + 1)
        )

    title_cased = F.array_join(
        F.transform(F.split(text, f"(?<!{_CASED})(?={_CASED})"), capitalise), ""
    )
    # Fast path: for ASCII letters and spaces, ``initcap`` gives the same result several times faster.
    return F.when(as_column(text).rlike(r"^[A-Za-z ]*+\z"), F.initcap(text)).otherwise(
        title_cased
    )


def is_non_ascii(text: Column | str) -> Column:
    return as_column(text).rlike(r"[^\x00-\x7F]")
