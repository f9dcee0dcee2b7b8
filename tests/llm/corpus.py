"""Helpers for building small test corpora. All text is synthetic."""

import random

from skyledger.llm.documents import DOCUMENT_SCHEMA
from skyledger.sources.tables import local_table

SYLLABLES = {
    "en": "th he in er an re ing ly sh wh ea ou".split(),
    "fr": "eau oi ai é è ç que ment eux ier elle".split(),
    "de": "sch ung keit ä ö ü ß pf ver ge tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ль".split(),
}


def generate_text(seed, n_words, language="en"):
    rng = random.Random(f"{seed}{language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark, rows):
    """Build a documents DataFrame from (ID, text) tuples, optionally followed by language and source."""
    padded_rows = [(*row, *("en", "site")[len(row) - 2 :]) for row in rows]
    return local_table(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def collect_sorted_tuples(df):
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)
