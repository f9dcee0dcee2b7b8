"""Detect personally identifiable information (PII) in text, including obfuscated forms.

A cascade of transducers normalizes homoglyphs, spelled-out digits and "at"/"dot" obfuscations.
Each transducer records its edits, so a match in the normalized text can be mapped back to
its exact character offsets in the source.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.text import make_text_udf

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, value: string, disguised: boolean>>"

# Map Cyrillic and Greek letters and the ideographic full stop to their ASCII look-alikes.
_HOMOGLYPHS = dict(
    zip(
        "АВЕКМНОРСТХЅІЈаеорсухѕіјһӏԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ。",
        "ABEKMHOPCTXSIJaeopcyxsijhldqwABEZHIKMNOPTYXaikvopu.",
        strict=True,
    )
)
# Names of the digits 0-9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGITS["oh"] = "0"
# Treated as digits only when adjacent to another spelled-out digit.
_AMBIGUOUS_DIGITS = {"un", "oh"}
# Names of "@" and "." in the same languages.
_AT_NAMES = ("at", "arobase", "arroba")
_DOT_NAMES = ("dot", "point", "punkt", "punto")
_SYMBOLS = {
    **dict.fromkeys(["@", *_AT_NAMES], "@"),
    **dict.fromkeys([".", *_DOT_NAMES], "."),
    "dash": "-",
    "plus": "+",
}
# A bare "at" is treated as a preposition when followed by a determiner or preceded by a file name.
_DETERMINERS = "a an any each every her his its my no our some that the their this what which your".split()
_FILE_TYPES = "css csv html js json log md pdf png py toml txt xml yaml yml zip".split()
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Match only from the start of a digit sequence to keep the search linear on long numbers.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column listing the emails, IP addresses, card numbers and phone numbers in the full ``text``.

    Each span has a kind, start and exclusive end offsets in source code points, a normalized value, and a
    flag for matches found only after deobfuscation. Spans are sorted by start, kind and end. Matches in
    the original text are always kept, even when contained in a longer obfuscated match.

    Rows are processed independently and all are returned regardless of id, including duplicates. Empty input
    returns no rows, and null or empty text has no spans. A few full copies of each text are held in memory,
    and runtime is linear in its length. Other columns pass through; an existing ``spans`` column is overwritten.
    """
    cascade = _build_cascade()
    return docs.withColumn(
        "spans", make_text_udf(lambda texts: _scan(texts, cascade), SPANS_TYPE)("text")
    )


class _Transducer(NamedTuple):
    """A rewrite rule for matches of ``pattern``. ``cue`` is an RE2 prefilter: text without it cannot match."""

    cue: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass
class _RewrittenText:
    """Text being normalized, with the edit history of each transducer that modified it."""

    text: str
    passes: list[list[_Edit]] = field(default_factory=list)

    def apply(self, transducer: _Transducer) -> None:
        edits: list[_Edit] = []

        def rewrite(match: re.Match) -> str:
            replacement = transducer.rewrite(match)
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(rewrite, self.text)
        if edits:
            self.passes.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for edits in reversed(self.passes):
            start = _get_source_range(start, edits)[0]
            end = _get_source_range(end - 1, edits)[1]
        return start, end


def _get_source_range(position: int, edits: list[_Edit]) -> tuple[int, int]:
    """Return the range of a transducer's input that produced the output character at ``position``."""
    num_prior_edits = bisect_right(edits, position, key=lambda edit: edit.start)
    if num_prior_edits:
        edit = edits[num_prior_edits - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _build_cascade() -> list[_Transducer]:
    ascii_map = _build_ascii_map()
    # Use one range for all supplementary planes, since listing their characters would slow down every comparison.
    confusable = f"[{''.join(char for char in ascii_map if ord(char) <= 0xFFFF)}\U00010000-\U0010ffff]"
    digit = f"(?:{'|'.join(_DIGITS)})"
    spelled_number = rf"(?<![^\W\d]){digit}(?:[ -]?{digit})*(?![^\W\d])"
    at = "|".join(_AT_NAMES)
    dot = "|".join(_DOT_NAMES)
    bracketed = rf"[\[({{<] ?({at}|{dot}|dash|@|\.) ?[\])}}>]"
    underscored = rf"_({at}|{dot})_"
    gap, label = " {1,3}", r"[a-z0-9-]{1,63}"
    bare_at = rf"(?:{gap}at{gap}|-at-)"
    non_host = f"(?:{'|'.join(_DETERMINERS)}|[0-9]+)[ -]"
    domain = (
        rf"(?!{non_host}){label}(?:\.{label}){{0,8}}({gap}(?:{dot}){gap}|-dot-|\.)[a-z]"
    )
    spaced = rf"{gap}(arobase|arroba|{dot}|dash|@){gap}|-(dot)-"

    def replace_symbol(match: re.Match) -> str:
        return _SYMBOLS.get(match[match.lastindex].lower(), match[0])

    def make_transducer(
        prefilter: str, pattern: str, rewrite: Callable[[re.Match], str]
    ) -> _Transducer:
        return _Transducer(
            f"(?i){prefilter}", re.compile(pattern, re.IGNORECASE), rewrite
        )

    return [
        _Transducer(
            confusable,
            re.compile(confusable),
            lambda match: ascii_map.get(match[0], match[0]),
        ),
        make_transducer(
            "&#",
            r"&#(?:x0{0,3}([0-9a-f]{2})|0{0,3}([0-9]{2,3}));",
            _decode_character_reference,
        ),
        make_transducer(
            rf"(^|[^a-z]){digit}+([^a-z]|$)", spelled_number, _replace_spelled_digits
        ),
        make_transducer(
            f"{bracketed}|{underscored}",
            f" {{0,3}}{bracketed} {{0,3}}|{underscored}",
            replace_symbol,
        ),
        # Treat a bare "at" as an ordinary word unless its context indicates an email address.
        make_transducer(
            rf"{bare_at}{label}(\.\w|[ -]+({dot})[ -])",
            rf"(?<=\w){bare_at}(?={domain})",
            _replace_bare_at,
        ),
        make_transducer(spaced, rf"(?<=\w){spaced}(?=\w)", replace_symbol),
        make_transducer(
            r"plus\W? ?\d", r"[\[({<]?\b(plus)[\])}>]? ?(?=[0-9])", replace_symbol
        ),
    ]


def _build_ascii_map() -> dict[str, str]:
    """Build ASCII replacements for homoglyphs, full-width and styled forms, digits, dashes and invisible characters."""
    ascii_map = dict(_HOMOGLYPHS)
    for char in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(char)
        if category == "Nd":
            ascii_map[char] = str(unicodedata.digit(char))
        elif category in ("Cf", "Pd"):
            ascii_map[char] = "-" if category == "Pd" else ""
        elif (
            len(normalized := unicodedata.normalize("NFKC", char)) == 1
            and normalized.isascii()
        ):
            ascii_map[char] = normalized
    return ascii_map


def _decode_character_reference(match: re.Match) -> str:
    character = chr(int(match[1], 16) if match[1] else int(match[2]))
    return character if character in f"{_MAILBOX_CHARACTERS}@" else match[0]


def _replace_spelled_digits(match: re.Match) -> str:
    names = re.findall(
        "|".join(sorted(_DIGITS, key=len, reverse=True)), match[0].lower()
    )
    return (
        match[0]
        if set(names) <= _AMBIGUOUS_DIGITS
        else "".join(_DIGITS[name] for name in names)
    )


def _replace_bare_at(match: re.Match) -> str:
    left_context = match.string[max(match.start() - 64, 0) : match.start()]
    word = re.search(r"[\w.]*\Z", left_context)[0]
    dot = match[1].strip().lower()
    if word.lower().endswith(tuple(f".{extension}" for extension in _FILE_TYPES)):
        return match[0]
    # A spelled-out dot suggests an address, unless it is the English noun "point" or "at" follows a participle ("looked at").
    has_spelled_dot = dot not in (".", "point") and not re.fullmatch(
        r"[a-z]{3,}(ed|ing)", word
    )
    is_upper_or_hyphenated = match[0].isupper() or "-" in match[0]
    return (
        "@"
        if has_spelled_dot
        or is_upper_or_hyphenated
        or re.search(r"[A-Za-z][._0-9]", word)
        else match[0]
    )


def _scan(texts: pa.Array, cascade: list[_Transducer]) -> pa.Array:
    sources = texts.to_pylist()
    rewritten = [_RewrittenText(source) for source in sources]
    for transducer in cascade:
        for text, matches_prefilter in zip(
            rewritten, pc.match_substring_regex(texts, transducer.cue).to_pylist()
        ):
            if matches_prefilter or text.passes:
                text.apply(transducer)
    return pa.array(map(_spans, sources, rewritten))


def _spans(source: str, plain: _RewrittenText) -> list[dict]:
    detections = {
        (start, kind, end): (source[start:end], False)
        for kind, start, end in _detect(source)
    }
    if plain.passes:
        for kind, start, end in _detect(plain.text):
            source_start, source_end = plain.source_span(start, end)
            detections.setdefault(
                (source_start, kind, source_end), (plain.text[start:end], True)
            )
    return [
        {
            "kind": KINDS[kind],
            "start": start,
            "end": end,
            "value": value,
            "disguised": is_obfuscated,
        }
        for (start, kind, end), (value, is_obfuscated) in sorted(detections.items())
    ]


def _detect(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield the ``KINDS`` index, start and end of each leftmost, non-overlapping match that passes validation."""
    yield from ((0, start, end) for start, end in _find_emails(text))
    for kind, (pattern, is_valid) in enumerate(
        ((_IP, _is_ip), (_CARD, _is_card), (_PHONE, _is_phone)), 1
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backward for the local part. A forward search is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(candidate: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split("."))


def _is_card(candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(candidate) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 9 <= sum(map(str.isdigit, candidate)) <= 15
