"""Column expressions for review text.

All of these are built-in Spark expressions (JVM side, inside whole-stage
codegen); none evaluates Python per row.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlens import config

# Python's notion of whitespace: Java's Unicode \s plus the four ASCII
# separators (\x1c-\x1f) that Python's str.isspace() also accepts.
_WS = r"(?U)[\s\x1c-\x1f]"
# The same for ASCII text, character by character.  Java looks up a class of single
# characters in a table, but tests the ranges of a negated class one after another,
# which takes ten times as long.
_ASCII_WS = r" \t\n\x0b\f\r\x1c\x1d\x1e\x1f"


# Runs of characters outside the cleaning allow-list: ASCII letters, digits and
# the punctuation . , ! ? ; : ' " ( ) / % & - (the hyphen last, so literal).
CLEAN_PATTERN = f"[^{string.ascii_letters}{string.digits}.,!?;:'\"()/%&-]+"
ALLOWED_CHAR = "[A-Za-z0-9.,!?;:'\"()/%&-]"


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The optimizer puts the definition of a column in the place of its name, also
    inside the functions of ``filter`` or ``exists``, which would then compute it
    anew for every element.
    """
    return F.transform(F.array(value), use)[0]


def null_missing_words(c: Column, words: Iterable[str] = config.MISSING_VALUE_WORDS) -> Column:
    """Null when the text equals (exactly) a missing-value word or is empty."""
    return F.when(c.isin(list(words)), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: Column) -> Column:
    """Null for NaN doubles; other values unchanged."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean_review(c: Column, pattern: str = CLEAN_PATTERN) -> Column:
    """Each run of characters outside the allow-list becomes one space.

    Then outer spaces are removed and an empty result becomes null.  Because
    every kind of whitespace is outside the allow-list, the result contains
    only single inner spaces, which makes cleaning idempotent.
    """
    cleaned = F.trim(F.regexp_replace(c, pattern, " "))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def has_clean_text(c: Column, allowed: str = ALLOWED_CHAR) -> Column:
    """True when cleaning leaves some text: the review holds an allowed character.

    Equivalent to ``clean_review(c).isNotNull()`` but stops at the first
    allowed character, so it is cheap to evaluate wherever the optimizer
    places it (filters are pushed down to the scan).
    """
    return c.isNotNull() & F.regexp_like(c, F.lit(allowed))


def clean_kept_review(c: Column, pattern: str = CLEAN_PATTERN) -> Column:
    """``clean_review`` for text known to pass :func:`has_clean_text` (never empty)."""
    return F.trim(F.regexp_replace(c, pattern, " "))


def strip_ws(c: Column) -> Column:
    """Remove outer whitespace in Python's sense (not only ASCII spaces)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column) -> Column:
    """True for null text or text made only of whitespace."""
    return c.isNull() | F.regexp_like(c, F.lit(rf"^{_WS}*$"))


def collapse_ws(c: Column) -> Column:
    """Collapse whitespace runs to one space and strip the ends."""
    return strip_ws(F.regexp_replace(c, rf"{_WS}+", " "))


def classifier_tokens(c: Column) -> Column:
    """Tokens for the stage classifier.

    Lower-case, delete every character that is not an ASCII letter, digit or
    whitespace (so ``no-pressure`` becomes ``nopressure``), then split on
    whitespace runs.  Empty text gives an empty list, never ``[""]``.
    """
    kept = F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), f"[^{string.ascii_lowercase}{string.digits}{_ASCII_WS}]+", "")
    return F.regexp_extract_all(kept, F.lit(f"[^{_ASCII_WS}]+"), F.lit(0))


def keyword_tokens(words: Column) -> Column:
    """Lower-cased ``[a-z0-9']`` runs of a list of words, in order."""
    joined = F.lower(F.array_join(words, " "))
    return F.regexp_extract_all(joined, F.lit("[a-z0-9']+"), F.lit(0))


def distinctive_tokens(keywords: Column, name: Column,
                       stop_words: Iterable[str] = config.STOP_WORDS) -> Column:
    """Matching tokens of a topic: its keywords, then the words of its name.

    Stop words are dropped and only the first occurrence of a token is kept
    (``array_distinct`` keeps first-occurrence order).
    """
    stops = F.array(*[F.lit(w) for w in stop_words])
    words = F.concat(
        F.coalesce(keywords, F.array().cast("array<string>")),
        F.split(F.coalesce(name, F.lit("")), " "),
    )
    tokens = keyword_tokens(words)
    return F.array_distinct(F.filter(tokens, lambda t: ~F.array_contains(stops, t)))


def hits_tokens(text_lc: Column, tokens: Column) -> Column:
    """A topic hits a review when it has no tokens or the text contains one.

    Matching is plain substring search (``rate`` hits ``accurate``).
    ``exists`` on an empty array is false, so emptiness is tested first.
    """
    return (F.size(tokens) == 0) | F.exists(tokens, lambda t: F.contains(text_lc, t))


def normalise_items(items: Column) -> Column:
    """Selection list items: outer whitespace stripped, blanks dropped, repeats removed."""
    stripped = F.transform(F.coalesce(items, F.array().cast("array<string>")), strip_ws)
    return F.array_distinct(F.filter(stripped, lambda x: x.isNotNull() & (x != "")))


def round3(c: Column) -> Column:
    """Round a double to 3 places the way Python's ``round(x, 3)`` does.

    The exact binary value is rounded half-to-even (87/80 gives 1.087, 17/16
    gives 1.062).  ``format_number`` rounds the exact value; Spark's
    ``round``/``bround`` round the shortest decimal representation instead.
    """
    return F.when(
        c.isNull() | F.isnan(c), c
    ).otherwise(F.regexp_replace(F.format_number(c, 3), ",", "").cast("double"))


def truncate_text(c: Column, max_chars: int) -> Column:
    """Keep text up to ``max_chars``; longer text keeps ``max_chars - 3`` plus ``...``."""
    return F.when(
        F.length(c) > max_chars, F.concat(F.substring(c, 1, max_chars - 3), F.lit("..."))
    ).otherwise(c)
