"""Text rules for the article dump, as Java regular expressions on built-in string functions.

Whitespace is Java's ``\\s`` spelled out (space, tab, LF, VT, FF, CR) so that the same class can
be written for other regex engines; a no-break space is not whitespace.  ``\\b`` is never used,
because its meaning next to Cyrillic letters differs between regex engines and JDK versions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"
WHITESPACE_RUN = WHITESPACE + "+"

# A header line: http(s) URL without whitespace, tab, non-empty title without tabs, tab.
HEADER_PATTERN = r"^https?://[^ \t\n\x0B\f\r]+\t[^\t]+\t"

# Characters each tokenizer keeps besides whitespace; all others are deleted, not spaced.
WORD_KEEP = "а-яёА-ЯЁA-Za-z"
ABBREVIATION_KEEP = "а-яёА-ЯЁ."
NAME_KEEP = "а-яёА-ЯЁ"

# Whole-token script tests: all Cyrillic, or all Latin.  Mixed tokens are neither.
RUSSIAN_WORD = r"^[а-яёА-ЯЁ]+$"
LATIN_WORD = r"^[A-Za-z]+$"

# 1-3 lower-case Cyrillic letters at the token start or after a dot, then a dot.
ABBREVIATION_PATTERN = r"(^|[.])[а-яё]{1,3}[.]"

# A capitalised Cyrillic word of 2-22 letters, whole piece.
FULL_NAME_PART = r"^[А-ЯЁ][а-яё]{1,20}$"

# Upper-case Cyrillic first letter.
CAPITALISED = r"^[А-ЯЁ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header(line: Column | str) -> Column:
    """True for a line that starts an article."""
    return _col(line).rlike(HEADER_PATTERN)


def header_parts(line: Column | str) -> tuple[Column, Column, Column]:
    """``(url, title, content_start)`` of a header line; later tabs stay in ``content_start``."""
    parts = F.split(_col(line), "\t", 3)
    return parts.getItem(0), parts.getItem(1), parts.getItem(2)


def tokens(text: Column | str, keep: str) -> Column:
    """Array of whitespace-separated tokens after deleting every character outside ``keep``.

    Empty strings from leading or trailing whitespace are removed.
    """
    cleaned = F.regexp_replace(_col(text), f"[^{keep} \\t\\n\\x0B\\f\\r]", "")
    return F.filter(F.split(cleaned, WHITESPACE_RUN), lambda t: F.length(t) > 0)


def split_pieces(text: Column | str) -> Column:
    """Array of whitespace-separated pieces, without deleting any character."""
    return F.filter(F.split(_col(text), WHITESPACE_RUN), lambda t: F.length(t) > 0)


def normalize_word(word: Column | str) -> Column:
    """Lower-case, then fold ``ё`` into ``е``."""
    return F.translate(F.lower(_col(word)), "ё", "е")
