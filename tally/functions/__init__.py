"""Column expressions built only from Spark's built-in functions (JVM-side, code-generated)."""

from tally.functions.text import (
    ABBREVIATION_KEEP,
    HEADER_PATTERN,
    LATIN_WORD,
    NAME_KEEP,
    RUSSIAN_WORD,
    WHITESPACE,
    WORD_KEEP,
    is_header,
    normalize_word,
    split_pieces,
    tokens,
)
from tally.functions.timeops import (
    INTERVAL_MS,
    interval_ms,
    time_bucket,
    trade_side,
    utc_day,
)
from tally.functions.hashing import seeded_rank, seeded_rank_key

__all__ = [
    "ABBREVIATION_KEEP",
    "HEADER_PATTERN",
    "INTERVAL_MS",
    "LATIN_WORD",
    "NAME_KEEP",
    "RUSSIAN_WORD",
    "WHITESPACE",
    "WORD_KEEP",
    "interval_ms",
    "is_header",
    "normalize_word",
    "seeded_rank",
    "seeded_rank_key",
    "split_pieces",
    "time_bucket",
    "tokens",
    "trade_side",
    "utc_day",
]
