"""Text normalisation patterns (Java regular expressions, Unicode-aware)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: ASCII controls \t-\r, the
# separators \x1c-\x1f, next-line \x85 and every Unicode space separator.
WHITESPACE = r"\t\n\x0B\f\r\x1c-\x1f\x85\p{Z}"
NOT_WORD_OR_SPACE = rf"[^\p{{L}}\p{{Nd}}_{WHITESPACE}]"
DECIMAL_DIGIT = r"\p{Nd}"
SPACE_RUN = rf"[{WHITESPACE}]+"

# Small default stop-word list used when a caller gives none.
DEFAULT_STOP_WORDS = ("the", "of", "and", "in", "to", "is", "was", "it", "for", "with")
# A stray token left by a mis-decoded character in the source articles.
STRAY_TOKEN = "â"


def trim_spaces(text: Column) -> Column:
    """Remove white space of every kind from both ends."""
    return F.regexp_replace(text, rf"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "")


def clean_text(text: Column) -> Column:
    """Lower-case, delete punctuation, then delete decimal digits; nothing becomes a space."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), NOT_WORD_OR_SPACE, ""), DECIMAL_DIGIT, "")


def tokenize(text: Column) -> Column:
    """Split on runs of white space, dropping empty pieces; null stays null."""
    return F.filter(F.split(text, SPACE_RUN), lambda t: t != F.lit(""))


def drop_tokens(tokens: Column, words) -> Column:
    """Remove every token equal to one of ``words``; other repeats and the order stay."""
    banned = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(banned, t))
