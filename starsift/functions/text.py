"""Expressions for splitting review text into tokens, terms and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\f\r"

# Unicode whitespace plus the four ASCII separator control characters.
_UNICODE_WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def tokens(text: Column | str) -> Column:
    """Lowercase and split on each ASCII whitespace character, as the classifiers do.

    Keeps punctuation and leading or interior empty tokens, but drops trailing empty tokens.
    Equivalent to MLlib's ``Tokenizer``, except that it accepts null.
    """
    split_tokens = F.split(F.lower(F.rtrim(text, F.lit(ASCII_WHITESPACE))), r"\s")
    is_blank = F.regexp_like(text, F.lit(r"^\s++\z"))
    return F.when(is_blank, F.expr("CAST(array() AS array<string>)")).otherwise(
        split_tokens
    )


def terms(text: Column | str) -> Column:
    """Return the non-empty tokens, used as the vocabulary in reports."""
    return F.array_remove(F.split(F.lower(text), r"\s"), "")


def word_count(text: Column | str) -> Column:
    """Count words separated by any Unicode whitespace, including non-breaking spaces."""
    return F.regexp_count(text, F.lit(f"[^{_UNICODE_WHITESPACE}]+"))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends, as a browser does."""
    return F.trim(F.regexp_replace(text, f"[{_UNICODE_WHITESPACE}]+", " "))


def normalize_words(text: Column | str) -> Column:
    """Extract lowercase words, splitting on whitespace and punctuation."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"[^{_UNICODE_WHITESPACE}\p{{P}}]+"), F.lit(0)
    )


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash of the text, for exact-match comparison."""
    return F.unhex(F.sha2(text, 256))
