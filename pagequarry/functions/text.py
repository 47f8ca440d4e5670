"""Tokenization into words and search terms, and whitespace normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: Unicode White_Space and the four information separators. Excludes U+200B (zero-width space).
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_NON_TERM_CHAR_PATTERN = r"[^\p{L}\p{M}\p{N}]"


def split_words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return F.array_remove(F.split(text, _WHITESPACE_PATTERN), "")


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.coalesce(F.array_size(split_words(text)), F.lit(0))


def has_words(text: Column | str) -> Column:
    """Return false for null, empty or blank text. Short-circuits at the first word."""
    return F.coalesce(
        ~F.rlike(text, F.lit(rf"\A{_WHITESPACE_PATTERN}*+\z")), F.lit(False)
    )


def word_window(words: Column | str, start: Column | int, size: Column | int) -> Column:
    """Join up to ``size`` words with single spaces, beginning at the zero-based index ``start``."""
    return F.array_join(F.slice(words, start + 1, size), " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.array_join(split_words(text), " ")


def strip_space(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def normalize_question(query: Column | str) -> Column:
    """Normalize a question so that comparisons ignore differences in case and spacing."""
    return normalize_whitespace(F.lower(query))


def search_terms(text: Column | str) -> Column:
    """Tokenize the lowercased text into runs of letters, marks and numbers, keeping duplicates."""
    return F.array_remove(F.split(F.lower(text), _NON_TERM_CHAR_PATTERN), "")
