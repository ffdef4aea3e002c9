"""Column expressions for tokenizing text and working with words."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates expressions referenced in a lambda for every element, and the optimiser may
    inline a named column's expression there. Binding to a lambda variable avoids both.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def or_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def tokenize(text: str | Column, separators: str = WHITE_SPACE) -> Column:
    """Split on the regex character class ``separators``, dropping empty tokens; null gives []."""
    return F.array_remove(F.split(or_empty(text), f"[{separators}]"), "")


def word_count(text: str | Column, separators: str = WHITE_SPACE) -> Column:
    """Return the number of words as a bigint."""
    return F.size(tokenize(text, separators)).cast("bigint")


def ngram_start_positions(words: Column, n: Column | int) -> Column:
    """Return the 1-based start position of every n-gram in ``words``."""
    last = F.size(words) - n + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(
        F.array().cast("array<int>")
    )
