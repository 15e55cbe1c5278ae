"""Text columns cut into words with built-in functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "".join(c for c in map(chr, range(128)) if c not in digits + ascii_lowercase)
"""ASCII characters that stand between words, once these are in lower case."""
WHITE_SPACE = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only, for which ``lower`` serves where all characters are ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)) \
        .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _split(text: Column, between: str, pattern: str) -> Column:
    inner = F.btrim(text, F.lit(between))
    return F.when(F.coalesce(F.length(inner), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(F.split(inner, pattern))


def words(text: Column) -> Column:
    """Runs of digits, letters and characters outside ASCII, in lower case; none for null."""
    return _split(lower_ascii(text), SEPARATORS, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def count_words(text: Column) -> Column:
    """Number of runs without white space, 0 for null."""
    return F.size(_split(text, WHITE_SPACE, r"[ \t-\r]+")).cast("long")
