"""Text normalization, similarity and parsing functions."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)

# Latin letters that decompose under NFD into a base letter and accents, and the corresponding base letters.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def normalize_business_key(business_key: Column | str) -> Column:
    """Trim surrounding spaces from a business key and uppercase its ASCII letters."""
    return translate(trim(business_key), string.ascii_lowercase, string.ascii_uppercase)


def normalize_text(text: Column | str) -> Column:
    """Lowercase text, strip accents, and collapse and trim whitespace. Return null if the result is empty."""
    unaccented = regexp_replace(
        translate(lower(text), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    return nullif(trim(regexp_replace(unaccented, r"\s+", " ")), lit(""))


def levenshtein_similarity(left: Column, right: Column) -> Column:
    """Return ``1 - edit distance / longer string's length``, from 0 (completely different) to 1 (identical)."""
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def parse_date_strict(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for invalid input."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
