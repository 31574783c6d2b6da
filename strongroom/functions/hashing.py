"""Hash keys and checksums.

Values are encoded as ``<number of code points>:<text>``, or ``~`` if null, then concatenated and
hashed to lowercase hex. The length prefix distinguishes ``('a', null, 'b')`` from ``('a', 'b', null)``
and, unlike a delimiter, needs no escaping. Values are not trimmed or case-folded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    md5,
    sha2,
    shiftrightunsigned,
    struct,
    substring_index,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_ALGORITHMS = {"md5": md5, "sha256": lambda text: sha2(text, 256)}
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def digest(*columns: Column | str, algorithm: str = "md5") -> Column:
    """Hash string columns in the given order. The result is never null, even if all inputs are null."""
    return _ALGORITHMS[algorithm](
        concat(*[coalesce(_add_length_prefix(column), lit("~")) for column in columns])
    )


def hash_key(business_key: Column | str, algorithm: str = "md5") -> Column:
    """Compute the hash key of a business key, returning null for null input."""
    return _ALGORITHMS[algorithm](_add_length_prefix(business_key))


def checksum(df: DataFrame, columns: Sequence[str], algorithm: str = "md5") -> Column:
    """Compute a checksum over columns of any type.

    Decimals keep their scale (``0.50``), timestamps are truncated to seconds, and arrays are
    joined with commas. Cast floating-point columns to decimals first, because engines format them differently.
    """
    return digest(
        *[_cast_to_string(col(name), df.schema[name].dataType) for name in columns],
        algorithm=algorithm,
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 32-byte SHA-256 hash of the exact column values, including the detail that ``checksum`` discards."""
    return unhex(sha2(to_json(struct(*columns), _MICROSECOND_TIMESTAMP_FORMATS), 256))


def derived_record_id(*keys: str) -> Column:
    """Generate a synthetic record ID for a derived row. It is negative to avoid collisions with source record IDs."""
    return -1 - shiftrightunsigned(xxhash64(*keys), 1)


def _add_length_prefix(text: Column | str) -> Column:
    return concat(length(text), lit(":"), text)


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return substring_index(value.cast("string"), ".", 1)
    if isinstance(data_type, ArrayType):
        return array_join(value.cast("array<string>"), ",")
    return value.cast("string")
