"""Test the hashing, timestamp and text column functions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from strongroom.functions import text, times
from strongroom.functions.hashing import checksum, digest, fingerprint, hash_key
from tests.made_up_wallet import source_hash
from tests.support import configured


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def string_literals(*values):
    return [lit(value).cast("string") for value in values]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["1"], "d0bd571dc19c083d82f023c9666c5574"),
        (["a", None, "b"], "a3adf871bf9013217e37e3356642b8dd"),
        (["a", "b", None], "a1de5b0f24d0a9c4694831ad7e0ef028"),
        (["ñ", ""], "5ad762b63b2e1bd1c71e3386b3e604ed"),
        (["🙂"], source_hash("🙂")),
    ],
)
def test_digest(spark, values, expected):
    assert evaluate_column(spark, digest(*string_literals(*values))) == expected


def test_null_business_key_has_digest_but_null_hash_key(spark):
    assert evaluate_column(spark, digest(*string_literals(None))) == source_hash(None)
    assert evaluate_column(spark, hash_key(*string_literals(None))) is None


def test_checksum_matches_source_serialization_for_each_type(frame):
    df = frame(
        "amount decimal(18,2), day date, at timestamp_ntz, tags array<string>, tier int",
        (
            Decimal("0.50"),
            date(2025, 1, 2),
            datetime(2025, 1, 2, 3, 4, 5, 678),
            ["a", "b"],
            7,
        ),
    )
    expected = source_hash("0.50", "2025-01-02", "2025-01-02 03:04:05", "a,b", "7")
    assert df.select(checksum(df, df.columns)).first()[0] == expected


def test_fingerprint_distinguishes_rows_with_colliding_checksums(frame):
    noon = datetime(2025, 1, 1, 12)
    df = frame(
        "tags array<string>, at timestamp_ntz",
        (["a", "b"], noon),
        (["a,b"], noon),
        (["a", "b", None], noon),
        (["a", "b"], noon + timedelta(microseconds=1)),
    )
    counts_df = df.agg(
        count_distinct(checksum(df, df.columns)),
        count_distinct(fingerprint(df.columns)),
    )
    assert counts_df.first() == (1, 4)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_are_independent_of_session_time_zone(spark, frame, zone):
    new_york_dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 1)
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        df = frame(
            "changed timestamp_ntz, landed timestamp_ntz",
            (datetime(2025, 3, 8, 2, 30), new_york_dst_gap_ts),
        )
        actual = df.select(
            times.truncate_to_hour("landed"),
            times.week_end_date("changed"),
            times.week_end_date("landed"),
            times.micros_between("landed", "changed"),
            times.is_late("changed", "landed", timedelta(hours=24)),
            times.timestamp_ntz_literal(new_york_dst_gap_ts) == col("landed"),
        ).first()
    assert actual == (
        datetime(2025, 3, 9, 2),
        date(2025, 3, 9),
        date(2025, 3, 9),
        -86_400_000_001,
        True,
        True,
    )


@pytest.mark.parametrize(
    "written",
    [
        "2025-02-29",
        "2025-1-01",
        " 2025-01-01",
        "2025-01-01\n",
        "0000-01-01",
        "2025",
        "",
    ],
)
def test_parse_date_strict_returns_null_for_invalid_input(spark, written):
    assert evaluate_column(spark, text.parse_date_strict(lit(written))) is None


def test_date_parsing_and_text_normalization(spark):
    assert evaluate_column(spark, text.parse_date_strict(lit("2024-02-29"))) == date(
        2024, 2, 29
    )
    assert (
        evaluate_column(spark, text.normalize_text(lit("  PEÑA \t Peña ")))
        == "pena pena"
    )
    assert evaluate_column(spark, text.normalize_text(lit("  "))) is None
    assert (
        evaluate_column(spark, text.normalize_business_key(lit(" añb\t "))) == "AñB\t"
    )
