"""Test mapping source columns to a target schema."""

import pytest

from strongroom import SchemaMismatchError, align_columns
from strongroom.operators.alignment import map_columns

TARGET_SCHEMA = "kh_account string, flag int, `odd.name` string"


def test_align_by_name_reorders_columns_renames_key_and_casts(frame):
    source_df = frame("`odd.name` string, flag long, kh_key string", ("text", 1, "k"))
    aligned_df = align_columns(
        source_df, frame(TARGET_SCHEMA).schema, "kh_account", source_key="kh_key"
    )
    assert aligned_df.dtypes == frame(TARGET_SCHEMA).dtypes
    assert aligned_df.collect() == [("k", 1, "text")]


def test_align_by_position_ignores_matching_column_names(frame):
    source_df = frame(
        "`odd.name` string, flag int, kh_account string", ("first", 1, "last")
    )
    aligned_df = align_columns(source_df, frame(TARGET_SCHEMA).schema, by="position")
    assert aligned_df.first().asDict() == {
        "kh_account": "first",
        "flag": 1,
        "odd.name": "last",
    }


@pytest.mark.parametrize(
    ("source", "options"),
    [
        (["key"], {}),
        (["key", "value", "extra"], {}),
        (["key", "other"], {}),
        (["key", "value", "value"], {}),
        (["key", "value"], {"key": "absent"}),
        (["key", "value"], {"key": "key", "source_key": "absent"}),
        (["c1"], {"by": "position"}),
        (["c1", "c2", "c3"], {"by": "position"}),
    ],
)
def test_rejects_mismatched_columns(source, options):
    with pytest.raises(SchemaMismatchError):
        map_columns(source, ["key", "value"], **options)


def test_rejects_unknown_mapping_mode():
    with pytest.raises(ValueError, match="position"):
        map_columns(["key"], ["key"], by="type")
