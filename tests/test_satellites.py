"""Tests for satellite versioning, using explicit cases and a row-by-row reference implementation."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from strongroom import (
    AmbiguousBatchError,
    ControlColumns,
    SchemaMismatchError,
    load_link_satellite,
    load_multi_active_satellite,
    load_satellite,
)
from strongroom.operators.changes import load_metrics
from strongroom.operators.satellites import SatelliteRule
from tests.support import to_multiset, get_physical_plan

SAT = "kh string, ah_checksum string, ai_current_flag int"

# Maps each key to its (target, source, expected) versions. Each version is (checksum, current flag).
CASES = {
    "new": ([], [("x", 1)], [("x", 1)]),
    "unchanged": ([("x", 1)], [("x", 1)], [("x", 1)]),
    "changed": ([("x", 1)], [("y", 1)], [("x", 0), ("y", 1)]),
    "gone": ([("x", 1)], [], [("x", 1)]),
    "back": ([("x", 0)], [("x", 1)], [("x", 0), ("x", 1)]),
    "flips back": ([("x", 0), ("y", 1)], [("x", 1)], [("x", 0), ("y", 0), ("x", 1)]),
    "null in source": ([("x", 1)], [(None, 1)], [("x", 1)]),
    "null in target": ([(None, 1)], [("x", 1)], [(None, 1)]),
    None: ([("x", 1)], [("x", 1)], [("x", 1), ("x", 1)]),
    "two current": (
        [("x", 1), ("y", 1)],
        [("z", 1)],
        [("x", 0), ("y", 0), ("z", 1), ("z", 1)],
    ),
    "one of two differs": (
        [("x", 1), ("y", 1)],
        [("x", 1)],
        [("x", 1), ("y", 0), ("x", 1)],
    ),
    "new twice": ([], [("x", 1), ("y", 1)], [("x", 1), ("y", 1)]),
    "unchanged twice": ([("x", 1)], [("x", 1), ("x", 1), (None, 1)], [("x", 1)]),
    "arrives closed": ([], [("x", 0)], [("x", 0)]),
    "odd flags": (
        [("x", None), ("x", 2)],
        [("y", 1)],
        [("x", None), ("x", 2), ("y", 1)],
    ),
}


def build_case_rows(cases: dict, index: int) -> list[tuple]:
    return [(key, *version) for key, case in cases.items() for version in case[index]]


def reference_merge(
    target: list[tuple], source: list[tuple], snapshot: bool
) -> list[tuple] | None:
    """Compute the expected merge result by pairwise comparison, or return ``None`` if the batch is rejected."""

    def is_current_match(old, new):
        return old[2] == 1 and old[0] is not None and old[0] == new[0]

    def checksums_differ(old, new):
        return None not in (old[1], new[1]) and old[1] != new[1]

    result = []
    for old in target:
        matches = [new for new in source if is_current_match(old, new)]
        changed = any(checksums_differ(old, new) for new in matches)
        if changed and len(matches) > 1:
            return None
        result.append(
            (*old[:2], 0)
            if changed or (snapshot and old[2] == 1 and not matches)
            else old
        )
    for new in source:
        matches = [old for old in target if is_current_match(old, new)]
        result += (
            [new for old in matches if checksums_differ(old, new)] if matches else [new]
        )
    return result


def test_satellite_load_produces_expected_versions(frame, either_path):
    loaded = load_satellite(
        frame(SAT, *build_case_rows(CASES, 0)),
        frame(SAT, *build_case_rows(CASES, 1)),
        "kh",
    )
    assert to_multiset(loaded) == to_multiset(build_case_rows(CASES, 2))


def test_link_satellite_closes_rows_missing_from_snapshot(frame, either_path):
    cases = CASES | {
        "gone": ([("x", 1)], [], [("x", 0)]),
        None: ([("x", 1)], [("x", 1)], [("x", 0), ("x", 1)]),
    }
    loaded = load_link_satellite(
        frame(SAT, *build_case_rows(cases, 0)),
        frame(SAT, *build_case_rows(cases, 1)),
        "kh",
    )
    assert to_multiset(loaded) == to_multiset(build_case_rows(cases, 2))


def test_multi_active_satellite_versions_each_sub_sequence_independently(frame):
    schema = SAT + ", ax_sub_sequence int"
    target = [("a", "x", 1, 1), ("a", "y", 1, 2), ("a", "z", 1, 3), ("c", "x", 1, None)]
    source = [("a", "x", 1, 1), ("a", "w", 1, 2), ("a", "v", 1, 4), ("c", "x", 1, None)]
    expected = [target[0], ("a", "y", 0, 2), *target[2:], *source[1:]]
    assert to_multiset(
        load_multi_active_satellite(
            frame(schema, *target), frame(schema, *source), "kh"
        )
    ) == to_multiset(expected)


def test_empty_source_or_target(frame):
    rows = [("a", "x", 1), ("a", "w", 0), (None, "x", 1)]
    assert to_multiset(
        load_satellite(frame(SAT), frame(SAT, *rows), "kh")
    ) == to_multiset(rows)
    assert to_multiset(
        load_satellite(frame(SAT, *rows), frame(SAT), "kh")
    ) == to_multiset(rows)
    assert to_multiset(
        load_link_satellite(frame(SAT, *rows), frame(SAT), "kh")
    ) == to_multiset((*row[:2], 0) for row in rows)


@pytest.mark.parametrize("checksums", [("y", "z"), ("x", "z"), ("y", "y"), (None, "a")])
def test_duplicate_source_key_with_changed_checksum_fails_fast(frame, checksums):
    with pytest.raises(AmbiguousBatchError, match="such as k"):
        load_satellite(
            frame(SAT, ("k", "x", 1)),
            frame(SAT, *[("k", checksum, 1) for checksum in checksums]),
            "kh",
        )


def test_payload_of_any_type_passes_through_without_comparison(frame, either_path):
    schema = SAT + (
        ", `a.b` decimal(9,2), at timestamp_ntz, raw binary, parts struct<n: int>, list array<int>, "
        "pairs map<string, int>, span interval day to second, _row string"
    )
    payload = (
        Decimal("1.50"),
        datetime(2025, 1, 1),
        b"\x00",
        {"n": 1},
        [1, None],
        [("k", 1)],
        timedelta(1),
        "r",
    )
    null_payload = (None,) * len(payload)
    target = frame(
        schema,
        *[(key, "x", 1, *null_payload) for key in ("same", "changed", "changed")]
    )
    loaded = load_satellite(
        target,
        frame(schema, ("same", "x", 1, *payload), ("changed", "y", 1, *payload)),
        "kh",
    )

    expected = frame(
        schema,
        *[("changed", "x", 0, *null_payload)] * 2,
        *[("changed", "y", 1, *payload)] * 2,
        target.first()
    )
    assert loaded.dtypes == target.dtypes
    assert loaded.orderBy("kh", "ah_checksum").collect() == expected.collect()


def test_control_columns_support_custom_names_and_types(frame):
    schema = "kh binary, ai_sub_sequence string, digest long, an_current_flag tinyint"
    control = ControlColumns(
        checksum="digest", flag="an_current_flag", sub_sequence="ai_sub_sequence"
    )
    target = frame(schema, (b"k", "s", 1, 1))
    source = frame(schema, (b"k", "s", 2, 1)).toDF("c1", "c2", "c3", "c4")
    loaded = load_multi_active_satellite(
        target, source, "kh", source_key="c1", by="position", control=control
    )
    assert loaded.dtypes == target.dtypes
    assert to_multiset(loaded) == to_multiset([(b"k", "s", 1, 0), (b"k", "s", 2, 1)])


def test_rejects_reserved_action_column(frame):
    with pytest.raises(SchemaMismatchError, match="reserved"):
        load_satellite(
            frame(SAT + ", _action string"), frame(SAT + ", _action string"), "kh"
        )


def test_load_uses_one_shuffle_and_no_join(frame):
    plan = get_physical_plan(
        SatelliteRule("kh").actions(
            frame(SAT, *build_case_rows(CASES, 0)),
            frame(SAT, *build_case_rows(CASES, 1)),
        )
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


dirty_rows = st.lists(
    st.tuples(
        st.sampled_from([*"abcdefgh", None]),
        st.sampled_from([*"xxy", None]),
        st.sampled_from([1, 1, 0, None]),
    ),
    min_size=5,
    max_size=12,
)


@given(target=dirty_rows, source=dirty_rows, snapshot=st.booleans())
def test_loads_and_dry_runs_match_reference_merge(frame, target, source, snapshot):
    load = load_link_satellite if snapshot else load_satellite
    expected = reference_merge(target, source, snapshot)
    metrics = load_metrics(
        frame(SAT, *target), frame(SAT, *source), ["kh"], expires=snapshot
    ).first()
    assert metrics.would_refuse == (expected is None)
    if expected is None:
        with pytest.raises(AmbiguousBatchError):
            load(frame(SAT, *target), frame(SAT, *source), "kh")
    else:
        assert to_multiset(
            load(frame(SAT, *target), frame(SAT, *source), "kh")
        ) == to_multiset(expected)
        assert metrics.new_rows + metrics.changed_rows == len(expected) - len(target)


@given(
    st.lists(
        st.dictionaries(st.sampled_from("abcd"), st.sampled_from("xy"), min_size=2),
        min_size=2,
        max_size=2,
    )
)
def test_clean_snapshot_load_is_idempotent_and_current_rows_match_source(
    frame, snapshots
):
    state = []
    for snapshot in snapshots:
        source = frame(SAT, *[(key, checksum, 1) for key, checksum in snapshot.items()])
        previous_state, state = (
            state,
            load_link_satellite(frame(SAT, *state), source, "kh").collect(),
        )
        assert to_multiset(row for row in state if row.ai_current_flag) == to_multiset(
            source
        )
        assert to_multiset(row[:2] for row in previous_state) <= to_multiset(
            row[:2] for row in state
        )
    assert to_multiset(
        load_link_satellite(frame(SAT, *state), source, "kh")
    ) == to_multiset(state)
