"""Run every job on sample, dirty and empty data, and compare exact jobs with their reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from strongroom.cli import jobs
from strongroom.operators.joins import BROADCAST_SETTING
from tests.support import (
    ALL_KEYS_HOT,
    assert_matches_sql,
    configured,
    get_physical_plan,
)

JOBS = jobs()
PROPERTY_TESTED_JOBS = {
    "approx_arrival_lag",
    "approx_hot_keys",
    "approx_key_counts",
    "approx_new_key_screen",
    "load_volume_anomalies",
    "same_as_match_model",
    "satellite_split_advice",
}
EXACT_JOBS = [name for name in JOBS if name not in PROPERTY_TESTED_JOBS]
STRESS_SETTINGS = {
    **ALL_KEYS_HOT,
    BROADCAST_SETTING: "10",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/New_York",
}


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def test_only_property_tested_jobs_lack_reference_sql():
    assert {
        name for name in JOBS if get_reference_sql(name) is None
    } == PROPERTY_TESTED_JOBS


def check(spark, name: str, data_dir: str) -> None:
    result = JOBS[name](spark, data_dir)
    if name in EXACT_JOBS:
        assert_matches_sql(result, data_dir, get_reference_sql(name))
    else:
        result.collect()
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert forbidden_operator not in get_physical_plan(result)


@pytest.fixture(scope="module", params=["sample", "dirty", "empty"])
def checks(request, spark, sample_dir, dirty_dir, empty_dir):
    """Yield a future per selected job on one wallet dataset. Checks run concurrently, as they mostly wait on Spark."""
    data_dir = {
        "sample": str(sample_dir / "sf0.01"),
        "dirty": dirty_dir,
        "empty": empty_dir,
    }[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    job_names = [case["name"] for case in cases if case["checks"] == request.param]
    with configured(spark, STRESS_SETTINGS if request.param == "dirty" else {}):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(check, spark, name, data_dir) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()
