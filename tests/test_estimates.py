"""Test the error bounds of the sketch jobs against exact results."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5

from strongroom.jobs import estimates
from strongroom.jobs.wallet import PARENT_HUBS, PAYMENT_BUSINESS_KEYS
from strongroom.operators import sketches
from tests.support import run_sql


@pytest.fixture(params=["sf0.1", "dirty"])
def data_dir(request, sample_dir, dirty_dir) -> str:
    return dirty_dir if request.param == "dirty" else str(sample_dir / request.param)


def close_to(expected: int):
    return pytest.approx(expected, rel=0.05, abs=2 if expected else 0)


def test_key_counts_are_within_five_percent(spark, data_dir, warehouse):
    columns = list(PAYMENT_BUSINESS_KEYS.values())
    daily_keys = {column: defaultdict(list) for column in columns}
    for day, *keys in run_sql(
        data_dir,
        f"SELECT landed_ts::DATE, {', '.join(columns)} FROM landed_transactions",
    )[1]:
        for column, key in zip(columns, keys):
            daily_keys[column][day] += [] if key is None else [key]

    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_key_counts(
            spark, data_dir, warehouse.root.path
        ).collect()
    }
    for column in columns:
        cumulative_keys = set()
        for day, keys in sorted(daily_keys[column].items()):
            cumulative_keys.update(keys)
            assert actual.pop((day, column)) == (
                len(keys),
                close_to(len(set(keys))),
                close_to(len(cumulative_keys)),
            )
    assert not actual

    sketches_df = warehouse.read("sketches", "daily_keys")
    assert dict(
        sketches.estimate_keys_between(
            sketches_df, "landed_date", date(2025, 2, 1), date(2025, 2, 28)
        ).collect()
    ) == {
        column: close_to(
            len(
                {
                    key
                    for day, keys in keys_by_day.items()
                    if day.month == 2
                    for key in keys
                }
            )
        )
        for column, keys_by_day in daily_keys.items()
    }


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    counts = defaultdict(Counter)
    for link, *parent_keys in run_sql(
        data_dir, f"SELECT datastore, {', '.join(PARENT_HUBS)} FROM vault_links"
    )[1]:
        for column, parent_key in zip(PARENT_HUBS, parent_keys):
            counts[link, column].update([] if parent_key is None else [parent_key])

    hot_keys = {
        row[:3]: row[3:] for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    for (link, column, key), (estimate, total) in hot_keys.items():
        assert total == counts[link, column].total()
        assert counts[link, column][key] >= 0.005 * total
        assert estimate == pytest.approx(counts[link, column][key], abs=0.005 * total)
    for group, key_counts in counts.items():
        threshold = 0.01 * key_counts.total()
        assert all(
            (*group, key) in hot_keys
            for key, row_count in key_counts.items()
            if row_count >= threshold
        )


def test_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT provider_code, list(epoch_us(landed_ts) - epoch_us(changed_ts)) FROM landed_transactions
        WHERE changed_ts IS NOT NULL GROUP BY provider_code"""
    lags_by_provider = dict(run_sql(data_dir, sql)[1])
    for provider, row_count, *quantiles in estimates.approx_arrival_lag(
        spark, data_dir
    ).collect():
        sorted_lags = sorted(lags_by_provider.pop(provider))
        assert row_count == len(sorted_lags) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [
                rank for rank, lag in enumerate(sorted_lags, start=1) if lag == estimate
            ]
            assert (
                min(abs(rank - probability * row_count) for rank in ranks)
                <= 0.002 * row_count + 1
            )
    assert not lags_by_provider


def test_new_key_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    sql = """SELECT datastore, kh_key, count(*), EXISTS (
            FROM vault_hubs t WHERE t.datastore = s.datastore AND t.kh_key = s.kh_key AND t.ai_src_system = 1)
        FROM staged_hubs s WHERE kh_key IS NOT NULL GROUP BY datastore, kh_key"""
    is_known = {row[:3]: row[3] for row in run_sql(data_dir, sql)[1]}
    maybe_known = {
        row[:3]: row[3]
        for row in estimates.approx_new_key_screen(spark, data_dir).collect()
    }
    assert maybe_known.keys() == is_known.keys()
    assert all(maybe_known[key] for key in is_known if is_known[key])
    new_keys = [key for key in is_known if not is_known[key]]
    assert sum(maybe_known[key] for key in new_keys) <= 0.02 * len(new_keys) + 5


def test_saved_bloom_filter_is_compact_with_low_false_positive_rate_at_scale(
    spark, warehouse
):
    keys_df = spark.range(400_000).select("id", md5(F.hex("id")).alias("kh"))
    bloom_df = warehouse.save(
        "sketches",
        "keys",
        sketches.build_bloom_filter(keys_df.where("id < 200000").select("kh")),
    )
    probed_df = sketches.probe_bloom_filter(keys_df, ["kh"], bloom_df)
    hit_rates = dict(
        probed_df.groupBy(col("id") < 200_000)
        .agg(expr("avg(int(maybe_known))"))
        .collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.01
    assert (
        sum(
            file.stat().st_size for file in Path(warehouse.root.path).rglob("*.parquet")
        )
        < 2 * 200_000
    )
