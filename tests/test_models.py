"""Tests for model-based jobs: same-as match scoring, volume anomaly detection and satellite split advice."""

import random
import shutil
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from strongroom.jobs import identity, profiling
from strongroom.jobs.wallet import ACCOUNT_PAYLOADS, Wallet
from strongroom.operators.grouping import ChangeProfile
from strongroom.operators.volumes import VolumeModel
from tests.support import run_sql


def test_match_model_ranks_held_out_pairs_without_label_leakage(
    spark, sample_dir, warehouse, tmp_path
):
    data_dir = sample_dir / "sf0.1"
    reviews_df = Wallet(spark, data_dir).table("account_reviews")
    scored = (
        identity.same_as_match_model(spark, data_dir, warehouse.root.path)
        .join(reviews_df, "review_id")
        .collect()
    )
    pos_scores, neg_scores = (
        [row.score for row in scored if row.held_out and row.is_same == label]
        for label in (1, 0)
    )
    auc = (
        sum((pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores)
        / len(pos_scores)
        / len(neg_scores)
    )
    assert auc >= 0.95
    assert warehouse.read(
        "matching", "model_quality"
    ).first().held_out_auc == pytest.approx(auc, abs=1e-6)

    shutil.copy(data_dir / "landed_accounts.parquet", tmp_path)
    flipped_label = when(col("review_id") % 5 == 0, 1 - col("is_same")).otherwise(
        col("is_same")
    )
    overrides = {
        "account_no_a": col("account_no_b"),
        "account_no_b": col("account_no_a"),
        "is_same": flipped_label,
    }
    reviews_df.withColumns(overrides).write.parquet(
        str(tmp_path / "account_reviews.parquet")
    )
    scores = {
        row.review_id: row.score
        for row in identity.same_as_match_model(spark, tmp_path).collect()
    }
    assert scores == pytest.approx(
        {row.review_id: row.score for row in scored}, abs=1e-9
    )


def test_match_model_scores_unlabeled_pairs_and_unknown_accounts(spark, dirty_dir):
    scores = identity.same_as_match_model(spark, dirty_dir).collect()
    assert sorted(row.review_id for row in scores) == list(range(30))
    assert all(
        0 <= row.score <= 1 and row.held_out == (row.review_id % 5 == 0)
        for row in scores
    )


def test_detects_injected_volume_anomalies_without_false_positives(frame):
    rng, monday = random.Random(2), date(2025, 1, 6)
    weekday_factors = [1.0, 1.1, 1.0, 1.2, 1.8, 0.5, 0.3]
    baselines = {
        "busy": lambda day: 5000 * weekday_factors[day % 7] * (1 + day / 100),
        "weekly": lambda day: 400 * (day % 7 == 0),
        "tiny": lambda day: rng.choice([0, 1, 1, 3]) if day else 1,
    }
    anomalies = {
        ("busy", 18): 0.4,
        ("busy", 34): 2,
        ("busy", 50): 0,
        ("weekly", 49): 2,
        ("weekly", 77): 0,
    }
    rows = [
        (
            table,
            monday + timedelta(day),
            int(baseline(day) * anomalies.get((table, day), 1) * rng.gauss(1, 0.04)),
        )
        for table, baseline in baselines.items()
        for day in range(1, 84)
    ]
    rows += [(table, monday, 100_000) for table in baselines]
    volumes = frame(
        "name string, load_date date, rows_loaded long",
        *[row for row in rows if row[2]],
    )

    flagged = (
        VolumeModel().judge(volumes, ["name"]).where("verdict != 'normal'").collect()
    )
    assert {
        (row.name, (row.load_date - monday).days): row.verdict for row in flagged
    } == {
        **{(table, 0): "initial" for table in baselines},
        **{
            table_day: {0.4: "partial", 2: "doubled", 0: "missing"}[factor]
            for table_day, factor in anomalies.items()
        },
    }


def test_most_sample_loads_are_classified_as_normal(spark, sample_dir):
    verdict_counts = dict(
        profiling.load_volume_anomalies(spark, sample_dir / "sf0.1")
        .groupBy("verdict")
        .count()
        .collect()
    )
    assert verdict_counts.pop("initial") == 18
    assert verdict_counts["normal"] > 0.98 * sum(verdict_counts.values())


def test_groups_co_changing_attributes_and_isolates_fast_changing_attribute(frame):
    rows = [
        (
            key,
            step,
            str(step),
            f"street {step // 10:080}",
            f"town {step // 10:040}",
            "never changes",
        )
        for key in (1, 2, None)
        for step in range(100)
    ]
    changes = frame(
        "kh int, step int, balance string, street string, town string, note string",
        *rows,
        *rows[:5],
    )
    profile = ChangeProfile.of(
        changes, "kh", ["step"], ["balance", "street", "town", "note"]
    )
    groups = profile.best_groups()
    assert groups == [{"balance"}, {"street", "town"}, {"note"}]
    assert [profile.versions(group) for group in groups] == [200, 20, 2]

    for labels in product(range(4), repeat=4):
        candidate_groups = {
            frozenset(
                name for name, label in zip(profile.widths, labels) if label == group_id
            )
            for group_id in labels
        }
        assert sum(map(profile.stored_bytes, groups)) <= sum(
            map(profile.stored_bytes, candidate_groups)
        )


@pytest.mark.parametrize("data", ["sf0.01", "dirty"])
def test_split_advice_counts_versions_exactly_and_does_not_increase_storage(
    spark, sample_dir, dirty_dir, data
):
    data_dir = dirty_dir if data == "dirty" else sample_dir / data
    advice = profiling.satellite_split_advice(spark, data_dir).collect()
    assert sorted(row.attribute for row in advice) == sorted(
        sum(ACCOUNT_PAYLOADS.values(), ())
    )

    for satellite_id, version_count in {
        (row.proposed_satellite, row.proposed_versions) for row in advice
    }:
        payload_expr = f"row({', '.join(row.attribute for row in advice if row.proposed_satellite == satellite_id)})"
        sql = f"""SELECT 1 FROM landed_accounts WHERE account_no IS NOT NULL AND op IS DISTINCT FROM 'D'
            QUALIFY {payload_expr} IS DISTINCT FROM
                lag({payload_expr}) OVER (PARTITION BY account_no ORDER BY changed_ts NULLS FIRST, record_id)"""
        assert version_count == len(run_sql(data_dir, sql)[1])
    proposed_bytes = {row.proposed_satellite: row.proposed_bytes for row in advice}
    assert sum(proposed_bytes.values()) <= sum(
        {row.present_satellite: row.present_bytes for row in advice}.values()
    )


def test_grouping_scales_to_forty_attributes(frame):
    columns = [f"a{i}" for i in range(40)]
    # Each step changes one attribute, but the last three always change together.
    rows = [
        (1, step, *[f"{(step + min(i, 37)) // 38:0200}" for i in range(40)])
        for step in range(200)
    ]
    changes = frame(
        "id int, step int, " + ", ".join(f"{name} string" for name in columns), *rows
    )
    groups = ChangeProfile.of(changes, "id", ["step"], columns).best_groups()
    assert set(groups) == {
        frozenset(columns[37:]),
        *(frozenset([name]) for name in columns[:37]),
    }
