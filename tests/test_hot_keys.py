"""Tests for windows and joins on skewed data, where one key holds a third of all rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    md5,
    spark_partition_id,
    when,
    xxhash64,
)

from strongroom import SchemaMismatchError
from strongroom.operators import changes
from strongroom.operators.audits import detect_checksum_drift
from strongroom.operators.joins import (
    as_of_join,
    lookup_join,
    many_to_many_join,
    anti_join,
)
from strongroom.operators.keyed import (
    Lead,
    KeyedRows,
    LastNonNull,
    Lag,
    RunningCount,
    RunningMax,
)
from strongroom.operators.satellites import load_satellite
from strongroom.operators.skew import HOT_KEY_SETTING, HotKeys
from strongroom.sources.scratch import materialize
from tests.support import to_multiset, configured, get_physical_plan

ROW_COUNT = 90_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one key, with session thresholds scaled down to match."""
    cluster_like_conf = {
        HOT_KEY_SETTING: "1000",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    with configured(spark, cluster_like_conf):
        yield spark.range(0, ROW_COUNT, numPartitions=16).select(
            key.alias("kh"), "id", md5(F.hex("id")).alias("text")
        )


def max_partition_rows(df) -> int:
    return max(
        dict(
            df.groupBy(spark_partition_id()).agg(count(xxhash64("*") % 2)).collect()
        ).values()
    )


def test_scans_match_python_reference(frame, either_path):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["a", "a", "b", None, f"rare{i}"]),
            i,
            rng.choice([None, None, 1, 2, 3, 4]),
        )
        for i in range(80)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        values = [None, *[row[2] for row in group], None]
        for position, row in enumerate(group, start=1):
            non_null = [value for value in values[: position + 1] if value is not None]
            running = (
                len(non_null),
                max(non_null, default=None),
                non_null[-1] if non_null else None,
            )
            expected.append(
                (*row, values[position - 1], values[position + 1], *running, len(group))
            )

    scanned = (
        KeyedRows.of(
            frame("kh string, at int, v int", *rows, *rows[:20], *rows[:1] * 40),
            ["kh"],
            ["at"],
        )
        .without_copies()
        .scan(
            a=Lag("v"),
            b=Lead("v"),
            c=RunningCount(isnotnull("v")),
            d=RunningMax("v"),
            e=LastNonNull("v"),
        )
        .with_totals(size=count("*"))
    )
    assert to_multiset(scanned.rows()) == to_multiset(expected)


def test_detects_only_hot_keys(skewed):
    assert to_multiset(
        skewed.where(HotKeys.find(skewed, ["kh"]).is_hot).select("kh").distinct()
    ) == to_multiset([("hot",)])
    assert not HotKeys.find(skewed, ["id"])


def test_scan_distributes_hot_key_across_partitions(skewed):
    numbered = (
        KeyedRows.of(skewed, ["kh"], ["id"]).scan(place=RunningCount(lit(True))).rows()
    )
    assert max_partition_rows(numbered) < ROW_COUNT / 40
    assert numbered.where("kh = 'hot' AND place != id / 3 + 1").isEmpty()


def test_satellite_load_distributes_key_with_many_current_rows(frame, skewed):
    target = skewed.select(
        "kh", col("text").alias("ah_checksum"), lit(1).alias("ai_current_flag")
    )
    loaded = load_satellite(
        target,
        frame("kh string, ah_checksum string, ai_current_flag int", ("hot", "y", 1)),
        "kh",
    )
    assert max_partition_rows(loaded) < ROW_COUNT / 10
    assert to_multiset(loaded.groupBy("ai_current_flag").count()) == to_multiset(
        [(0, ROW_COUNT // 3), (1, ROW_COUNT)]
    )


def test_hot_key_on_both_sides_avoids_join_explosion(skewed):
    df = skewed.select(
        "kh", col("id").alias("record_id"), "text", lit(1).alias("ai_current_flag")
    )
    same_checksum_df = df.withColumn("ah_checksum", lit("x"))
    unique_checksum_df = df.withColumn("ah_checksum", col("text"))
    assert load_satellite(same_checksum_df, same_checksum_df, "kh").count() == ROW_COUNT
    assert changes.changed_rows(same_checksum_df, same_checksum_df, ["kh"]).isEmpty()
    assert detect_checksum_drift(
        unique_checksum_df, unique_checksum_df, ["kh"], ["text"]
    ).isEmpty()
    assert changes.load_metrics(
        unique_checksum_df, unique_checksum_df, ["kh"]
    ).first().changed_rows == (ROW_COUNT // 3) * (ROW_COUNT // 3 - 1)


@pytest.mark.parametrize("hot_value", ["hot", None])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_distributes_duplicates_and_matches_standard_join(
    skewed, how, hot_value
):
    df = skewed.select("kh").replace("hot", hot_value)
    lookup_df = skewed.where("id < 30000").groupBy("kh").count()
    joined = lookup_join(df, lookup_df, ["kh"], how)
    assert max_partition_rows(joined) < ROW_COUNT / 10
    assert to_multiset(joined) == to_multiset(df.join(lookup_df, "kh", how))


def test_many_to_many_join_handles_skew_on_either_side(skewed):
    small_df = skewed.where("id < 4").select("kh", col("id").alias("other"))
    for joined in (
        many_to_many_join(skewed, small_df, ["kh"]),
        many_to_many_join(small_df, skewed, ["kh"]),
    ):
        assert joined.count() == 2 * ROW_COUNT // 3 + 2
        assert max_partition_rows(joined) < joined.count() / 4


def test_many_to_many_join_emits_each_pair_once_when_both_sides_are_skewed(
    spark, skewed
):
    df = spark.range(0, 1200, numPartitions=6).withColumn("kh", lit("hot"))
    with configured(spark, {HOT_KEY_SETTING: "100"}):
        joined = many_to_many_join(df, df.withColumnRenamed("id", "other"), ["kh"])
    assert joined.count() == joined.distinct().count() == 1200**2
    assert max_partition_rows(joined) < 1200**2 / 4


def test_lookup_join_distributes_compressed_duplicates_from_single_partition(
    spark, skewed, tmp_path
):
    spark.range(0, 2_000_000, numPartitions=1).select(
        lit("hot").alias("kh")
    ).write.parquet(str(tmp_path / "copies"))
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    with configured(spark, {HOT_KEY_SETTING: "200000"}):
        assert (
            max_partition_rows(
                lookup_join(duplicates_df, skewed.groupBy("kh").count(), ["kh"])
            )
            < 2_000_000 / 10
        )


def test_many_to_many_join_distributes_large_output_from_small_inputs(spark, skewed):
    df = materialize(
        spark.range(0, 900, numPartitions=1).withColumn("kh", lit("modest"))
    )
    joined = many_to_many_join(df, df.withColumnRenamed("id", "other"), ["kh"])
    assert joined.count() == 900**2
    assert max_partition_rows(joined) < 900**2 / 10


def test_lookup_join_reuses_aggregate_partitioning_without_hot_keys(skewed):
    assert (
        get_physical_plan(
            lookup_join(skewed, skewed.groupBy("text").count(), ["text"])
        ).count("Exchange")
        == 2
    )


def test_anti_join_filters_large_table_by_small_batch_before_shuffle(frame, spark):
    plan = get_physical_plan(
        anti_join(
            frame("id long", (-1,), (1,)),
            spark.range(10**9).selectExpr("id div 2 AS id"),
            ["id"],
        )
    )
    nearest_exchange_index = plan.rindex("Exchange", 0, plan.index("Range"))
    assert "BroadcastHashJoin" in plan[nearest_exchange_index : plan.index("Range")]


def test_lookup_join_rejects_mismatched_key_types(frame):
    with pytest.raises(SchemaMismatchError):
        lookup_join(frame("kh int"), frame("kh long"), ["kh"])


def test_as_of_join(frame, either_path):
    versions = [
        ("a", 10, 1, "first"),
        ("a", 20, 3, None),
        ("a", 20, 2, "tied"),
        ("a", 30, 4, "last"),
        (None, 0, 5, "nobody's"),
    ]
    expected = [
        ("a", 9, None),
        ("a", 10, "first"),
        ("a", 10, "first"),
        ("a", 20, None),
        ("a", 99, "last"),
        ("a", None, None),
        ("b", 99, None),
        (None, 99, None),
    ]
    facts = frame("kh string, at int", *[row[:2] for row in expected])
    joined = as_of_join(
        facts,
        frame("kh string, since int, id long, v string", *versions),
        "kh",
        "at",
        ["since", "id"],
    )
    assert to_multiset(joined) == to_multiset(expected)
