"""Data quality audits for conditions that the loads do not validate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from strongroom.control import CONTROL, ControlColumns
from strongroom.functions.columns import all_not_null, last_by
from strongroom.functions.hashing import fingerprint, hash_key
from strongroom.functions.text import normalize_business_key
from strongroom.operators.changes import current_rows
from strongroom.operators.joins import lookup_join, many_to_many_join
from strongroom.operators.keyed import KeyedRows
from strongroom.operators.rows import union_all
from strongroom.sources.scratch import materialize


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], control: ControlColumns = CONTROL
) -> DataFrame:
    """The keys that a hub or link holds more than once for one source system."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys, control.system)
        .agg(
            count("*").alias("row_count"),
            count_distinct(control.record_id).alias("record_count"),
            F.min(control.load_time).alias("first_load_ts"),
            F.max(control.load_time).alias("last_load_ts"),
        )
        .where(col("row_count") > 1)
    )


def find_hash_key_issues(
    hubs: DataFrame,
    key: str,
    business_key: str,
    per: Sequence[str] = (),
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return one row per hub record and ``issue`` that breaks the one-to-one mapping of hash key to business key.

    The issues are ``null_value``, ``wrong_hash``, ``collision`` (another business key has the same hash key) and
    ``variant`` (another business key differs only in case or padding).
    """

    def find_conflicts(group_col: str, flag_col: str) -> DataFrame:
        has_multiple_keys = (F.min(business_key) != F.max(business_key)).alias(flag_col)
        return (
            records.where(has_both_keys)
            .groupBy(*per, group_col)
            .agg(has_multiple_keys)
            .where(flag_col)
        )

    has_both_keys = all_not_null([key, business_key])
    records = hubs.select(
        control.record_id,
        *per,
        key,
        business_key,
        normalize_business_key(business_key).alias("_canonical"),
    )
    issues = when(~has_both_keys, lit(["null_value"])).otherwise(
        array(
            when(col(key) != hash_key(business_key), "wrong_hash"),
            when(col("_collides"), "collision"),
            when(col("_varies"), "variant"),
        )
    )
    flagged_df = lookup_join(records, find_conflicts(key, "_collides"), [*per, key])
    return (
        lookup_join(
            flagged_df,
            find_conflicts("_canonical", "_varies"),
            [*per, "_canonical"],
            like=records,
        )
        .select(
            control.record_id, explode(issues).alias("issue"), *per, key, business_key
        )
        .where(col("issue").isNotNull())
        .distinct()
    )


def compute_key_coverage(
    satellites: DataFrame,
    parents: DataFrame,
    key: str,
    per: Sequence[str] = (),
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Count the keys in a satellite and in its parent hub or link, and the keys found on only one side."""
    in_parent = col("_in_parent")
    in_satellite = col("_current").isNotNull()
    all_keys_df = union_all(
        [
            parents.select(*per, key, lit(True).alias("_in_parent")),
            satellites.select(
                *per,
                key,
                lit(False).alias("_in_parent"),
                control.is_current.alias("_current"),
            ),
        ]
    )
    return (
        all_keys_df.dropna(subset=key)
        .groupBy(*per, key)
        .agg(
            bool_or("_in_parent").alias("_in_parent"),
            bool_or("_current").alias("_current"),
        )
        .groupBy(*per)
        .agg(
            count_if(in_parent).alias("parent_keys"),
            count_if(in_satellite).alias("satellite_keys"),
            count_if(~in_parent).alias("orphan_keys"),
            count_if(~in_satellite).alias("undescribed_keys"),
            count_if(in_parent & ~col("_current")).alias("closed_keys"),
        )
    )


def flag_issues(
    satellite: DataFrame,
    keys: Sequence[str],
    may_expire: Column | bool = False,
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return the keys whose current flags are inconsistent, with the first ``issue`` that applies.

    The issues are ``several_current``, ``bad_flag``, ``none_current`` (unless ``may_expire`` is true) and
    ``stale_current`` (the current row is not the latest version).
    """
    current_count = col("current_rows")
    issue = (
        when(current_count > 1, "several_current")
        .when(col("_bad_flag"), "bad_flag")
        .when(current_count == 0, when(~lit(may_expire), "none_current"))
        .when(~col("_last_is_current"), "stale_current")
    )
    return (
        satellite.dropna(subset=keys[0])
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_if(control.is_current).alias("current_rows"),
            bool_or(~col(control.flag).isin(0, 1).eqNullSafe(True)).alias("_bad_flag"),
            last_by(control.is_current, control.version_order).alias(
                "_last_is_current"
            ),
        )
        .select(*keys, issue.alias("issue"), "row_count", "current_rows")
        .where(col("issue").isNotNull())
    )


def detect_checksum_drift(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return matching staged and current records whose checksum and payload comparisons disagree.

    The ``finding`` is ``missed_change`` (equal checksums, different payloads), ``hidden_by_null`` (different
    payloads and a null checksum) or ``false_change`` (different checksums, equal payloads).

    A single shuffle prunes keys that clearly have no finding. Among the rest, most pairs for a hot key differ in
    both checksum and payload and are not findings either. Instead of joining on the key alone, rows are therefore
    joined only when they also share a checksum or payload, or when either checksum is null.
    """
    content = struct(
        col(control.checksum).alias("checksum"), fingerprint(payload).alias("payload")
    )
    sides = {"staged": source, "current": current_rows(target, control)}
    records = union_all(
        df.dropna(subset=list(keys)).select(
            *keys, control.record_id, content.alias(side)
        )
        for side, df in sides.items()
    )
    candidates_df = materialize(_filter_drift_candidates(records, keys).distinct())
    staged_df, current_df = (
        candidates_df.dropna(subset=side).select(
            *keys, col(control.record_id).alias(f"{side}_record_id"), side
        )
        for side in sides
    )
    distinct_current_df = current_df.select(*keys, "current").distinct()
    joined_df = many_to_many_join(
        staged_df.withColumn("_place", _explode_join_buckets("staged", "current")),
        distinct_current_df.withColumn(
            "_place", _explode_join_buckets("current", "staged")
        ),
        [*keys, "_place"],
    )
    finding = _classify_drift(col("staged"), col("current"))
    findings_df = materialize(
        joined_df.withColumn("finding", finding).dropna(subset="finding").drop("staged")
    )
    return many_to_many_join(findings_df, current_df, [*keys, "current"]).select(
        "staged_record_id", "current_record_id", *keys, "finding"
    )


def _classify_drift(staged: Column, current: Column) -> Column:
    same_checksum = staged["checksum"] == current["checksum"]
    return (
        when(
            staged["payload"] == current["payload"],
            when(~same_checksum, "false_change"),
        )
        .when(same_checksum.isNull(), "hidden_by_null")
        .when(same_checksum, "missed_change")
    )


def _filter_drift_candidates(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the records whose key exists on both sides and may have drifted.

    A key is dropped if each side has a single distinct (checksum, payload) pair and the two produce no finding.
    """
    staged = col("_lowest_staged")
    current = col("_lowest_current")
    has_variants = (staged != col("_highest_staged")) | (
        current != col("_highest_current")
    )
    return (
        KeyedRows.of(records, keys)
        .with_totals(
            _lowest_staged=F.min("staged"),
            _highest_staged=F.max("staged"),
            _lowest_current=F.min("current"),
            _highest_current=F.max("current"),
        )
        .rows()
        .where(
            staged.isNotNull()
            & current.isNotNull()
            & (has_variants | _classify_drift(staged, current).isNotNull())
        )
        .select(*records.columns)
    )


def _explode_join_buckets(side: str, other_side: str) -> Column:
    """Explode into one row per join bucket for this side. Any pair with a finding shares exactly one bucket."""
    checksum = col(side)["checksum"]
    payload = col(side)["payload"]
    other_null_bucket = lit(f"no {other_side} checksum")
    non_null_buckets = array(
        concat(lit("checksum "), F.hex(checksum)), F.hex(payload), other_null_bucket
    )
    null_buckets = lit([f"no {side} checksum", "no checksums"])
    return explode(when(checksum.isNull(), null_buckets).otherwise(non_null_buckets))


def compute_system_overlap(
    hubs: DataFrame, key: str, per: str, control: ControlColumns = CONTROL
) -> DataFrame:
    """For each hub, named by ``per``, and pair of its source systems: their keys and the share held by both.

    Keys are counted by the set of systems that hold them, so only those few sets are expanded into pairs.
    """
    system_sets_df = (
        hubs.dropna(subset=[key, control.system])
        .groupBy(per, key)
        .agg(sort_array(collect_set(control.system)).alias("systems"))
        .groupBy(per, "systems")
        .count()
    )
    pair_counts_df = (
        system_sets_df.withColumn("system_a", explode("systems"))
        .withColumn("system_b", explode("systems"))
        .groupBy(per, "system_a", "system_b")
        .agg(F.sum("count").alias("shared_keys"))
    )
    pair_counts_df = materialize(pair_counts_df)
    key_counts_df = pair_counts_df.where(col("system_a") == col("system_b")).select(
        per, "system_a", "shared_keys"
    )
    return (
        key_counts_df.toDF(per, "system_a", "keys_a")
        .join(key_counts_df.toDF(per, "system_b", "keys_b"), per)
        .where(col("system_a") < col("system_b"))
        .join(pair_counts_df, [per, "system_a", "system_b"], "left")
        .fillna({"shared_keys": 0})
        .withColumn(
            "overlap",
            col("shared_keys") / (col("keys_a") + col("keys_b") - col("shared_keys")),
        )
    )
