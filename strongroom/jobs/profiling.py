"""Profile vault growth and change rates to guide data modeling and monitor loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    explode,
    lit,
    try_divide,
)

from strongroom.functions.columns import sum_where
from strongroom.jobs.feeds import is_deletion
from strongroom.jobs.wallet import (
    ACCOUNT_PAYLOADS,
    CHANGE_ORDER,
    HASH_KEY,
    VERSION_KEYS,
    PAYLOAD_COLUMNS,
    SATELLITES,
    VERSION_ORDER,
    Wallet,
)
from strongroom.operators import volumes
from strongroom.operators.audits import compute_system_overlap
from strongroom.operators.grouping import ChangeProfile
from strongroom.operators.history import count_change_patterns
from strongroom.sources.literals import create_literal_df

_TABLE = ("family", "datastore")


def source_system_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """How far every two source systems share their keys in each hub."""
    overlap = compute_system_overlap(
        Wallet(spark, data_dir, out_dir).table("vault_hubs"), HASH_KEY, per="datastore"
    )
    return overlap.select(
        "datastore",
        "system_a",
        "system_b",
        "keys_a",
        "keys_b",
        "shared_keys",
        "overlap",
    )


def attribute_change_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute how often each attribute changes between satellite versions, and how often it is the only change."""
    versions = Wallet(spark, data_dir, out_dir).table("vault_sats")
    patterns = count_change_patterns(
        versions, VERSION_KEYS, VERSION_ORDER, PAYLOAD_COLUMNS, per=["datastore"]
    )
    payloads = [
        {"datastore": name, "payload": satellite.payload}
        for name, satellite in SATELLITES.items()
    ]
    changed_columns = array_intersect("changed", "payload")
    metric_conditions = {
        "transitions": lit(True),
        "changes": array_contains(changed_columns, col("column_name")),
        "sole_changes": changed_columns == array("column_name"),
    }
    return (
        create_literal_df(spark, payloads, "datastore string, payload array<string>")
        .withColumn("column_name", explode("payload"))
        .join(patterns, "datastore", "left")
        .groupBy("datastore", "column_name")
        .agg(
            *[
                sum_where(condition, col("transitions")).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
        .withColumn("change_rate", try_divide("changes", "transitions"))
    )


def load_volume_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each vault table's growth per load date and the number of days between loads."""
    return volumes.compute_growth(
        Wallet(spark, data_dir, out_dir).families("hub", "link", "sat"),
        _TABLE,
        HASH_KEY,
    )


def load_volume_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag missing, partial and doubled loads by comparing volumes with each table's day-of-week baseline."""
    daily_volumes = volumes.compute_daily_volumes(
        Wallet(spark, data_dir, out_dir).families("hub", "link", "sat"), _TABLE
    )
    return volumes.VolumeModel().judge(daily_volumes, _TABLE)


def satellite_split_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a grouping of account attributes into satellites that minimizes history storage.

    Returns one row per attribute, with the sizes of its proposed and current satellites based on the landed changes.
    """
    changes = Wallet(spark, data_dir).table("landed_accounts").where(~is_deletion())
    satellite_by_attribute = {
        attribute: name
        for name, payload in ACCOUNT_PAYLOADS.items()
        for attribute in payload
    }
    profile = ChangeProfile.of(
        changes, "account_no", CHANGE_ORDER, list(satellite_by_attribute)
    )
    recommendations = [
        {
            "attribute": attribute,
            "changes": profile.changes(frozenset([attribute])),
            "proposed_satellite": satellite_number,
            "proposed_versions": profile.versions(group),
            "proposed_bytes": int(profile.stored_bytes(group)),
            "present_satellite": satellite_by_attribute[attribute],
            "present_versions": profile.versions(
                frozenset(ACCOUNT_PAYLOADS[satellite_by_attribute[attribute]])
            ),
            "present_bytes": int(
                profile.stored_bytes(
                    frozenset(ACCOUNT_PAYLOADS[satellite_by_attribute[attribute]])
                )
            ),
        }
        for satellite_number, group in enumerate(profile.best_groups(), start=1)
        for attribute in sorted(group)
    ]
    schema = (
        "attribute string, changes long, proposed_satellite int, proposed_versions long, proposed_bytes long, "
        "present_satellite string, present_versions long, present_bytes long"
    )
    return create_literal_df(spark, recommendations, schema)
