"""Jobs for account entity resolution and merchant ownership hierarchies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    struct,
    trim,
    when,
)

from strongroom.jobs.wallet import (
    ACCOUNT_PAYLOADS,
    CHANGE_ORDER,
    HASH_KEY,
    VERSION_ORDER,
    Wallet,
)
from strongroom.operators import graph, matching
from strongroom.operators.changes import current_rows
from strongroom.operators.history import get_current_versions
from strongroom.operators.joins import lookup_join
from strongroom.operators.rows import get_latest_rows, union_all
from strongroom.operators.similarity import find_similar_rows
from strongroom.sources.files import ManagedFolder
from strongroom.sources.literals import create_literal_df
from strongroom.sources.scratch import materialize

log = logging.getLogger(__name__)

HELD_OUT_EVERY = 5


def same_as_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster accounts into identities using the connected components of the same-as links."""
    wallet = Wallet(spark, data_dir, out_dir)
    components = _find_connected_components(wallet)
    cluster_sizes = components.groupBy("cluster_key").agg(
        (count("*") + 1).alias("cluster_size")
    )
    accounts = _with_cluster_key(_get_account_keys(wallet), components)
    clusters = lookup_join(accounts, cluster_sizes, ["cluster_key"], like=components)
    return clusters.fillna({"cluster_size": 1}).withColumnRenamed(
        HASH_KEY, "kh_account"
    )


def same_as_final_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each duplicate account to its final master by following same-as links, and flag cycles."""
    edges = (
        Wallet(spark, data_dir, out_dir)
        .vault("lnk_same_account")
        .where(col("kh_account") != col("kh_master"))
    )
    direct_masters = get_latest_rows(
        edges.select("kh_account", "kh_master", *VERSION_ORDER),
        ["kh_account"],
        VERSION_ORDER,
    )
    return graph.chain_ends(direct_masters.select("kh_account", "kh_master")).select(
        col("node").alias("kh_account"),
        col("next").alias("direct_master"),
        col("end").alias("final_master"),
        col("hops").cast("int"),
        col("end").isNull().alias("cyclic"),
    )


def golden_account_record(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one golden record per account cluster, with the latest non-null personal attributes and total balance."""
    wallet = Wallet(spark, data_dir, out_dir)
    personal_columns = ACCOUNT_PAYLOADS["sat_account_personal"]
    personal_details = (
        current_rows(wallet.vault("sat_account_personal"))
        .groupBy(HASH_KEY)
        .agg(
            *[
                F.max(when(col(name).isNotNull(), struct(*VERSION_ORDER, name))).alias(
                    name
                )
                for name in personal_columns
            ]
        )
    )
    balances = get_current_versions(
        wallet.vault("sat_account_financial"), HASH_KEY, ["balance"]
    )
    accounts = (
        _get_account_keys(wallet)
        .join(personal_details, HASH_KEY, "left")
        .join(balances, HASH_KEY, "left")
    )
    return (
        _with_cluster_key(accounts, _find_connected_components(wallet))
        .groupBy("cluster_key")
        .agg(
            count("*").alias("accounts"),
            *[F.max(name)[name].alias(name) for name in personal_columns],
            F.sum(col("balance").cast("decimal(38,2)")).alias("total_balance"),
        )
    )


def merchant_hierarchy_bridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the ownership hierarchy into a bridge table pairing each merchant with its direct and indirect owners."""
    wallet = Wallet(spark, data_dir, out_dir)
    edges = wallet.vault("lnk_merchant_owner").where(
        col("kh_merchant") != col("kh_owner")
    )
    paths = graph.ancestors(edges.select("kh_merchant", "kh_owner")).toDF(
        "kh_merchant", "kh_ancestor", "depth"
    )
    non_root_nodes = (
        edges.select(col("kh_merchant").alias("kh_ancestor"))
        .distinct()
        .withColumn("is_top", lit(False))
    )
    bridge = lookup_join(paths, non_root_nodes, ["kh_ancestor"]).fillna(
        {"is_top": True}
    )
    return wallet.warehouse.save("mart", "bridge_merchant_hierarchy", bridge)


def same_as_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_edits: int = 2
) -> DataFrame:
    """Find candidate same-as pairs: accounts with the same birth date and names within edit distance ``max_edits``."""
    wallet = Wallet(spark, data_dir, out_dir)
    pair_columns = ["kh_account_a", "kh_account_b"]
    profiles = (
        get_current_versions(
            wallet.vault("sat_account_personal"), HASH_KEY, ["name", "birth_date"]
        )
        .withColumn("name", trim(lower("name")))
        .where(col("name") != "")
    )
    candidate_pairs = find_similar_rows(
        profiles, HASH_KEY, "name", ["birth_date"], max_edits
    ).toDF(*pair_columns, "distance")
    link_columns = ["kh_account", "kh_master"]
    linked_pairs = (
        wallet.vault("lnk_same_account")
        .dropna(subset=link_columns)
        .select(least(*link_columns), greatest(*link_columns))
        .distinct()
    )
    linked_pairs = linked_pairs.toDF(*pair_columns).withColumn(
        "already_linked", lit(True)
    )
    return candidate_pairs.join(linked_pairs, pair_columns, "left").fillna(
        {"already_linked": False}
    )


def same_as_match_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train an account match classifier on manual review labels and score every reviewed pair.

    Every fifth review is held out. The model is saved, and its holdout AUC is appended to ``model_quality``.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    profiles = matching.build_profiles(
        wallet.table("landed_accounts"), "account_no", CHANGE_ORDER
    )
    labeled_pairs = wallet.table("account_reviews").withColumn(
        "held_out", col("review_id") % HELD_OUT_EVERY == 0
    )
    examples = materialize(
        matching.add_pair_features(
            labeled_pairs, ("account_no_a", "account_no_b"), profiles
        )
    )

    model_dir = ManagedFolder(wallet.warehouse.root / "models", "same_as").path
    matching.train_match_model(examples.where(~col("held_out")), "is_same").save(
        model_dir
    )
    scored_pairs = matching.score(matching.load_model(model_dir), examples)
    scored_pairs = wallet.warehouse.save(
        "matching",
        "scores",
        scored_pairs.select("review_id", "held_out", "is_same", "score"),
    )

    metrics = {
        "model": model_dir,
        "held_out_auc": matching.area_under_roc(
            scored_pairs.where("held_out"), "is_same"
        ),
    }
    log.info(
        "same-as model %(model)s has a held-out area under the ROC curve of %(held_out_auc)s",
        metrics,
    )
    report = create_literal_df(spark, [metrics], "model string, held_out_auc double")
    wallet.warehouse.table("matching", "model_quality").append(report)
    return scored_pairs.drop("is_same")


def _get_account_keys(wallet: Wallet) -> DataFrame:
    """Return the distinct non-null account keys from the hub and both sides of the same-as link."""
    linked_keys = wallet.vault("lnk_same_account").select(
        explode(array("kh_account", "kh_master")).alias(HASH_KEY)
    )
    return (
        union_all([wallet.vault("hub_account").select(HASH_KEY), linked_keys])
        .dropna()
        .distinct()
    )


def _find_connected_components(wallet: Wallet) -> DataFrame:
    edges = wallet.vault("lnk_same_account").select("kh_account", "kh_master")
    return graph.connected_components(edges).toDF(HASH_KEY, "cluster_key")


def _with_cluster_key(accounts: DataFrame, components: DataFrame) -> DataFrame:
    return accounts.join(components, HASH_KEY, "left").withColumn(
        "cluster_key", coalesce("cluster_key", HASH_KEY)
    )
