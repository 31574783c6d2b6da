"""Full build and incremental refresh of the payment fact table and daily merchant totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, month, struct, year

from strongroom.jobs.wallet import HASH_KEY, STORED_CONTROL_COLUMNS, Wallet
from strongroom.operators.history import get_current_versions
from strongroom.operators.joins import as_of_join, join_key_table, lookup_join
from strongroom.operators.rows import get_latest_rows, union_all
from strongroom.operators.satellites import INSERTS
from strongroom.sources.scratch import Checkpoint, materialize
from strongroom.sources.tables import PARTITION_COLUMN

GROUP_KEYS = ("kh_merchant", "txn_date", "status")
MEASURE_COLUMNS = ("transactions", "amount", "fee")
# The vault tables from which facts are derived.
SOURCES = (
    "lnk_payment",
    "sat_transaction",
    "sat_payment",
    "sat_account_location",
    "sat_merchant",
)

_TRANSACTION_KEY = "kh_transaction"
_PARTITION_COLUMN = "txn_month"
# Satellite -> (join key in the fact table, satellite attribute, output column in the fact table).
_AS_OF_LOOKUPS = {
    "sat_account_location": ("kh_account", "province", "account_province"),
    "sat_merchant": ("kh_merchant", "category", "merchant_category"),
}


class PaymentMart:
    """Maintains ``mart/fact_payment`` (partitioned by month) and ``mart/merchant_daily_totals``."""

    def __init__(self, wallet: Wallet):
        self.wallet = wallet
        self.facts = wallet.warehouse.table("mart", "fact_payment").partitioned_by(
            [_PARTITION_COLUMN]
        )
        self.totals = wallet.warehouse.table("mart", "merchant_daily_totals")

    def build_facts(self) -> DataFrame:
        """Rebuild the fact table from the full vault in a single write and return its rows."""
        self.facts.replace(
            self._facts_of(self._links(), self.wallet.versions("sat_transaction"))
        )
        return self.facts.read().drop(_PARTITION_COLUMN)

    def build(self) -> None:
        self.totals.replace(_totals_of(self.build_facts()))

    def refresh(self, changes: Mapping[str, DataFrame]) -> None:
        """Recompute the facts and totals that may be affected by rows inserted or closed in ``SOURCES``.

        Only affected monthly partitions are rewritten. Facts and totals are recomputed from the vault rather than
        incremented, so the refresh is idempotent. Totals are written first because the old facts are needed to
        identify the groups that transactions move out of.
        """
        if not changes:
            return
        affected_keys = Checkpoint(self._affected(changes), count=count("*"))

        def join_affected_keys(
            df: DataFrame, how: str = "left_semi", key: str = _TRANSACTION_KEY
        ) -> DataFrame:
            return join_key_table(
                df,
                affected_keys.rows.toDF(key),
                affected_keys.measures["count"],
                [key],
                how,
            )

        transaction_versions = join_affected_keys(
            self.wallet.versions("sat_transaction"), key=HASH_KEY
        )
        new_facts = materialize(
            self._facts_of(
                materialize(join_affected_keys(self._links())), transaction_versions
            )
        )
        old_facts = Checkpoint(
            join_affected_keys(self.facts.read_with_parts()),
            parts=collect_set(PARTITION_COLUMN),
        )
        affected_groups = Checkpoint(
            union_all([new_facts, old_facts.rows]).select(_group()).distinct(),
            count=count("*"),
        )

        def join_affected_groups(
            df: DataFrame, group_key: Column, how: str
        ) -> DataFrame:
            keyed_df = df.withColumn("group", group_key)
            return join_key_table(
                keyed_df,
                affected_groups.rows,
                affected_groups.measures["count"],
                ["group"],
                how,
            ).drop("group")

        unaffected_facts_in_groups = join_affected_keys(
            join_affected_groups(self.facts.read(), _group(), "left_semi"), "left_anti"
        )
        unaffected_totals = join_affected_groups(
            self.totals.read(), struct(*GROUP_KEYS), "left_anti"
        )
        self.totals.replace(
            unaffected_totals.unionByName(
                _totals_of(new_facts.unionByName(unaffected_facts_in_groups))
            )
        )
        partitions = old_facts.measures["parts"]
        self.facts.replace_parts(
            partitions,
            new_facts.unionByName(
                join_affected_keys(self.facts.read_parts(partitions), "left_anti")
            ),
        )

    def _affected(self, changes: Mapping[str, DataFrame]) -> DataFrame:
        def find_affected_transactions(
            table_name: str, changes_df: DataFrame
        ) -> DataFrame:
            if table_name == "lnk_payment":
                return changes_df
            if table_name == "sat_transaction":
                return changes_df.withColumnRenamed(HASH_KEY, _TRANSACTION_KEY)
            if table_name == "sat_payment":
                return lookup_join(
                    self._links(),
                    changes_df.select(HASH_KEY).distinct(),
                    [HASH_KEY],
                    "left_semi",
                )
            # As-of joins ignore current flags, so only inserts matter, and only for transactions at or after their load time.
            join_key = _AS_OF_LOOKUPS[table_name][0]
            inserted_df = changes_df.where(col("action").isin(*INSERTS))
            earliest_inserts = inserted_df.groupBy(col(HASH_KEY).alias(join_key)).agg(
                F.min("load_ts").alias("since")
            )
            return lookup_join(
                self.facts.read(), earliest_inserts, [join_key], "inner"
            ).where(col("txn_ts") >= col("since"))

        return (
            union_all(
                find_affected_transactions(*change).select(_TRANSACTION_KEY)
                for change in changes.items()
            )
            .dropna()
            .distinct()
        )

    def _links(self) -> DataFrame:
        return (
            self.wallet.versions("lnk_payment")
            .dropna(subset=_TRANSACTION_KEY)
            .drop("ai_src_system", "kh_provider")
        )

    def _facts_of(self, links: DataFrame, transaction_versions: DataFrame) -> DataFrame:
        """Build one fact row per transaction, detecting skewed keys in ``links`` to avoid materializing intermediate results."""
        order_columns = STORED_CONTROL_COLUMNS.version_order
        current_transactions = get_current_versions(
            transaction_versions, HASH_KEY, ["status", "txn_ts"], STORED_CONTROL_COLUMNS
        )
        amounts = get_current_versions(
            self.wallet.versions("sat_payment"),
            HASH_KEY,
            ["amount", "fee"],
            STORED_CONTROL_COLUMNS,
        )
        facts = get_latest_rows(links, [_TRANSACTION_KEY], order_columns).drop(
            *order_columns
        )
        facts = facts.join(
            current_transactions.withColumnRenamed(HASH_KEY, _TRANSACTION_KEY),
            _TRANSACTION_KEY,
            "left",
        )
        facts = lookup_join(facts, amounts, [HASH_KEY], like=links).drop(HASH_KEY)
        for satellite, (join_key, attribute, output_column) in _AS_OF_LOOKUPS.items():
            versions = (
                self.wallet.versions(satellite)
                .select(HASH_KEY, *order_columns, attribute)
                .toDF(join_key, *order_columns, output_column)
            )
            facts = as_of_join(
                facts, versions, join_key, "txn_ts", order_columns, like=links
            )
        return facts.withColumn(
            _PARTITION_COLUMN, 100 * year("txn_ts") + month("txn_ts")
        )


def _group() -> Column:
    return struct(
        "kh_merchant", col("txn_ts").cast("date").alias("txn_date"), "status"
    ).alias("group")


def _totals_of(facts: DataFrame) -> DataFrame:
    aggregations = [
        count("*").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.sum("fee").alias("fee"),
    ]
    return (
        facts.groupBy(_group()).agg(*aggregations).select("group.*", *MEASURE_COLUMNS)
    )
