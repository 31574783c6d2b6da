"""Data Vault model and table access for the payment wallet.

The data directory has one ``<table>.parquet`` per table. ``landed_*`` holds raw source data, ``staged_*``
holds the batch waiting to be loaded and ``vault_*`` holds the current vault. Hubs, links and satellites
are each unioned into one table, with ``datastore`` as the discriminator column.

The first job to modify a hub, link or satellite copies it to ``<warehouse>/vault_<family>/<datastore>``. That copy
becomes the source of truth, which every job on the same warehouse reads and writes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when
from pyspark.sql.types import StructType

from strongroom.control import ControlColumns
from strongroom.operators.rows import stack, union_all
from strongroom.plans.flow import FlowReport
from strongroom.session import run_in_parallel
from strongroom.sources.files import Folder
from strongroom.sources.literals import empty_table
from strongroom.sources.scratch import Checkpoint, get_shared_folder
from strongroom.sources.tables import StoredTable
from strongroom.sources.warehouse import StackedTables, Warehouse

_HUB_SCHEMA = "record_id long, datastore string, kh_key string, ai_src_system int, load_ts timestamp_ntz, business_key string"
_LINK_SCHEMA = """record_id long, datastore string, kh_key string, ai_src_system int, load_ts timestamp_ntz,
    kh_transaction string, kh_account string, kh_merchant string, kh_provider string,
    kh_master string, kh_owner string"""
_SATELLITE_SCHEMA = """record_id long, datastore string, kh_key string, ax_sub_sequence int, ah_checksum string,
    ai_current_flag int, load_ts timestamp_ntz, name string, category string, status string, tags array<string>,
    balance decimal(18,2), credit_limit decimal(18,2), province string, city string, postal_code string, tier int,
    birth_date date, email string, txn_ts timestamp_ntz, memo string, amount decimal(18,2), fee decimal(18,2),
    card_kind string, card_last4 string, cadence string"""
SCHEMAS = {
    "staged_hubs": _HUB_SCHEMA,
    "vault_hubs": _HUB_SCHEMA,
    "staged_links": _LINK_SCHEMA,
    "vault_links": _LINK_SCHEMA,
    "staged_sats": _SATELLITE_SCHEMA,
    "vault_sats": _SATELLITE_SCHEMA,
    # One row per status change received from the source.
    "landed_transactions": """record_id long, landed_ts timestamp_ntz, transaction_no string, account_no string,
        merchant_code string, provider_code string, changed_ts timestamp_ntz, status string, txn_ts timestamp_ntz,
        memo string, amount decimal(18,2), fee decimal(18,2), trace_no string""",
    # CDC feed with one full row image per account change; op is I, U or D.
    "landed_accounts": """record_id long, landed_ts timestamp_ntz, account_no string, op string,
        changed_ts timestamp_ntz, balance decimal(18,2), credit_limit decimal(18,2), province string, city string,
        postal_code string, status string, tier int, name string, birth_date date, email string,
        cards array<struct<slot int, card_kind string, card_last4 string>>""",
    # Weekly full snapshots of the standing orders.
    "landed_mandates": """record_id long, landed_ts timestamp_ntz, snapshot_date date, account_no string,
        merchant_code string, cadence string, amount decimal(18,2)""",
    # Unparsed lines of the merchant change files.
    "landed_merchants": "record_id long, landed_ts timestamp_ntz, line string",
    # Manual review labels for account pairs: 1 for the same person, 0 for different people, null if undecided.
    "account_reviews": "review_id long, account_no_a string, account_no_b string, is_same int",
    "load_specs": """spec_id long, flow string, project string, src_dataset_nm string, src_datastore_nm string,
        src_datastore_hashkey_nm string, tgt_dataset_nm string, tgt_datastore_nm string,
        tgt_datastore_hashkey_nm string, tgt_partition_id int, table_type string""",
}


@dataclass(frozen=True)
class Satellite:
    parent: str
    payload: tuple[str, ...]


SATELLITES = {
    "sat_merchant": Satellite("hub_merchant", ("name", "category", "status", "tags")),
    "sat_provider": Satellite("hub_provider", ("name", "category", "status")),
    "sat_account_financial": Satellite("hub_account", ("balance", "credit_limit")),
    "sat_account_location": Satellite(
        "hub_account", ("province", "city", "postal_code")
    ),
    "sat_account_operational": Satellite("hub_account", ("status", "tier")),
    "sat_account_personal": Satellite("hub_account", ("name", "birth_date", "email")),
    "sat_account_card": Satellite("hub_account", ("card_kind", "card_last4")),
    "sat_transaction": Satellite("hub_transaction", ("status", "txn_ts", "memo")),
    "sat_payment": Satellite("lnk_payment", ("amount", "fee")),
    "sat_mandate": Satellite("lnk_mandate", ("cadence", "amount")),
}
MULTI_ACTIVE_SATELLITE = "sat_account_card"
SNAPSHOT_SATELLITE = "sat_mandate"
# The satellites into which each row of the account extract is split.
ACCOUNT_PAYLOADS = {
    name: satellite.payload
    for name, satellite in SATELLITES.items()
    if satellite.parent == "hub_account" and name != MULTI_ACTIVE_SATELLITE
}
PAYLOAD_COLUMNS = list(
    dict.fromkeys(
        name for satellite in SATELLITES.values() for name in satellite.payload
    )
)

# Parent key columns of each link, in the order their business keys are hashed into the link's hash key.
LINKS = {
    "lnk_payment": ("kh_transaction", "kh_account", "kh_merchant", "kh_provider"),
    "lnk_mandate": ("kh_account", "kh_merchant"),
    "lnk_merchant_owner": ("kh_merchant", "kh_owner"),
    "lnk_same_account": ("kh_account", "kh_master"),
}
PARENT_HUBS = {
    "kh_transaction": "hub_transaction",
    "kh_account": "hub_account",
    "kh_merchant": "hub_merchant",
    "kh_provider": "hub_provider",
    "kh_master": "hub_account",
    "kh_owner": "hub_merchant",
}
# The transaction feed columns that hold the business keys of the payment link's parent hubs.
PAYMENT_BUSINESS_KEYS = {
    "kh_transaction": "transaction_no",
    "kh_account": "account_no",
    "kh_merchant": "merchant_code",
    "kh_provider": "provider_code",
}

HASH_KEY = "kh_key"
MAIN_SYSTEM = 1
VERSION_KEYS = (HASH_KEY, "datastore", "ax_sub_sequence")
MATCH_KEYS = (HASH_KEY, "datastore", "slot")
VERSION_ORDER = ("load_ts", "record_id")
CHANGE_ORDER = ("changed_ts", "record_id")
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

# Audit column recording when a job inserted each warehouse row. Null for rows copied from the data directory.
STORED_AT = "stored_at"
STORED_CONTROL_COLUMNS = ControlColumns(store_time=STORED_AT)
# The snapshot satellite also records the dates of the streamed snapshots that inserted and closed each row.
SNAPSHOT_DATES = ("snapshot_date", "closed_on")
UNUSED_COLUMNS = {
    name: {*PAYLOAD_COLUMNS, *(SNAPSHOT_DATES if name != SNAPSHOT_SATELLITE else ())}
    - set(satellite.payload)
    for name, satellite in SATELLITES.items()
}
DATASTORES = {
    "vault_hubs": sorted(set(PARENT_HUBS.values())),
    "vault_links": [*LINKS],
    "vault_sats": [*SATELLITES],
}

_FAMILIES = {"hub": "hubs", "lnk": "links", "sat": "sats"}


class Wallet:
    """Access to the input tables in ``data_dir`` and the shared warehouse in ``out_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self._data = Folder(spark, data_dir)
        self._out_dir = out_dir
        self._scratch_name = f"warehouse-{uuid4().hex}"
        self._tables: dict[str, DataFrame] = {}
        self.started = lit(datetime.now(timezone.utc).isoformat()).cast("timestamp")

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark,
            self._out_dir or (get_shared_folder(self.spark) / self._scratch_name).path,
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its schema from ``SCHEMAS``. For vault tables, warehouse datastores override the input."""
        return (
            self.stack(name).drop(STORED_AT)
            if self._stored_names(name)
            else self._given(name)
        )

    def stack(self, dataset: str) -> DataFrame:
        """Return the current state of one of the three vault tables, including ``STORED_AT``."""
        input_df = self._given(dataset).select("*", _null_stored_at())
        if not (names := self._stored_names(dataset)):
            return input_df
        stored_df = stack(
            {name: self.warehouse.read(dataset, name) for name in names}, "datastore"
        )
        return union_all([input_df.where(~is_datastore(*names)), stored_df]).select(
            *input_df.columns
        )

    def table_as_found(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for jobs that discover columns at run time."""
        return self.spark.read.parquet(self._files_of(name).path)

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema; its files need not exist."""
        return empty_table(self.spark, StructType.fromDDL(SCHEMAS[name]))

    def vault(self, datastore: str) -> DataFrame:
        """Read one hub, link or satellite, selecting only the columns it uses."""
        return self.versions(datastore).drop(STORED_AT)

    def versions(self, datastore: str) -> DataFrame:
        """Like ``vault``, but include all columns of ``STORED_CONTROL_COLUMNS.version_order``."""
        dataset = get_dataset_name("vault", datastore)
        if datastore in self._stored_names(dataset):
            return self.warehouse.read(dataset, datastore).select(
                *get_datastore_columns(datastore), STORED_AT
            )
        return (
            self._given(dataset)
            .where(is_datastore(datastore))
            .select(*get_datastore_columns(datastore), _null_stored_at())
        )

    def staged(self, datastore: str) -> DataFrame:
        """Read the staged batch for one hub, link or satellite, selecting only the columns it uses."""
        staged_df = self._given(get_dataset_name("staged", datastore))
        return staged_df.where(is_datastore(datastore)).select(
            *get_datastore_columns(datastore)
        )

    def families(self, *names: str) -> DataFrame:
        """Union the named vault families (``hub``, ``link`` or ``sat``), adding a ``family`` discriminator column."""
        return stack({name: self.table(f"vault_{name}s") for name in names}, "family")

    def matchable(self, name: str) -> DataFrame:
        """Read a unioned satellite table with all ``MATCH_KEYS``. ``slot`` is 0 except in the multi-active satellite."""
        slot = when(
            is_datastore(MULTI_ACTIVE_SATELLITE), col("ax_sub_sequence")
        ).otherwise(0)
        return self.table(name).withColumn("slot", slot)

    def stacks(
        self,
        datasets: Iterable[str],
        unused_columns: Mapping[str, set[str]] = UNUSED_COLUMNS,
    ) -> StackedTables:
        """Read staged or vault tables from the data directory, adding the columns they have in the warehouse."""

        def read_with_audit_columns(dataset: str) -> DataFrame:
            date_columns = dict.fromkeys(
                SNAPSHOT_DATES if dataset.endswith("_sats") else (),
                lit(None).cast("date"),
            )
            stored_at = _null_stored_at() if dataset in DATASTORES else self.started
            return self.table_as_found(dataset).withColumns(
                {STORED_AT: stored_at, **date_columns}
            )

        return StackedTables(
            dict(
                zip(
                    datasets,
                    run_in_parallel(self.spark, read_with_audit_columns, datasets),
                )
            ),
            "datastore",
            unused_columns,
        )

    def stored_tables(
        self,
        dataset: str,
        names: Iterable[str] | None = None,
        stacked_tables: StackedTables | None = None,
    ) -> dict[str, StoredTable]:
        """Return the warehouse tables for the named datastores (default: all), initialising any that are missing."""
        if names is None:
            input_names = self._given(dataset).agg(collect_set("datastore")).first()[0]
            names = sorted(
                {*DATASTORES[dataset], *self._stored_names(dataset), *input_names}
            )
        partitioning = (
            STORED_CONTROL_COLUMNS.satellite_partitioning
            if dataset == "vault_sats"
            else STORED_CONTROL_COLUMNS.register_partitioning
        )
        return self.warehouse.unstack(
            stacked_tables or self.stacks([dataset]), dataset, names, partitioning
        )

    def stored(self, datastore: str) -> StoredTable:
        """Return the warehouse table for one hub, link or satellite."""
        return self.stored_tables(get_dataset_name("vault", datastore), [datastore])[
            datastore
        ]

    def for_each(
        self,
        tables: Mapping[str, StoredTable],
        job: Callable[[str, StoredTable], DataFrame],
    ) -> DataFrame:
        """Run ``job(name, table)`` on the tables in parallel and union the results, tagged by ``datastore``."""
        results = run_in_parallel(
            self.spark, lambda name: job(name, tables[name]), tables
        )
        return stack(dict(zip(tables, results)), "datastore")

    def stamped(self, df: DataFrame, table: StoredTable) -> DataFrame:
        """Prepare rows for insertion: set ``STORED_AT`` to the job's start time and add missing columns as nulls."""
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in table.schema
            if field.name not in df.columns
        }
        return df.withColumns(missing_columns | {STORED_AT: self.started})

    def add_to_hubs(self, df: DataFrame) -> DataFrame:
        """Append each row to the hub named in its ``datastore`` column and return the inserted rows."""
        checkpoint = Checkpoint(df, hubs=collect_set("datastore"))

        def append_to_hub(name: str, hub: StoredTable) -> DataFrame:
            previous_version = hub.version
            hub.append(
                self.stamped(
                    checkpoint.rows.where(is_datastore(name)).drop("datastore"), hub
                )
            )
            return hub.added_since(previous_version)

        return self.for_each(
            self.stored_tables(
                "vault_hubs", checkpoint.measures["hubs"] or DATASTORES["vault_hubs"]
            ),
            append_to_hub,
        )

    def record(self, report: FlowReport) -> FlowReport:
        """Append a run's outcomes and counts to the ``reports/loads`` table."""
        self.warehouse.table("reports", "loads").append(
            report.to_frame(self.spark).withColumn(STORED_AT, self.started)
        )
        return report

    def _given(self, name: str) -> DataFrame:
        """Read a table from the data directory. The DataFrame is memoised so its files are listed only once."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self._files_of(name).path
            )
        return self._tables[name]

    def _stored_names(self, dataset: str) -> list[str]:
        has_warehouse = self._out_dir or "warehouse" in vars(self)
        return (
            self.warehouse.names(dataset)
            if has_warehouse and dataset in DATASTORES
            else []
        )

    def _files_of(self, name: str) -> Folder:
        return self._data / f"{name}.parquet"


def _null_stored_at() -> Column:
    return lit(None).cast("timestamp").alias(STORED_AT)


def get_dataset_name(layer: str, datastore: str) -> str:
    """Return the name of the ``staged`` or ``vault`` table that contains a hub, link or satellite."""
    return f"{layer}_{_FAMILIES[datastore.partition('_')[0]]}"


def is_datastore(*names: str) -> Column:
    """Return a predicate matching the rows of a unioned table that belong to any of the named datastores."""
    return col("datastore").isin(*names)


def get_datastore_columns(datastore: str) -> list[str]:
    """Return the columns used by a hub, link or satellite."""
    if datastore not in SATELLITES:
        return [
            "record_id",
            HASH_KEY,
            "ai_src_system",
            "load_ts",
            *LINKS.get(datastore, ["business_key"]),
        ]
    keys = (
        [HASH_KEY, "ax_sub_sequence"]
        if datastore == MULTI_ACTIVE_SATELLITE
        else [HASH_KEY]
    )
    return [
        "record_id",
        *keys,
        "ah_checksum",
        "ai_current_flag",
        "load_ts",
        *SATELLITES[datastore].payload,
    ]
