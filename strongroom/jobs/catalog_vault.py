"""Wallet satellites stored as Spark catalog tables, for teams that manage their vault in the catalog."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import trunc

from strongroom.errors import AmbiguousBatchError
from strongroom.functions.times import date_of
from strongroom.jobs.wallet import HASH_KEY, Wallet
from strongroom.plans.flow import LoadResult
from strongroom.plans.loads import LoadCounts, load_table
from strongroom.plans.specs import LoadSpec
from strongroom.sources.files import ManagedFolder, hashed_name
from strongroom.sources.scratch import new_scratch_folder

log = logging.getLogger(__name__)

CATALOG_FOLDER = "_catalog"
LOAD_MONTH = "load_month"


class CatalogVault:
    """Catalog-backed vault with one database per warehouse, reused across runs while it remains in the catalog."""

    def __init__(self, wallet: Wallet):
        self.wallet, self.spark = wallet, wallet.spark
        self.database = f"vault_{hashed_name(wallet.warehouse.root.uri)}"
        database_dir = ManagedFolder(wallet.warehouse.root / CATALOG_FOLDER, "database")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :folder",
            {"folder": database_dir.uri},
        )

    def create(
        self, name: str, configure_writer: Callable[[DataFrameWriter], DataFrameWriter]
    ) -> None:
        """Copy a satellite into a catalog table if the table does not already exist."""
        writer = (
            _with_load_month(self.wallet.vault(name))
            .write.format("parquet")
            .mode("ignore")
        )
        configure_writer(writer).saveAsTable(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def load(self, name: str, batch_df: DataFrame) -> LoadResult:
        """Load a batch via a staging table. An ambiguous batch returns a ``refused`` result instead of raising."""
        spec = LoadSpec(tgt_datastore_nm=name)
        staging_table = f"staged_{name}"
        staging_dir = new_scratch_folder(self.spark, "staged")
        _with_load_month(batch_df).write.saveAsTable(
            f"{self.database}.{staging_table}", "parquet", path=staging_dir.uri
        )
        try:
            counts = load_table(
                self.spark,
                project_id=self.spark.catalog.currentCatalog(),
                src_dataset_nm=self.database,
                src_datastore_nm=staging_table,
                src_datastore_hashkey_nm=HASH_KEY,
                tgt_dataset_nm=self.database,
                tgt_datastore_nm=name,
                tgt_datastore_hashkey_nm=HASH_KEY,
                table_type="SAT",
            )
        except AmbiguousBatchError as error:
            log.warning("%s was refused: %s", name, error)
            return LoadResult(spec, "refused", LoadCounts(), str(error))
        finally:
            self.spark.sql(f"DROP TABLE {self.database}.{staging_table}")
            staging_dir.remove()
        return LoadResult(spec, "loaded", counts)


def _with_load_month(df: DataFrame) -> DataFrame:
    return df.withColumn(LOAD_MONTH, trunc(date_of("load_ts"), "month"))
