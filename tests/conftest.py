"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom.session import build_local_session
from strongroom.sources.warehouse import Warehouse
from tests.made_up_wallet import write_wallet
from tests.support import ALL_KEYS_HOT, configured

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        settings={
            # Two attempts per task, so that retries can be tested.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """The folder that holds the sample data in sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory) -> str:
    """Write a small synthetic wallet dataset with many nulls, duplicates, ties and conflicts."""
    return write_wallet(tmp_path_factory.mktemp("dirty"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a wallet dataset with load specifications but no rows."""
    return write_wallet(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl: str, *rows: tuple):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=[{}, ALL_KEYS_HOT], ids=["ordinary keys", "hot keys"])
def either_path(request, spark):
    """Run a test once with default settings and once with nearly every key treated as a hot key."""
    with configured(spark, request.param):
        yield
