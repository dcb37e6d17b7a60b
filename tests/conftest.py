import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import RATES, write_file
from tests.crowded_rows import generate_dense_rows
from tests.odd_rows import EDGE_CASE_ROWS
from tripflow.session import build_session
from tripflow.sources.tables import TABLE_SCHEMAS
from tripflow.sources.versioned import VersionedTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow two attempts per task to mimic task retries on a cluster.
    session = build_session("tripflow tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city(data_root) -> str:
    """Path to a dataset with enough rides to measure the accuracy of models and estimates."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_city(data_root, tmp_path_factory) -> str:
    """Path to a copy of the smallest dataset with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("odd_city")
    for name, schema in TABLE_SCHEMAS.items():
        rows = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        write_file(data_dir / f"{name}.parquet", rows + EDGE_CASE_ROWS[name], schema)
    return str(data_dir)


@pytest.fixture(scope="session")
def crowded_city(tmp_path_factory) -> str:
    """Path to a skewed dataset with many ties and hot keys."""
    data_dir = tmp_path_factory.mktemp("crowded_city")
    for name, rows in generate_dense_rows().items():
        write_file(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_city(tmp_path_factory) -> str:
    """Path to a dataset where every table is empty except the rate card, which always has three rows."""
    data_dir = tmp_path_factory.mktemp("empty_city")
    for name, schema in TABLE_SCHEMAS.items():
        write_file(
            data_dir / f"{name}.parquet", RATES if name == "rate_card" else [], schema
        )
    return str(data_dir)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"))
