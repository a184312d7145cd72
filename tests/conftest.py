import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.helpers import write_tables
from tickerloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    """SparkSession with a large UTC offset, to expose any dependence on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset of 50 tickers with seven years of history."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with ties, nulls, duplicates and extreme values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def data(tmp_path):
    """Factory that writes the given tables to a temporary data directory, leaving all other tables empty."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
