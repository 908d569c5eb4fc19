import os
from pathlib import Path

import pytest

from changelake.operators.timeline import HOT_KEY_ROWS_CONF
from changelake.session import build_session
from changelake.sources.warehouse import Warehouse
from tests.odd_shop import generate_edge_case_tables
from tests.support import SMALL_HOT_KEY_ROWS, settings, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST transition in the data's date range, to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # On tables this small the C2 JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shop_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, output) -> Warehouse:
    return Warehouse(spark, output)


@pytest.fixture
def small_hot_keys(spark):
    """Treat keys with more than 12 rows as hot, so small tables exercise both the skew-handling and regular paths."""
    with settings(spark, {HOT_KEY_ROWS_CONF: SMALL_HOT_KEY_ROWS}):
        yield
