import os

import pytest

from martwright.operators.sequences import HOT_KEY_ROWS_CONF
from martwright.session import open_session, overridden
from martwright.sources.warehouse import Warehouse
from tests.hostile_inputs import generate_adversarial_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a factory that writes a data directory from the rows given per table. All other tables are empty."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def large_data_settings():
    """Return Spark settings that force large-data code paths: no broadcast joins, and keys split across tasks."""
    return {
        HOT_KEY_ROWS_CONF: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@pytest.fixture
def as_if_large(spark, large_data_settings):
    with overridden(spark, large_data_settings):
        yield
