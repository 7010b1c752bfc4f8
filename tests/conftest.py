import os
from pathlib import Path

import pytest

from edgewise.plans.skew import HOT_ROWS_SETTING
from edgewise.session import build_session, scoped_settings
from tests import odd_tables, tiny_graph


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_dir):
    """Small edge-case tables with nulls, duplicates, ties, malformed values and hot keys."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(
        odd_tables.generate_tables(seed=1), output_dir, like=data_dir / "sf0.001"
    )
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_dir):
    """Empty tables with the same schemas as the edge-case tables."""
    output_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write(
        dict.fromkeys(odd_tables.generate_tables(seed=1), []),
        output_dir,
        data_dir / "sf0.001",
    )
    return output_dir


@pytest.fixture(scope="session")
def tiny(spark):
    return tiny_graph.graph(spark)


@pytest.fixture
def hot_keys_everywhere(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    with scoped_settings(spark, {HOT_ROWS_SETTING: 6}):
        yield
