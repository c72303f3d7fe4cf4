import os
from pathlib import Path

import pytest

from strikemart.session import get_session
from tests import awkward_market
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Test data is too small to benefit from large memory pages or the optimising JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a large, fractional-hour UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward_market.generate_tables()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_tables) -> str:
    """Return a directory of small input tables containing edge-case rows."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_tables)
