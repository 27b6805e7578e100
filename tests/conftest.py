import os
import uuid
from pathlib import Path

import pytest

from mintcurve.jobs.warehouse import Warehouse
from mintcurve.runtime import build_session
from mintcurve.sources.landing import Landing
from tests.awkward_market import make_edge_case_market
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.brute_force", "tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with a large UTC offset and daylight saving time to expose time zone bugs.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("mintcurve-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic market dataset of about 100,000 prices."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge-case market dataset and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_market())


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
