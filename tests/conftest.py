"""Fixtures for a shared Spark session and an empty landing zone, catalog and warehouse per test."""

import pytest

from tallydock.session import build_session
from tallydock.sinks.warehouse import Warehouse
from tallydock.sources.catalog import Catalog
from tallydock.sources.landing import LandingZone
from tallydock.workspace import unique_name
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "managed"),
        "spark.driver.memory": "4g",
        # Tests run many short jobs, which finish before the JVM's C2 JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing zone"))


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "catalog"), unique_name("catalog"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"), unique_name("warehouse"))
