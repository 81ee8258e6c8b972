import pytest

from smeltery.session import build_session, clone_session
from smeltery.warehouse.store import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import get_sample_folder, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled.

    This mimics the query plans of very large tables. The session time zone once skipped a calendar
    day, which helps expose date handling bugs.
    """
    return clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows):
    return write_snapshot(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.01")
