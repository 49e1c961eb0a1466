import os
from pathlib import Path

import pytest

from tapemill.operators.distribution import (
    MAX_BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
)
from tapemill.operators.ordered import MIN_HOT_ROWS_SETTING
from tapemill.session import build_session
from tests.odd_tables import ALL_KINDS, write_edge_case_tables
from tests.rows import write_table


@pytest.fixture(scope="session")
def spark():
    # An unusual UTC offset exposes any result that depends on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the query plans used for large lookup tables."""
    settings = (MAX_BROADCAST_BYTES_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for setting in settings:
        spark.conf.set(setting, "-1")
    yield
    for setting in settings:
        spark.conf.unset(setting)


@pytest.fixture
def fixed_plans(spark):
    """Disable adaptive query execution so that it neither coalesces small partitions nor splits skewed ones."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.fixture
def sliced(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code path."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set(MIN_HOT_ROWS_SETTING, "4")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.fixture
def small_tasks(spark):
    """Target 1,000 rows per task so that small inputs need more tasks than the session has shuffle partitions."""
    spark.conf.set(ROWS_PER_TASK_SETTING, "1000")
    yield
    spark.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def whole_and_sliced(request):
    if request.param == "sliced":
        request.getfixturevalue("sliced")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for kind in ALL_KINDS:
        write_table(data_dir, kind, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample", "odd"])
def any_folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")
