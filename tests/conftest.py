import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from milepost.operators.slices import MIN_HOT_ROWS_SETTING
from milepost.session import build_session, default_settings
from tests.odd_tables import generate_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "milepost-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one that has daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_rows(), [])
    )


@pytest.fixture
def hot_keys_cut(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that keys are split even in tables of a few hundred rows."""
    with default_settings(spark, {MIN_HOT_ROWS_SETTING: "8"}):
        yield


@pytest.fixture(params=["whole", "cut"])
def whole_or_cut(request: pytest.FixtureRequest) -> None:
    """Run a test with the default plan and again with hot-key splitting."""
    if request.param == "cut":
        request.getfixturevalue("hot_keys_cut")
