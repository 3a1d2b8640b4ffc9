"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from callsheet.session import create_session_builder
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import LARGE_SCALE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.ui.retainedExecutions", "1")
        .config("spark.sql.maxPlanStringLength", "1000")
        # Results must not depend on the time zone, especially around DST transitions.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_at_scale(configure: Callable[[str, object], None]) -> None:
    for setting in LARGE_SCALE_SETTINGS.items():
        configure(*setting)


@pytest.fixture
def plan_of(configure, capsys) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's full physical plan as text."""
    configure("spark.sql.maxPlanStringLength", 10**7)

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
