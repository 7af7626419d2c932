"""Shared fixtures for the Spark session, source datasets and warehouses."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from beanmart.jobs.run import run_warehouse
from beanmart.runtime import CHECKPOINT_SETTING
from beanmart.session import build_session
from beanmart.sources.raw import SourceFolder
from beanmart.warehouse.store import Warehouse
from tests import samples

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.stage.maxConsecutiveAttempts": "30",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield ``configure(name, value)``, which overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the generated datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_sources(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def tidy_sources(tmp_path_factory) -> str:
    return samples.write(samples.build_clean_sample(), tmp_path_factory.mktemp("tidy"))


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory) -> str:
    return samples.write(samples.build_dirty_sample(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory) -> str:
    return samples.write(samples.Sample(), tmp_path_factory.mktemp("empty"))


def _build_test_warehouse(spark, source_dir: str, warehouse_dir: Path) -> str:
    run_warehouse(
        SourceFolder(spark, source_dir),
        Warehouse(spark, str(warehouse_dir)),
        run_id="first",
    )
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def tidy_warehouse(spark, tidy_sources, tmp_path_factory) -> str:
    return _build_test_warehouse(
        spark, tidy_sources, tmp_path_factory.mktemp("tidy_warehouse")
    )


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_sources, tmp_path_factory) -> str:
    return _build_test_warehouse(
        spark, odd_sources, tmp_path_factory.mktemp("odd_warehouse")
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def filled(spark, tidy_warehouse, tmp_path) -> Warehouse:
    """Return a per-test copy of the warehouse built from the clean sample. Safe to modify."""
    return Warehouse(spark, str(shutil.copytree(tidy_warehouse, tmp_path / "filled")))
