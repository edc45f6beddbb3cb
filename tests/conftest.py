import os
from pathlib import Path

import pytest

from stakeline.session import build_session
from tests import awkward_tables
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def exported() -> str:
    """Return the path to the exported dataset at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return the path to a small synthetic dataset of ties, boundary values and unusual inputs."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Return the path to a dataset whose tables are all empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
