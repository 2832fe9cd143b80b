from __future__ import annotations

import os
from pathlib import Path

import pytest

from canteiro.session import build_session, session_settings
from canteiro.sources.store import Store
from tests import awkward_tables

# Disable auto-broadcast so small inputs use shuffle joins like large ones, with a non-default ANSI mode and time zone.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"),
        sample_dir,
        awkward_tables.generate_tables(seed=1),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"),
        sample_dir,
        dict.fromkeys(awkward_tables.TABLE_NAMES, []),
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample tables with default settings, then the edge-case tables with large-data settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
