from __future__ import annotations

import os

import pytest

from sectorwise.plans.fitting import fit_level_model
from sectorwise.runtime import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a small sample of the stored tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to synthetic tables consisting mostly of edge-case rows."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def odd_model(spark, odd_dir, tmp_path_factory) -> str:
    """Path to a level model fitted on the edge-case labeled table."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    fit_level_model(spark, odd_dir).save(model_dir)
    return model_dir
