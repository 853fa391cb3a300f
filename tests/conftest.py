from __future__ import annotations

import inspect
import os
from functools import cache
from pathlib import Path

import pytest

from rollbook.plans import literal_table
from rollbook.session import build_session
from rollbook.storage import Outputs
from tests.builders import write_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    session = build_session(
        "rollbook-tests", "local[4,2]", conf
    )  # Retry a failed task once
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough(data_root, tmp_path_factory) -> str:
    """Copy the small dataset, adding nulls, duplicates, edge-case text and skew (a third of rows on one ID)."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def run(spark, rough, tmp_path_factory):
    """Run a job on the dirty dataset once per session and return its result and outputs."""

    @cache
    def run_job(job):
        if "output_dir" not in inspect.signature(job).parameters:
            return job(spark, rough), None
        output_dir = str(tmp_path_factory.mktemp(job.__name__))
        return job(spark, rough, output_dir), Outputs(spark, output_dir, job.__name__)

    return run_job


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: literal_table(spark, rows, schema)


@pytest.fixture
def made_up(data_root, tmp_path):
    """Write a synthetic dataset whose tables contain only the given rows."""
    return lambda **tables: write_tables(data_root / "sf0.001", tmp_path, **tables)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
