import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pacemark.operators.graphs import LINKS_PER_CHUNK_CONF
from pacemark.operators.skew import MIN_BLOCK_ROWS_CONF
from pacemark.operators.tiers import MAX_INLINE_RULES
from pacemark.settings import load_settings
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time, so that code that depends on the session time zone fails.
    spark_conf = {
        **load_settings().spark,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with lowered thresholds, so that small tables exercise the large-table code paths."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
        MIN_BLOCK_ROWS_CONF: 2,
        MAX_INLINE_RULES: 2,
        LINKS_PER_CHUNK_CONF: 20,
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
