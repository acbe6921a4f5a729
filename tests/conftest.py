import logging
import os
from pathlib import Path

import pytest

from jornada.session import build_session
from jornada.sources.outputs import Output
from jornada.sources.schemas import INPUT_SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", {"spark.sql.shuffle.partitions": "2", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the generated dataset with 100 territories."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small, hand-written tables that cover edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
    )


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from dictionaries, using the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(rows, INPUT_SCHEMAS[name])


@pytest.fixture
def reports(caplog):
    """Return a function that lists the metrics a job has logged so far, oldest first."""
    caplog.set_level(logging.INFO, logger="jornada")
    return lambda job_name: [
        record.figures
        for record in caplog.records
        if getattr(record, "job", None) == job_name
    ]
