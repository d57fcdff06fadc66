import os
from pathlib import Path

import pytest

from giftatlas.session import build_session
from giftatlas.tuning import HOT_KEY_ROWS, SMALL_TABLE_BYTES, overridden
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import InputTables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans by disabling broadcast joins and lowering the hot key threshold."""
    with overridden(
        spark,
        {
            SMALL_TABLE_BYTES.name: 0,
            HOT_KEY_ROWS.name: 8,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


def load_sample_tables(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return InputTables(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small():
    return load_sample_tables("sf0.01")


@pytest.fixture(scope="session")
def medium():
    return load_sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward"])
def tables(request):
    """Run a test on the sample tables, then on the edge-case tables with large-table query plans."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
