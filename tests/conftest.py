import os

import pytest

from tests.compare import open_duckdb
from tests.made_up import fuzz_catalog_tables, fuzz_series_tables, write_tables
from tests.plain import with_xlsx_cells
from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use an unusual UTC offset to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("needs the sample data folders in $TEST_DATA_DIR")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **fuzz_series_tables(), **fuzz_catalog_tables()
    )


@pytest.fixture(params=["data_dir", "odd_dir"], ids=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    return with_xlsx_cells(open_duckdb(data_dir))
