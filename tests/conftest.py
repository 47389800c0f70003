import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from cuspide.session import build_session
from cuspide.sources.schemas import SOURCES


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="cuspide-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_sources(spark, folder, tables):
    """Write the given source tables (name -> list of row dicts) and empty ones for the rest."""
    for name, schema in SOURCES.items():
        rows = tables.get(name, [])
        records = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(records, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


def money(text):
    return Decimal(text)
