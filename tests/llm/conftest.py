import tempfile

import pytest

from cuspide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="corpus-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def documents(spark):
    """Make documents from texts, numbered from 0, with columns whose names clash with the operators' own."""

    def make(texts):
        rows = [(k, text, "x", k) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, found string, n_lines long")

    return make
