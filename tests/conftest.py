import datetime as dt
import os
import tempfile

import pytest

from wordmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Tests run in local mode, so a fresh local folder stands in for the cluster's checkpoint folder.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wordmill-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wordmill-case-")


def ts(day: int, hour: int = 0) -> dt.datetime:
    """A UTC instant in September 2026 (made-up times for hand-built feeds)."""
    return dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc)


LINES_DDL = "path string, offset bigint, text string, modified_at timestamp"
EVENTS_DDL = "event_id bigint, path string, action string, modified_at timestamp, seen_at timestamp, size_bytes bigint, lang string"
DOCS_DDL = "doc_id string, text string"


@pytest.fixture()
def small_corpus(spark):
    """The four-document corpus worked out by hand: a, b (two lines), c (spaces) and d (null)."""
    rows = [
        ("a", "The cat, the CAT; the dog."),
        ("b", "The dog's bone"),
        ("b", "foo_bar café 42"),
        ("c", "   "),
        ("d", None),
    ]
    return spark.createDataFrame(rows, DOCS_DDL)
