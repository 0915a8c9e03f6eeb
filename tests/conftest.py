import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="caudal-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def landing(spark, files):
    """A landing-folder DataFrame from (path, text or bytes, day) triples."""
    import datetime as dt

    rows = []
    for i, (path, body, day) in enumerate(files):
        content = body.encode("utf-8") if isinstance(body, str) else body
        stamp = dt.datetime(2026, 2, day, 6, 0, tzinfo=dt.timezone.utc)
        rows.append((i + 1, path, stamp, len(content), bytearray(content)))
    return spark.createDataFrame(
        rows, "file_id bigint, path string, modification_time timestamp, length bigint, content binary"
    )


def message_log(spark, items):
    """A message-log DataFrame from (topic, text or bytes) pairs; offsets count from 0 per topic."""
    import datetime as dt

    rows = []
    seen = {}
    for topic, body in items:
        off = seen.get(topic, 0)
        seen[topic] = off + 1
        value = body.encode("utf-8") if isinstance(body, str) else body
        stamp = dt.datetime(2026, 2, 2, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=off)
        rows.append((topic, 0, off, stamp, None, bytearray(value), []))
    return spark.createDataFrame(
        rows,
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
        "headers array<struct<key:string,value:binary>>",
    )
