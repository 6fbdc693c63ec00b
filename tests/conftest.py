import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="streamlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("streamlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="streamlens-case-")


# The eleven sample readings of the sensor feed, one line each.
SENSOR_SAMPLE = [
    "sensor_1, 1547718199, 35.8",
    "sensor_6, 1547718201, 15.4",
    "sensor_7, 1547718202, 6.72",
    "sensor_10, 1547718205, 38.1",
    "sensor_1, 1547718199, 32.7",
    "sensor_1, 1547718199, 25.9",
    "sensor_1, 1547718200, 25",
    "sensor_1, 1547718205, 22",
    "sensor_1, 1547718207, 24",
    "sensor_1, 1547718214, 21",
    "sensor_1, 1547718215, 20",
]

# The five sample lines of the word-count feed.
WORD_SAMPLE = ["hello world", "hello flink", "how are you", "fine thank you", "and you"]


def lines_frame(spark, values, start=1):
    """A reading_lines-shaped frame from raw values, line ids from ``start``."""
    rows = [(start + i, "landing/test.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")


def readings_frame(spark, rows):
    """Typed readings from (seq, id, timestamp, temperature) tuples."""
    typed = [(int(s), i, int(ts), float(t)) for s, i, ts, t in rows]
    return spark.createDataFrame(typed, "seq bigint, id string, timestamp bigint, temperature double")
