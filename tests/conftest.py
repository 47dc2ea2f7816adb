import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))


@pytest.fixture(scope="session")
def spark():
    from cellcast import session

    s = (session.builder("local[4]", shuffle_partitions=4)
         .config("spark.driver.memory", "4g").getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellcast-test-ckpt-"))
    s.conf.set(session.OUTPUT_ROOT_CONF, tempfile.mkdtemp(prefix="cellcast-test-out-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def smallest(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


LOAD_TS = dt.datetime(2024, 2, 1, 0, 0, 0)

# A nine-row region: dates, slots, weekdays, cells, districts, humidity,
# temperature, score and count. The span is nine days, so rows 1-3 are history.
GOLDEN_ROWS = [
    ("20240101", 9, "Mon", 1, 10, 40.0, 5.0, 10.0, 1),
    ("20240102", 10, "Tue", 1, 10, 50.0, 5.0, 20.0, 8),
    ("20240104", 9, "Thu", 2, 10, 40.0, 6.0, 30.0, 0),
    ("20240105", 11, "Fri", 1, 10, None, 7.0, 40.0, 4),
    ("20240108", 9, "Mon", 1, 10, 40.0, 5.0, 60.0, 3),
    ("20240109", 12, "Tue", 1, 10, 50.0, 7.0, 50.0, 2),
    ("20240110", 10, "Wed", 1, 10, 50.0, 7.0, 30.0, 6),
    ("20240110", 9, "Wed", 3, 10, 40.0, 6.0, 70.0, 5),
    ("20240110", 9, "Wed", 4, 20, 40.0, 6.0, 80.0, 7),
]


def golden_frame(spark, rows=None):
    from cellcast.sources.observations import OBSERVATION_SCHEMA

    rows = GOLDEN_ROWS if rows is None else rows
    data = [(1, "Golden", admd, cell, de, tm, day, hd, atp, scr, cnt, LOAD_TS)
            for de, tm, day, cell, admd, hd, atp, scr, cnt in rows]
    return spark.createDataFrame(data, OBSERVATION_SCHEMA)
