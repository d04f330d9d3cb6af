from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from mercata.plans import commerce as K

LOAD_TS = dt.datetime(2024, 4, 1, 1, 0, 0)
LOAD_FILE = "s3a://landing-zone/test/batch_n000.csv"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("mercata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.local.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def bronze_frame(spark, entity: str, rows, ts=LOAD_TS, src=LOAD_FILE):
    """A bronze DataFrame of text rows, each with the same (or its own) lineage.

    A row may be a tuple of the data columns, or a (data tuple, ts, src) triple.
    """
    columns = K.CONTRACTS[entity].columns
    out = []
    for r in rows:
        if len(r) == 3 and isinstance(r[0], tuple):
            data, t, s = r
        else:
            data, t, s = r, ts, src
        assert len(data) == len(columns), (entity, data)
        out.append((*data, t, s))
    schema = ", ".join(f"{c} string" for c in columns) + ", _ingestion_timestamp timestamp, _source_file string"
    return spark.createDataFrame(out, schema)


class Bronze:
    """Bronze frames by entity, for ``Silver``."""

    def __init__(self, spark, tables: dict):
        self.frames = {e: bronze_frame(spark, e, rows) for e, rows in tables.items()}

    def __call__(self, entity: str):
        return self.frames[entity]
