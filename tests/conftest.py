import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from duelframe.sources.tables import PACKET_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("duelframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def packet(game, seq, kind, entity=None, card=None, tags=(), block_type=None, choice_id=None, choice_type=None, source=None, options=None):
    """One packet row in the packet table's column order."""
    return (
        game,
        seq,
        kind,
        entity,
        card,
        [{"tag": t, "value": str(v)} for t, v in tags],
        block_type,
        choice_id,
        choice_type,
        source,
        options,
        datetime(2026, 3, 1, 12, 0, 0),
    )


def packets_df(spark, rows):
    return spark.createDataFrame(rows, PACKET_SCHEMA)
