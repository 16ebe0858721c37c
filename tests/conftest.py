import os
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def D(text):
    return None if text is None else Decimal(text)


def ticks_df(spark, rows, market="BTC"):
    """Ticks (market_id, time_raw, price) from (time_raw, price-text) pairs."""
    return spark.createDataFrame(
        [(market, t, D(p)) for t, p in rows], "market_id string, time_raw bigint, price decimal(18,2)"
    )


# Ticks around day, week, month and year ends, a NULL open, and both New York
# clock changes (2024-03-10 spring forward, 2024-11-03 fall back).
EDGE_TICKS = [
    (1704085199999, "100.00"),
    (1704085200000, "101.00"),
    (1704128400000, "110.50"),
    (1704150000000, "95.25"),
    (1704171599999, "105.00"),
    (1706720400000, "120.00"),
    (1706806800000, None),
    (1706810400000, "130.00"),
    (1710053999999, "140.00"),
    (1710054000000, "141.00"),
    (1730611800000, "150.00"),
    (1730614500000, "151.00"),
    (1730615400000, "152.00"),
]
