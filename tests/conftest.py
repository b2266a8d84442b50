from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from edgewright.runtime import skew
from edgewright.session import build_session
from edgewright.sources.tables import TableFolder
from tests.awkward_tables import write_edge_case_tables
from tests.support import data_folder, find_shuffled_scans


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "3g",
        # The suite's thousands of tiny jobs run fastest when they reuse a small amount of memory.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms1g -Xmn600m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use Spark's default, which applies when jobs run in sessions not built by this library.
        "spark.sql.unionOutputPartitioning": "true",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("edgewright-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_at_scale(configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-table code paths: no auto-broadcast, no partition coalescing, salted keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "NEGLIGIBLE_BYTES", 0)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(skew, "PAIRS_PER_CELL", 20)


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> list[list[str]]:
    """Capture the shuffled file scans in the query plan of each Parquet write during the test."""
    shuffled_scans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffled_scans.append(find_shuffled_scans(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffled_scans


@pytest.fixture
def saved(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture each DataFrame written to Parquet during the test, for query plan inspection."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> TableFolder:
    """Return sample tables large enough to evaluate a model or an estimate."""
    return TableFolder(spark, data_folder("sf0.01"))


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> TableFolder:
    """Return the smallest sample tables, extended with edge-case rows for every rule."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_folder("sf0.001"), folder)
    return TableFolder(spark, str(folder))
