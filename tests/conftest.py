"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from threadmood.scoring.scorer import Scorer
from threadmood.session import build_session
from threadmood.sources.files import Location

# The tests compile thousands of tiny plans, which run best with the C1 JIT tier and a small heap.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn300m"
)

# Shrinking is too expensive: each example is a full batch of rows and runs several Spark jobs.
settings.register_profile(
    "spark",
    max_examples=5,
    phases=[Phase.generate],
    derandomize=True,
    deadline=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def appending_remote(spark: SparkSession, tmp_path: Path) -> str:
    """Return a URI for ``tmp_path`` on an HDFS-like filesystem: appendable, not locally mounted."""
    mount_table = f"appending{abs(hash(tmp_path))}"
    uri = f"viewfs://{mount_table}/data"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    # Hadoop's checksummed local filesystem cannot append. ViewFs caches the filesystem it first
    # opens, so the override is only needed for the first access.
    hadoop_conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    try:
        assert Location(spark.sparkContext, uri).is_folder()
    finally:
        hadoop_conf.unset("fs.file.impl")
    return uri


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of tables with a few thousand typical rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Directory of tables ten times the sample size, for estimates that need more rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables with edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def scorer(spark: SparkSession, odd_dir: str) -> Scorer:
    """Scorer with all three models, loaded from the ``odd_tables`` word lists."""
    return Scorer.load(spark, odd_dir)
