import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from epitally.operators.lookups import MAX_BROADCAST_ROWS_SETTING
from epitally.operators.segments import MIN_SEGMENT_ROWS_SETTING
from epitally.queries.catalog import discover_queries
from epitally.session import build_session, session_settings
from tests.compare import sorted_rows
from tests.feeds import write_feed, write_dirty_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "epitally-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # The C2 JIT compiler is not worth its overhead for hundreds of tiny query plans.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Use a zone far from UTC with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample feeds sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_segments(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise skew handling."""
    with session_settings(spark, {MIN_SEGMENT_ROWS_SETTING: "3"}):
        yield


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins."""
    settings = {
        MAX_BROADCAST_ROWS_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def hostile_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_dirty_feed(tmp_path_factory.mktemp("hostile")))


@pytest.fixture(params=["sample", "hostile"])
def any_feed(request: pytest.FixtureRequest, data_root: Path, hostile_feed: str) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else hostile_feed


@pytest.fixture
def ask(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Run a named query on the given tables, select ``expressions`` and return the sorted rows."""

    def run_query(
        name: str, expressions: str, lake: Iterable[dict] = (), **tables: list[dict]
    ) -> list:
        feed_dir = write_feed(tmp_path, lake_reports=list(lake), **tables)
        return sorted_rows(
            discover_queries()[name](spark, str(feed_dir)).selectExpr(
                *expressions.split()
            )
        )

    return run_query
