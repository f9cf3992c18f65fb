import os
import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from docloom.session import build_session
from docloom.sources.scratch import CHECKPOINT_DIR_KEY
from docloom.sources.store import Store
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # The test tables are too small for the JVM's optimizing compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Use all cores and retry each failed task once.
    session = build_session("docloom tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_source(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_source", "odd_source", "empty_source"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def store(spark, output) -> Store:
    return Store(spark, output)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def shuffles_of(
    spark, configure
) -> Callable[[Callable[[], object]], list[tuple[set[str], str]]]:
    """Run an action with automatic broadcast joins disabled, and return each shuffle's columns and partitioning."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def run_marker_query() -> int:
        spark.range(1).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def capture_shuffles(action: Callable[[], object]) -> list[tuple[set[str], str]]:
        start_id = run_marker_query()
        action()
        executions = map(
            status_store.execution, range(start_id + 1, run_marker_query())
        )
        plans = "\n".join(
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        )
        exchanges = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plans
        )
        return [
            (set(re.findall(r"(\w+)#", columns)), partitioning)
            for columns, partitioning in exchanges
        ]

    return capture_shuffles


@pytest.fixture
def rows_scanned(spark, configure) -> Callable[[Callable[[], object], str], int]:
    """Run an action, and count the rows its queries scan from Parquet paths that contain a given substring."""
    configure({"spark.sql.maxMetadataStringLength": "4000"})
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def count_scanned_rows(action: Callable[[], object], path: str) -> int:
        start_id, row_count = get_latest_execution_id(), 0
        action()
        for execution_id in range(start_id + 1, get_latest_execution_id() + 1):
            metric_values = dict(
                re.findall(
                    r"(\d+) -> ([\d,]+)(?:;|$)",
                    status_store.executionMetrics(execution_id).mkString(";"),
                )
            )
            for node in as_list(status_store.planGraph(execution_id).allNodes()):
                if node.name().startswith("Scan parquet") and path in node.desc():
                    (rows_metric,) = (
                        metric
                        for metric in as_list(node.metrics())
                        if metric.name().endswith("output rows")
                    )
                    row_count += int(
                        metric_values.pop(
                            str(rows_metric.accumulatorId()), "0"
                        ).replace(",", "")
                    )
        return row_count

    return count_scanned_rows
