"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import json
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from leadledger.session import build_session
from leadledger.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST, far from the CRM's, to expose any session time zone dependency.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset directory, which contains all source and stored tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data set sf0.01",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def plans_run(spark, tmp_path_factory) -> Iterator[Callable[[], list[str]]]:
    """Yield a function returning the physical plans the test has executed, including eager queries.

    Plans come from an event log, since Spark's status store can lose a finished query's plan.
    """
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = tmp_path_factory.mktemp("events")
    event_log_conf = sc.getConf()
    for name in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        event_log_conf.set(name, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "plans",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        event_log_conf,
    )

    def get_final_plans() -> list[str]:
        sc.listenerBus().waitUntilEmpty()
        *complete_lines, _ = (log_dir / "plans.inprogress").read_bytes().split(b"\n")
        events = map(json.loads, complete_lines)
        plan_key = "physicalPlanDescription"
        return list(
            {x["executionId"]: x[plan_key] for x in events if plan_key in x}.values()
        )

    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    yield get_final_plans
    sc.removeSparkListener(listener)
    listener.stop()


@pytest.fixture
def without_broadcasts(configure) -> None:
    """Disable automatic broadcast joins so small tables use the join strategies of large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
