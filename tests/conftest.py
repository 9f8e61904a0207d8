import os
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.builders import write_dataset


class TaskMetrics(NamedTuple):
    scanned_rows: int
    shuffled_rows: int
    shuffled_bytes: int


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone starts DST on 2024-03-10, to expose time zone dependence.

    Failed tasks are retried once to mimic a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=1g")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_data() -> str:
    """Return the path to the sample shop dataset: ten days of orders, three weeks of metrics."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small dataset of edge cases and return its path."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty and return its path."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop_data", "awkward", "no_data"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    previous_settings = []

    def set_config(key: str, value: object) -> None:
        previous_settings.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, str(value))

    yield set_config
    for key, previous_value in reversed(previous_settings):
        (
            spark.conf.unset(key)
            if previous_value is None
            else spark.conf.set(key, previous_value)
        )


@pytest.fixture
def tasks(spark):
    """Return a context manager whose list is filled on exit with metrics of the tasks run in it."""
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    @contextmanager
    def capture_task_metrics():
        start_stage_id, metrics = run_marker_stage(), []
        yield metrics
        for stage_id in range(start_stage_id + 1, run_marker_stage()):
            stage_tasks = context.statusStore().taskList(stage_id, 0, 1_000)
            for task_metrics in (
                stage_tasks.apply(i).taskMetrics().get()
                for i in range(stage_tasks.size())
            ):
                shuffle_read = task_metrics.shuffleReadMetrics()
                scanned_rows = task_metrics.inputMetrics().recordsRead()
                metrics.append(
                    TaskMetrics(
                        scanned_rows,
                        shuffle_read.recordsRead(),
                        shuffle_read.localBytesRead(),
                    )
                )

    return capture_task_metrics


@pytest.fixture
def crash():
    """Return a context manager that injects and expects a failure before or after a method runs."""

    @contextmanager
    def inject_failure(target_class: type, method_name: str, after_work: bool = False):
        original = getattr(target_class, method_name)

        def fail(*args, **kwargs):
            if after_work:
                original(*args, **kwargs)
            raise RuntimeError("simulated crash")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(target_class, method_name, fail)
            with pytest.raises(Exception, match="simulated crash"):
                yield

    return inject_failure
