"""Tests that job results are unaffected by task retries and the loss of cached blocks."""

import pytest
from pyspark import TaskContext
from ordertide.queries.catalog import all_queries
from ordertide.scratch import materialize, new_scratch_path
from ordertide.sources.dataset import Dataset
from ordertide.sources.log import ARCHIVE
from ordertide.sources.table import DailyTable
from tests.builders import values


def fail_first_attempt(df):
    """Return the same rows, failing each task's first attempt after it has emitted all its rows."""

    def passthrough(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of an executor")

    return df.repartition(3).mapInArrow(passthrough, df.schema)


def test_failed_attempt_files_are_not_committed(spark, tmp_path, awkward):
    records_df = Dataset(spark, awkward).read("order_log")
    archive = DailyTable(spark, str(tmp_path), ARCHIVE)
    archive.append(fail_first_attempt(records_df))
    assert values(archive.read()) == values(records_df)


@pytest.mark.parametrize(
    "name", ["metrics_stream_closed_windows", "robust_order_value"]
)
def test_queries_leave_no_persisted_rdds(spark, awkward, name):
    result_df = all_queries()[name](spark, awkward)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert result_df.count() > 0


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert spark.conf.get("spark.checkpoint.dir", "") in checkpoint_dir
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()
