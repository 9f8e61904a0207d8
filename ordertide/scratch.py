"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ordertide.session import default_settings, is_local
from ordertide.sources.files import Folder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Storage path of each DataFrame materialized by this module. Only these can be released.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_results_to_release: ContextVar[list[DataFrame]] = ContextVar("results_to_release")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path that is accessible to all executors."""
    return f"{_application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    _application_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    return _register_result(
        checkpointed_df,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )


def materialize_as_parquet(
    rows: DataFrame, prefix: str, cleanup_shuffle_files: bool = True
) -> DataFrame:
    """Materialize ``rows`` as Parquet, an alternative to :func:`materialize` for large batch results.

    Parquet allows column pruning on read. With ``cleanup_shuffle_files``, upstream shuffle files
    are deleted immediately instead of during a later garbage collection.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with (
        default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)
        if cleanup_shuffle_files
        else nullcontext()
    ):
        rows.write.parquet(path)
    return _register_result(spark.read.schema(rows.schema).parquet(path), path)


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` or :func:`materialize_as_parquet` results after last use."""
    for df in dfs:
        parent, _, name = _materialized_paths.pop(df).rpartition("/")
        Folder(df.sparkSession, parent).remove(name)


@contextmanager
def releasing() -> Iterator[Callable[[DataFrame], None]]:
    """Release all DataFrames materialized within the context on exit.

    Yields a function that excludes a given DataFrame from cleanup.
    """
    token = _results_to_release.set(tracked_dfs := [])
    try:
        yield tracked_dfs.remove
    finally:
        _results_to_release.reset(token)
        release(*(df for df in tracked_dfs if df in _materialized_paths))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within the context. Lineage is kept, so lost blocks are recomputed."""
    try:
        rows.persist().write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()


def _register_result(df: DataFrame, path: str) -> DataFrame:
    _materialized_paths[df] = path
    _results_to_release.get([]).append(df)
    return df


def _application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, initializing it if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        if not shared_dir and not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="ordertide-"))
    return sc.getCheckpointDir()
