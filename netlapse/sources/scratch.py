"""Scratch storage for intermediate results, in a directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from netlapse.errors import InputError
from netlapse.session import configured
from netlapse.sources.paths import SharedPath

# Clean up a query's shuffle files when it ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_step_folders: ContextVar[list[SharedPath] | None] = ContextVar(
    "step_folders", default=None
)
_materialized: WeakSet[DataFrame] = WeakSet()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Where it is unset, only a local session gets a temporary folder: on a cluster the executors
    could not see one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="netlapse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage once and return a DataFrame backed by those files.

    Unlike a cache, the files survive executor loss and give the optimizer accurate size
    statistics. They are deleted when the enclosing `step` ends, or otherwise on application exit.
    """
    return df if df in _materialized else _write_and_reload(df, _step_folders.get())


def materialize_step(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables."""
    parent_folders = _step_folders.get()
    with step():
        return _write_and_reload(compute(), parent_folders)


@contextmanager
def step() -> Iterator[None]:
    """Delete data materialized within the block on exit, to limit disk usage in long jobs."""
    folders: list[SharedPath] = []
    token = _step_folders.set(folders)
    try:
        yield
    finally:
        _step_folders.reset(token)
        for folder in folders:
            folder.remove()


def _write_and_reload(
    df: DataFrame, step_folders: list[SharedPath] | None
) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "intermediate")
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_NO_SUCCESS_FILE).parquet(path)
    if step_folders is None:
        SharedPath(spark, path).remove_on_exit()
    else:
        step_folders.append(SharedPath(spark, path))
    df = spark.read.schema(df.schema).parquet(path)
    _materialized.add(df)
    return df
