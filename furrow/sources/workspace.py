"""Scratch space in the cluster's shared folder, `spark.checkpoint.dir`."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from furrow.sources.files import resolve_hadoop_path

log = logging.getLogger(__name__)

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setup_lock = threading.Lock()
# Per-session stack of previous shuffle cleanup settings, with one entry per active override.
_cleanup_to_restore: dict[SparkSession, list[str]] = {}
_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set it as the checkpoint directory if none is set.

    If no folder is configured, only local mode falls back to a temporary one, which is deleted on application exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_SETTING} to a folder that all executors can read and write"
                )
            folder = tempfile.mkdtemp(prefix="furrow-")
            _remove_at_exit(spark, folder)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output folder: `out_dir` if given, otherwise a unique path under the shared folder."""
    folder = (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )
    log.info("writing to %s", folder)
    return folder


def stage(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize `rows` to a new scratch table and return a DataFrame that reads from it.

    This truncates the lineage, and the data survives executor loss. The table is deleted when the enclosing
    `scratch_scope` exits, or on application exit if there is no scope.
    """
    staged_df, path = _write_scratch_table(rows, partition_by, compression)
    _schedule_removal(rows.sparkSession, path)
    return staged_df


def staged_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step DataFrame transformation to limit its disk usage.

    The result is staged. Shuffle files are deleted as soon as each step completes, and intermediate scratch tables are
    deleted when the function exits.
    """

    @wraps(steps)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = rows.sparkSession
        with scratch_scope(spark), _eager_shuffle_cleanup(spark):
            staged_df, path = _write_scratch_table(steps(rows, *args, **kwargs))
        _schedule_removal(spark, path)
        return staged_df

    return wrapper


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread staged within the block, so they do not accumulate in loops."""
    paths: list[str] = []
    token = _staged_in_scope.set(paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. Concurrent jobs share the session setting, so only the last to exit restores it."""
    with _setup_lock:
        previous_values = _cleanup_to_restore.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _setup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_values.pop())
            if not previous_values:
                del _cleanup_to_restore[spark]


def _write_scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> tuple[DataFrame, str]:
    path = f"{get_shared_folder(rows.sparkSession)}/staged-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def _schedule_removal(spark: SparkSession, path: str) -> None:
    if (scoped_paths := _staged_in_scope.get(None)) is not None:
        scoped_paths.append(path)
    else:
        _remove_at_exit(spark, path)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
