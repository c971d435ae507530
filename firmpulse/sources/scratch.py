"""Scratch storage for intermediate results that must survive executor loss.

Each application creates one directory under the shared ``spark.checkpoint.dir`` and
deletes it on exit.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from firmpulse.sources.filesystem import Location, TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = TemporaryFolder(
            Location(spark, get_checkpoint_dir(spark)), "firmpulse"
        )
        folder.remove_at_exit()
        _application_folders[app_id] = folder
    return _block_folder.get() or _application_folders[app_id]


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit, so long-running streams do not accumulate it."""
    with TemporaryFolder(_current_folder(spark), "block") as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the application or enclosing :func:`scratch_block` ends."""
    return f"{_current_folder(spark).path}/{uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for the job output ``name``, under ``output_dir`` if given or else in scratch space."""
    return f"{output_dir or scratch_path(spark)}/{name}"


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage, optionally in another ``session``.

    Unlike ``checkpoint()``, Parquet supports column pruning and gives the planner the actual
    size instead of an estimate that multiplies with every join in a loop.
    """
    return _write_table(df, scratch_path(df.sparkSession), session or df.sparkSession)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = scratch_path(spark)
    with scratch_block(spark):
        return _write_table(build_df(), path, spark)


def _write_table(df: DataFrame, path: str, read_session: SparkSession) -> DataFrame:
    """Write ``df`` and read it back, deleting shuffle files immediately instead of on JVM garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return read_session.read.schema(df.schema).parquet(path)
