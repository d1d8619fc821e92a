"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from afterbill.storage.files import Folder

_CLEANUP_CALLBACKS: ContextVar[list[Callable[[], None]]] = ContextVar("removals")


def new_shared_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then uses the temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{checkpoint_dir or tempfile.gettempdir()}/afterbill-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application or enclosing ``scratch_scope`` exits."""
    path = new_shared_path(spark)
    _CLEANUP_CALLBACKS.get([]).append(Folder(spark, path).create_temporary())
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    callbacks = []
    token = _CLEANUP_CALLBACKS.set(callbacks)
    try:
        yield
    finally:
        _CLEANUP_CALLBACKS.reset(token)
        for cleanup in callbacks:
            cleanup()


def write_table(rows: DataFrame, path: str, folder_per: str | None = None) -> DataFrame:
    """Write a new Parquet table, optionally partitioned by ``folder_per``, and return a DataFrame that reads it."""
    rows.write.parquet(path, partitionBy=folder_per)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, folder_per: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage to truncate its lineage and avoid recomputation on reuse."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", folder_per
    )
