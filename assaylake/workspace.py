"""Materialize intermediate tables in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from assaylake.sources.filesystem import FileSystem

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_local_folder_lock = threading.Lock()
_materialized: dict[str, FileSystem] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar("made_on_the_way")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted when the process exits.
    """
    configured_folder = spark.conf.get(SHARED_FOLDER_KEY, None)
    if configured_folder:
        return configured_folder
    sc = spark.sparkContext
    with _local_folder_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="assaylake-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
            sc.setCheckpointDir(Path(folder).as_uri())
        return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_folder = f"assaylake-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark).rstrip('/')}/{app_folder}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and return a DataFrame backed by the written files.

    This truncates the lineage. Unlike a checkpoint, it allows downstream column pruning and gives
    the planner accurate size statistics. An already materialized DataFrame is returned unchanged.
    """
    if is_materialized(df):
        return df
    spark = df.sparkSession
    location = new_temp_path(spark, "table")
    df.write.parquet(location)
    _materialized[location] = FileSystem(spark, location)
    materialized_df = spark.read.schema(df.schema).parquet(location)
    _materialized_paths[materialized_df] = location
    _intermediate_tables.get([]).append(materialized_df)
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` came from ``materialize`` and can be reread without recomputation."""
    return df in _materialized_paths


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        location = _materialized_paths.pop(table, None)
        if location in _materialized:
            _materialized.pop(location).delete_folder(location)


def materialize_and_release(earlier: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize ``df``, then release ``earlier``, the result of the previous iteration."""
    materialized_df = materialize(df)
    release(earlier)
    return materialized_df


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and release the intermediate tables that it materialized."""
    created_tables: list[DataFrame] = []
    token = _intermediate_tables.set(created_tables)
    try:
        result = materialize(compute())
    finally:
        _intermediate_tables.reset(token)
    release(*(table for table in created_tables if table is not result))
    _intermediate_tables.get([]).extend(
        table for table in created_tables if table is result
    )
    return result


def discard_intermediate_tables() -> None:
    """Delete only the tables that ``materialize`` has written in this process.

    This runs automatically at exit. A long-running process can call it earlier, but must first write
    any results it still needs, since they are evaluated lazily and read from these tables.
    """
    while _materialized:
        location, fs = _materialized.popitem()
        fs.delete_folder(location)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Wait for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@atexit.register
def _discard_at_exit() -> None:
    # The Spark JVM may already have stopped, in which case the tables cannot be deleted.
    with suppress(Py4JError, OSError):
        discard_intermediate_tables()
