"""Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from attrhouse.sources.files import literal_path
from attrhouse.sources.parquet import write_parquet

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily feed has hundreds of slice directories; one task each costs more than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # One load exceeds the default cache size of 100 classes, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. Any other session also works."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("attrhouse").config(map=config).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/attrhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet allows column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(literal_path(path))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle.

    Returns the results in order. If one job fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job gets its own copy of the caller's job group, tags and scheduler pool.
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is cached for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="attrhouse-", ignore_cleanup_errors=True)
