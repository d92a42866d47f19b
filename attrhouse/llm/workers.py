"""Helpers for running this package's Arrow UDFs on executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.session import new_scratch_path
from attrhouse.sources.files import Folder

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on executors and limit the Arrow batch size.

    The UDFs need many times their input size in memory, so batches are capped at ``BATCH_BYTES``
    unless the session already sets a limit. A row that exceeds the limit gets its own batch.
    """
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def arrow_column(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives one Arrow array per input column."""
    prepare_workers(SparkSession.active())
    return F.arrow_udf(func, return_type)(*inputs)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Running from an archive that Spark has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
