"""Helpers for reading file streams and running ``foreachBatch`` jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from attrhouse.operators.skew import compute_quantile_boundaries, get_bucket_index
from attrhouse.session import new_scratch_path
from attrhouse.sources.files import Folder
from attrhouse.sources.parquet import DATA_FILES, write_parquet
from attrhouse.sources.warehouse import Warehouse


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, e.g. from a source's slice directories."""
    reader = spark.readStream.schema(schema).options(
        pathGlobFilter=DATA_FILES,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    return reader.parquet(path)


def replay_as_stream(df: DataFrame, order_col: str, num_batches: int = 3) -> DataFrame:
    """Replay a DataFrame as a file stream for backfills, roughly ordered by a numeric column."""
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "arrivals")
    batch_index = get_bucket_index(
        F.col(order_col), compute_quantile_boundaries(df, order_col, num_batches)
    )
    write_parquet(df.withColumn("wave", batch_index), staging_path, ["wave"])
    num_files = len(Folder(spark, staging_path).find(f"wave=*/{DATA_FILES}"))
    return read_file_stream(
        spark, staging_path, df.schema, max(1, math.ceil(num_files / num_batches))
    )


def start_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the named job's checkpoint.

    The job stops after processing all available data unless ``trigger_interval`` is set, e.g. to
    ``5 minutes``. The checkpoint is stored in the warehouse alongside the tables that it tracks.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
