"""Repartitioning that scales the partition count with input size.

Spark sizes post-shuffle tasks by compressed bytes and caps their number at the session's shuffle
partition count. A task that sorts its rows several times, or explodes them first, holds roughly
twenty times that size, so such stages need smaller partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

INPUT_BYTES_PER_TASK = 8 * 2**20

# Spark reports at least this value when the size of an input is unknown.
_UNKNOWN_SIZE = 2**62


def repartition_by_input_size(
    rows: DataFrame, keys: Sequence[str], copies: int = 1
) -> DataFrame:
    """Repartition by ``keys``, with one partition per ``INPUT_BYTES_PER_TASK`` of estimated input.

    ``copies`` is the downstream fan-out factor per row. If the resulting partition count does not
    exceed the default parallelism, Spark chooses the count instead.
    """
    num_partitions = math.ceil(
        _estimate_input_bytes(rows) * copies / INPUT_BYTES_PER_TASK
    )
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the plan's leaf relations, as joins inflate the overall estimate."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)
