"""Consecutive, ordered row numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName
from attrhouse.session import materialize


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, *, after: int = 0
) -> DataFrame:
    """Add a bigint row number as ``output_col``, starting at ``after + 1``.

    ``order`` must define a total ordering. The sort range-partitions the rows, each partition is
    numbered independently, and per-partition offsets make the numbers consecutive. The sorted data
    is materialized because range boundaries are sampled and could change on recomputation.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition, regardless of input size.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    next_number = after + 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - first_position
        next_number += row_count
    offset_expr = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_df.withColumn(output_col, F.col("_position") + offset_expr).drop(
        "_range", "_position"
    )
