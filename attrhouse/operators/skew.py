"""Joins and window functions that stay parallel on skewed data.

Pooled accounts, placeholder ids, nulls and repeatedly delivered batches all produce hot keys. These
are detected by sampling, and their rows are spread across tasks in proportion to their frequency.
Sampling affects only partitioning, never the result.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName, quoted
from attrhouse.operators.frames import keep_last, union_all
from attrhouse.session import materialize

SALT_COL = "_salt"

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
MAX_HOT_KEYS = 1000


class HotKeys:
    """Detects and salts key values that are too frequent in ``rows`` for a single task.

    At most ``MAX_HOT_KEYS`` are tracked, so any key beyond that limit has under 0.1% of the rows.
    Sampling is lazy.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._rows = rows

    def __bool__(self) -> bool:
        return bool(self._hashes_by_salts)

    @property
    def salted_keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys, SALT_COL] if self else self.keys

    def salts(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        cases = [
            F.when(self._hash.isin(hashes), num_salts)
            for num_salts, hashes in self._hashes_by_salts.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        if not self:
            return rows
        num_salts = self.salts()
        return rows.withColumn(
            SALT_COL,
            F.when(
                num_salts > 1, F.pmod(_deterministic_salt(rows), num_salts)
            ).otherwise(0),
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        if not self:
            return rows
        return rows.withColumn(
            SALT_COL, F.explode(F.sequence(F.lit(0), self.salts() - 1))
        )

    @cached_property
    def _hash(self) -> Column:
        """The key hash. Hashes are type-sensitive, so both join sides cast to the sampled types."""
        schema = self._rows.schema
        return F.xxhash64(
            *(F.col(key).try_cast(schema[key].dataType) for key in self.keys)
        )

    @cached_property
    def _hashes_by_salts(self) -> dict[int, list[int]]:
        sample = self._rows.select(self._hash.alias("hash")).sample(
            SAMPLE_FRACTION, seed=0
        )
        counts = sample.rollup("hash").count().where(F.col("count") >= MIN_SAMPLED_ROWS)
        top_counts = dict(counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
        sample_size = top_counts.pop(None, 0)
        hashes_by_salt_count = defaultdict(list)
        for key_hash, count in top_counts.items():
            # Target a quarter of an average partition, so load stays even when buckets collide.
            num_buckets = 4 * self.tasks * count / sample_size
            if num_buckets > 1:
                hashes_by_salt_count[2 ** math.ceil(math.log2(num_buckets))].append(
                    key_hash
                )
        return dict(hashes_by_salt_count)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planned size of rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows whose keys may be skewed to a ``lookup`` that has one row per key.

    A small enough lookup is broadcast to avoid a shuffle. Otherwise hot keys are salted. Pass
    ``hot`` if they can be sampled from a DataFrame that is cheaper to compute than ``rows``, such
    as its upstream scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the lookup rows of hot keys")
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    hot = HotKeys(rows, keys) if hot is None else hot
    return (
        hot.scatter(rows)
        .join(hot.replicate(lookup), hot.salted_keys, how)
        .drop(SALT_COL)
    )


def prune_lookup(lookup: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large lookup to the keys present in ``rows``.

    With few distinct keys, scanning the key columns makes the lookup small enough to broadcast,
    which avoids a shuffle.
    """
    if fits_broadcast(lookup):
        return lookup
    return materialize(
        lookup.join(rows.select(*keys).distinct(), list(keys), "left_semi")
    )


def with_last_value(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], value: Column
) -> DataFrame:
    """Add ``last``: the ``value`` of the row that ``keep_last`` selects for each non-null key.

    Non-skewed keys use a window. Hot keys are reduced to their last row, which is joined back.
    """
    hot = HotKeys(rows, keys)
    last_value = F.first(value).over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    )
    if not hot:
        return rows.withColumn("last", last_value)
    skewed_rows = rows.where(hot.salts() > 1)
    non_skewed_rows = rows.where(hot.salts() == 1)
    last_value_lookup = materialize(
        keep_last(skewed_rows, keys, order).select(*keys, value.alias("last"))
    )
    joined = salted_join(skewed_rows, last_value_lookup, keys, hot=hot)
    return union_all([non_skewed_rows.withColumn("last", last_value), joined])


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], order: str, value: Column
) -> DataFrame:
    """Add ``previous``: the non-null ``value`` of the preceding row with the same key.

    This is a skew-tolerant ``lag``. Hot keys are split into blocks by ``order``, a unique numeric
    column. Blocks are processed independently, and a second window over their first and last rows
    fills in the values at block boundaries.
    """
    hot = HotKeys(rows, keys)
    key_window = Window.partitionBy(*keys).orderBy(order)
    if not hot:
        return rows.withColumn("previous", F.lag(value).over(key_window))

    is_hot = hot.salts() > 1
    boundaries = compute_quantile_boundaries(
        rows.where(is_hot), order, min(4 * hot.tasks, 1024)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    blocks = rows.withColumn(
        "_block", F.when(is_hot, get_bucket_index(F.col(order), boundaries))
    ).withColumns(
        {
            "previous": F.lag(value).over(block_window),
            "_opens": F.lag(order).over(block_window).isNull(),
            "_closes": F.lead(order).over(block_window).isNull(),
        }
    )
    resolved_rows = blocks.where("_block IS NULL OR NOT _opens")
    boundary_rows = blocks.where("_block IS NOT NULL AND (_opens OR _closes)")
    block_start_rows = boundary_rows.withColumn(
        "previous", F.lag(value).over(key_window)
    ).where("_opens")
    return union_all([resolved_rows, block_start_rows]).drop(
        "_block", "_opens", "_closes"
    )


def salted_sort(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort with a salt so that ties can span partitions. The order of ties is unspecified."""
    return (
        rows.withColumn(SALT_COL, _deterministic_salt(rows))
        .orderBy(*order, SALT_COL)
        .drop(SALT_COL)
    )


def compute_quantile_boundaries(
    rows: DataFrame, column: str, num_buckets: int
) -> list[float]:
    """Return ascending boundaries for up to ``num_buckets`` similarly sized numeric buckets."""
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    return (
        sorted(set(rows.approxQuantile(column, probabilities, 0.1 / num_buckets)))
        if probabilities
        else []
    )


def get_bucket_index(
    value: Column, boundaries: Sequence[float], offset: int = 0
) -> Column:
    """Count the ascending ``boundaries`` that are below ``value``, using binary search."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    lower = get_bucket_index(value, boundaries[:middle], offset)
    upper = get_bucket_index(value, boundaries[middle + 1 :], offset + middle + 1)
    return F.when(value <= boundaries[middle], lower).otherwise(upper)


def _deterministic_salt(rows: DataFrame) -> Column:
    """Derive a salt by hashing each row's content and input partition id.

    Exact duplicates stay at least as spread out as in the input and, unlike a random salt, the
    value is stable across task retries. Map columns are excluded because Spark cannot hash them.
    """
    hashable_cols = [
        quoted(name) for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    return F.hash(F.spark_partition_id(), *hashable_cols)
