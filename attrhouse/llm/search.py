"""Exact top-k inner-product search for a batch of queries over all vectors.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors are
distributed evenly. Each task searches one shard's ball tree for one block of queries. Shards are
processed in waves of increasing size. Each wave uses the k-th best result from earlier waves as a
lower bound: its trees prune against that score, and it returns only the few rows that rank higher.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName
from attrhouse.llm.ball_tree import LOWEST_SCORE, NO_ID, BallTree, TopKScores
from attrhouse.llm.workers import prepare_workers, get_shuffle_partitions
from attrhouse.operators.frames import empty_table, storage_schema
from attrhouse.session import materialize

# Target number of vector components per shard and per query block, which bounds task memory.
SHARD_COMPONENTS = 2**22
BLOCK_COMPONENTS = 2**20
WAVE_GROWTH_FACTOR = 8

_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to bigint, or to null if not finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * float(scale)))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top k vectors.

    Both inputs have ``vec_id`` and an integer array ``vector``. A query never matches its own id,
    and ties are broken by the smaller id. If there are fewer than k vectors, all are returned; if
    there are none, the result is empty. Rows with a null id, vector or component are ignored.
    Duplicate ids keep the lexicographically greatest vector. Shorter vectors are zero-padded, and
    scores are clipped to 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    queries = materialize(_get_valid_vectors(queries))
    vectors = materialize(_get_valid_vectors(vectors))
    tiles_per_side = math.isqrt(get_shuffle_partitions(spark))
    num_shards = max(_compute_num_partitions(vectors, shard_components), tiles_per_side)
    num_blocks = max(_compute_num_partitions(queries, BLOCK_COMPONENTS), tiles_per_side)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k)

    top_k = _keep_top_k(empty_table(spark, storage_schema(_HITS_SCHEMA)), k)
    wave_shards = range(1)
    while wave_shards:
        lower_bounds = top_k.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor_score", "vec_id AS floor_id"
        )
        wave_queries = queries.join(lower_bounds, "vec_id", "left").withColumns(
            {
                "block": _hash_partition_id(num_blocks),
                "shard": _explode_partition_ids(wave_shards),
            }
        )
        candidates = vectors.withColumn("shard", _hash_partition_id(num_shards))
        candidates = candidates.where(
            F.col("shard").between(wave_shards[0], wave_shards[-1])
        )
        candidates = candidates.withColumn(
            "block", _explode_partition_ids(range(num_blocks))
        )
        tiles = wave_queries.groupBy("block", "shard").cogroup(
            candidates.groupBy("block", "shard")
        )
        hits = tiles.applyInArrow(search_tile, _HITS_SCHEMA)
        top_k = materialize(_keep_top_k(hits.union(top_k.drop("rank")), k))
        wave_shards = range(
            wave_shards.stop, min(wave_shards.stop * WAVE_GROWTH_FACTOR, num_shards)
        )
    return top_k


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr("CAST(vec_id AS BIGINT)", "CAST(vector AS ARRAY<BIGINT>)")
    vectors = vectors.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _compute_num_partitions(df: DataFrame, components_per_partition: int) -> int:
    num_rows, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return math.ceil(num_rows * (max_dim or 1) / components_per_partition)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(partition_ids: range) -> Column:
    return F.explode(F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1])))


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    top_k = TopKScores(
        k,
        block["floor_score"].fill_null(LOWEST_SCORE).to_numpy(),
        block["floor_id"].fill_null(NO_ID).to_numpy(),
    )
    if len(block) and len(shard):
        matrix = _to_matrix(
            pa.concat_arrays([*block["vector"].chunks, *shard["vector"].chunks])
        )
        tree = BallTree(shard["vec_id"].to_numpy(), matrix[len(block) :])
        tree.search(query_ids, matrix[: len(block)], top_k)
    query_idx, vec_ids, scores = top_k.results()
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": vec_ids, "score": scores}
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
