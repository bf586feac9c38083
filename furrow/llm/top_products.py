"""Exact maximum inner product search (MIPS) over vectors partitioned by norm.

Vectors are range-partitioned by norm into shards, and queries are hashed into blocks; a task searches one shard for
one block. The shard with the largest norms is searched first to establish a score threshold for each query. A query is
then routed only to shards whose norms are large enough to reach that threshold. Within a shard, `length_buckets`
prunes further.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    size,
    spark_partition_id,
    xxhash64,
)

from furrow.functions.literals import typed_literal
from furrow.llm.length_buckets import ROUNDING_MARGIN, top_k_inner_products
from furrow.parallel import get_max_parallelism
from furrow.sources.workspace import stage, staged_result

# Approximate number of vector components and of queries that a task holds.
SHARD_COMPONENTS = 1 << 20
BLOCK_QUERIES = 1024

_NO_SCORE_SENTINEL = -(2**63)
_TILE_KEY = ["shard", "block"]


@staged_result
def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return up to `k` of the highest inner products for each query, excluding vectors with the query's own id.

    Both inputs have a `vec_id` and an integer `vector`. The result has `query_id`, a 1-based `rank`, `vec_id` and the
    exact `score`. Ties are broken by ascending `vec_id`.

    Rows with a null id, vector or component are dropped, as are vectors with a norm of 2^31 or more, whose scores
    could overflow. Shorter and empty vectors are treated as zero-padded. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Extra columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    shards = _shard_vectors(stage(_prepare_vectors(vectors)), shard_components)
    query_vectors = stage(_prepare_vectors(queries))
    query_vectors = query_vectors.withColumn(
        "block",
        pmod(xxhash64("vec_id"), math.ceil(query_vectors.count() / BLOCK_QUERIES) or 1),
    )

    initial_queries = query_vectors.withColumns(
        {"shard": lit(0), "to_beat": lit(_NO_SCORE_SENTINEL)}
    )
    initial_results = stage(
        _search_shards(initial_queries, shards.filter("shard = 0"), k)
    )
    kth_scores = initial_results.groupBy(expr("query_id AS vec_id")).agg(
        expr(f"IF(count(*) = {k}, min(score), NULL) AS to_beat")
    )
    max_norms = (
        shards.filter("shard > 0")
        .groupBy("shard")
        .agg(F.max("norm").alias("norm"))
        .collect()
    )
    candidate_shards = f"filter(shards, shard -> shard.norm * norm * {1 + ROUNDING_MARGIN}D >= to_beat)"
    routed_queries = (
        query_vectors.join(kth_scores, "vec_id", "left")
        .withColumn("to_beat", coalesce("to_beat", lit(_NO_SCORE_SENTINEL)))
        .withColumn(
            "shards",
            typed_literal(
                [row.asDict() for row in max_norms],
                "array<struct<shard int, norm double>>",
            ),
        )
        .selectExpr(
            *query_vectors.columns,
            "to_beat",
            f"explode({candidate_shards}.shard) AS shard",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    candidates = initial_results.unionByName(_search_shards(routed_queries, shards, k))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate by `vec_id`, and add the Euclidean `norm` of each `vector`."""
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id",
            "explode(array(CAST(vector AS array<bigint>))) AS vector",
        )
        .selectExpr("vec_id", f"struct(vector, {norm} AS norm) AS measured")
        .filter(f"vec_id IS NOT NULL AND measured.norm < {2**31}")
        .groupBy("vec_id")
        .agg(F.max("measured").alias("measured"))
        .select("vec_id", "measured.*")
    )


def _shard_vectors(vectors: DataFrame, shard_components: int) -> DataFrame:
    n_components = vectors.agg(F.sum(size("vector") + 1)).first()[0] or 1
    by_norm = vectors.repartitionByRange(
        math.ceil(n_components / shard_components), desc("norm"), "vec_id"
    )
    return stage(by_norm.withColumn("shard", spark_partition_id()))


def _search_shards(queries: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches scoring at least `to_beat` for each query in its assigned `shard`."""

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return top_k_inner_products(block, shard, k)

    n_partitions = get_max_parallelism(queries.sparkSession)
    replicated_shards = shards.join(
        stage(queries.select(*_TILE_KEY).distinct()), "shard"
    )
    query_groups, shard_groups = (
        df.repartition(n_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (queries, replicated_shards)
    )
    return query_groups.cogroup(shard_groups).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
