"""Joins that tolerate arbitrarily skewed keys.

Adaptive query execution splits skewed joins only in some plans. These joins always do: they detect hot keys, which
have more than one task's share of the rows, and salt them to spread their rows across several buckets.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from furrow.functions.literals import literal_table
from furrow.operators.sizes import fits_broadcast
from furrow.parallel import get_max_parallelism
from furrow.sources.workspace import stage

_SALTS_PER_TASK = 32
_MIN_HOT_KEY_ROWS = 100


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` with few rows per key, broadcasting it if it fits. Each input is computed once."""
    lookup = stage(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(key), how)
    return skew_join(stage(df), lookup, key, how)


def skew_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a large `lookup` with few rows per key, salting hot keys. Reads `df` twice and `lookup` once."""
    return salted_join(
        df, lookup, key, df.groupBy(*key).agg(count("*").alias("n_rows")), how
    )


def uniform_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    n_salts: int,
    how: str = "inner",
) -> DataFrame:
    """Join with `n_salts` salts for every key. Needs no key counts, so use it when `df` is too costly to read twice."""
    salted = df.withColumn("key_lane", _row_salt_expr(df, key, lit(n_salts)))
    return _join_on_salted_key(
        salted, lookup.withColumn("key_lane", _explode_salts(lit(n_salts))), key, how
    )


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key `aggregates` to each row, like a window function but without sending a hot key to a single task.

    `df` is read twice. Rows with a null in any key column are dropped.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return lookup_join_with_counts(
        df, df.groupBy(*key).agg(count("*").alias("n_rows"), *agg_exprs), key
    ).drop("n_rows")


def lookup_join_with_counts(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, whose `n_rows` column holds that key's row count in `df`."""
    lookup = stage(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(key), how)
    return salted_join(df, lookup, key, lookup, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join with hot keys salted, reading each side once.

    `key_counts.n_rows` holds each key's row count in `df`. The counts affect only partition balance, never the result.
    There cannot be more hot keys than tasks, so the collected list is small, and only their `lookup` rows are
    replicated. `how` is 'inner', 'left', 'semi' or 'anti'.
    """
    spark = df.sparkSession
    key_hash = xxhash64(
        *(col(name).cast(df.schema.toNullable()[name].dataType) for name in key)
    )
    rows_per_task = greatest(
        key_counts.agg(F.sum("n_rows")).scalar() / get_max_parallelism(spark),
        lit(_MIN_HOT_KEY_ROWS),
    )
    hot_keys = (
        key_counts.withColumn("n_shares", col("n_rows") / rows_per_task)
        .filter("n_shares > 1")
        .select(
            key_hash.alias("crowded_key"),
            ceil(_SALTS_PER_TASK * col("n_shares")).alias("key_lanes"),
        )
        .collect()
    )
    if not hot_keys:
        return df.join(lookup.hint("merge"), list(key), how)
    salt_counts = literal_table(
        spark,
        [row.asDict() for row in hot_keys],
        "crowded_key bigint, key_lanes bigint",
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_count = side.join(
            broadcast(salt_counts), key_hash == col("crowded_key"), "left"
        )
        return with_count.select(*side.columns, salt.alias("key_lane"))

    n_salts = coalesce("key_lanes", lit(1))
    salted = with_salt(df, _row_salt_expr(df, key, n_salts))
    replicated = with_salt(lookup, _explode_salts(n_salts))
    return _join_on_salted_key(salted, replicated, key, how)


def _row_salt_expr(df: DataFrame, key: Sequence[str], n_salts: Column) -> Column:
    # Salts must be deterministic across task retries, and floating-point sums may differ between attempts.
    stable_cols = [
        name
        for name, data_type in df.dtypes
        if not re.search("double|float|map", data_type)
    ]
    return pmod(xxhash64(*key, *stable_cols), n_salts)


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), n_salts - 1))


def _join_on_salted_key(
    salted: DataFrame, replicated: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    return salted.join(replicated.hint("merge"), [*key, "key_lane"], how).drop(
        "key_lane"
    )
