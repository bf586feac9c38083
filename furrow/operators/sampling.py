"""Deterministic sampling and dataset splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from furrow.functions.draws import assign_split, uniform
from furrow.settings import TRAIN_SHARE

_SALT_BUCKETS = 256


def sample_per_stratum(
    candidates: DataFrame,
    strata: Sequence[str],
    key_cols: Sequence[str],
    size: int,
    seed: int = 0,
    size_per_stratum: Column | None = None,
) -> DataFrame:
    """Return a uniform sample of exactly `size` rows per stratum, or all rows if the stratum is smaller.

    `key_cols` must be unique within a stratum. The rows with the lowest random values are selected, so a larger sample
    is a superset of every smaller one. To avoid skew, the top N rows are first selected per salt bucket (`lane`), and
    only those are ranked in a single task. Bucket assignment does not affect the result. `size_per_stratum` optionally
    overrides the sample size for each stratum, capped at `size`.
    """
    if size < 0:
        raise ValueError(f"the sample size cannot be negative, got {size}")

    def select_top_n(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("draw", *key_cols)
        )
        return df.withColumn("place", rank).filter(f"place <= {size}")

    salted = candidates.withColumns(
        {
            "draw": uniform([*strata, *key_cols], "sample", seed),
            "lane": spark_partition_id() % _SALT_BUCKETS,
        }
    )
    sampled = select_top_n(select_top_n(salted, [*strata, "lane"]), strata)
    return (
        sampled
        if size_per_stratum is None
        else sampled.filter(col("place") <= size_per_stratum)
    ).drop("draw", "lane", "place")


def with_split(
    df: DataFrame,
    key_cols: Sequence[str],
    train_share: float = TRAIN_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Add `random`, a value in [0, 1) determined only by `key_cols` and `seed`, and the `split` derived from it."""
    random_value = uniform(key_cols, "split", seed)
    return df.withColumns(
        {"random": random_value, "split": assign_split(random_value, train_share)}
    )
