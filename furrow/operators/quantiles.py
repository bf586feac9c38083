"""Exact medians and approximate percentiles for groups of any size, without collecting a group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    xxhash64,
)

from furrow.operators.skew import lookup_join
from furrow.sources.workspace import stage

MAX_VALUES_PER_TASK = 100_000
_BUCKETS = 4096
# This sketch size gives a rank error below 0.02% with 99% confidence.
_SKETCH_SIZE = 16_384
_SKETCH_SALT_BUCKETS = 256

# The range bounds get dedicated buckets so that every pass makes progress, even with infinite values.
_VALUE_BUCKET_SQL = f"""
    CASE value WHEN low THEN -1 WHEN high THEN -2 ELSE width_bucket(value, low, high, {_BUCKETS}) END"""


def compute_weighted_medians(
    values: DataFrame, by: Sequence[str], max_values: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Compute the exact `median` of each group's non-null `value`, using `weight` as a frequency weight.

    For an even total weight, the median is the mean of the two middle values. Each is found by histogram refinement:
    every pass keeps only the bucket containing the target rank, until the remaining values can be sorted in one task.
    `values` is read once per pass, so it must be staged. The `by` columns must not be null.
    """
    search_ranges = stage(
        _compute_group_stats(values, by).selectExpr(
            *by,
            "low",
            "high",
            "n_rows",
            "posexplode(array((total + 1) div 2, total div 2 + 1)) AS (middle, rank)",
        )
    )
    while not search_ranges.filter(f"n_rows > {max_values} AND low < high").isEmpty():
        search_ranges = stage(
            _narrow_search_ranges(values, search_ranges, by, _VALUE_BUCKET_SQL)
        )
    return (
        _narrow_search_ranges(values, search_ranges, by, "value")
        .groupBy(*by)
        .agg(expr("(min(low) + max(low)) / 2 AS median"))
    )


def estimate_percentiles(
    df: DataFrame, layers: Sequence[str], by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact `n_values` and approximate percentiles `p<NN>` for each group and `layer` that has values.

    KLL sketches are first merged per salt bucket (`lane`), so no single task has to merge them all.
    """
    salted_groups = df.withColumn(
        "lane", spark_partition_id() % _SKETCH_SALT_BUCKETS
    ).groupBy(*by, "lane")
    probabilities = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_double("sketch", probabilities)
    return (
        salted_groups.agg(
            *(
                kll_sketch_agg_double(layer, _SKETCH_SIZE).alias(layer)
                for layer in layers
            )
        )
        .unpivot(list(by), list(layers), "layer", "sketch")
        .groupBy(*by, "layer")
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .filter("n_values > 0")
        .select(
            *by,
            "layer",
            "n_values",
            *(estimates[i].alias(f"p{p:02}") for i, p in enumerate(percentiles)),
        )
    )


def _compute_group_stats(values: DataFrame, by: Sequence[str]) -> DataFrame:
    agg_exprs = [
        "sum(weight) AS total",
        "count(*) AS n_rows",
        "min(value) AS low",
        "max(value) AS high",
    ]
    return values.groupBy(*by).agg(*map(expr, agg_exprs))


def _narrow_search_ranges(
    values: DataFrame, search_ranges: DataFrame, by: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Narrow each search range to the bucket containing its target rank, and make the rank relative to that bucket."""
    joined = lookup_join(
        values.withColumn("value_hash", xxhash64("value")), search_ranges, by
    )
    in_range = joined.filter("value BETWEEN low AND high").withColumn(
        "bucket", expr(bucket_sql)
    )
    cumulative_window = (
        Window.partitionBy(*by, "middle")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _compute_group_stats(in_range, [*by, "middle", "rank", "bucket"])
        .withColumn("running_total", F.sum("total").over(cumulative_window))
        .filter("rank > running_total - total AND rank <= running_total")
        .selectExpr(
            *by,
            "low",
            "high",
            "n_rows",
            "middle",
            "rank - (running_total - total) AS rank",
        )
    )
