"""Time series over interval composites. Series are short because each cell has at most one row per interval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from furrow.functions.grid import CELL_KEY, REGION_CELL_KEY
from furrow.functions.periods import Intervals
from furrow.operators.skew import skew_join


def with_series(
    points: DataFrame,
    composites: DataFrame,
    layers: Sequence[str],
    intervals: Intervals,
) -> DataFrame:
    """Add an array per layer with one value per interval, null where missing. `points` must have the season columns."""
    entries = collect_list(struct("interval_start", struct(*layers)))
    series = composites.groupBy(*CELL_KEY, "region").agg(
        map_from_entries(entries).alias("by_start")
    )
    return (
        skew_join(points, series, REGION_CELL_KEY, "left")
        .withColumn(
            "series",
            transform(
                intervals.starts(), lambda start: try_element_at("by_start", start)
            ),
        )
        .select(*points.columns, *(f"series.{layer}" for layer in layers))
    )


def compute_growth_cycles(composites: DataFrame, layer: str) -> DataFrame:
    """Compute the layer's max, min, earliest peak interval and maximum daily slope per region and cell.

    The layer must not be null. Slopes are measured between a cell's consecutive composites, across any gaps.
    """
    window, value = _series_window(), col(layer)
    delta = value - lag(value).over(window)
    days = datediff("interval_start", lag("interval_start").over(window))
    peak = F.max(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        composites.withColumns({"slope": delta / days, "is_peak": value == peak})
        .groupBy(*REGION_CELL_KEY)
        .agg(
            count("*").cast("int").alias("n_intervals"),
            F.max(value).alias(f"peak_{layer}"),
            F.min(value).alias(f"low_{layer}"),
            F.min(when(col("is_peak"), col("interval_start"))).alias("peak_start"),
            F.max("slope").alias("max_slope"),
        )
    )


def forward_fill(composites: DataFrame, layer: str, intervals: Intervals) -> DataFrame:
    """Forward-fill missing intervals until the next observed value or the season's `end_date`.

    The layer must not be null. `source_start` is the interval in which the value was observed.
    """
    valid_until = coalesce(lead("interval_start").over(_series_window()), "end_date")
    return (
        composites.withColumn("n_days", datediff(valid_until, "interval_start"))
        .withColumnRenamed("interval_start", "source_start")
        .withColumn(
            "age", explode(sequence(lit(0), col("n_days") - 1, lit(intervals.step)))
        )
        .select(
            "region",
            date_add("source_start", "age").alias("interval_start"),
            *CELL_KEY,
            layer,
            "source_start",
        )
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*CELL_KEY, "region").orderBy("interval_start")
