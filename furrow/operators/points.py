"""Operations on labelled points, including raster sampling at their locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furrow.functions.grid import CELL_GRID, CELLS_PER_TERRAIN_BLOCK, cell_to_block
from furrow.operators.skew import skew_join
from furrow.settings import BALANCE_THRESHOLD


def with_cell(points: DataFrame) -> DataFrame:
    """Add each point's cell indices, `gx` and `gy`. Both are null for points without valid coordinates."""
    return points.withColumns(CELL_GRID.cell_of_point())


def filter_valid_targets(points: DataFrame) -> DataFrame:
    """Keep the points labelled as cropland (1) or non-cropland (0)."""
    return points.filter("target IN (0, 1)")


def sample_image(
    points: DataFrame, image: DataFrame, layers: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Join points to the image on `by` and cell, keeping only matches where all `layers` have a value."""
    return skew_join(points, image.dropna(subset=list(layers)), [*by, "gx", "gy"])


def sample_terrain(points: DataFrame, terrain: DataFrame) -> DataFrame:
    """Join points to their terrain block, keeping only matches with a non-null `elevation`."""
    points_with_block = with_cell(points).withColumns(
        cell_to_block(CELLS_PER_TERRAIN_BLOCK, "ex", "ey")
    )
    return skew_join(
        points_with_block, terrain.filter("elevation IS NOT NULL"), ["ex", "ey"]
    )


def merge_points(points: DataFrame, cover_samples: DataFrame) -> DataFrame:
    """Union labelled points with land-cover samples under a common schema, without dropping rows or changing values."""
    renamed = cover_samples.selectExpr(
        "id", "latitude AS lat", "longitude AS lon", "cropland AS target"
    )
    return points.selectExpr(*renamed.columns).unionByName(renamed)


def compute_class_shares(
    points: DataFrame, label_col: str = "target", threshold: float = BALANCE_THRESHOLD
) -> DataFrame:
    """Return each label's `n_points` and `share` of all rows, and whether any label's share is below `threshold`.

    Null labels are excluded from the output but count towards the total.
    """
    counts = points.groupBy(label_col).agg(expr("count(*) AS n_points"))
    overall_stats = counts.selectExpr(
        f"struct(sum(n_points) AS total, min(n_points) FILTER (WHERE {label_col} IS NOT NULL) AS rarest)"
    )
    return (
        counts.filter(f"{label_col} IS NOT NULL")
        .withColumn("overall", overall_stats.scalar())
        .selectExpr(
            label_col,
            "n_points",
            "n_points / overall.total AS share",
            f"overall.rarest / overall.total < {threshold}D AS is_unbalanced",
        )
    )
