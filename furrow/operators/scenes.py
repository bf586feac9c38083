"""Scene selection from catalog metadata, before any pixel data is read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    greatest,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from furrow.functions.grid import CELL_GRID
from furrow.functions.periods import Intervals
from furrow.operators.skew import lookup_join, skew_join
from furrow.settings import MAX_CLOUD_PCT
from furrow.sources.workspace import stage

FOOTPRINT = ("west", "south", "east", "north")
MAX_LISTED_TILES = 10_000
_DEPTH_BIN_DEGREES = 0.25
_BINS_PER_FOOTPRINT = 4
_REGION_BIN = ["bin_x", "bin_y", "side", "region"]
_SALT_BUCKETS = 256


def filter_by_collection(scenes: DataFrame, collection: str) -> DataFrame:
    """Filter scenes to one collection and drop their large free-form properties."""
    return scenes.filter(col("collection") == collection).drop("collection", "props")


def filter_low_cloud(
    scenes: DataFrame, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Keep scenes whose cloud cover is non-null and strictly below `max_cloud_pct`."""
    return scenes.filter(col("cloud_pct") < max_cloud_pct)


def footprint_cell_bounds_sql() -> dict[str, tuple[str, str]]:
    """Return SQL for a footprint's min and max `gx` and `gy`, padded by one cell to allow for rounding."""
    scale = CELL_GRID.cells_per_degree
    edges = {"gx": ("west", "east"), "gy": ("south", "north")}
    return {
        axis: (f"floor({lo} * {scale}) - 1", f"floor({hi} * {scale}) + 1")
        for axis, (lo, hi) in edges.items()
    }


def build_scene_pruning_filter(scenes: DataFrame) -> Column:
    """Build a predicate that keeps all pixels of `scenes` and lets a scan prune other tiles and distant row groups.

    If the scenes span more than `MAX_LISTED_TILES` tiles, the predicate uses only the cell bounds.
    """
    bounds = [
        bound
        for low, high in footprint_cell_bounds_sql().values()
        for bound in (f"min({low})", f"max({high})")
    ]
    tiles = (
        scenes.rollup("tile_id")
        .agg(*map(expr, bounds))
        .orderBy("tile_id")
        .take(MAX_LISTED_TILES + 2)
    )
    if len(tiles) < 2:
        return lit(False)
    (_, west, east, south, north), *tile_rows = tiles
    in_bounds = col("gx").between(west, east) & col("gy").between(south, north)
    if len(tile_rows) > MAX_LISTED_TILES:
        return in_bounds
    return in_bounds & expr(
        f"tile_id IN ({', '.join(f'{tile.tile_id}L' for tile in tile_rows)})"
    )


def assign_intervals(scenes: DataFrame, intervals: Intervals) -> DataFrame:
    """Add `interval_start` and drop scenes acquired between intervals. Requires the season columns."""
    return scenes.filter(intervals.covers_scene()).withColumn(
        "interval_start", intervals.start_for_scene()
    )


def select_least_cloudy(
    scenes: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the `limit` scenes with the lowest non-null cloud cover per group, with a 1-based `cloud_rank`."""
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy("cloud_pct", "scene_id")
    )
    return (
        scenes.filter("cloud_pct IS NOT NULL")
        .withColumn("cloud_rank", rank)
        .filter(f"cloud_rank <= {limit}")
    )


def with_scene_order(scenes: DataFrame) -> DataFrame:
    """Add `scene_order`, a numeric sort key that increases with (`acq_ts`, `scene_id`).

    A numeric key lets pixels be reduced in a hash aggregation; comparing both columns would require a sort.
    """
    return stage(
        scenes.orderBy("acq_ts", "scene_id").withColumn(
            "scene_order", monotonically_increasing_id()
        )
    )


def find_scenes_over_depth_limit(
    scenes: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the `scene_id` of all scenes in spatial bins where more than `limit` scenes of one group may overlap.

    Return None if the footprints show that no location exceeds the limit.
    """
    if scenes.count() <= limit:
        return None
    bin_key = ["bin_x", "bin_y", *group_cols]
    binned = _explode_bins(scenes.withColumn("side", lit(_DEPTH_BIN_DEGREES)))
    hot_bins = stage(binned.groupBy(*bin_key).count().filter(col("count") > limit))
    return (
        None
        if hot_bins.isEmpty()
        else stage(binned.join(hot_bins, bin_key, "semi").select("scene_id").distinct())
    )


def with_first_covering_scene(points: DataFrame, scenes: DataFrame) -> DataFrame:
    """Add `scene_id`: the earliest scene in the point's `region` whose footprint contains the point, or null.

    Only a footprint's west and south edges are inclusive. Ties on acquisition time are broken by the lowest scene ID.
    Points are joined only to the `split_footprints` pieces in their bins, which avoids pairing points at a frequently
    imaged site with all of its scenes.
    """
    bin_sizes = _with_bin_side(scenes).agg(collect_set("side")).scalar()
    point_key = ["region", "lon", "lat"]
    binned = (
        points.filter("region IS NOT NULL")
        .select(*point_key)
        .distinct()
        .withColumn("sides", bin_sizes)
        .selectExpr(*point_key, "explode(sides) AS side")
        .selectExpr(
            "*",
            "floor(lon / side) AS bin_x",
            "floor(lat / side) AS bin_y",
            "xxhash64(lon, lat) AS place_hash",
        )
    )
    first_scenes = (
        lookup_join(binned, split_footprints(scenes), _REGION_BIN)
        .filter("west <= lon AND lon < east AND south <= lat AND lat < north")
        .groupBy(*point_key)
        .agg(expr("min(scene).scene_id AS scene_id"))
    )
    return skew_join(points, first_scenes, point_key, "left")


def split_footprints(scenes: DataFrame) -> DataFrame:
    """Split footprints at bin boundaries and drop most pieces covered by an earlier `scene` in the same region.

    For n footprints with small random offsets, an interior bin keeps one piece and an edge bin about log n.
    Salting lets a hot bin be pruned in parallel before its remaining pieces are shuffled to a single task.
    """
    pieces = (
        _explode_bins(_with_bin_side(scenes))
        .selectExpr(
            *_REGION_BIN,
            "greatest(west, bin_x * side) AS west",
            "greatest(south, bin_y * side) AS south",
            "least(east, (bin_x + 1) * side) AS east",
            "least(north, (bin_y + 1) * side) AS north",
            "struct(acq_ts, scene_id) AS scene",
        )
        .groupBy(*_REGION_BIN, *FOOTPRINT)
        .agg(F.min("scene").alias("scene"))
    )
    salted = pieces.withColumn("lane", pmod(xxhash64("scene"), _SALT_BUCKETS))
    return _drop_covered_pieces(
        _drop_covered_pieces(salted, [*_REGION_BIN, "lane"]), _REGION_BIN
    ).drop("lane")


def _with_bin_side(scenes: DataFrame) -> DataFrame:
    """Add `side`, the bin size in degrees for each footprint. A power of two keeps the bin boundaries exact."""
    longest_edge = greatest(col("east") - col("west"), col("north") - col("south"))
    return scenes.withColumn(
        "side", F.pow(2.0, floor(log2(longest_edge / _BINS_PER_FOOTPRINT)))
    )


def _explode_bins(scenes: DataFrame) -> DataFrame:
    with_bin_x = scenes.selectExpr(
        "*", "explode(sequence(floor(west / side), floor(east / side))) AS bin_x"
    )
    return with_bin_x.selectExpr(
        "*", "explode(sequence(floor(south / side), floor(north / side))) AS bin_y"
    )


def _drop_covered_pieces(pieces: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop pieces contained in the largest earlier piece of their group."""
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy("scene")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    largest = max_by(struct(*FOOTPRINT), expr("(east - west) * (north - south)")).over(
        preceding
    )
    not_contained = "west < largest.west OR south < largest.south OR east > largest.east OR north > largest.north"
    return (
        pieces.withColumn("largest", largest)
        .filter(f"largest IS NULL OR {not_contained}")
        .drop("largest")
    )
