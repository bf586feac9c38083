"""Point-in-polygon and bounding-box intersection tests implemented as equi-joins.

Polygons are split into thin latitude slices with only a few edges each, and the slices are indexed by grid bin.
Each point then needs one lookup and a few comparisons, and is never tested against distant polygons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from furrow.operators.sizes import ARCHIVE_BROADCAST_MULTIPLIER, fits_broadcast
from furrow.operators.skew import uniform_salted_join
from furrow.sources.workspace import stage

BIN_WIDTH = 4.0
BIN_HEIGHT = 0.25
_BIN = ["bin_x", "bin_y"]
_SALTS_PER_BIN = 64

# Orient edges from south (x1, y1) to north (x2, y2) so adjacent polygons evaluate a shared boundary identically.
# A point on that boundary belongs to exactly one polygon: the one to its east or, on a horizontal edge, to its north.
_NORTHWARD_EDGE = """IF(a.lat <= b.lat, struct(a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2),
                                       struct(b.lon AS x1, b.lat AS y1, a.lon AS x2, a.lat AS y2))"""


def dissolve(units: DataFrame, area_col: str) -> DataFrame:
    """Return each area's boundary: the edges that occur an odd number of times in its units, western endpoint first."""
    return (
        units.selectExpr(
            area_col,
            f"inline({_ring_edges_sql('struct(least(a, b) AS a, greatest(a, b) AS b)')})",
        )
        .filter("a != b")
        .selectExpr(
            area_col, "a.lon AS lon1", "a.lat AS lat1", "b.lon AS lon2", "b.lat AS lat2"
        )
        .groupBy(area_col, "lon1", "lat1", "lon2", "lat2")
        .count()
        .filter("count % 2 = 1")
        .drop("count")
    )


class AreaIndex:
    """Spatial index for finding the areas that contain a point or intersect a bounding box.

    `units` has one polygon per row, with its geometry in `rings` and its parent area in `area_col`. Containment
    follows the even-odd rule: a point is in a polygon if it is inside an odd number of its rings.
    """

    def __init__(self, units: DataFrame, area_col: str) -> None:
        self._area = area_col
        in_slice = f"{_bin_y('e.y1')} <= bin_y AND bin_y <= {_bin_y('e.y2')}"
        slices = (
            units.selectExpr(
                f"{area_col} AS area", f"{_ring_edges_sql(_NORTHWARD_EDGE)} AS edges"
            )
            .selectExpr(
                "*", _explode_y_bins("array_min(edges.y1)", "array_max(edges.y2)")
            )
            .selectExpr("area", "bin_y", f"filter(edges, e -> {in_slice}) AS edges")
            .selectExpr(
                "*",
                "array_min(edges.x1 || edges.x2) AS west",
                "array_max(edges.x1 || edges.x2) AS east",
            )
        )
        self._bins = stage(
            slices.selectExpr("*", _explode_x_bins("west", "east"))
            .groupBy(*_BIN)
            .agg(expr("collect_list(struct(area, west, east, edges)) AS slices"))
        )
        self._fits_broadcast = fits_broadcast(self._bins, ARCHIVE_BROADCAST_MULTIPLIER)

    def with_areas(self, points: DataFrame, lon: Column, lat: Column) -> DataFrame:
        """Add `areas`, an array of the distinct areas containing each point. It is empty for null coordinates."""
        containing_areas = f"array_distinct(filter(slices, s -> {_slice_contains_point('place_lon', 'place_lat')}).area)"
        binned = points.withColumns({"place_lon": lon, "place_lat": lat}).selectExpr(
            "*", f"{_bin_x('place_lon')} AS bin_x", f"{_bin_y('place_lat')} AS bin_y"
        )
        with_slices = self._with_slices(binned, "left")
        return with_slices.selectExpr(
            *points.columns, f"coalesce({containing_areas}, array()) AS areas"
        )

    def join_places(self, points: DataFrame, lon: Column, lat: Column) -> DataFrame:
        """Return one row per point and containing area."""
        # A plain explode would make Spark infer a filter for empty arrays and compute `areas` twice.
        exploded = self.with_areas(points, lon, lat).selectExpr(
            *points.columns, f"explode_outer(areas) AS {self._area}"
        )
        return exploded.filter(f"{self._area} IS NOT NULL")

    def join_boxes(self, boxes: DataFrame) -> DataFrame:
        """Return one row per distinct bounding box (`west`, `south`, `east`, `north`) and intersecting area.

        A box that crosses no boundary is entirely inside or outside, so testing its south-west corner is sufficient.
        """
        contains_corner = (
            f"bin_y = {_bin_y('south')} AND {_slice_contains_point('west', 'south')}"
        )
        intersects = f"s.west <= east AND west <= s.east AND ({contains_corner} OR {_slice_border_intersects_box()})"
        binned = boxes.selectExpr("*", _explode_y_bins("south", "north")).selectExpr(
            "*", _explode_x_bins("west", "east")
        )
        return (
            self._with_slices(binned, "inner")
            .selectExpr(
                *boxes.columns,
                f"explode(filter(slices, s -> {intersects}).area) AS {self._area}",
            )
            .distinct()
        )

    def _with_slices(self, binned: DataFrame, how: str) -> DataFrame:
        if self._fits_broadcast:
            return binned.join(broadcast(self._bins), _BIN, how)
        return uniform_salted_join(binned, self._bins, _BIN, _SALTS_PER_BIN, how)


# SQL fragments. `a` and `b` are consecutive vertices, `s` is a slice and `e` one of its edges.


def _ring_edges_sql(edge_sql: str) -> str:
    edges = f"zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) -> {edge_sql})"
    return f"flatten(transform(filter(rings, ring -> size(ring) > 1), ring -> {edges}))"


def _bin_x(lon: str) -> str:
    return f"floor({lon} / {BIN_WIDTH}D)"


def _bin_y(lat: str) -> str:
    return f"floor({lat} / {BIN_HEIGHT}D)"


def _explode_x_bins(west: str, east: str) -> str:
    return f"explode(sequence({_bin_x(west)}, {_bin_x(east)})) AS bin_x"


def _explode_y_bins(south: str, north: str) -> str:
    return f"explode(sequence({_bin_y(south)}, {_bin_y(north)})) AS bin_y"


def _side_of_edge(lon: str, lat: str) -> str:
    """Build a cross-product expression that is positive west of the edge's line and zero on it."""
    return f"(({lat} - e.y1) * (e.x2 - e.x1) - ({lon} - e.x1) * (e.y2 - e.y1))"


def _slice_contains_point(lon: str, lat: str) -> str:
    """Build a ray-casting predicate: true if an eastward ray from the point crosses an odd number of edges."""
    crossed_edges = f"filter(s.edges, e -> e.y1 <= {lat} AND {lat} < e.y2 AND {_side_of_edge(lon, lat)} > 0)"
    return f"s.west <= {lon} AND {lon} < s.east AND size({crossed_edges}) % 2 = 1"


def _slice_border_intersects_box() -> str:
    """Build a predicate that tests whether any edge of the slice intersects the box.

    An edge intersects if its extent overlaps the box and the four corners are not all strictly on one side of its line.
    """
    corner_sides = ", ".join(
        _side_of_edge(lon, lat)
        for lon in ("west", "east")
        for lat in ("south", "north")
    )
    return f"""exists(s.edges, e ->
        e.y1 <= north AND e.y2 >= south AND least(e.x1, e.x2) <= east AND greatest(e.x1, e.x2) >= west
        AND least({corner_sides}) <= 0 AND greatest({corner_sides}) >= 0)"""
