"""Spatial joins that assign points, cells and scenes to study regions."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    get,
    size,
    try_element_at,
    when,
)

from furrow.functions.grid import CELL_GRID, has_valid_coordinates
from furrow.functions.literals import typed_literal, literal_table
from furrow.functions.periods import in_season
from furrow.operators.points import with_cell
from furrow.operators.polygons import AreaIndex
from furrow.parallel import locked_cached_property
from furrow.region import Region
from furrow.sources.workspace import stage

_REGION_TYPE = (
    "struct<name string, priority int, adm0_name string, adm1_name string, start_date date, end_date date, "
    "cover_source string, crop_class int>"
)


class RegionSet:
    """The study regions in priority order, together with their administrative units."""

    def __init__(self, regions: Iterable[Region], admin_units: DataFrame) -> None:
        self._regions = sorted(regions, key=lambda region: region.priority)
        self._admin_units = admin_units

    def __iter__(self) -> Iterator[Region]:
        return iter(self._regions)

    @property
    def names(self) -> list[str]:
        """The region names in priority order."""
        return [region.name for region in self]

    def changed(self, transform: Callable[[Region], Region]) -> "RegionSet":
        """Return a new set with `transform` applied to each region."""
        return RegionSet(map(transform, self), self._admin_units)

    def only(self, predicate: Callable[[Region], bool]) -> "RegionSet":
        """Return a new set of the regions that satisfy `predicate`."""
        return RegionSet(filter(predicate, self), self._admin_units)

    def name_array(self) -> Column:
        """Return the region names in priority order as an array literal."""
        return typed_literal(self.names, "array<string>")

    def table(self) -> DataFrame:
        """Return a DataFrame with a `region` column and one row per region."""
        return literal_table(
            self._admin_units.sparkSession,
            [{"region": name} for name in self.names],
            "region string",
        )

    def units(self) -> DataFrame:
        """Return one row per region and administrative unit that belongs to it. Names must match exactly."""
        regions = typed_literal(
            [asdict(region) for region in self], f"array<{_REGION_TYPE}>"
        )
        matching_regions = "filter(regions, r -> r.adm0_name = adm0_name AND (r.adm1_name IS NULL OR r.adm1_name = adm1_name))"
        return (
            self._admin_units.filter(
                col("adm0_name").isin([region.adm0_name for region in self])
            )
            .withColumn("regions", regions)
            .selectExpr(
                f"explode({matching_regions}.name) AS region", "unit_id", "rings"
            )
        )

    @locked_cached_property
    def index(self) -> AreaIndex:
        """The spatial index of the region polygons."""
        return AreaIndex(self.units(), "region")

    def indexed(self) -> "RegionSet":
        """Eagerly stage `index` so that it outlives the scratch scopes that use it, and return this set."""
        _ = self.index
        return self

    def with_settings(self, df: DataFrame, *settings: str) -> DataFrame:
        """Add the named fields of each row's `region` as columns."""
        regions_by_name = typed_literal(
            {region.name: asdict(region) for region in self},
            f"map<string, {_REGION_TYPE}>",
        )
        region_settings = try_element_at(regions_by_name, "region")
        return df.withColumns(
            {setting: region_settings[setting] for setting in settings}
        )

    def with_season(self, df: DataFrame) -> DataFrame:
        """Add the `start_date` and `end_date` of each row's `region`."""
        return self.with_settings(df, "start_date", "end_date")

    def in_any_season(self, time_col: str) -> Column:
        """Build a filter for dates or timestamps in any region's season. Spark can push it down to the scan."""
        seasons = sorted({(region.start_date, region.end_date) for region in self})
        predicates = [
            f"({time_col} >= DATE '{start}' AND {time_col} < DATE '{end}')"
            for start, end in seasons
        ]
        return expr(" OR ".join(predicates) or "false")

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the count of regions containing (`lon`, `lat`) as `n_regions` and the top-priority `region`, or null."""
        is_valid = has_valid_coordinates()
        with_areas = self.index.with_areas(
            points, when(is_valid, col("lon")), when(is_valid, col("lat"))
        )
        by_priority = array_intersect(self.name_array(), "areas")
        return with_areas.withColumns(
            {"n_regions": size("areas"), "region": get(by_priority, 0)}
        ).drop("areas")

    def place(self, points: DataFrame) -> DataFrame:
        """Add each point's `region` and cell (`gx`, `gy`), each null if there is none, and stage the result."""
        return stage(with_cell(self.assign(points).drop("n_regions")))

    def with_is_inside(self, cells: DataFrame) -> DataFrame:
        """Add `is_inside`: whether the centre of the cell (`gx`, `gy`) lies in the row's `region`."""
        with_areas = self.index.with_areas(
            cells, CELL_GRID.centre_lon(), CELL_GRID.centre_lat()
        )
        return with_areas.selectExpr(
            *cells.columns, "array_contains(areas, region) AS is_inside"
        )

    def clip(self, cells: DataFrame) -> DataFrame:
        """Keep the cells whose centre lies in the row's `region`."""
        return self.with_is_inside(cells).filter("is_inside").drop("is_inside")

    def join_scenes(self, scenes: DataFrame) -> DataFrame:
        """Join each scene to the regions it intersects during their season, and add the season dates."""
        intersecting = self.index.join_boxes(
            scenes.filter(self.in_any_season("acq_ts"))
        )
        return self.with_season(intersecting).filter(in_season("acq_ts"))
