"""Loading and preparation steps shared by most jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from furrow.operators.collection import SceneCollection
from furrow.operators.points import filter_valid_targets
from furrow.operators.regions import RegionSet
from furrow.operators.scenes import (
    FOOTPRINT,
    filter_by_collection,
    filter_low_cloud,
    build_scene_pruning_filter,
    with_scene_order,
)
from furrow.parallel import run_concurrently, locked_cached_property
from furrow.region import Region
from furrow.settings import MAX_CLOUD_PCT
from furrow.sources.archive import Archive
from furrow.sources.files import compute_fingerprint
from furrow.sources.progress import ProgressTracker
from furrow.sources.workspace import stage

# Source tables for a region's surface imagery, in addition to the region definitions.
IMAGERY_TABLES = ("admin_units", "scenes", "pixel_obs")


def load_clear_scenes(archive: Archive) -> DataFrame:
    """Load the surface scenes below the cloud cover threshold, with no spatial or date filter."""
    return filter_low_cloud(
        filter_by_collection(archive.table("scenes"), "surface"), archive.max_cloud_pct
    )


def load_surface_archive(archive: Archive) -> SceneCollection:
    """Load the cloud-free pixels of the entire surface archive."""
    return SceneCollection.surface(
        archive.table("pixel_obs"), load_clear_scenes(archive)
    )


def load_labelled_points(archive: Archive) -> DataFrame:
    """Load the deduplicated labelled points with a target of 0 or 1."""
    return filter_valid_targets(archive.table("label_points")).distinct()


def load_request_points(archive: Archive) -> DataFrame:
    """Load the deduplicated prediction request points (`id` and coordinates)."""
    return archive.table("request_points").drop("request_ts").distinct()


@dataclass(frozen=True)
class Study:
    """An archive scoped to the study regions. Results shared between a job's steps are computed only once."""

    archive: Archive
    regions: RegionSet

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, max_cloud_pct: float = MAX_CLOUD_PCT
    ) -> Self:
        """Create a study from the `study_regions` table in `data_dir`."""
        archive = Archive(spark, data_dir, max_cloud_pct)
        return cls(archive, RegionSet(archive.regions(), archive.table("admin_units")))

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the archive."""
        return self.archive.spark

    def changed(self, transform: Callable[[Region], Region]) -> Self:
        """Return a copy of the study with `transform` applied to each region."""
        return replace(self, regions=self.regions.changed(transform))

    def only(self, names: Sequence[str]) -> Self:
        """Return a copy of the study restricted to the named regions."""
        if unknown := set(names) - set(self.regions.names):
            raise ValueError(
                f"unknown regions {sorted(unknown)}; choose from {self.regions.names}"
            )
        return replace(
            self, regions=self.regions.only(lambda region: region.name in names)
        )

    @locked_cached_property
    def usable_scenes(self) -> DataFrame:
        """The low-cloud surface scenes that intersect each region during its season.

        The result is staged so that Spark can broadcast it and avoid shuffling the pixels whenever the selection is
        small enough, regardless of the catalog size.
        """
        return stage(self.regions.join_scenes(load_clear_scenes(self.archive)))

    @locked_cached_property
    def labelled_points(self) -> DataFrame:
        """The points from `load_labelled_points` that fall within a region, with their region and grid cell."""
        return self.place(load_labelled_points(self.archive)).filter(
            "region IS NOT NULL"
        )

    def collection(self, scenes: DataFrame | None = None) -> SceneCollection:
        """Return the cloud-free pixels of `scenes` (default: `usable_scenes`), without clipping to the region."""
        pruning_filter = (
            self._where_usable_scenes_lie
            if scenes is None
            else build_scene_pruning_filter(scenes)
        )
        pixels = self.archive.table("pixel_obs").filter(pruning_filter)
        return SceneCollection.surface(
            pixels, self.usable_scenes if scenes is None else scenes
        )

    def merged_collection(self) -> SceneCollection:
        """Return the cloud-free pixels of the scenes usable for any region, with `scene_order` for mosaicking."""
        scenes = self.regions.join_scenes(load_clear_scenes(self.archive))
        return self.collection(
            with_scene_order(
                scenes.select("scene_id", "tile_id", "acq_ts", *FOOTPRINT).distinct()
            )
        )

    def place(self, points: DataFrame) -> DataFrame:
        """Assign points to regions for sampling surface imagery, computing `usable_scenes` concurrently."""
        located, _ = run_concurrently(
            self.spark, lambda: self.regions.place(points), lambda: self.usable_scenes
        )
        return located

    def progress(
        self,
        folder: str,
        tables: Sequence[str] = (),
        files: Sequence[str] = (),
        **settings: object,
    ) -> ProgressTracker:
        """Create a tracker whose markers are invalidated when the study, `settings`, `tables` or `files` change."""
        fingerprint = compute_fingerprint(
            self.spark, [*map(self.archive.path, tables), *files]
        )
        config = {
            "input": self.archive.folder,
            "cloud": self.archive.max_cloud_pct,
            "regions": list(self.regions),
        }
        return ProgressTracker(
            self.spark, folder, {**config, "fingerprint": fingerprint, **settings}
        )

    @locked_cached_property
    def _where_usable_scenes_lie(self) -> Column:
        return build_scene_pruning_filter(self.usable_scenes)
