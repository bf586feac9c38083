"""Image collections: selected scenes, their pixels and the layers to compute from them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, least, pmod, sequence

from furrow.functions.grid import CELL_KEY, block_index
from furrow.functions.spectral import (
    RAW_DEFINITIONS,
    SURFACE_DEFINITIONS,
    Layer,
    is_cloud_free,
)
from furrow.operators.chips import unpack_chips
from furrow.operators.copies import deduplicate_rows
from furrow.operators.prefilters import near_cells
from furrow.operators.scenes import footprint_cell_bounds_sql
from furrow.operators.sizes import (
    ARCHIVE_BROADCAST_MULTIPLIER,
    with_shuffle_hash_hint,
    fits_broadcast,
)
from furrow.settings import RAW_BANDS
from furrow.sources.workspace import stage

_SALT_BLOCK_SIZE = 256
_SALTS_PER_AXIS = 32


@dataclass(frozen=True)
class SceneCollection:
    """Scene catalog rows and their `pixels`, which have one row per scene and cell and include all scene columns.

    Pixels stay as digital numbers for as long as possible, since these take half the shuffle space of computed layers.
    Only the bands required by the selected `layers` are read. Duplicates in the source table are retained, so that
    only steps that count, average or rank incur the cost of deduplication.
    """

    scenes: DataFrame
    pixels: DataFrame
    layers: Mapping[str, Layer]

    @classmethod
    def surface(cls, pixels: DataFrame, scenes: DataFrame) -> Self:
        """Build a collection from the cloud-free surface pixels of `scenes`: four reflectances and three indices."""
        cloud_free_pixels = pixels.filter(is_cloud_free()).drop("tile_id")
        return cls(
            scenes,
            _join_scenes(cloud_free_pixels, scenes, CELL_KEY),
            SURFACE_DEFINITIONS,
        )

    @classmethod
    def raw(cls, chips: DataFrame, scenes: DataFrame) -> Self:
        """Build an unmasked collection from the chips of `scenes`: 13 unscaled bands and three indices."""
        scene_chips = _join_scenes(chips, scenes, ("gx0", "gy0"))
        return cls(
            scenes,
            unpack_chips(scene_chips, RAW_BANDS, scenes.columns),
            RAW_DEFINITIONS,
        )

    @property
    def bands(self) -> list[str]:
        """The stored bands that the layers are computed from."""
        return sorted({band for layer in self.layers.values() for band in layer.bands})

    def select(self, names: Sequence[str]) -> Self:
        """Return a collection with only the named layers, in the given order."""
        if unknown := [name for name in names if name not in self.layers]:
            raise ValueError(
                f"unknown layers {unknown}; choose from {list(self.layers)}"
            )
        return replace(self, layers={name: self.layers[name] for name in names})

    def known(self, name: str) -> Self:
        """Return a collection with only the named layer, filtered to pixels where that layer is not null."""
        return self.select([name]).transform(
            DataFrame.filter, self.layers[name].of(self.pixels).isNotNull()
        )

    def transform(self, func: Callable[..., DataFrame], *args: object) -> Self:
        """Return a collection with the pixels replaced by `func(pixels, *args)`."""
        return replace(self, pixels=func(self.pixels, *args))

    def under(self, cells: DataFrame, by: Sequence[str] = (), margin: int = 0) -> Self:
        """Prefilter to pixels near `cells`. The `near_cells` filter is approximate, so other pixels may remain."""
        return self.transform(near_cells, cells, by, margin)

    def staged(self, scene_columns: Sequence[str] = ()) -> Self:
        """Return a collection with materialized pixels, so that multiple composites share one archive scan."""
        return replace(self, pixels=stage(self.digital_numbers(scene_columns)))

    def digital_numbers(self, scene_columns: Sequence[str] = ()) -> DataFrame:
        """Return each pixel's `scene_id`, cell key, `scene_columns` and required bands."""
        return self.pixels.selectExpr(
            "scene_id", *CELL_KEY, *scene_columns, *self.bands
        )

    def observations(self, scene_columns: Sequence[str] = ()) -> DataFrame:
        """Return each pixel's `scene_id`, cell key, `scene_columns` and layers, including duplicates."""
        return self.to_layers(self.digital_numbers(scene_columns))

    def distinct_observations(self, scene_columns: Sequence[str] = ()) -> DataFrame:
        """Return the `observations` with duplicates removed."""
        return self.to_layers(
            deduplicate_rows(
                self.digital_numbers(scene_columns), ["scene_id", *CELL_KEY]
            )
        )

    def to_layers(self, df: DataFrame) -> DataFrame:
        """Replace the digital number columns in `df` with the computed layers."""
        non_band_columns = [column for column in df.columns if column not in self.bands]
        return df.select(
            *non_band_columns,
            *(layer.of(df).alias(name) for name, layer in self.layers.items()),
        )


def _join_scenes(
    df: DataFrame, scenes: DataFrame, coordinate_cols: Sequence[str]
) -> DataFrame:
    """Join `df` to `scenes`. If `scenes` is too large to broadcast, salt the join key by block to split large scenes.

    A scene's salts are derived from its footprint, so `df` is scanned only once. In the shuffle hash join, each task
    holds only its partition of `scenes` and streams `df`; sorting `df` would need memory proportional to the archive.
    """
    if fits_broadcast(scenes, ARCHIVE_BROADCAST_MULTIPLIER):
        return df.join(broadcast(scenes), "scene_id")
    salt_cols = ["salt_x", "salt_y"]
    extents = footprint_cell_bounds_sql().values()
    for salt_col, coordinate_col, extent in zip(
        salt_cols, coordinate_cols, extents, strict=True
    ):
        first, last = (block_index(bound, _SALT_BLOCK_SIZE) for bound in extent)
        blocks = scenes.withColumn(
            salt_col, explode(sequence(first, least(last, first + _SALTS_PER_AXIS - 1)))
        )
        scenes = blocks.withColumn(salt_col, pmod(salt_col, _SALTS_PER_AXIS))
        df = df.withColumn(
            salt_col,
            pmod(block_index(coordinate_col, _SALT_BLOCK_SIZE), _SALTS_PER_AXIS),
        )
    join_key = ["scene_id", *salt_cols]
    return df.join(with_shuffle_hash_hint(scenes, join_key), join_key).drop(*salt_cols)
