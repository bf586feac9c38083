"""Cloud flags and layers derived from a pixel's digital numbers: reflectances and spectral indices."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, try_divide, when

from furrow.settings import BANDS, RAW_BANDS, REFLECTANCE_SCALE

# Bit flags in the `qa60` quality band.
THICK_CLOUD_BIT = 1 << 10
THIN_CLOUD_BIT = 1 << 11
CLOUD_STATES = ("thick", "thin", "unknown", "unmasked")


def is_cloud_free() -> Column:
    """Return whether neither cloud flag is set; null if `qa60` is null."""
    return ~_has_flag(THICK_CLOUD_BIT | THIN_CLOUD_BIT)


def cloud_state() -> Column:
    """Classify a pixel as one of `CLOUD_STATES` from its flags. Thick cloud takes precedence over thin."""
    return (
        when(isnull("qa60"), "unknown")
        .when(_has_flag(THICK_CLOUD_BIT), "thick")
        .when(_has_flag(THIN_CLOUD_BIT), "thin")
        .otherwise("unmasked")
    )


def reflectance(digital_number: Column) -> Column:
    """Convert a band's digital number to surface reflectance."""
    return digital_number / REFLECTANCE_SCALE


def normalized_difference(first: Column, second: Column) -> Column:
    """Return the difference of two bands divided by their sum; null if either is null or the sum is zero."""
    return try_divide(first - second, first + second)


def enhanced_vegetation_index(
    near_infrared: Column, red: Column, blue: Column, scale: int = 1
) -> Column:
    """Compute EVI from bands scaled by `scale`; null if any band is null or the denominator is zero.

    Using digital numbers keeps the denominator exact, so rounding error cannot turn a zero into a tiny nonzero value.
    """
    return try_divide(
        2.5 * (near_infrared - red), near_infrared + 6 * red - 7.5 * blue + scale
    )


@dataclass(frozen=True)
class Layer:
    """A per-pixel value: `formula` applied to `bands`, or a single band's stored value if there is no formula.

    `keeps_order` marks a layer that increases monotonically with its only band, so a median can sort that band instead.
    """

    bands: tuple[str, ...]
    formula: Callable[..., Column] | None = None
    keeps_order: bool = False

    def of(self, pixel: DataFrame | Column | Mapping[str, Column]) -> Column:
        """Compute the layer as a double column from a DataFrame, struct or mapping containing its bands."""
        band_values = [pixel[band].cast("double") for band in self.bands]
        return self.formula(*band_values) if self.formula else band_values[0]


# NDVI compares near infrared with red; NDWI compares near infrared with short-wave infrared.
_NORMALIZED_DIFFERENCE_LAYERS = {
    "ndvi": Layer(("b8", "b4"), normalized_difference),
    "ndwi": Layer(("b8", "b11"), normalized_difference),
}

SURFACE_DEFINITIONS = MappingProxyType(
    {band: Layer((band,), reflectance, keeps_order=True) for band in BANDS}
    | _NORMALIZED_DIFFERENCE_LAYERS
    | {
        "evi": Layer(
            ("b8", "b4", "b2"),
            partial(enhanced_vegetation_index, scale=REFLECTANCE_SCALE),
        )
    }
)
RAW_DEFINITIONS = MappingProxyType(
    {band: Layer((band,), keeps_order=True) for band in RAW_BANDS}
    | _NORMALIZED_DIFFERENCE_LAYERS
    | {"evi": Layer(("b8", "b4", "b2"), enhanced_vegetation_index)}
)


def _has_flag(bitmask: int) -> Column:
    return col("qa60").bitwiseAND(bitmask) != 0
