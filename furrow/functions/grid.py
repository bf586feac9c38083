"""Regular longitude/latitude grids used to store rasters."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, cos, expr, radians, when

CELL_KEY = ("gx", "gy")
REGION_CELL_KEY = ("region", *CELL_KEY)

CELL_METRES = 10
CELLS_PER_COARSE_CELL = 50
CELLS_PER_TERRAIN_BLOCK = 3
COARSE_CELL_SIDE_KM = 0.5566


@dataclass(frozen=True)
class Grid:
    """A grid of square cells with its origin at longitude 0, latitude 0, indexed by the columns `x` and `y`."""

    x: str
    y: str
    cells_per_degree: int

    def centre_lon(self) -> Column:
        """Return the longitude of the cell centre."""
        return expr(f"({self.x} + 0.5D) / {self.cells_per_degree}")

    def centre_lat(self) -> Column:
        """Return the latitude of the cell centre."""
        return expr(f"({self.y} + 0.5D) / {self.cells_per_degree}")

    def cell_of_point(self) -> dict[str, Column]:
        """Return the index columns of the cell containing (`lon`, `lat`). Both are null for invalid coordinates."""
        is_valid = has_valid_coordinates()
        return {
            self.x: when(is_valid, expr(f"floor(lon * {self.cells_per_degree})")),
            self.y: when(is_valid, expr(f"floor(lat * {self.cells_per_degree})")),
        }


CELL_GRID = Grid("gx", "gy", 10000)
COARSE_GRID = Grid("cx", "cy", CELL_GRID.cells_per_degree // CELLS_PER_COARSE_CELL)


def grid_at_scale(metres: int) -> Grid:
    """Return a (`cx`, `cy`) grid with cells about `metres` wide. It must nest with both the fine and coarse grids."""
    cells_per_side, remainder = divmod(metres, CELL_METRES)
    smaller, larger = sorted([cells_per_side, CELLS_PER_COARSE_CELL])
    if (
        cells_per_side < 1
        or remainder
        or larger % smaller
        or CELL_GRID.cells_per_degree % cells_per_side
    ):
        raise ValueError(
            f"a scale of {metres} m does not nest with the stored grids; try 10, 100, 250, 500 or 1000"
        )
    return Grid("cx", "cy", CELL_GRID.cells_per_degree // cells_per_side)


def has_valid_coordinates() -> Column:
    """Return whether `lat` and `lon` are within their valid ranges; false for null and NaN."""
    return expr("coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false)")


def block_index(coordinate: str, size: int) -> Column:
    """Return the index of the block of `size` cells containing a cell coordinate. Negative values are also floored."""
    return expr(f"(({coordinate}) - pmod({coordinate}, {size})) div {size}")


def cell_to_block(
    size: int, x_col: str = "block_x", y_col: str = "block_y"
) -> dict[str, Column]:
    """Map (`gx`, `gy`) to its block of `size` by `size` cells, as the columns `x_col` and `y_col`."""
    return {x_col: block_index("gx", size), y_col: block_index("gy", size)}


def cell_to_coarse_cell() -> dict[str, Column]:
    """Map (`gx`, `gy`) to its coarse cell, as the columns `cx` and `cy`."""
    return cell_to_block(CELLS_PER_COARSE_CELL, COARSE_GRID.x, COARSE_GRID.y)


def cell_to_zone(degrees: int) -> Column:
    """Return the raster partition key for (`gx`, `gy`): the id of its `degrees` by `degrees` zone."""
    return concat_ws("_", *cell_to_block(degrees * CELL_GRID.cells_per_degree).values())


def coarse_cell_area_km2() -> Column:
    """Return the area of the coarse cell, which decreases towards the poles."""
    return cos(radians(COARSE_GRID.centre_lat())) * (
        COARSE_CELL_SIDE_KM * COARSE_CELL_SIDE_KM
    )
