"""Geospatial expressions: position validation, great-circle distances and grid indexing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.clock import HOUR_MS, ms_from_previous

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111_195.0

CELL_COLUMNS = ("cell_y", "cell_x")

# Row width of the row-major cell encoding, whose origin lies outside the valid coordinate range.
GRID_SPAN = 2**24


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return whether the position is in range and not (0, 0), which indicates no GPS fix."""
    lat, lon = F.col(latitude), F.col(longitude)
    return (
        lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ((lat != 0) | (lon != 0))
    )


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance between two positions, or null if any coordinate is null."""
    y_a, x_a, y_b, x_b = (F.col(name) for name in (lat_a, lon_a, lat_b, lon_b))
    lat_term = F.pow(F.sin(F.radians(y_b - y_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(x_b - x_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(y_a)) * F.cos(F.radians(y_b)) * lon_term
    angle = 2 * F.asin(F.sqrt(F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))))
    return F.when((y_a + x_a + y_b + x_b).isNotNull(), EARTH_RADIUS_KM * angle)


def km_from_previous() -> Column:
    """Return the distance from the position in the ``prev`` struct to the row's position."""
    return haversine_km("prev.latitude", "prev.longitude", "latitude", "longitude")


def kmh_from_previous() -> Column:
    """Return the implied speed between the earlier row in the ``prev`` struct and this row."""
    return km_from_previous() * HOUR_MS / ms_from_previous()


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return ``cell_y`` and ``cell_x`` of the row's position on a regular grid."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
    ]


def encode_cell(cells_per_degree: int) -> Column:
    """Encode the row's grid cell as a positive integer that sorts like (cell_y, cell_x)."""
    cell_y, cell_x = grid_cell(cells_per_degree)
    return (cell_y + GRID_SPAN // 2) * GRID_SPAN + cell_x + GRID_SPAN // 2


def decode_cell(code: str, names: tuple[str, str] = CELL_COLUMNS) -> list[Column]:
    """Decode a cell code into its two grid coordinates."""
    row = F.floor(F.col(code) / GRID_SPAN)
    column = F.col(code) % GRID_SPAN
    return [
        (row - GRID_SPAN // 2).alias(names[0]),
        (column - GRID_SPAN // 2).alias(names[1]),
    ]


def tile_id(code: str, size: int) -> Column:
    """Return the id of the tile of ``size`` by ``size`` cells that contains the encoded cell."""
    row = F.floor(F.col(code) / GRID_SPAN)
    column = F.col(code) % GRID_SPAN
    return F.floor(row / size) * GRID_SPAN + F.floor(column / size)


def is_on_tile_edge(code: str, size: int) -> Column:
    """Return whether the cell is adjacent to a cell in another tile."""
    row = F.floor(F.col(code) / GRID_SPAN)
    column = F.col(code) % GRID_SPAN
    return (row % size).isin(0, size - 1) | (column % size).isin(0, size - 1)
