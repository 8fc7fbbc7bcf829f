"""The equirectangular world grid on which elevation files and map tiles are laid out.

Cell (0, 0) is at latitude 90, longitude -180; ``gx`` increases eastward and ``gy`` southward.
Coordinates do not wrap around.
"""

from dataclasses import dataclass
from typing import TypeVar

VOID = -32768
MAX_HEIGHT = 32767
# Plausible range of ground elevations; values outside it are sensor errors.
MIN_GROUND_HEIGHT = -500
MAX_GROUND_HEIGHT = 8999

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111_195

LATITUDES = range(-90, 91)
LONGITUDES = range(-180, 180)
SQUARE_COUNT = len(LATITUDES) * len(LONGITUDES)

# A scalar, NumPy array or Spark column. Grid arithmetic is the same for all three.
Numeric = TypeVar("Numeric")


@dataclass(frozen=True)
class Grid:
    """Dimensions of granules, base tiles and images.

    Attributes:
        granule_side: Cells per degree, which is the side length of one elevation file.
        image_side: Pixels per side of a map tile.
        base_zoom: The finest zoom level. At zoom z the world is about 2 ** (z + 1) tiles wide.
    """

    granule_side: int = 1201
    image_side: int = 256
    base_zoom: int = 8

    def __post_init__(self) -> None:
        if self.image_side < 2 or self.image_side % 2:
            raise ValueError(
                f"image_side must be even and positive, not {self.image_side}"
            )
        if self.base_zoom < 0 or self.tile_side < 2:
            raise ValueError(
                f"{self.granule_side} cells per degree cannot fill tiles of zoom {self.base_zoom}"
            )

    @property
    def tile_side(self) -> int:
        """Cells per side of a base tile. Rounded down, so the last column extends past the grid."""
        return self.width >> (self.base_zoom + 1)

    @property
    def width(self) -> int:
        """Width of the world grid in cells."""
        return len(LONGITUDES) * self.granule_side

    @property
    def height(self) -> int:
        """Height of the world grid in cells."""
        return len(LATITUDES) * self.granule_side

    @property
    def granule_bytes(self) -> int:
        """Size in bytes of a complete elevation file."""
        return 2 * self.granule_side**2

    @property
    def image_bytes(self) -> int:
        """Size in bytes of a tile's raw RGB pixels."""
        return 3 * self.image_side**2

    @property
    def cell_metres(self) -> float:
        """North-south extent of a cell, to three significant digits."""
        return float(f"{METRES_PER_DEGREE / self.granule_side:.3g}")

    @property
    def tile_count(self) -> int:
        """Maximum number of tiles in a map, across all zoom levels."""
        return sum(self.block_count(self.span(z)) for z in range(self.base_zoom + 1))

    def block_count(self, side: int) -> int:
        """Return an upper bound on the number of ``side`` x ``side`` blocks covering the world."""
        return (self.width // side + 1) * (self.height // side + 1)

    def span(self, zoom: int) -> int:
        """Return a tile's side length in cells at the given zoom level."""
        return self.tile_side << (self.base_zoom - zoom)

    def gx(self, lng: Numeric) -> Numeric:
        """Convert a longitude to an offset in cells from the western edge."""
        return (180 + lng) * self.granule_side

    def gy(self, lat: Numeric) -> Numeric:
        """Convert a latitude to an offset in cells from the northern edge."""
        return (90 - lat) * self.granule_side

    def centre_lng(self, gx: Numeric) -> Numeric:
        """Return the longitude of a cell's centre."""
        return (gx + 0.5) / self.granule_side - 180

    def centre_lat(self, gy: Numeric) -> Numeric:
        """Return the latitude of a cell's centre."""
        return 90 - (gy + 0.5) / self.granule_side


# Resolutions of 3 and 30 arc seconds per cell, respectively.
FULL_GRID = Grid()
COARSE_GRID = Grid(granule_side=121, image_side=32)
