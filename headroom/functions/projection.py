"""Inverse Lambert conformal conic projection, from planar coordinates to longitude and latitude.

The formulas follow Snyder, *Map Projections: A Working Manual* (1987), chapter 15. Conformal
latitude is converted to geodetic latitude with the standard series in the third flattening.
"""

import math
from dataclasses import dataclass

from headroom.functions.geometry import let_binding


@dataclass(frozen=True)
class LambertConformalConic:
    """A northern-hemisphere conic projection with two standard parallels. Angles are in degrees."""

    parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    false_easting: float
    false_northing: float
    metres_per_unit: float = 1200 / 3937
    semi_major_metres: float = 6378137.0
    inverse_flattening: float = 298.257222101

    def lonlat(self, x: str, y: str) -> str:
        """Convert a projected point to ``[longitude, latitude]``."""
        cone, scale, origin_radius = self._cone()
        east = f"({x} - {self.false_easting!r}D)"
        south = f"({origin_radius + self.false_northing!r}D - {y})"
        longitude = (
            f"degrees(atan2({east}, {south}) / {cone!r}D) + {self.origin_longitude!r}D"
        )
        conformal = f"pi() / 2 - 2 * atan(pow(hypot({east}, {south}) / {scale!r}D, {1 / cone!r}D))"
        series = " + ".join(
            f"{coefficient!r}D * sin({2 * order} * _chi)"
            for order, coefficient in enumerate(self._latitude_series(), start=1)
        )
        return f"array({longitude}, {let_binding('_chi', conformal, f'degrees(_chi + {series})')})"

    def geom_lonlat(self, geom: str) -> str:
        """Convert every vertex of a geom to ``[longitude, latitude]``."""
        ring = f"transform(_ring, _v -> {self.lonlat('_v[0]', '_v[1]')})"
        return f"transform({geom}, _polygon -> transform(_polygon, _ring -> {ring}))"

    def _parallel(self, latitude: float) -> tuple[float, float]:
        """Return a parallel's radius, in units of the semi-major axis, and isometric latitude."""
        flattening = 1 / self.inverse_flattening
        eccentricity = math.sqrt(flattening * (2 - flattening))
        sin_lat = math.sin(math.radians(latitude))
        radius = math.cos(math.radians(latitude)) / math.sqrt(
            1 - (eccentricity * sin_lat) ** 2
        )
        return radius, math.atanh(sin_lat) - eccentricity * math.atanh(
            eccentricity * sin_lat
        )

    def _cone(self) -> tuple[float, float, float]:
        """Return the cone constant and the distances from the apex to the equator and origin."""
        (radius1, isometric1), (radius2, isometric2) = map(
            self._parallel, self.parallels
        )
        cone = math.log(radius1 / radius2) / (isometric2 - isometric1)
        semi_major = self.semi_major_metres / self.metres_per_unit
        scale = semi_major * radius1 * math.exp(cone * isometric1) / cone
        return (
            cone,
            scale,
            scale * math.exp(-cone * self._parallel(self.origin_latitude)[1]),
        )

    def _latitude_series(self) -> tuple[float, ...]:
        n = 1 / (2 * self.inverse_flattening - 1)
        return (
            2 * n - 2 / 3 * n**2 - 2 * n**3 + 116 / 45 * n**4,
            7 / 3 * n**2 - 8 / 5 * n**3 - 227 / 45 * n**4,
            56 / 15 * n**3 - 136 / 35 * n**4,
            4279 / 630 * n**4,
        )


# EPSG:2263, the coordinate reference system of all layers, in US survey feet.
LONG_ISLAND_FEET = LambertConformalConic(
    parallels=(40 + 40 / 60, 41 + 2 / 60),
    origin_latitude=40 + 10 / 60,
    origin_longitude=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
)
