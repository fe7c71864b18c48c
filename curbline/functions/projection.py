"""Map projection from longitude and latitude to planar coordinates."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class LambertConic:
    """A Lambert conformal conic projection with two standard parallels.

    Formulas follow Snyder, *Map Projections: A Working Manual* (1987), chapter 15. Angles are in degrees
    and lengths in metres; results are in units of ``metres_per_unit``. The default ellipsoid is GRS 80.
    """

    parallels: tuple[float, float]
    origin_lon: float
    origin_lat: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    metres_per_unit: float = 1.0
    semi_major_axis: float = 6378137.0
    inverse_flattening: float = 298.257222101

    def polar_sql(self, lon: str, lat: str) -> tuple[str, str]:
        """Build SQL for a point's radius from the cone's apex and its angle from the central meridian."""
        e, n = self._eccentricity, self._cone_constant
        t = f"tan(pi() / 4 - radians({lat}) / 2) * pow(2 / (1 - {e}D * sin(radians({lat}))) - 1, {e / 2}D)"
        offset = f"({lon} - ({self.origin_lon}D))"
        return (
            f"{self._scale}D * pow({t}, {n}D)",
            f"{n}D * radians({offset} - 360 * rint({offset} / 360))",
        )

    def plane_sql(self, radius: str, angle: str) -> tuple[str, str]:
        """Build SQL that converts the polar coordinates from :meth:`polar_sql` to easting and northing."""
        origin_radius = self._scale * self._t(self.origin_lat) ** self._cone_constant
        apex_x = self.false_easting / self.metres_per_unit
        apex_y = self.false_northing / self.metres_per_unit + origin_radius
        return (
            f"{apex_x}D + {radius} * sin({angle})",
            f"{apex_y}D - {radius} * cos({angle})",
        )

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    @property
    def _cone_constant(self) -> float:
        lat1, lat2 = self.parallels
        if lat1 == lat2:
            return math.sin(math.radians(lat1))
        return math.log(self._m(lat1) / self._m(lat2)) / math.log(
            self._t(lat1) / self._t(lat2)
        )

    @property
    def _scale(self) -> float:
        parallel = self.parallels[0]
        n = self._cone_constant
        return (
            self.semi_major_axis
            / self.metres_per_unit
            * self._m(parallel)
            / (n * self._t(parallel) ** n)
        )

    def _m(self, lat: float) -> float:
        phi = math.radians(lat)
        return math.cos(phi) / math.sqrt(1 - (self._eccentricity * math.sin(phi)) ** 2)

    def _t(self, lat: float) -> float:
        phi, e = math.radians(lat), self._eccentricity
        return math.tan(math.pi / 4 - phi / 2) * math.exp(
            e * math.atanh(e * math.sin(phi))
        )


# New York Long Island State Plane, in US survey feet (1200/3937 m). No datum shift is applied.
EPSG_2263 = LambertConic(
    parallels=(41 + 2 / 60, 40 + 40 / 60),
    origin_lon=-74.0,
    origin_lat=40 + 10 / 60,
    false_easting=300000.0,
    metres_per_unit=1200 / 3937,
)
