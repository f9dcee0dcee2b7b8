"""Climate zone, hemisphere and distance expressions. All return null for a null latitude."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The absolute latitudes that separate the five climate zones.
ZONE_EDGES = (23.5, 35.0, 55.0, 66.5)


@dataclass(frozen=True)
class ZoneScheme:
    """Five climate zones from equator to pole. ``edge_in_warmer`` assigns boundary latitudes to the warmer zone."""

    names: tuple[str, ...]
    edge_in_warmer: bool

    def code(self, latitude: str) -> Column:
        operator = ">" if self.edge_in_warmer else ">="
        return F.expr(
            " + ".join(
                f"CAST(abs({latitude}) {operator} {edge}D AS int)"
                for edge in ZONE_EDGES
            )
        )

    def name(self, latitude: str) -> Column:
        return F.get(F.lit(list(self.names)), self.code(latitude))


# The weather reading analyses and the country dimension each have their own established zone definitions.
READING_ZONES = ZoneScheme(
    ("Tropical", "Subtropical", "Temperate", "Subarctic", "Polar"), edge_in_warmer=False
)
COUNTRY_ZONES = ZoneScheme(
    ("Tropical", "Subtropical", "Temperate", "Continental", "Polar"),
    edge_in_warmer=True,
)


def hemisphere(latitude: str) -> Column:
    """Return the hemisphere name, treating the equator as Northern."""
    return F.expr(
        f"CASE WHEN {latitude} >= 0 THEN 'Northern' WHEN {latitude} < 0 THEN 'Southern' END"
    )


def place_labels(latitude: str, zones: ZoneScheme) -> dict[str, Column]:
    return {"climate_zone": zones.name(latitude), "hemisphere": hemisphere(latitude)}


def latitude_features(latitude: str = "latitude") -> dict[str, Column]:
    """Return absolute latitude, both in degrees and normalized to [0, 1], and a hemisphere flag (1 for north)."""
    return {
        "abs_latitude": F.abs(latitude),
        "latitude_normalized": F.expr(f"abs({latitude}) / 90"),
        "hemisphere_encoded": F.expr(f"CAST({latitude} >= 0 AS int)"),
    }


def haversine_km(lat_1: str, lon_1: str, lat_2: str, lon_2: str) -> Column:
    """Return the great-circle distance in kilometres using the haversine formula."""
    haversine = F.expr(
        f"""pow(sin(radians({lat_2} - {lat_1}) / 2), 2)
            + cos(radians({lat_1})) * cos(radians({lat_2})) * pow(sin(radians({lon_2} - {lon_1}) / 2), 2)"""
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def euclidean_distance_degrees(
    lat_1: str, lon_1: str, lat_2: str, lon_2: str
) -> Column:
    """Return the Euclidean distance in degrees, without wrapping at the date line."""
    return F.expr(f"sqrt(pow({lat_2} - {lat_1}, 2) + pow({lon_2} - {lon_1}, 2))")


def unit_vector(latitude: str, longitude: str) -> list[Column]:
    """Convert coordinates to a 3D unit vector. Euclidean distances between these preserve great-circle ordering."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
