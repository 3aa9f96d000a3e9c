"""Point-in-polygon joins: reverse geocoding and timezone assignment.

Spark has no spatial join, and a cross join of locations with polygons would
not scale.  Both sides are mapped to cells of a regular lon/lat grid instead:
each polygon to every cell its bounding box touches, each point to the one
cell holding it.  An equi-join on the cell finds the candidates, a bounding
box test narrows them, and even-odd ray casting over all rings decides.  The
exact test therefore runs once per (point, candidate polygon) pair only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.functions.geometry import bbox, point_in_polygon, polygon_area

DEFAULT_CELL_DEGREES = 1.0


def polygon_cells(polygons: DataFrame, key: str,
                  cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """(key, bounding box, grid cell) for every cell a polygon's box touches.

    The rings are not repeated per cell; they are joined back once per
    candidate (point, polygon) pair.
    """
    box = bbox(F.col("rings"))
    with_box = polygons.select(key, *[v.alias(k) for k, v in box.items()])
    cx = F.sequence(F.floor(F.col("min_lon") / cell),
                    F.floor(F.col("max_lon") / cell))
    cy = F.sequence(F.floor(F.col("min_lat") / cell),
                    F.floor(F.col("max_lat") / cell))
    return (with_box.withColumn("cell_x", F.explode(cx))
            .withColumn("cell_y", F.explode(cy)))


def _point_cells(points: DataFrame, cell: float) -> DataFrame:
    return points.withColumns({
        "cell_x": F.floor(F.col("longitude") / cell),
        "cell_y": F.floor(F.col("latitude") / cell),
    })


def containing_polygons(points: DataFrame, polygons: DataFrame, key: str,
                        cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """All (point, polygon) pairs where the polygon contains the point.

    ``points`` needs ``latitude`` and ``longitude``; ``polygons`` needs ``key``
    and ``rings``, and its other columns are carried along with its ``area``.
    """
    cells = polygon_cells(polygons, key, cell)
    pts = _point_cells(points, cell)
    lon, lat = F.col("longitude"), F.col("latitude")
    candidates = (pts.join(cells, ["cell_x", "cell_y"], "inner")
                  .where(lon.between(F.col("min_lon"), F.col("max_lon"))
                         & lat.between(F.col("min_lat"), F.col("max_lat")))
                  .drop("cell_x", "cell_y", "min_lon", "max_lon", "min_lat", "max_lat"))
    shapes = polygons.withColumn("area", polygon_area(F.col("rings")))
    return (candidates.join(shapes, key)
            .where(point_in_polygon(F.col("rings"), lon, lat))
            .drop("rings"))


def reverse_geocode(coords: DataFrame, places: DataFrame,
                    cell: float = DEFAULT_CELL_DEGREES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each location's smallest containing place (equal areas: lowest place_id).

    Locations inside no place are absent.  Names are copied unchanged, and so are the columns
    of ``coords`` named in ``keep``.
    """
    attrs = ["place_id", "city", "state", "country", "country_code", "zipcode"]
    matches = containing_polygons(coords.select("location_id", "latitude", "longitude", *keep),
                                  places.select(*attrs, "rings"), "place_id", cell)
    best = (matches.groupBy("location_id", "latitude", "longitude", *keep)
            .agg(F.min_by(F.struct(*attrs), F.struct("area", "place_id")).alias("p")))
    return best.select("location_id", "latitude", "longitude", *keep,
                       *[F.col(f"p.{a}").alias(a) for a in attrs])


def assign_timezone(coords: DataFrame, zones: DataFrame,
                    cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Each location with the timezone containing it, NULL when none does."""
    pts = coords.select("location_id", "latitude", "longitude")
    matches = containing_polygons(pts, zones.select("timezone", "rings"), "timezone", cell)
    best = (matches.groupBy("location_id")
            .agg(F.min_by("timezone", F.struct("area", "timezone")).alias("timezone")))
    return pts.join(best, "location_id", "left")
