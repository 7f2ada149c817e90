"""The route network: airports where passengers of other routes could change planes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuenca.functions.numbers import PLAIN_DECIMAL
from cuenca.operators.graph import shortest_distances
from cuenca.operators.relate import sized_broadcast
from cuenca.plans.aviation import route_traffic
from cuenca.sources.workspace import materialize

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two points given in degrees on a sphere of the Earth's radius."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _degrees(text: Column) -> Column:
    return F.when(F.trim(text).rlike(PLAIN_DECIMAL), F.trim(text).try_cast("double"))


def alternative_hubs(flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Per airport, the routes that could connect there and the mean detour of their passengers.

    The movements collapse to one row per route first. Everything after that works on the
    network, whose size is that of the airport registry. A detour is the shortest way over flown routes to
    the airport and on to the destination, less the length of the direct route.
    """
    places = registry.select(F.col("local").alias("code"), _degrees(F.col("latitud")).alias("lat"), _degrees(F.col("longitud")).alias("lon"))
    places = sized_broadcast(places.where("lat is not null and lon is not null"))
    routes = route_traffic(flights).where("salida <> arribo")
    for end in ("salida", "arribo"):
        routes = routes.join(places.select(F.col("code").alias(end), F.col("lat").alias(f"lat_{end}"), F.col("lon").alias(f"lon_{end}")), end)
    km = great_circle_km(*[F.col(f"{c}_{end}") for end in ("salida", "arribo") for c in ("lat", "lon")])
    routes = materialize(routes.select("salida", "arribo", "pasajeros", km.alias("km")), "alternative_hubs", "routes")
    ways = shortest_distances(routes, "salida", "arribo", "km")
    there = ways.select(F.col("src").alias("salida"), F.col("dst").alias("airport"), F.col("length").alias("there"))
    onward = ways.select(F.col("src").alias("airport"), F.col("dst").alias("arribo"), F.col("length").alias("onward"))
    via = routes.join(there, "salida").where("airport <> arribo").join(onward, ["airport", "arribo"])
    detour = (F.col("there") + F.col("onward") - F.col("km")) * F.col("pasajeros")
    served = via.groupBy("airport").agg(F.count(F.lit(1)).alias("routes"), F.sum("pasajeros").alias("pasajeros"), F.sum(detour).alias("detour"))
    airports = routes.select(F.explode(F.array("salida", "arribo")).alias("airport")).distinct()
    return airports.join(served, "airport", "left").select(
        "airport", F.coalesce("routes", F.lit(0)).alias("routes"), F.coalesce("pasajeros", F.lit(0)).alias("pasajeros"),
        F.when(F.col("pasajeros") > 0, F.col("detour") / F.col("pasajeros")).alias("avg_detour_km"),
    )
