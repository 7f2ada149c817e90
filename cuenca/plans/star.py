"""The flights as a star for dashboards: a movements table with keys into an airline and an airport table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuenca.functions.text import normalise_code
from cuenca.operators.relate import sized_broadcast
from cuenca.plans.aviation import CURATED_FLIGHTS_SQL
from cuenca.plans.operations import NO_AIRLINE, standard_airline_name
from cuenca.sources.catalog import publish

TABLES = ("airlines", "airports", "movements")


def airline_name(name: Column) -> Column:
    """Standard form of an airline's name; NULL for placeholders."""
    standard = standard_airline_name(name)
    return F.when(~standard.isin(*NO_AIRLINE), standard)


def airport_code(code: Column) -> Column:
    """Trimmed upper-case code; NULL when empty."""
    return F.nullif(normalise_code(code), F.lit(""))


def with_keys(values: DataFrame, value: str, known: DataFrame | None) -> DataFrame:
    """Number the distinct ``value`` of a column as ``key``; those in ``known`` (``key, value``) keep their number.

    New values are numbered on from the largest known key, in their own order. Values that
    no longer occur stay known, so a key never changes its meaning.
    """
    values = values.where(F.col(value).isNotNull()).select(value).distinct()
    if known is None:
        return values.select(F.row_number().over(Window.orderBy(value)).cast("bigint").alias("key"), value)
    last = known.agg(F.coalesce(F.max("key"), F.lit(0))).first()[0]
    new = values.join(known, value, "left_anti")
    return known.select("key", value).union(new.select(F.row_number().over(Window.orderBy(value)) + F.lit(last), value))


def publish_flight_star(flights: DataFrame, registry: DataFrame, namespace: str, locations: Mapping[str, str]) -> DataFrame:
    """Publish ``airlines``, ``airports`` and ``movements`` from curated flights; the movements with their keys resolved.

    ``locations`` gives a new folder for each of ``TABLES``. Keys of tables published before
    are kept. Fails, with the old movements still shown, when a movement's key has no row.
    Only distinct names and codes are numbered in one place; they grow with the world's
    airlines and airports, not with the flights.
    """
    spark = flights.sparkSession
    rows = flights.select(
        "fecha", airline_name(F.col("aerolinea_nombre")).alias("aerolinea"), airport_code(F.col("aeropuerto")).alias("aeropuerto"),
        airport_code(F.col("origen_destino")).alias("origen_destino"), "pasajeros",
    )
    airlines = with_keys(rows, "aerolinea", _known(spark, f"{namespace}.airlines"))
    airlines = publish(airlines, f"{namespace}.airlines", locations["airlines"])
    codes = rows.select(F.explode(F.array("aeropuerto", "origen_destino")).alias("codigo"))
    codes = with_keys(codes, "codigo", _known(spark, f"{namespace}.airports"))
    places = registry.select(F.col("local").alias("codigo"), F.trim("provincia").alias("provincia")).dropDuplicates(["codigo"])
    airports = publish(codes.join(places, "codigo", "left").select("key", "codigo", "provincia"), f"{namespace}.airports", locations["airports"])

    keyed = rows
    for table, value, column in ((airlines, "aerolinea", "aerolinea"), (airports, "codigo", "aeropuerto"), (airports, "codigo", "origen_destino")):
        keys = sized_broadcast(table.select(F.col("key").alias(f"{column}_key"), F.col(value).alias(column)))
        keyed = keyed.join(keys, column, "left")
        lost = F.col(column).isNotNull() & F.col(f"{column}_key").isNull()
        keyed = keyed.withColumn(f"{column}_key", F.when(lost, F.raise_error(F.lit(f"a movement's {column} has no key")).cast("bigint")).otherwise(F.col(f"{column}_key")))
    movements = keyed.select("fecha", "aerolinea_key", "aeropuerto_key", "origen_destino_key", "pasajeros")
    return resolved(publish(movements, f"{namespace}.movements", locations["movements"]), airlines, airports)


def _known(spark: SparkSession, table: str) -> DataFrame | None:
    return spark.table(table) if spark.catalog.tableExists(table) else None


def resolved(movements: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Movements with the names, codes and provinces that their keys stand for."""
    named = movements.join(sized_broadcast(airlines.withColumnRenamed("key", "aerolinea_key")), "aerolinea_key", "left")
    for column, province in (("aeropuerto", "provincia"), ("origen_destino", "provincia_destino")):
        side = airports.select(F.col("key").alias(f"{column}_key"), F.col("codigo").alias(column), F.col("provincia").alias(province))
        named = named.join(sized_broadcast(side), f"{column}_key", "left")
    return named.select("fecha", "aerolinea", "aeropuerto", "provincia", "origen_destino", "provincia_destino", "pasajeros")


FLIGHT_STAR_SQL = f"""
WITH f AS (SELECT fecha, upper(trim(regexp_replace(aerolinea_nombre, '[ \\t\\n\\r\u00a0]+', ' ', 'g'))) AS aerolinea,
             NULLIF(upper(trim(aeropuerto)), '') AS aeropuerto, NULLIF(upper(trim(origen_destino)), '') AS origen_destino, pasajeros
           FROM ({CURATED_FLIGHTS_SQL}) t)
SELECT fecha, CASE WHEN aerolinea NOT IN ('', '0', 'N/A', 'NULL') THEN aerolinea END AS aerolinea, aeropuerto, trim(a.provincia) AS provincia,
  origen_destino, trim(b.provincia) AS provincia_destino, pasajeros
FROM f LEFT JOIN airport_registry a ON a.local = aeropuerto LEFT JOIN airport_registry b ON b.local = origen_destino
"""
