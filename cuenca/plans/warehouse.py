"""The aviation load as a sequence of replaceable steps.

``reset -> land -> stage -> publish_flights -> publish_airports``. Each run
writes into its own new folder below the base folder handed in by the caller,
and every table is re-declared over that run's files, so the load can stop after
any step and simply be run again from the start: leftovers of a stopped run are
never read, nothing is appended, and the tables at the end equal those of one
clean run. No file is deleted.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.functions.dates import parse_date_fallback
from cuenca.functions.numbers import decimal_comma_to_float, digits_to_int
from cuenca.operators.clean import combine_extracts, exclude_containing, quoted
from cuenca.plans.aviation import (
    AIRPORT_COLUMNS,
    CURATED_FLIGHTS_SQL,
    AIRPORT_FLOAT_COLUMNS,
    EXPECTED_EXTRACTS,
    FLIGHT_COLUMNS,
    INTERNATIONAL_MARK,
)
from cuenca.sources.catalog import create_text_stage, publish, reload_stage, reset_namespace
from cuenca.sources.files import write_parquet

LOAD_STEPS = ("reset", "land", "stage", "publish_flights", "publish_airports")
PUBLISHED_TABLES = ("flights", "airports")
STAGE_TABLES = ("stage_flights", "stage_airports")


class LoadStopped(RuntimeError):
    """Raised when a load is asked to stop after a given step."""


def stage_flight_rows(*extracts: DataFrame) -> DataFrame:
    """Cleaned domestic movements as text, before typing.

    Same rows and columns as the curated flights, but ``fecha`` is the trimmed
    date text and ``pasajeros`` the cleaned count written in decimal digits.
    """
    raw = exclude_containing(combine_extracts(*extracts), "clasificacion_vuelo", INTERNATIONAL_MARK)
    out = []
    for name, src in FLIGHT_COLUMNS.items():
        c = quoted(src)
        out.append((digits_to_int(c).cast("string") if name == "pasajeros" else F.trim(c)).alias(name))
    return raw.select(out)


def stage_airport_rows(registry: DataFrame) -> DataFrame:
    """The 21 airport columns as trimmed text, before typing."""
    return registry.select([F.trim(quoted(src)).alias(name) for name, src in AIRPORT_COLUMNS.items()])


def type_staged_flights(stage: DataFrame) -> DataFrame:
    """Typed flights from the text stage: date parsed, passengers as INT."""
    return stage.select(
        [
            parse_date_fallback(F.col(c)).alias(c)
            if c == "fecha"
            else F.col(c).try_cast("int").alias(c)
            if c == "pasajeros"
            else F.col(c)
            for c in FLIGHT_COLUMNS
        ]
    )


def type_staged_airports(stage: DataFrame) -> DataFrame:
    """Typed airports from the text stage: decimal-comma numbers as FLOAT."""
    return stage.select(
        [decimal_comma_to_float(F.col(c)).alias(c) if c in AIRPORT_FLOAT_COLUMNS else F.col(c) for c in AIRPORT_COLUMNS]
    )


def land_flight_extracts(raw: DataFrame, path: str) -> None:
    """Land the movements of all extracts unchanged, in one pass; ``archivo`` tells them apart.

    They aren't split into a folder per extract, as each task would have to sort its rows for that.
    """
    write_parquet(raw, path)


def read_landed_extracts(spark: SparkSession, path: str, expected: Sequence[str] = EXPECTED_EXTRACTS) -> DataFrame:
    """Every landed extract, whatever its name; fail when an expected one is missing.

    Each expected extract is looked for only until its first row, not by reading the whole landing.
    """
    try:
        landed = spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"no extract was landed in {path}") from err
    for name in expected:
        if not landed.where(F.col("archivo") == name).select("archivo").take(1):
            raise FileNotFoundError(f"expected raw extract is missing in {path}: {name}")
    return landed


def run_aviation_load(
    spark: SparkSession,
    flight_moves: DataFrame,
    airport_registry: DataFrame,
    base: str,
    namespace: str = "aviation",
    stop_after: str | None = None,
) -> DataFrame:
    """Run the aviation load below ``base``; return rows per published table.

    ``stop_after`` names a step in :data:`LOAD_STEPS` after which the run stops
    with :class:`LoadStopped`, for partial runs (for example, land only).
    """
    if stop_after is not None and stop_after not in LOAD_STEPS:
        raise ValueError(f"unknown step {stop_after}; steps are {LOAD_STEPS}")
    run_dir = posixpath.join(base, f"run-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:10]}")
    raw_dir = posixpath.join(run_dir, "raw")
    stage_dir = posixpath.join(run_dir, "stage")

    def done(step: str) -> None:
        if stop_after == step:
            raise LoadStopped(step)

    reset_namespace(
        spark, namespace, posixpath.join(base, f"{namespace}.db"), [*PUBLISHED_TABLES, *STAGE_TABLES]
    )
    done("reset")

    land_flight_extracts(flight_moves, posixpath.join(raw_dir, "flight_moves"))
    write_parquet(airport_registry, posixpath.join(raw_dir, "airport_registry"))
    done("land")

    landed = read_landed_extracts(spark, posixpath.join(raw_dir, "flight_moves"))
    registry = spark.read.parquet(posixpath.join(raw_dir, "airport_registry"))
    stage_flights = f"{namespace}.stage_flights"
    stage_airports = f"{namespace}.stage_airports"
    create_text_stage(spark, stage_flights, list(FLIGHT_COLUMNS), posixpath.join(stage_dir, "flights"))
    create_text_stage(spark, stage_airports, list(AIRPORT_COLUMNS), posixpath.join(stage_dir, "airports"))
    reload_stage(stage_flight_rows(landed), stage_flights, posixpath.join(stage_dir, "flights"))
    reload_stage(stage_airport_rows(registry), stage_airports, posixpath.join(stage_dir, "airports"))
    done("stage")

    tables_dir = posixpath.join(run_dir, "tables")
    publish(type_staged_flights(spark.table(stage_flights)), f"{namespace}.flights", posixpath.join(tables_dir, "flights"))
    done("publish_flights")
    publish(
        type_staged_airports(spark.table(stage_airports)), f"{namespace}.airports", posixpath.join(tables_dir, "airports")
    )
    done("publish_airports")

    return published_counts(spark, namespace)


def published_counts(spark: SparkSession, namespace: str = "aviation") -> DataFrame:
    """One row per published table: ``table_name`` and its ``rows``."""
    counts = [
        spark.table(f"{namespace}.{t}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in PUBLISHED_TABLES
    ]
    return counts[0].unionByName(counts[1])


def land_raw_sources(
    spark: SparkSession, sources: dict[str, DataFrame], namespace: str, location: str, run_dir: str
) -> DataFrame:
    """Land each source unchanged (every column as text) as a raw table; rows landed per source.

    ``location`` is the namespace folder; the landed files go to the new folder ``run_dir``.
    """
    reset_namespace(spark, namespace, location, list(sources))
    counts = []
    for name, df in sources.items():
        table = f"{namespace}.{name}"
        publish(df.select([quoted(c).cast("string").alias(c) for c in df.columns]), table, posixpath.join(run_dir, name))
        counts.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL of what the load jobs return, over the raw tables.
LOAD_AVIATION_WAREHOUSE_SQL = f"""
SELECT 'flights' AS table_name, COUNT(*) AS rows FROM ({CURATED_FLIGHTS_SQL}) f
UNION ALL SELECT 'airports', COUNT(*) FROM airport_registry
"""

INGEST_RAW_ZONE_SQL = """
SELECT 'flight_moves' AS source, COUNT(*) AS rows FROM flight_moves
UNION ALL SELECT 'airport_registry', COUNT(*) FROM airport_registry
UNION ALL SELECT 'rental_listings', COUNT(*) FROM rental_listings
UNION ALL SELECT 'state_lookup', COUNT(*) FROM state_lookup
"""

STAGE_FLIGHTS_TEXT_SQL = """
SELECT trim(fecha) AS fecha, trim(hora_utc) AS horautc, trim(clase_vuelo) AS clase_de_vuelo,
  trim(clasificacion_vuelo) AS clasificacion_de_vuelo, trim(tipo_movimiento) AS tipo_de_movimiento,
  trim(aeropuerto) AS aeropuerto, trim(origen_destino) AS origen_destino, trim(aerolinea_nombre) AS aerolinea_nombre,
  trim(aeronave) AS aeronave,
  CAST(COALESCE(TRY_CAST(regexp_replace(pasajeros, '[^0-9]', '', 'g') AS INTEGER), 0) AS VARCHAR) AS pasajeros
FROM flight_moves
WHERE NOT contains(lower(clasificacion_vuelo), 'intern')
"""

PARTITIONED_FLIGHTS_WRITE_SQL = f"""
SELECT *, CAST(year(fecha) AS INTEGER) AS year, CAST(month(fecha) AS INTEGER) AS month
FROM ({CURATED_FLIGHTS_SQL}) f
"""
