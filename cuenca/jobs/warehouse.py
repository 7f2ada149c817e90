"""Jobs that write tables and folders, each returning what it wrote, read back.

Outputs go below the session's shared work folder, into a new folder per run;
tables are re-declared over the new run's files, so a rerun replaces what the
table shows instead of adding to it, and no earlier file is deleted.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.jobs.aviation import raw_airports, raw_flights
from cuenca.plans import aviation as av
from cuenca.plans import flight_quality as fq
from cuenca.plans import star
from cuenca.plans import warehouse as wh
from cuenca.plans.operations import standard_airline_names as standard_names
from cuenca.sources.catalog import create_text_stage, declare_table, drop_entry, publish, reload_stage, reset_namespace
from cuenca.sources.files import write_parquet
from cuenca.sources.tables import read_table
from cuenca.sources.workspace import fresh_path, work_path


def _namespace(spark: SparkSession, name: str) -> str:
    reset_namespace(spark, name, work_path(spark, "warehouse", f"{name}.db"))
    return name


def _table_dir(spark: SparkSession, namespace: str, table: str) -> str:
    return fresh_path(spark, "warehouse", f"{namespace}.db", table)


def curate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the movements of all extracts in one read and publish them as ``aviation.flights``."""
    ns = _namespace(spark, "aviation")
    return publish(av.curate_flights(raw_flights(spark, data_dir)), f"{ns}.flights", _table_dir(spark, ns, "flights"))


def curate_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated airports as table ``aviation.airports`` and return it."""
    ns = _namespace(spark, "aviation")
    return publish(
        av.curate_airports(raw_airports(spark, data_dir)), f"{ns}.airports", _table_dir(spark, ns, "airports")
    )


def load_aviation_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole aviation load once; rows per published table."""
    base = work_path(spark, "aviation_load")
    return wh.run_aviation_load(spark, raw_flights(spark, data_dir), raw_airports(spark, data_dir), base)


def resume_aviation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the aviation load after staging and in the middle of publishing, then run it again.

    The final tables equal those of one uninterrupted run.
    """
    base = work_path(spark, "aviation_load")
    moves, registry = raw_flights(spark, data_dir), raw_airports(spark, data_dir)
    for stop in ("stage", "publish_flights"):
        try:
            wh.run_aviation_load(spark, moves, registry, base, stop_after=stop)
        except wh.LoadStopped:
            pass
    return wh.run_aviation_load(spark, moves, registry, base)


def stage_flights_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned movements as headerless ';' text behind a stage table; return the stage."""
    ns = _namespace(spark, "aviation")
    table = f"{ns}.stage_flights"
    location = fresh_path(spark, "stage", "flights")
    create_text_stage(spark, table, list(av.FLIGHT_COLUMNS), location)
    return reload_stage(wh.stage_flight_rows(raw_flights(spark, data_dir)), table, location)


def ingest_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four aviation and rental sources unchanged as raw tables; rows per source."""
    names = ("flight_moves", "airport_registry", "rental_listings", "state_lookup")
    sources = {n: read_table(spark, data_dir, n) for n in names}
    return wh.land_raw_sources(
        spark, sources, "raw", work_path(spark, "warehouse", "raw.db"), fresh_path(spark, "warehouse", "raw.db", "landed")
    )


def partitioned_flights_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated flights partitioned by year and month, show them as ``aviation.flights_by_month``; read them back."""
    path = fresh_path(spark, "flights_by_month")
    curated = av.curate_flights(raw_flights(spark, data_dir))
    dated = curated.withColumns({"year": F.year("fecha"), "month": F.month("fecha")})
    write_parquet(dated, path, partition_by=["year", "month"], rebalance=True)
    table = f"{_namespace(spark, 'aviation')}.flights_by_month"
    declare_table(spark, table, path)
    spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.read.parquet(path)


def standard_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standard name of every airline spelling as ``aviation.airline_names``."""
    ns = _namespace(spark, "aviation")
    names = standard_names(raw_flights(spark, data_dir))
    return publish(names, f"{ns}.airline_names", _table_dir(spark, ns, "airline_names"))


def quarantine_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw movements into loadable and quarantined rows in one pass; return the quarantine.

    One write partitioned by outcome; the tables ``aviation.flights_loadable``
    and ``aviation.flights_quarantine`` are declared over the two folders.
    """
    ns = _namespace(spark, "aviation")
    path = fresh_path(spark, "flight_checks")
    checked = fq.with_quarantine_reason(raw_flights(spark, data_dir))
    outcome = F.when(F.col("reason").isNull(), "loadable").otherwise("quarantine")
    write_parquet(checked.withColumn("outcome", outcome), path, partition_by=["outcome"])
    raw_cols = ", ".join(f"`{c}` STRING" for c in checked.columns if c != "reason")
    for table, folder, extra in (
        ("flights_loadable", "outcome=loadable", ""),
        ("flights_quarantine", "outcome=quarantine", ", `reason` STRING"),
    ):
        drop_entry(spark, f"{ns}.{table}")
        spark.sql(
            f"CREATE TABLE {ns}.{table} ({raw_cols}{extra}) USING parquet LOCATION '{posixpath.join(path, folder)}'"
        )
    return spark.table(f"{ns}.flights_quarantine")


def publish_flight_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish movements with keys into an airline and an airport table as ``flight_star``; the movements with names."""
    ns = _namespace(spark, "flight_star")
    locations = {t: _table_dir(spark, ns, t) for t in star.TABLES}
    return star.publish_flight_star(av.curate_flights(raw_flights(spark, data_dir)), raw_airports(spark, data_dir), ns, locations)
