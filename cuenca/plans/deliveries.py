"""Loads that start from delivered files: CSV extracts, nested JSON visits and a day sent again.

Published tables point at a new folder per run, so a rerun replaces what they show and
files of earlier runs stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cuenca.operators.clean import quoted
from cuenca.operators.profile import profile_contents
from cuenca.plans.aviation import curate_airports, curate_flights
from cuenca.plans.ecommerce import curate_revenue
from cuenca.plans.rentals import curate_rentals
from cuenca.sources.catalog import declare_columns, declare_view, move_partition, publish
from cuenca.sources.files import COMMA_CSV, SEMICOLON_CSV, read_csv, write_parquet
from cuenca.sources.records import csv_records
from cuenca.sources.tables import AIRPORT_REGISTRY_COLUMNS, FLIGHT_MOVES_COLUMNS

# Delivered CSV marks NULL like this; nothing between two separators is NULL too, "" is empty
# text. Values keep their spaces and may span lines.
DELIVERED = {
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Bytes of the longest CSV file that one task reads whole.
LONGEST_WHOLE = 64 * 2**20


def read_delivery(
    spark: SparkSession, path: str, options: Mapping[str, str], required: Sequence[str] = (), longest: int = LONGEST_WHOLE
) -> DataFrame:
    """One delivered CSV file or folder, all text, columns named by its header.

    A missing path fails, and so does a header without one of the ``required`` columns. If a file
    has more than ``longest`` bytes, its records are found by many tasks instead of one.
    """
    found = read_csv(spark, path, {**options, **DELIVERED})
    missing = [c for c in required if c not in found.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    if spark.read.format("binaryFile").load(path).where(F.col("length") > longest).select("length").isEmpty():
        return found
    records = csv_records(spark, path, options["sep"], options.get("escape", "\\"))
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in found.columns)
    return records.select(F.from_csv("record", schema, {**options, **DELIVERED, "lineSep": "\n"}).alias("r")).select("r.*")


def load_csv_deliveries(
    spark: SparkSession, flight_extracts: Sequence[str], airports: str, listings: str, states: str, tables: Mapping[str, str]
) -> DataFrame:
    """Publish flights, airports and rentals from delivered CSV; what each column of them holds.

    Every flight extract is read by its own header, so extracts may order their columns
    differently. ``tables`` gives the new folder of each table to publish (``aviation.flights``,
    ``aviation.airports``, ``car_rental.rentals``), whose namespaces exist. All sources are opened
    before anything is published. Returns ``table_name, column_name, rows, filled, distinct_values``.
    """
    flights = [read_delivery(spark, path, SEMICOLON_CSV, FLIGHT_MOVES_COLUMNS) for path in flight_extracts]
    registry = read_delivery(spark, airports, SEMICOLON_CSV, AIRPORT_REGISTRY_COLUMNS)
    rentals = curate_rentals(read_delivery(spark, listings, COMMA_CSV), read_delivery(spark, states, COMMA_CSV))
    loads = {
        "aviation.flights": curate_flights(*[f.select(*FLIGHT_MOVES_COLUMNS) for f in flights]),
        "aviation.airports": curate_airports(registry),
        "car_rental.rentals": rentals,
    }
    contents = []
    for table, rows in loads.items():
        held = profile_contents(publish(rows, table, tables[table]))
        contents.append(held.select(F.lit(table.split(".")[1]).alias("table_name"), "column_name", "rows", "filled", "distinct_values"))
    return contents[0].unionByName(contents[1]).unionByName(contents[2])


def load_nested_visits(spark: SparkSession, path: str, hits: StructType, location: str, namespace: str = "ecommerce") -> DataFrame:
    """Flatten visits delivered as JSON, one record a line with its ``hits``, into one row per hit.

    ``hits`` is the schema of a flat row; its fields ``fullVisitorId`` and ``visitId`` belong to the
    record, all others to the hit. A record that can't be read whole, or has no list of hits,
    gives no row: its text stays in ``broken_visits``. One pass writes both to the new folder
    ``location`` behind table ``visit_records``, without a folder for each, as every task would
    have to sort its rows for that. The view ``visit_hits`` shows the rows, which are returned.
    """
    own = ("fullVisitorId", "visitId")
    hit = StructType([f for f in hits.fields if f.name not in own])
    record = StructType([*[hits[name] for name in own], StructField("hits", ArrayType(hit)), StructField("_broken", StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}
    lines = spark.read.text(path).where(F.trim("value") != "").select("value", F.from_json("value", record, options).alias("visit"))
    broken = F.col("visit").isNull() | F.col("visit._broken").isNotNull() | F.col("visit.hits").isNull()
    each = F.explode(F.when(broken, F.array(F.lit(None).cast(hit))).otherwise(F.col("visit.hits"))).alias("hit")
    rows = lines.select("visit.fullVisitorId", "visit.visitId", F.when(broken, F.col("value")).alias("record"), each)
    flat = rows.select(*[F.col(c) if c in own else F.col(f"hit.`{c}`") for c in hits.fieldNames()], "record")
    write_parquet(flat, location)
    table = f"{namespace}.visit_records"
    declare_columns(spark, table, StructType([*hits.fields, StructField("record", StringType())]), location)
    declare_view(spark, f"{namespace}.broken_visits", table, ["record"], "record IS NOT NULL")
    return declare_view(spark, f"{namespace}.visit_hits", table, hits.fieldNames(), "record IS NULL")


def fill_revenue_days(hits: DataFrame, table: str, location: str) -> DataFrame:
    """Write the revenue rows of all ``hits`` to the new folder ``location``, one partition a day, behind ``table``."""
    revenue = curate_revenue(hits)
    write_parquet(revenue, location, partition_by=["date"], rebalance=True)
    declare_columns(hits.sparkSession, table, revenue.schema, location, partition_by=["date"])
    return read_revenue_days(hits.sparkSession, table, revenue.columns)


def refresh_revenue_day(hits: DataFrame, day: str, table: str, location: str) -> DataFrame:
    """Replace one day of the revenue table by the rows made from that day's ``hits``, delivered again.

    The rows go to the new folder ``location``. Once they are written, the day's partition is
    pointed at them; other days and all earlier files stay untouched, and a repeated refresh
    shows the same rows. Hits of other days in the delivery are ignored.
    """
    spark = hits.sparkSession
    revenue = curate_revenue(hits.where(F.col("date") == day))
    write_parquet(revenue.drop("date"), location)
    move_partition(spark, table, {"date": day}, location)
    return read_revenue_days(spark, table, revenue.columns)


def read_revenue_days(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """The revenue table with its columns in the given order (a table shows partition columns last)."""
    return spark.table(table).select([quoted(c) for c in columns])
