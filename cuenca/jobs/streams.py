"""Streaming jobs over the delivered tables, run until all present input is processed.

Each job streams the table's files, waits until every available file has been
processed (``availableNow``) and returns the result read back. Progress lives in
a checkpoint folder keyed by the job and the input location, so running a job again,
in the same Spark application or a later one, processes only files that are new.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cuenca.sources.catalog import declare_table, reset_namespace
from cuenca.sources.tables import table_path
from cuenca.sources.workspace import work_path
from cuenca.streaming import pipelines as sp


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    # the file source wants a folder or a pattern: this one matches the exact name only
    return sp.file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def _paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    token = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, "streams", job, token, "out"), work_path(spark, "streams", job, token, "checkpoint")


def stream_flight_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated flights appended file by file to the table ``aviation.flights``; the table read back."""
    out, ckpt = _paths(spark, "flight_extracts", data_dir)
    sp.start_flight_extracts(_source(spark, data_dir, "flight_moves"), out, ckpt).awaitTermination()
    reset_namespace(spark, "aviation", work_path(spark, "warehouse", "aviation.db"))
    return declare_table(spark, "aviation.flights", out)


def stream_airport_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily airport counts kept current as movements stream in."""
    out, ckpt = _paths(spark, "airport_daily_counts", data_dir)
    sp.start_airport_daily_counts(_source(spark, data_dir, "flight_moves"), out, ckpt).awaitTermination()
    return sp.airport_daily_counts_view(spark, out)


def stream_rental_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rentals appended batch by batch against the fixed state lookup."""
    out, ckpt = _paths(spark, "rental_batches", data_dir)
    states = spark.read.parquet(table_path(data_dir, "state_lookup"))
    sp.start_rental_batches(_source(spark, data_dir, "rental_listings"), states, out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def stream_revenue_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue reporting table ``ecommerce.revenue_reporting`` maintained from streamed hits."""
    out, ckpt = _paths(spark, "revenue_reporting", data_dir)
    sp.start_revenue_reporting(_source(spark, data_dir, "web_hits"), out, ckpt).awaitTermination()
    reset_namespace(spark, "ecommerce", work_path(spark, "warehouse", "ecommerce.db"))
    return declare_table(spark, "ecommerce.revenue_reporting", out)


def stream_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, buying visits and revenue per channel from streamed hits."""
    out, ckpt = _paths(spark, "channel_revenue", data_dir)
    sp.start_channel_revenue(_source(spark, data_dir, "web_hits"), out, ckpt).awaitTermination()
    return sp.channel_revenue_view(spark, out)
