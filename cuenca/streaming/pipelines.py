"""Streaming pipelines: ``start_*`` functions start a query; ``*_view`` functions read its current result."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cuenca.plans import aviation as av
from cuenca.plans import ecommerce as ec
from cuenca.plans import rentals as rt

BATCH_COLUMN = "batch_id"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or a glob), as a stream with a fixed schema.

    A micro-batch takes all files that wait, or as many as ``max_bytes_per_trigger``
    (for example ``'200g'``) allows.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _write_batch_folder(out: str, transform=None):
    """A ``foreachBatch`` writer appending each micro-batch to ``out/batch_id=<id>``.

    Writes are at-least-once: a micro-batch replayed after a failure (same id,
    same rows) may append its rows a second time. Every reader of these folders
    is insensitive to repeated rows (it keeps the latest cumulative value per key,
    or the largest value per visit), so results stay exactly-once without ever
    overwriting or deleting files. ``transform`` is applied to each micro-batch as
    an ordinary batch DataFrame.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("append").parquet(posixpath.join(out, f"{BATCH_COLUMN}={batch_id}"))

    return write


# --------------------------------------------------------------------------- flights


def start_flight_extracts(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Curate arriving extract files and append the rows to the Parquet folder ``out``."""
    writer = (
        av.curate_flights(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start()


def start_airport_daily_counts(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep daily take-offs, landings and passengers per airport current as movements arrive.

    A stateful aggregation without watermark: a late movement of any date still
    updates its day. State holds one row per (airport, day), which stays small
    whatever the volume. Each micro-batch writes the days it updated.
    """
    counts = av.airport_daily_movements(av.curate_flights(raw))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_batch_folder(out))
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start()


def airport_daily_counts_view(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: for each (airport, day) the row of the latest micro-batch that updated it.

    Rows of one micro-batch for a key are identical cumulative values, so a
    batch written twice gives the same answer.
    """
    updates = spark.read.parquet(out)
    latest = updates.groupBy("aeropuerto", "fecha").agg(
        F.max_by(F.struct("departures", "arrivals", "pasajeros"), F.col(BATCH_COLUMN)).alias("v")
    )
    return latest.select("aeropuerto", "fecha", "v.departures", "v.arrivals", "v.pasajeros")


# --------------------------------------------------------------------------- rentals


def start_rental_batches(
    listings: DataFrame, states: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Curate arriving listing batches against a fixed state lookup; append to the Parquet folder ``out``."""
    writer = (
        rt.curate_rentals(listings, states)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start()


# --------------------------------------------------------------------------- web store


def start_revenue_reporting(hits: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the revenue reporting table as hits arrive, dropping hits identical to earlier ones.

    Deduplication state holds only the qualifying revenue hits (the filter runs
    first), i.e. no more than the output table itself.
    """
    writer = (
        ec.curate_revenue(hits)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start()


def start_channel_revenue(hits: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Record, per micro-batch, each visit's channel and largest revenue seen in that batch.

    No streaming state is kept: visits are unbounded, so partial visit rows are
    written per batch and merged when read (:func:`channel_revenue_view`), which
    counts a visit once however many batches its hits span.
    """
    per_batch = _write_batch_folder(out, lambda batch: ec.visit_revenue(batch, "channelGrouping"))
    writer = hits.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def channel_revenue_view(spark: SparkSession, out: str) -> DataFrame:
    """Current visits, buying visits, revenue and conversion per channel.

    Visits are grouped again across batches and keep their largest revenue, so
    a visit spanning batches, or a batch written twice, counts once.
    """
    partials = spark.read.parquet(out)
    visits = partials.groupBy("channelGrouping", *ec.VISIT_KEY).agg(F.max("revenue_micros").alias("revenue_micros"))
    return ec.with_conversion(ec.summarise_visits(visits, "channelGrouping"))
