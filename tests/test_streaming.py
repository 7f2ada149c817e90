"""Streaming pipelines on small files written here in several arrivals, with stops and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cuenca.jobs import aviation as aj
from cuenca.jobs import ecommerce as ej
from cuenca.jobs import rentals as rj
from cuenca.plans import aviation as av
from cuenca.plans import ecommerce as ec
from cuenca.plans import rentals as rt
from cuenca.sources.tables import table_path
from cuenca.streaming import pipelines as sp
from tests.conftest import normalise


def split_into_files(data_dir: str, name: str, folder, parts: int):
    """Write the table's rows as ``parts`` Parquet files, in row order; return the file paths."""
    table = pq.read_table(table_path(data_dir, name))
    step = -(-table.num_rows // parts)
    folder.mkdir(parents=True, exist_ok=True)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return table.schema, paths


def land(paths, inbox, upto):
    inbox.mkdir(parents=True, exist_ok=True)
    for p in paths[:upto]:
        target = inbox / p.name
        if not target.exists():
            target.write_bytes(p.read_bytes())


def run(start, *args):
    start(*args).awaitTermination()


def test_flight_extracts_resume_without_loss_or_repeats(spark, odd_dir, tmp_path):
    _, paths = split_into_files(odd_dir, "flight_moves", tmp_path / "files", 4)
    schema = aj.raw_flights(spark, odd_dir).schema
    inbox, out, ckpt = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "ckpt")
    for upto in (1, 3, 3, 4):
        land(paths, inbox, upto)
        run(sp.start_flight_extracts, sp.file_stream(spark, str(inbox), schema), out, ckpt)
    expected = av.curate_flights(aj.raw_flights(spark, odd_dir)).collect()
    assert normalise(spark.read.parquet(out).collect()) == normalise(expected)


def test_airport_daily_counts_absorb_late_rows(spark, odd_dir, tmp_path):
    _, paths = split_into_files(odd_dir, "flight_moves", tmp_path / "files", 5)
    schema = aj.raw_flights(spark, odd_dir).schema
    inbox, out, ckpt = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "ckpt")
    for upto in (2, 2, 5):
        land(paths, inbox, upto)
        run(sp.start_airport_daily_counts, sp.file_stream(spark, str(inbox), schema), out, ckpt)
    expected = av.airport_daily_movements(aj.flights(spark, odd_dir)).collect()
    assert normalise(sp.airport_daily_counts_view(spark, out).collect()) == normalise(expected)


def test_rental_batches_match_batch_curation(spark, odd_dir, tmp_path):
    _, paths = split_into_files(odd_dir, "rental_listings", tmp_path / "files", 3)
    schema = rj.raw_listings(spark, odd_dir).schema
    states = rj.raw_states(spark, odd_dir)
    inbox, out, ckpt = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "ckpt")
    for upto in (1, 3):
        land(paths, inbox, upto)
        run(sp.start_rental_batches, sp.file_stream(spark, str(inbox), schema), states, out, ckpt)
    expected = rt.curate_rentals(rj.raw_listings(spark, odd_dir), states).collect()
    assert normalise(spark.read.parquet(out).collect()) == normalise(expected)


def test_revenue_reporting_drops_copies_across_batches(spark, odd_dir, tmp_path):
    schema, paths = split_into_files(odd_dir, "web_hits", tmp_path / "files", 3)
    hits = ej.hits(spark, odd_dir)
    # A copy of the first file arrives again, later, under another name.
    copy = tmp_path / "files" / "part-999.parquet"
    copy.write_bytes(paths[0].read_bytes())
    paths.append(copy)
    inbox, out, ckpt = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "ckpt")
    for upto in (2, 4):
        land(paths, inbox, upto)
        run(sp.start_revenue_reporting, sp.file_stream(spark, str(inbox), hits.schema), out, ckpt)
    expected = ec.curate_revenue(hits).collect()
    assert normalise(spark.read.parquet(out).collect()) == normalise(expected)


def test_channel_revenue_counts_each_visit_once(spark, odd_dir, tmp_path):
    _, paths = split_into_files(odd_dir, "web_hits", tmp_path / "files", 4)
    hits = ej.hits(spark, odd_dir)
    inbox, out, ckpt = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "ckpt")
    for upto in (1, 2, 4):
        land(paths, inbox, upto)
        run(sp.start_channel_revenue, sp.file_stream(spark, str(inbox), hits.schema), out, ckpt)
    expected = ec.revenue_by_channel(hits).collect()
    assert normalise(sp.channel_revenue_view(spark, out).collect()) == normalise(expected)
    assert sp.channel_revenue_view(spark, out).agg(F.sum("visits")).first()[0] == (
        hits.where(F.col("visitId").isNotNull()).select("channelGrouping", "fullVisitorId", "visitId").distinct().count()
    )


def test_sink_table_shows_only_committed_files(spark, odd_dir, tmp_path):
    from cuenca.sources.catalog import declare_table, reset_namespace

    _, paths = split_into_files(odd_dir, "flight_moves", tmp_path / "files", 2)
    schema = aj.raw_flights(spark, odd_dir).schema
    inbox, out, ckpt = tmp_path / "inbox", tmp_path / "out", str(tmp_path / "ckpt")
    land(paths, inbox, 2)
    run(sp.start_flight_extracts, sp.file_stream(spark, str(inbox), schema), str(out), ckpt)
    committed = spark.read.parquet(str(out)).count()
    # A leftover file from a failed attempt, never recorded in the sink's commit log.
    stray = next(p for p in out.iterdir() if p.suffix == ".parquet")
    (out / ("part-stray-" + stray.name)).write_bytes(stray.read_bytes())
    reset_namespace(spark, "t_sink", str(tmp_path / "t_sink.db"))
    assert declare_table(spark, "t_sink.flights", str(out)).count() == committed


def test_views_ignore_a_batch_written_twice(spark, odd_dir, tmp_path):
    _, paths = split_into_files(odd_dir, "flight_moves", tmp_path / "files", 2)
    schema = aj.raw_flights(spark, odd_dir).schema
    inbox, out, ckpt = tmp_path / "inbox", tmp_path / "out", str(tmp_path / "ckpt")
    land(paths, inbox, 2)
    run(sp.start_airport_daily_counts, sp.file_stream(spark, str(inbox), schema), str(out), ckpt)
    before = normalise(sp.airport_daily_counts_view(spark, str(out)).collect())
    # Replay the first micro-batch's output, as an at-least-once retry would.
    batch = sorted(p for p in out.iterdir() if p.name.startswith("batch_id="))[0]
    for part in [p for p in batch.iterdir() if p.suffix == ".parquet"]:
        (batch / ("part-replay-" + part.name)).write_bytes(part.read_bytes())
    assert normalise(sp.airport_daily_counts_view(spark, str(out)).collect()) == before

    hits = ej.hits(spark, odd_dir)
    _, hit_paths = split_into_files(odd_dir, "web_hits", tmp_path / "hit_files", 2)
    hit_inbox, hit_out, hit_ckpt = tmp_path / "hit_inbox", tmp_path / "hit_out", str(tmp_path / "hit_ckpt")
    land(hit_paths, hit_inbox, 2)
    run(sp.start_channel_revenue, sp.file_stream(spark, str(hit_inbox), hits.schema), str(hit_out), hit_ckpt)
    before = normalise(sp.channel_revenue_view(spark, str(hit_out)).collect())
    batch = sorted(p for p in hit_out.iterdir() if p.name.startswith("batch_id="))[0]
    for part in [p for p in batch.iterdir() if p.suffix == ".parquet"]:
        (batch / ("part-replay-" + part.name)).write_bytes(part.read_bytes())
    assert normalise(sp.channel_revenue_view(spark, str(hit_out)).collect()) == before
