"""Readers, sinks, catalog tables and the restartable aviation load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cuenca.jobs import aviation as aj
from cuenca.plans import flight_quality as fq
from cuenca.plans import warehouse as wh
from cuenca.sources.catalog import create_text_stage, publish, register_external, reload_stage, reset_namespace
from cuenca.sources.files import SEMICOLON_CSV, read_csv, read_stage_text, rows_per_file, write_csv


def test_semicolon_csv_keeps_quoted_separators(spark, tmp_path):
    path = tmp_path / "extract.csv"
    # A made-up two-row extract with a quoted separator and doubled quotes.
    path.write_text('Fecha;Aerolinea Nombre\n01/02/2021;"AIR; ""ONE"""\n02/02/2021;PLAIN\n', encoding="utf-8")
    df = read_csv(spark, str(path), SEMICOLON_CSV)
    assert df.columns == ["Fecha", "Aerolinea Nombre"]
    assert sorted(tuple(r) for r in df.collect()) == [("01/02/2021", 'AIR; "ONE"'), ("02/02/2021", "PLAIN")]
    assert all(t == "string" for _, t in df.dtypes)


def test_stage_text_round_trip(spark, tmp_path):
    # Values made up for the test: NULL, empty text, separators, quotes, padding and a line break.
    values = [(None, "a"), ("", "b"), ("x;y", "c"), ('say "hi"', "d"), ("  pad  ", "e"), ("two\nlines", "f")]
    df = spark.createDataFrame(values, "v string, k string")
    write_csv(df, str(tmp_path / "stage"))
    back = read_stage_text(spark, str(tmp_path / "stage"), ["v", "k"])
    assert sorted(back.collect(), key=lambda r: r["k"]) == sorted(df.collect(), key=lambda r: r["k"])


def test_stage_table_reload_replaces(spark, tmp_path):
    reset_namespace(spark, "t_stage", str(tmp_path / "t_stage.db"))
    create_text_stage(spark, "t_stage.rows", ["a", "b"], str(tmp_path / "stage_0"))
    first = spark.createDataFrame([("1", None), ("2", "")], "a string, b string")
    reload_stage(first, "t_stage.rows", str(tmp_path / "stage_1"))
    reload_stage(first, "t_stage.rows", str(tmp_path / "stage_2"))
    assert sorted(tuple(r) for r in spark.table("t_stage.rows").collect()) == [("1", None), ("2", "")]


def test_stage_is_written_in_files_of_limited_length(spark, tmp_path):
    reset_namespace(spark, "t_long", str(tmp_path / "t_long.db"))
    rows = spark.range(200_001, numPartitions=1).select(F.col("id").cast("string").alias("a"), F.lit("two\nlines").alias("b"))
    staged = reload_stage(rows, "t_long.rows", str(tmp_path / "stage"))
    assert len(staged.inputFiles()) == 2
    assert staged.distinct().count() == 200_001 and staged.where("b = 'two\\nlines'").count() == 200_001


def test_publish_replaces_without_deleting_and_external_drop_keeps_files(spark, tmp_path):
    reset_namespace(spark, "t_pub", str(tmp_path / "t_pub.db"))
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    first, second = str(tmp_path / "numbers_1"), str(tmp_path / "numbers_2")
    publish(df, "t_pub.numbers", first)
    assert publish(df.where("id < 3"), "t_pub.numbers", second).count() == 3
    assert spark.read.parquet(first).count() == 5
    with pytest.raises(Exception):
        publish(df, "t_pub.numbers", second)
    ext = register_external(spark, "t_pub.ext", df.schema, first)
    assert ext.count() == 5
    spark.sql("DROP TABLE t_pub.ext")
    assert any(name.endswith(".parquet") for name in os.listdir(first))
    assert spark.read.parquet(first).count() == 5


def test_managed_tables_are_never_dropped(spark, tmp_path):
    reset_namespace(spark, "t_managed", str(tmp_path / "t_managed.db"))
    spark.range(3).write.saveAsTable("t_managed.kept")
    with pytest.raises(ValueError):
        publish(spark.range(1), "t_managed.kept", str(tmp_path / "other"))
    assert spark.table("t_managed.kept").count() == 3


def test_load_resumes_after_any_stop(spark, small_dir, tmp_path):
    moves, registry = aj.raw_flights(spark, small_dir), aj.raw_airports(spark, small_dir)
    base = str(tmp_path / "load")
    clean = {r["table_name"]: r["rows"] for r in wh.run_aviation_load(spark, moves, registry, base, "t_load").collect()}
    for stop in wh.LOAD_STEPS:
        with pytest.raises(wh.LoadStopped):
            wh.run_aviation_load(spark, moves, registry, base, "t_load", stop_after=stop)
        again = wh.run_aviation_load(spark, moves, registry, base, "t_load")
        assert {r["table_name"]: r["rows"] for r in again.collect()} == clean
    assert clean["flights"] == aj.flights(spark, small_dir).count()
    assert clean["airports"] == registry.count()


def test_landed_movements_are_unchanged(spark, tmp_path):
    raw = spark.createDataFrame([("a", "1"), ("", "2"), ("b", None), ("a", "1")], "archivo string, v string")
    wh.land_flight_extracts(raw, str(tmp_path / "raw"))
    landed = wh.read_landed_extracts(spark, str(tmp_path / "raw"), ["a", "b"])
    assert landed.columns == raw.columns
    assert sorted(map(repr, landed.collect())) == sorted(map(repr, raw.collect()))
    with pytest.raises(FileNotFoundError, match="c.csv"):
        wh.read_landed_extracts(spark, str(tmp_path / "raw"), ["a", "c.csv"])


def test_landed_extracts_are_found_without_reading_every_file(spark, tmp_path):
    raw = spark.createDataFrame([("a", "1"), ("b", "2")], "archivo string, v string")
    wh.land_flight_extracts(raw.coalesce(1), str(tmp_path / "raw"))
    # A broken file made up for the test: whatever reads it fails.
    (tmp_path / "raw" / "part-99999.parquet").write_text("-")
    assert wh.read_landed_extracts(spark, str(tmp_path / "raw"), ["a", "b"]).columns == raw.columns


def test_load_stages_files_of_limited_length(spark, small_dir, tmp_path):
    row = aj.raw_flights(spark, small_dir).where("clasificacion_vuelo = 'Doméstico'").limit(1)
    many = row.crossJoin(spark.range(200_001, numPartitions=1)).drop("id").coalesce(1)
    moves = many.withColumn("archivo", F.when(F.rand(1) < 0.5, "informe_2021.csv").otherwise("informe_202206.csv"))
    found = wh.run_aviation_load(spark, moves, aj.raw_airports(spark, small_dir), str(tmp_path / "load"), "t_parts")
    assert {r["table_name"]: r["rows"] for r in found.collect()}["flights"] == 200_001
    assert len(spark.table("t_parts.stage_flights").inputFiles()) > 1


def test_load_fails_when_an_extract_is_missing(spark, small_dir, tmp_path):
    moves = aj.raw_flights(spark, small_dir).where(F.col("archivo") == "informe_2021.csv")
    with pytest.raises(FileNotFoundError):
        wh.run_aviation_load(spark, moves, aj.raw_airports(spark, small_dir), str(tmp_path / "load"), "t_missing")


def test_audit_fails_when_an_extract_has_no_rows(spark, small_dir):
    moves = aj.raw_flights(spark, small_dir).where(F.col("archivo") == "informe_2021.csv")
    for use in (lambda df: df.count(), lambda df: df.select("archivo").collect(), lambda df: df.collect()):
        with pytest.raises(FileNotFoundError, match="informe_202206.csv"):
            use(fq.audit_loaded_files(moves))
    assert {r["archivo"] for r in fq.audit_loaded_files(aj.raw_flights(spark, small_dir)).collect()} == {
        "informe_2021.csv", "informe_202206.csv",
    }


def test_quarantine_and_loadable_rows_partition_the_input(spark, odd_dir):
    from cuenca.jobs import warehouse as wj

    quarantine = wj.quarantine_flight_rows(spark, odd_dir)
    loadable = spark.table("aviation.flights_loadable")
    assert quarantine.count() + loadable.count() == aj.raw_flights(spark, odd_dir).count()
    assert loadable.columns == aj.raw_flights(spark, odd_dir).columns


def test_rows_per_file(spark, tmp_path):
    # Two made-up extract files.
    (tmp_path / "a.csv").write_text("x;y\n1;2\n3;4\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("y;x\n5;6\n", encoding="utf-8")
    df = read_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], SEMICOLON_CSV)
    assert dict(tuple(r) for r in rows_per_file(df).collect()) == {"a.csv": 2, "b.csv": 1}


def test_publish_partitioned(spark, tmp_path):
    reset_namespace(spark, "t_part", str(tmp_path / "t_part.db"))
    df = spark.range(10).withColumn("part", F.col("id") % 3)
    table = publish(df, "t_part.numbers", str(tmp_path / "numbers"), partition_by=["part"])
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in df.collect())
    assert (tmp_path / "numbers" / "part=0").is_dir()
