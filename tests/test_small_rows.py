"""Hand-written rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cuenca.functions.numbers import decimal_comma_to_float, lenient_int, read_number
from cuenca.jobs import aviation as aj
from cuenca.operators.clean import keep_between
from cuenca.operators.graph import weighted_pagerank
from cuenca.operators.profile import profile_duplicates
from cuenca.plans import aviation as av
from cuenca.plans import ecommerce as ec
from cuenca.plans import warehouse as wh
from cuenca.plans.flight_quality import flight_duplicate_report
from cuenca.sources.files import read_stage_text, write_csv
from cuenca.sources.tables import FLIGHT_MOVES_COLUMNS


def moves(spark, *rows):
    """Raw domestic take-offs from AAA to BBB; each row changes some columns."""
    usual = dict(
        fecha="01/12/2021", hora_utc="10:00", clase_vuelo="Regular", clasificacion_vuelo="Doméstico", tipo_movimiento="Despegue",
        aeropuerto="AAA", origen_destino="BBB", aerolinea_nombre="Uno", aeronave="T1", pasajeros="10", calidad_dato="DEFINITIVO",
        archivo="informe_2021.csv",
    )
    schema = ", ".join(f"{c} string" for c in FLIGHT_MOVES_COLUMNS)
    return spark.createDataFrame([tuple((usual | r)[c] for c in FLIGHT_MOVES_COLUMNS) for r in rows], schema)


def test_load_publishes_every_extract(spark, small_dir, tmp_path):
    usual = aj.raw_flights(spark, small_dir)
    more = usual.limit(50).withColumn("archivo", F.lit("informe_202207.csv"))
    every = usual.unionByName(more)
    wh.run_aviation_load(spark, every, aj.raw_airports(spark, small_dir), str(tmp_path / "load"), "t_third")
    assert spark.table("t_third.flights").count() == av.curate_flights(every).count()


def test_duplicate_report_keeps_columns_and_missing_values_apart(spark):
    raw = moves(
        spark, {}, {}, {"archivo": "informe_202206.csv"}, {"aeronave": None}, {"aeronave": ""}, {"aeronave": "", "archivo": "informe_202206.csv"},
        {"aeronave": "T", "pasajeros": "110"}, {"aeronave": "T1", "pasajeros": "10 "}, {"archivo": "otro.csv"},
    )
    assert tuple(flight_duplicate_report(raw).first()) == (9, 8, 1, 2)


def test_duplicate_report_keeps_other_extracts_apart(spark):
    names = ["informe_2021.csv", "informe_202206.csv", "informe_202206.csv", "otro.csv", "otro.csv", "mas.csv", "", None, None]
    assert tuple(flight_duplicate_report(moves(spark, *({"archivo": name} for name in names))).first()) == (9, 6, 3, 1)
    assert tuple(flight_duplicate_report(moves(spark, {}).limit(0)).first()) == (0, 0, 0, 0)


def test_repeated_rows_of_all_types(spark):
    rows = [("a", 1, 0.0, [1]), ("a", 1, -0.0, [1]), ("a1", None, 0.0, [1]), ("a", 1, 0.0, [2]), (None, 1, 0.0, None), ("", 1, 0.0, None)]
    assert tuple(profile_duplicates(spark.createDataFrame(rows, "s string, n long, d double, l array<int>")).first()) == (6, 5, 1)


def test_load_factor_uses_plain_counts_and_known_seats(spark):
    raw = moves(
        spark, {"pasajeros": "50"}, {"pasajeros": " 100 "}, {"pasajeros": "12.0"}, {"pasajeros": "1.234"}, {"pasajeros": "s/d"},
        {"pasajeros": "30", "aeronave": "T2"}, {"pasajeros": "101"},
    )
    seats = spark.createDataFrame([("t1 ", 100), ("T1", 100), (None, None)], "aeronave string, asientos bigint")
    found = av.load_factor(av.curate_flights(av.with_plain_counts(raw)), seats).collect()
    assert [tuple(r) for r in found] == [("UNO", "AAA", "BBB", 2, 150, 200, 0.75)]


def test_route_seasonality_keeps_directions_and_years_apart(spark):
    raw = moves(
        spark, {}, {}, {"tipo_movimiento": "Aterrizaje"}, {"fecha": "2022-12-05"}, {"fecha": "sin fecha"}, {"origen_destino": None}
    )
    found = sorted(tuple(r) for r in av.route_seasonality(av.curate_flights(raw)).collect())
    assert found == [("AAA", "BBB", 2021, 12, 2, 20), ("AAA", "BBB", 2022, 12, 1, 10), ("BBB", "AAA", 2021, 12, 1, 10)]


def test_top_airlines_folds_case(spark):
    raw = moves(spark, {}, {"aerolinea_nombre": " uno "}, {"aerolinea_nombre": "Dos", "pasajeros": "5"}, {"aerolinea_nombre": "0"})
    assert [tuple(r) for r in av.top_airlines(av.curate_flights(raw)).collect()] == [("UNO", 20), ("DOS", 5)]


def test_channel_funnel_counts_a_visit_once_per_code(spark):
    hits = spark.createDataFrame(
        [("Direct", "v", 1, "0"), ("Direct", "v", 1, "0"), ("Direct", "v", 1, "6"), ("Direct", "w", 2, "0"), ("Direct", "x", None, "6")],
        "channelGrouping string, fullVisitorId string, visitId bigint, eCommerceAction_type string",
    )
    assert sorted(tuple(r) for r in ec.channel_funnel(hits).collect()) == [("Direct", "0", 2, 1.0), ("Direct", "6", 1, 0.5)]


def test_text_with_a_line_break_or_too_large_is_no_number(spark):
    df = spark.createDataFrame([("13\n",), ("1e400",), ("13",)], "t string")
    found = df.select(lenient_int(F.col("t")), read_number(F.col("t")), decimal_comma_to_float(F.col("t"))).collect()
    assert [tuple(r) for r in found] == [(None, None, None), (None, None, None), (13, 13.0, 13.0)]


def test_stage_text_keeps_null_marks_apart(spark, tmp_path):
    values = [None, "", "\\N", 'a;"b"', "N"]
    write_csv(spark.createDataFrame([(v, "x") for v in values], "a string, b string").coalesce(1), str(tmp_path / "s"))
    assert [r["a"] for r in read_stage_text(spark, str(tmp_path / "s"), ["a", "b"]).collect()] == values


def test_ranges_treat_times_alike_however_long(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 5, 1, 10),)], "t timestamp")
    for end in (dt.date(2021, 5, 2), dt.date(2050, 1, 1)):
        assert keep_between(df, "t", dt.date(2021, 5, 1), end).count() == 1


def test_unsettled_ranks_raise(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1)], "src string, dst string, weight int")
    with pytest.raises(RuntimeError, match="settle"):
        weighted_pagerank(links, damping=0.99, max_iter=10)
