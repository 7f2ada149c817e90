"""Loads from delivered files. All files are made up for the tests."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cuenca.jobs.ecommerce import hits
from cuenca.operators.profile import profile_contents
from cuenca.plans.deliveries import fill_revenue_days, load_csv_deliveries, load_nested_visits, read_delivery, refresh_revenue_day
from cuenca.plans.ecommerce import curate_revenue
from cuenca.sources import records
from cuenca.sources.catalog import reset_namespace
from cuenca.sources.files import COMMA_CSV, SEMICOLON_CSV
from cuenca.sources.tables import AIRPORT_REGISTRY_COLUMNS, FLIGHT_MOVES_COLUMNS
from cuenca.sources.workspace import fresh_path, work_path
from tests.conftest import normalise


@pytest.fixture
def namespaces(spark):
    for name in ("aviation", "car_rental", "ecommerce"):
        reset_namespace(spark, name, work_path(spark, "warehouse", f"{name}.db"))


def test_values_of_both_csv_styles(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x;y;z\n" a ""b"" ;1";\\N;""\n"two\nlines";; c \n')
    assert [tuple(r) for r in read_delivery(spark, str(tmp_path / "a.csv"), SEMICOLON_CSV).collect()] == [(' a "b" ;1', None, ""), ("two\nlines", None, " c ")]
    (tmp_path / "b.csv").write_text('x,y\n"a \\"b\\", c",\\N\n')
    assert [tuple(r) for r in read_delivery(spark, str(tmp_path / "b.csv"), COMMA_CSV).collect()] == [('a "b", c', None)]
    with pytest.raises(ValueError, match="lacks columns"):
        read_delivery(spark, str(tmp_path / "b.csv"), COMMA_CSV, ["x", "w"])


@pytest.mark.parametrize("options", [SEMICOLON_CSV, COMMA_CSV], ids=["semicolon", "comma"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_long_csv_is_read_by_many_tasks(spark, tmp_path, monkeypatch, options, line_end):
    """Records cut anywhere, also inside a value, equal those of a file read whole."""
    sep, escaped = options["sep"], '""' if "escape" in options else '\\"'
    values = ["a", "", '""', "\\N", '5" pipe', f'"x{sep}y"', '"two\nlines"', f'"{escaped}\n\n{escaped}{sep}\n"', '" "', ' "b', f'"{escaped}"', '"c\r\nd"', "é" * 40]
    draw = random.Random(5)
    rows = [sep.join([str(i), *draw.choices(values, k=3)]) for i in range(3000)]
    for name in ("one", "two"):
        (tmp_path / name).write_bytes(line_end.join([sep.join(["id", f'"b{line_end}b"', "c`d", "e.f"]), *rows, ""]).encode())
    whole = read_delivery(spark, str(tmp_path), options)
    monkeypatch.setattr(records, "PIECE_CHARS", 50)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_delivery(spark, str(tmp_path), options, longest=1000)
        assert len(found.inputFiles()) > 10 and len(whole.inputFiles()) == 2
        assert found.columns == whole.columns and whole.count() == 6000
        assert sorted(map(repr, found.collect())) == sorted(map(repr, whole.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_long_csv_with_other_line_ends_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"x,y\r1,2\r")
    with pytest.raises(PySparkException, match="not in .*r alone"):
        read_delivery(spark, str(tmp_path / "a.csv"), COMMA_CSV, longest=1)


def test_tables_from_csv(spark, tmp_path, namespaces):
    row = dict.fromkeys(FLIGHT_MOVES_COLUMNS, "\\N") | {"fecha": "01/02/2021", "clasificacion_vuelo": "Doméstico", "aerolinea_nombre": '""'}
    extracts = []
    for name, columns, passengers in (("one", FLIGHT_MOVES_COLUMNS, "12"), ("two", FLIGHT_MOVES_COLUMNS[::-1], "7")):
        lines = [";".join(columns), ";".join((row | {"pasajeros": passengers})[c] for c in columns)]
        (tmp_path / name).write_text("\n".join(lines + lines[1:]) + "\n")
        extracts.append(str(tmp_path / name))
    (tmp_path / "airports").write_text(";".join(AIRPORT_REGISTRY_COLUMNS) + "\n")
    (tmp_path / "listings").write_text(
        "fuel type,rating,state_name,city,make,model,year,owner_id,rate_daily,review_count,renter_trips_taken\n"
        "HYBRID,4.5,new york,\\N,A,B,2015,1,2,3,4\nHYBRID,4.5,Texas,X,A,B,2015,1,2,3,4\n"
    )
    (tmp_path / "states").write_text("name,label_en\nNew York,New York\n")
    others = [str(tmp_path / n) for n in ("airports", "listings", "states")]

    def load(flights):
        tables = {t: fresh_path(spark, "warehouse", t) for t in ("aviation.flights", "aviation.airports", "car_rental.rentals")}
        return {(r[0], r[1]): tuple(r)[2:] for r in load_csv_deliveries(spark, flights, *others, tables).collect()}

    for _ in range(2):  # a rerun replaces the tables
        found = load(extracts)
        assert found["flights", "pasajeros"] == (4, 4, 2) and found["flights", "horautc"] == (4, 0, 0)
        assert found["flights", "aerolinea_nombre"] == (4, 4, 1)
        assert found["airports", "iata"] == (0, 0, 0) and found["rentals", "city"] == (1, 0, 0)
        assert spark.table("car_rental.rentals").first()["state_name"] == "New York"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load([*extracts, str(tmp_path / "three")])
    assert spark.table("aviation.flights").count() == 4


def test_contents_count_exactly(spark):
    rows = spark.createDataFrame([("a", 0.0), ("A", -0.0), (None, None), ("a", 1.5)], "t string, d double")
    assert {r[0]: tuple(r)[1:] for r in profile_contents(rows).collect()} == {"t": (4, 3, 2), "d": (4, 3, 2)}


def test_nested_visits(spark, small_dir, tmp_path, namespaces):
    schema = hits(spark, small_dir).schema
    good = {"fullVisitorId": "007", "visitId": 5, "hits": [{"time": 1, "productSKU": "001", "city": ""}, {"time": 2, "pageTitle": 'é "\n'}]}
    broken = [
        json.dumps(good)[:-1], "not json", json.dumps({"fullVisitorId": "1", "visitId": 6}), json.dumps(good | {"visitId": "x"}),
        json.dumps(good | {"hits": [{"time": 1}, {"time": "late"}]}),
    ]
    (tmp_path / "day").write_text("\n".join([json.dumps(good, ensure_ascii=False), *broken, "", json.dumps(good | {"hits": []})]))
    for _ in range(2):
        found = load_nested_visits(spark, str(tmp_path), schema, fresh_path(spark, "nested_visits"))
        assert found.schema == schema
        rows = sorted(found.collect(), key=lambda r: r["time"])
        assert [(r["fullVisitorId"], r["visitId"], r["productSKU"], r["city"], r["pageTitle"]) for r in rows] == [
            ("007", 5, "001", "", None), ("007", 5, None, None, 'é "\n')
        ]
        assert sorted(r[0] for r in spark.table("ecommerce.broken_visits").collect()) == sorted(broken)


def test_visits_are_written_without_sorting_out_broken_ones(spark, tmp_path, namespaces):
    schema = StructType([StructField("fullVisitorId", StringType()), StructField("visitId", LongType()), StructField("time", LongType())])
    visit = '{"fullVisitorId": "1", "visitId": 2, "hits": [{"time": 3}]}'
    (tmp_path / "day").write_text("\n".join([visit, visit[:-1], visit]))
    found = load_nested_visits(spark, str(tmp_path), schema, fresh_path(spark, "nested_visits"))
    assert [tuple(r) for r in found.collect()] == [("1", 2, 3)] * 2
    assert len(found.inputFiles()) == 1 and found.inputFiles() == spark.table("ecommerce.broken_visits").inputFiles()


def test_one_day_is_replaced(spark, small_dir, namespaces):
    table, day = "ecommerce.revenue_test_days", "20170801"
    delivered = hits(spark, small_dir)
    first = fresh_path(spark, "revenue_days")
    fill_revenue_days(delivered, table, first)
    files = {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(first) for f in names}
    changed = delivered.where(F.col("date") == day).withColumn("city", F.lit("Salta"))
    expected = curate_revenue(delivered.where(F.col("date") != day)).union(curate_revenue(changed)).collect()
    for _ in range(2):
        found = refresh_revenue_day(changed.union(delivered.where(F.col("date") != day)), day, table, fresh_path(spark, "revenue_days"))
        assert normalise(found.collect()) == normalise(expected)
        assert dict(found.dtypes)["date"] == "string"
    refresh_revenue_day(changed.withColumn("date", F.lit("20300101")), "20300101", table, fresh_path(spark, "revenue_days"))
    assert spark.table(table).count() == len(expected) + curate_revenue(changed).count()
    assert all(os.stat(f).st_mtime_ns == at for f, at in files.items())
    assert refresh_revenue_day(delivered.limit(0), day, table, fresh_path(spark, "revenue_days")).where(F.col("date") == day).count() == 0
