"""Physical plans: native expressions only, broadcast lookups, partial aggregation, pushdown."""

from __future__ import annotations

import contextlib
import io

import pytest

from cuenca.jobs import aviation as aj
from cuenca.jobs import ecommerce as ej
from cuenca.jobs import rentals as rj
from cuenca.plans import aviation as av
from cuenca.plans import ecommerce as ec
from cuenca.sources.catalog import publish, reset_namespace
from cuenca.sources.files import write_parquet

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


JOBS = [
    aj.top_airlines, aj.flight_routes, aj.airline_market_share, aj.route_traffic, aj.passenger_outliers,
    aj.validate_flight_rules, aj.flight_duplicate_report, aj.profile_flight_columns, aj.load_factor,
    rj.eco_rentals, rj.top_models, rj.unmatched_rental_states, rj.top_owners, rj.rental_quality_report,
    ej.revenue_by_channel, ej.session_summary, ej.hits_by_day, ej.profile_modes, ej.profile_nulls,
    ej.product_revenue, ej.profile_sample,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_repeated_rows_are_counted_by_digest(spark, small_dir):
    text = plan_text(aj.flight_duplicate_report(spark, small_dir))
    assert "hashpartitioning(fecha" not in text
    assert text.count("Arguments: hashpartitioning(") == 1  # each movement is shuffled once


def test_repeated_hits_are_counted_by_digest(spark, small_dir):
    assert "hashpartitioning(fullVisitorId" not in plan_text(ej.profile_duplicates(spark, small_dir))


def test_lookups_are_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in plan_text(aj.flight_routes(spark, small_dir))
    assert "BroadcastHashJoin" in plan_text(rj.rentals(spark, small_dir))


def test_aggregation_is_partial_before_shuffle_and_topk_has_no_global_sort(spark, small_dir):
    text = plan_text(aj.top_airlines(spark, small_dir))
    assert "partial_sum" in text and "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<fecha:string,clasificacion_vuelo:string,aerolinea_nombre:string,pasajeros:string>" in text


def test_date_filter_reaches_parquet_on_stored_flights(spark, small_dir, tmp_path):
    reset_namespace(spark, "t_plans", str(tmp_path / "t_plans.db"))
    stored = publish(aj.flights(spark, small_dir), "t_plans.flights", str(tmp_path / "t_plans.db" / "flights"))
    text = plan_text(av.flights_in_period(stored))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "fecha" in pushed[0] and "2021-12-01" in pushed[0] and "2022-01-31" in pushed[0]


def test_month_partitions_are_pruned(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    path = str(tmp_path / "by_month")
    dated = aj.flights(spark, small_dir).withColumns({"year": F.year("fecha"), "month": F.month("fecha")})
    write_parquet(dated, path, partition_by=["year", "month"], rebalance=True)
    df = spark.read.parquet(path).where((F.col("year") == 2022) & (F.col("month") == 1))
    text = plan_text(df)
    assert "PartitionFilters" in text and "isnotnull(year" in text


def test_snapshot_day_filter_is_pushed(spark, small_dir):
    text = plan_text(ec.snapshot_day(ej.hits(spark, small_dir)))
    assert "EqualTo(date,20170801)" in text


def test_share_total_reuses_the_aggregate(spark, small_dir):
    df = aj.airline_market_share(spark, small_dir)
    df.collect()
    assert "ReusedExchange" in plan_text(df)



def test_period_read_from_month_folders_prunes_and_matches(spark, odd_dir, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    path = str(tmp_path / "months")
    curated = aj.flights(spark, odd_dir)
    dated = curated.withColumns({"year": F.year("fecha"), "month": F.month("fecha")})
    write_parquet(dated, path, partition_by=["year", "month"], rebalance=True)
    start, end = dt.date(2021, 12, 15), dt.date(2022, 1, 31)
    df = av.flights_in_months(spark.read.parquet(path), start, end)
    assert "PartitionFilters" in plan_text(df)
    assert df.count() == av.flights_in_period(curated, start, end).first()["cant_vuelos"]
