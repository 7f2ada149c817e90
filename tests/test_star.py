"""Keys of the flight star over reruns, on rows made up for the test."""

from __future__ import annotations

from cuenca.plans.star import TABLES, publish_flight_star
from cuenca.sources.catalog import reset_namespace
from cuenca.sources.workspace import fresh_path, work_path


def test_keys_survive_a_rerun(spark):
    reset_namespace(spark, "star_test", work_path(spark, "warehouse", "star_test.db"), TABLES)
    registry = spark.createDataFrame([("AEP", " Buenos Aires"), ("COR", None)], "local string, provincia string")

    def run(rows):
        flights = spark.createDataFrame(rows, "fecha string, aerolinea_nombre string, aeropuerto string, origen_destino string, pasajeros int")
        found = publish_flight_star(flights, registry, "star_test", {t: fresh_path(spark, "star_test", t) for t in TABLES})
        keys = [{r[1]: r[0] for r in spark.table(f"star_test.{t}").collect()} for t in ("airlines", "airports")]
        return sorted(map(tuple, found.collect()), key=str), *keys

    first = [("d1", "Flybondi ", "AEP", " cor", 5), ("d1", "Flybondi ", "AEP", " cor", 5), ("d2", "N/A", "", None, 1), ("d3", "Baires Air", "XXX", "AEP", 2)]
    rows, airlines, airports = run(first)
    assert rows == sorted(
        [("d1", "FLYBONDI", "AEP", "Buenos Aires", "COR", None, 5)] * 2 + [("d2", None, None, None, None, None, 1), ("d3", "BAIRES AIR", "XXX", None, "AEP", "Buenos Aires", 2)],
        key=str,
    )
    assert set(airlines) == {"FLYBONDI", "BAIRES AIR"} and set(airports) == {"AEP", "COR", "XXX"}
    rows, more_airlines, more_airports = run([("d4", "Andes", "AAA", "COR", 3)])
    assert rows == [("d4", "ANDES", "AAA", None, "COR", None, 3)]
    assert airlines.items() < more_airlines.items() and airports.items() < more_airports.items()
    assert len(set(more_airlines.values())) == 3 and len(set(more_airports.values())) == 4
