"""Pairing of landings with take-offs, and predicted punctuality. All movements in hand-made rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cuenca.jobs.aviation import read_table
from cuenca.plans.operations import DAY, LATE_SECONDS, TRAINED_UNTIL, delay_carried_over, punctuality_prediction, standard_airline_name

MOVES = (
    "operacion_id bigint, aeropuerto string, origen_destino string, tipo_movimiento string, aerolinea_nombre string, "
    "aeronave string, asientos bigint, hora_programada bigint, hora_real bigint, estado string"
)


def plain_pairs(rows):
    """Each landing in order takes the first free take-off within a day."""

    def group(r):
        name = " ".join((r["aerolinea_nombre"] or "").replace(" ", " ").split()).upper()
        return r["aeropuerto"].strip().upper(), r["aeronave"].strip().upper(), name

    rows = [r for r in rows if None not in (r["hora_programada"], r["hora_real"], r["aeronave"], r["tipo_movimiento"], r["aerolinea_nombre"])]
    rows = sorted((r for r in rows if group(r)[2] not in ("", "0", "N/A", "NULL")), key=lambda r: (r["hora_programada"], r["operacion_id"]))
    free, pairs = {}, []
    for r in rows:
        if r["tipo_movimiento"].strip().lower() == "despegue":
            free.setdefault(group(r), []).append(r)
    for landing in rows:
        if landing["tipo_movimiento"].strip().lower() != "aterrizaje":
            continue
        for takeoff in free.get(group(landing), []):
            wait = takeoff["hora_programada"] - landing["hora_programada"]
            if 0 < wait <= DAY:
                free[group(landing)].remove(takeoff)
                late = [m["hora_real"] - m["hora_programada"] for m in (landing, takeoff)]
                pairs.append((landing["operacion_id"], takeoff["operacion_id"], wait, *late))
                break
    return sorted(pairs)


def test_a_day_of_one_airline(spark):
    rows = [
        (1, "AEP", "COR", "Aterrizaje", "Air One", "B737", 150, 1_000, 1_600, "Operado"),
        (2, " aep", "COR", "aterrizaje ", "AIR  ONE", "b737 ", 150, 2_000, 2_000, None),
        (3, "AEP", None, "Despegue", "air one", "B737", None, 2_000, 2_900, None),  # not after landing 2
        (4, "AEP", None, "Despegue", "air one", "B737", None, 2_000 + DAY, 2_000 + DAY, None),
        (5, "AEP", None, "Despegue", "Air Two", "B737", None, 1_500, 1_500, None),
        (6, "AEP", None, "Aterrizaje", "N/A", "B737", None, 1_500, 1_500, None),
        (7, "AEP", None, None, "Air One", "B737", None, 1_500, 1_500, None),
    ]
    found = sorted(map(tuple, delay_carried_over(spark.createDataFrame(rows, MOVES)).collect()))
    assert found == [(1, 3, 1_000, 600, 900), (2, 4, DAY, 0, 0)]


def test_pairs_equal_a_plain_search(spark, mid_dir):
    rng = random.Random(8)
    rows = []
    for number in range(4_000):
        at = rng.randrange(60 * DAY) // 600 * 600
        kind = "Aterrizaje" if rng.random() < (0.6 if at < 30 * DAY else 0.4) else "Despegue"
        rows.append((number, rng.choice(["AEP"] * 6 + ["COR"]), None, kind, rng.choice(["One", "Two"]), "B737", None, at, at + rng.randrange(900), None))
    for moves in (spark.createDataFrame(rows, MOVES), read_table(spark, mid_dir, "flight_operations")):
        expected = plain_pairs([r.asDict() for r in moves.collect()])
        assert sorted(map(tuple, delay_carried_over(moves).collect())) == expected
        assert expected
    assert delay_carried_over(moves.limit(0)).count() == 0


def test_punctuality_of_later_movements(spark, mid_dir):
    moves, weather = (read_table(spark, mid_dir, t) for t in ("flight_operations", "airport_weather"))
    found = punctuality_prediction(moves, weather).toPandas().set_index("operacion_id").sort_index()
    later = moves.where(F.col("hora_programada") >= TRAINED_UNTIL)
    assert len(found) == later.count() and found["probability"].between(0, 1).all()
    on_time = (F.col("hora_real") - F.col("hora_programada") <= LATE_SECONDS).cast("int").alias("truth")
    airline = standard_airline_name(F.col("aerolinea_nombre")).alias("airline")
    history = moves.where(F.col("hora_programada") < TRAINED_UNTIL).select(airline, on_time).toPandas()
    real = later.select("operacion_id", airline, on_time).toPandas().dropna(subset=["truth"]).set_index("operacion_id")
    guess, truth = found.loc[real.index, "probability"], real["truth"].to_numpy()
    ranks = guess.rank().to_numpy()
    area = (ranks[truth == 1].mean() - ((truth == 1).sum() + 1) / 2) / (truth == 0).sum()
    shares = real["airline"].map(history.groupby("airline")["truth"].mean()).fillna(history["truth"].mean())
    assert area >= 0.75
    assert np.mean((guess - truth) ** 2) < np.mean((shares - truth) ** 2)
    # how later movements went changes nothing
    happened = F.when(F.col("hora_programada") < TRAINED_UNTIL, F.col("hora_real"))
    again = punctuality_prediction(moves.withColumn("hora_real", happened), weather).toPandas().set_index("operacion_id").sort_index()
    assert np.allclose(again["probability"], found["probability"])
