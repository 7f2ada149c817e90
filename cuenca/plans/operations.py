"""Punctuality of scheduled movements: by airline, by weather, carried over between flights, and predicted."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuenca.functions.text import normalise_code
from cuenca.operators.learn import fit_and_score
from cuenca.operators.relate import materialized_broadcast
from cuenca.sources.workspace import ensure_checkpoint_dir

# A movement is late when it takes place more than this many seconds after its schedule.
LATE_SECONDS = 900
# Standard airline names that stand for no airline.
NO_AIRLINE = ("", "0", "N/A", "NULL")
DAY = 86_400
# Movements scheduled before this moment (2022-01-01 00:00 UTC) train the punctuality model.
TRAINED_UNTIL = 1_640_995_200


def standard_airline_name(name: Column) -> Column:
    """Upper case, white space at the ends removed and inside reduced to one space."""
    return F.upper(F.trim(F.regexp_replace(name, "[ \\t\\n\\r\u00a0]+", " ")))


def standard_airline_names(moves: DataFrame) -> DataFrame:
    """Every spelling of an airline's name with its standard name and number of rows."""
    spellings = moves.groupBy(F.col("aerolinea_nombre").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    named = spellings.withColumn("standard_name", standard_airline_name(F.col("spelling")))
    return named.where(~F.col("standard_name").isin(*NO_AIRLINE)).select("spelling", "standard_name", "rows")


def _state(value: str) -> Column:
    return F.lower(F.trim("estado")) == value


def _delay() -> Column:
    return F.col("hora_real") - F.col("hora_programada")


def airline_punctuality(operations: DataFrame) -> DataFrame:
    """On-time share, mean delay, cancellations and diversions per airline."""
    named = operations.withColumn("aerolinea", standard_airline_name(F.col("aerolinea_nombre")))
    timed = F.count(_delay())
    return (
        named.where(~F.col("aerolinea").isin(*NO_AIRLINE))
        .groupBy("aerolinea")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.count_if(_state("cancelado")).alias("cancelled"),
            F.count_if(_state("desviado")).alias("diverted"),
            timed.alias("timed"),
            F.try_divide(F.count_if(_delay() <= LATE_SECONDS), timed).alias("on_time_share"),
            (F.avg(_delay()) / 60).alias("avg_delay_minutes"),
        )
    )


def with_weather(operations: DataFrame, weather: DataFrame) -> DataFrame:
    """Movements with a schedule, each with the latest weather report of its airport at or before it.

    Each report holds until the next one of its airport; it is listed under every day it
    covers, so a movement finds its report by airport and day. A report issued again for the
    same time counts in its last version. Adds ``condicion`` in upper case, ``viento_kmh`` and
    ``visibilidad_m``, NULL without a report.
    """
    airport, told = normalise_code(F.col("aeropuerto")).alias("airport"), ("condicion", "viento_kmh", "visibilidad_m")
    scheduled = operations.where(F.col("hora_programada").isNotNull()).withColumns(
        {"airport": airport, "day": F.floor(F.col("hora_programada") / DAY)}
    )
    reports = weather.groupBy(airport, F.col("hora_observada").alias("since")).agg(F.max(F.struct("informe_id", *told)).alias("report"))
    last = scheduled.agg(F.max("hora_programada")).first()[0] or 0
    following = F.lead("since").over(Window.partitionBy("airport").orderBy("since"))
    held = reports.withColumn("until", F.coalesce(following, F.lit(last) + 1)).where("until > since")
    days = held.withColumn("day", F.explode(F.sequence(F.floor(F.col("since") / DAY), F.floor((F.col("until") - 1) / DAY))))
    days = days.select("airport", "day", "since", "until", F.upper(F.trim("report.condicion")).alias("condicion"), *[f"report.{c}" for c in told[1:]])
    days = materialized_broadcast(days)
    met = (scheduled["airport"] == days["airport"]) & (scheduled["day"] == days["day"])
    met &= (scheduled["hora_programada"] >= days["since"]) & (scheduled["hora_programada"] < days["until"])
    return scheduled.drop(*told).join(days, met, "left").select(*[scheduled[c] for c in operations.columns if c not in told], *[days[c] for c in told])


def weather_delay_impact(operations: DataFrame, weather: DataFrame) -> DataFrame:
    """Cancellations and delays of scheduled movements by the latest weather report before them.

    Movements without a report, or whose report names no condition, form the NULL group.
    """
    return (
        with_weather(operations, weather)
        .groupBy("condicion")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.count_if(_state("cancelado")).alias("cancelled"),
            F.count_if(_delay() > LATE_SECONDS).alias("late"),
            (F.avg(_delay()) / 60).alias("avg_delay_minutes"),
        )
    )


def punctuality_prediction(operations: DataFrame, weather: DataFrame, trained_until: int = TRAINED_UNTIL) -> DataFrame:
    """Probability of being on time for every movement scheduled from ``trained_until`` on.

    A logistic regression learns from earlier movements that took place. It sees what is
    known by the scheduled time: airport, other end, airline, aircraft, hour, weekday, month
    and the latest weather report, never how a later movement went.
    """
    ensure_checkpoint_dir(operations.sparkSession)
    at = F.timestamp_seconds("hora_programada")
    airline = standard_airline_name(F.col("aerolinea_nombre"))
    features = {
        "on_time": _delay() <= LATE_SECONDS,
        "kind": F.lower(F.trim("tipo_movimiento")),
        "airport": normalise_code(F.col("aeropuerto")),
        "other_end": normalise_code(F.col("origen_destino")),
        "airline": F.when(~airline.isin(*NO_AIRLINE), airline),
        "aircraft": normalise_code(F.col("aeronave")),
        "hour": F.floor(F.col("hora_programada") / 3600) % 24,
        "weekday": F.dayofweek(at),
        "month": F.month(at),
        "poor_view": F.when(F.col("visibilidad_m") < 1_000, "fog").when(F.col("visibilidad_m") < 5_000, "haze").otherwise("clear"),
    }
    known = with_weather(operations, weather).withColumns(features)
    categorical = [*list(features)[1:], "condicion"]
    numeric = ["asientos", "viento_kmh", "visibilidad_m"]
    known = known.select("operacion_id", "hora_programada", "on_time", *categorical, *numeric).checkpoint()
    earlier = F.col("hora_programada") < trained_until
    train = known.where(earlier & F.col("on_time").isNotNull())
    return fit_and_score(train, known.where(~earlier), "on_time", categorical, numeric, reg_param=0.001).select("operacion_id", "on_time", "probability")


def _independent_spells(moves: DataFrame, group: list[str]) -> DataFrame:
    """Add ``spell``: movements of one group in different spells can never be paired.

    If landings never gave up waiting, a day would start with a known number of them. Giving up only
    lowers it, so a day that starts with none waiting starts a new spell. The number comes
    from one summary per day: its landings less its take-offs, and the lowest such balance
    during the day.
    """
    step = F.when(F.col("lands"), 1).otherwise(-1)
    during = Window.partitionBy(*group, "day").orderBy("hora_programada", F.col("lands").asc(), "operacion_id").rowsBetween(Window.unboundedPreceding, 0)
    days = moves.withColumn("balance", F.sum(step).over(during)).groupBy(*group, "day").agg(F.sum(step).alias("net"), F.min("balance").alias("low"))
    before = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("start", F.coalesce(F.sum("net").over(before), F.lit(0)))
    waiting = F.col("start") - F.least(F.lit(0), F.coalesce(F.min(F.col("start") + F.col("low")).over(before), F.lit(0)))
    days = days.withColumn("waiting", waiting).withColumn("spell", F.max(F.when(F.col("waiting") == 0, F.col("day"))).over(upto))
    return moves.join(days.select(*group, "day", "spell"), [*group, "day"])


def delay_carried_over(operations: DataFrame, longest_wait: int = DAY) -> DataFrame:
    """Pair each landing with the next free take-off of the same airport, airline and aircraft type.

    Landings choose in order; a take-off serves the landing that has waited longest, and one
    that has waited over ``longest_wait`` seconds is given up. Movements pass in order through
    the task of their spell, which only remembers landings still waiting, so the size of a group doesn't
    matter for memory.
    """
    airline = standard_airline_name(F.col("aerolinea_nombre"))
    kind = F.lower(F.trim("tipo_movimiento"))
    timed = operations.where(_delay().isNotNull() & F.col("aeronave").isNotNull() & kind.isin("aterrizaje", "despegue") & ~airline.isin(*NO_AIRLINE))
    group = ["airport", "aircraft", "airline"]
    moves = timed.select(
        normalise_code(F.col("aeropuerto")).alias("airport"), normalise_code(F.col("aeronave")).alias("aircraft"), airline.alias("airline"),
        F.floor(F.col("hora_programada") / DAY).alias("day"), "operacion_id", "hora_programada", _delay().alias("delay"), (kind == "aterrizaje").alias("lands"),
    )
    spelled = _independent_spells(moves, group)

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, waiting = None, deque()
        for batch in batches:
            pairs = []
            for key, number, at, delay, lands in zip(
                zip(*[batch[c] for c in (*group, "spell")]), batch["operacion_id"], batch["hora_programada"], batch["delay"], batch["lands"]
            ):
                if key != current:
                    current, waiting = key, deque()
                if lands:
                    waiting.append((number, at, delay))
                    continue
                while waiting and at - waiting[0][1] > longest_wait:
                    waiting.popleft()
                if waiting:
                    landing, since, late = waiting.popleft()
                    pairs.append((landing, number, at - since, late, delay))
            yield pd.DataFrame(pairs, columns=columns)

    columns = ["landing_id", "takeoff_id", "ground_seconds", "arrival_delay", "departure_delay"]
    # take-offs come before landings of the same moment, which need a later one
    ordered = spelled.repartition(*group, "spell").sortWithinPartitions(*group, "spell", "hora_programada", "lands", "operacion_id")
    return ordered.mapInPandas(pair, ", ".join(f"{c} bigint" for c in columns))


_NAME_SQL = "upper(trim(regexp_replace(aerolinea_nombre, '[ \\t\\n\\r\u00a0]+', ' ', 'g')))"

STANDARD_AIRLINE_NAMES_SQL = f"""
SELECT aerolinea_nombre AS spelling, {_NAME_SQL} AS standard_name, COUNT(*) AS rows
FROM flight_moves WHERE {_NAME_SQL} NOT IN ('', '0', 'N/A', 'NULL') GROUP BY 1, 2
"""

AIRLINE_PUNCTUALITY_SQL = f"""
SELECT {_NAME_SQL} AS aerolinea, COUNT(*) AS movements,
  COUNT(*) FILTER (WHERE lower(trim(estado)) = 'cancelado') AS cancelled,
  COUNT(*) FILTER (WHERE lower(trim(estado)) = 'desviado') AS diverted,
  COUNT(hora_real - hora_programada) AS timed,
  COUNT(*) FILTER (WHERE hora_real - hora_programada <= 900) / NULLIF(COUNT(hora_real - hora_programada), 0) AS on_time_share,
  AVG(hora_real - hora_programada) / 60 AS avg_delay_minutes
FROM flight_operations WHERE {_NAME_SQL} NOT IN ('', '0', 'N/A', 'NULL') GROUP BY 1
"""

WEATHER_DELAY_IMPACT_SQL = """
WITH w AS (SELECT upper(trim(aeropuerto)) AS airport, hora_observada AS since, arg_max(COALESCE(condicion, ''), informe_id) AS c
           FROM airport_weather GROUP BY 1, 2),
 o AS (SELECT *, upper(trim(aeropuerto)) AS airport FROM flight_operations WHERE hora_programada IS NOT NULL)
SELECT NULLIF(upper(trim(c)), '') AS condicion, COUNT(*) AS movements,
  COUNT(*) FILTER (WHERE lower(trim(estado)) = 'cancelado') AS cancelled,
  COUNT(*) FILTER (WHERE hora_real - hora_programada > 900) AS late,
  AVG(hora_real - hora_programada) / 60 AS avg_delay_minutes
FROM o ASOF LEFT JOIN w ON o.airport = w.airport AND o.hora_programada >= w.since GROUP BY 1
"""
