"""Watching the flight data over time: days of unusual demand, and columns that change between extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuenca.operators.clean import keep_between, quoted
from cuenca.plans.aviation import PERIOD_ALL, with_flights

# Days on each side that the trend looks at, and how far above expectation a peak lies.
TREND_DAYS, PEAK_RATIO = 10, 1.3
# Largest difference of cumulative shares that still counts as the same distribution.
DRIFT = 0.1


def demand_peaks(flights: DataFrame, start=PERIOD_ALL[0], end=PERIOD_ALL[1]) -> DataFrame:
    """Movements of every day with their trend, weekday season and whether the day is a peak.

    The trend is a moving median, the season a weekday's median ratio to it, so neither
    follows the peaks themselves. After the count per day, only one row a day is left.
    """
    counts = keep_between(flights, "fecha", start, end).groupBy("fecha").agg(F.count(F.lit(1)).alias("movements"))
    days = flights.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("fecha"))
    daily = days.join(counts, "fecha", "left").select("fecha", F.coalesce("movements", F.lit(0)).alias("movements"))
    around = Window.orderBy(F.unix_date("fecha")).rangeBetween(-TREND_DAYS, TREND_DAYS)
    trend = daily.withColumn("trend", F.percentile("movements", F.lit(0.5)).over(around))
    ratio = F.when(F.col("trend") > 0, F.col("movements") / F.col("trend"))
    season = F.coalesce(F.percentile(ratio, F.lit(0.5)).over(Window.partitionBy(F.dayofweek("fecha"))), F.lit(1.0))
    expected = trend.withColumn("season", season).withColumn("expected", F.col("trend") * F.col("season"))
    return expected.withColumn("peak", F.col("movements") > PEAK_RATIO * F.col("expected"))


DEMAND_PEAKS_SQL = with_flights(
    """
, d AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2022-06-30', INTERVAL 1 DAY)) AS DATE) AS fecha),
 n AS (SELECT d.fecha, COUNT(f.fecha) AS movements FROM d LEFT JOIN flights f USING (fecha) GROUP BY 1),
 t AS (SELECT a.fecha, a.movements, CAST(median(b.movements) AS DOUBLE) AS trend
       FROM n a JOIN n b ON abs(a.fecha - b.fecha) <= 10 GROUP BY 1, 2),
 s AS (SELECT dayofweek(fecha) AS w, median(movements / trend) AS season FROM t WHERE trend > 0 GROUP BY 1)
SELECT fecha, movements, trend, COALESCE(season, 1.0) AS season, trend * COALESCE(season, 1.0) AS expected,
  movements > 1.3 * (trend * COALESCE(season, 1.0)) AS peak
FROM t LEFT JOIN s ON dayofweek(fecha) = w"""
)


def extract_drift(rows: DataFrame, extract: str = "archivo", ignore: tuple[str, ...] = ("fecha",), threshold: float = DRIFT) -> DataFrame:
    """Per extract and column, the largest difference of cumulative value shares to the extract before.

    Extracts follow each other by name. Rows first collapse to one count per extract,
    column and value; these summaries add up across tasks and are all that is compared, so
    the work after that depends on the number of different values only. Columns compare as
    text, NULL before all values.
    """
    columns = [c for c in rows.columns if c not in (extract, *ignore)]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("value")) for c in columns]))
    counts = rows.select(quoted(extract).alias("extract"), pairs.alias("p")).groupBy("extract", "p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n"))
    sizes = rows.groupBy(quoted(extract).alias("extract")).agg(F.count(F.lit(1)).alias("size"))
    in_order = Window.orderBy("extract")  # one row per extract
    known = sizes.select("extract", "size", *[f("extract").over(in_order).alias(n) for f, n in ((F.lag, "previous"), (F.lead, "next"))])
    # every count serves twice: for its own extract and, as a minus, for the next one
    sides = F.explode(F.array(F.struct(F.col("extract").alias("of"), F.lit(1.0).alias("sign")), F.struct(F.col("next").alias("of"), F.lit(-1.0).alias("sign"))))
    shares = counts.join(F.broadcast(known), "extract").select("column_name", "value", "n", "size", sides.alias("side"))
    share = F.struct(F.when(F.col("side.sign") > 0, F.col("n")).otherwise(0).alias("own"), F.when(F.col("side.sign") < 0, F.col("n")).otherwise(0).alias("before"))
    compared = shares.select("column_name", "value", F.col("side.of").alias("extract"), share.alias("s"))
    compared = compared.groupBy("extract", "column_name", "value").agg(F.sum("s.own").alias("own"), F.sum("s.before").alias("before"))
    upto = Window.partitionBy("extract", "column_name").orderBy("value")
    both = known.alias("k").join(sizes.select(F.col("extract").alias("previous"), F.col("size").alias("previous_size")), "previous")
    gaps = compared.withColumns({"own": F.sum("own").over(upto), "before": F.sum("before").over(upto)}).join(F.broadcast(both), "extract")
    gap = F.abs(F.col("own") / F.col("size") - F.col("before") / F.col("previous_size"))
    drift = gaps.groupBy("extract", "previous", "column_name").agg(F.max(gap).alias("drift"))
    return drift.select(F.col("extract").alias(extract), "previous", "column_name", "drift", (F.col("drift") > threshold).alias("drifted"))


def _extract_drift_sql() -> str:
    names = "hora_utc clase_vuelo clasificacion_vuelo tipo_movimiento aeropuerto origen_destino aerolinea_nombre aeronave pasajeros calidad_dato"
    values = "\nUNION ALL\n".join(f"SELECT archivo, '{c}' AS column_name, {c} AS value FROM flight_moves" for c in names.split())
    return f"""
WITH v AS ({values}),
 e AS (SELECT archivo, lag(archivo) OVER (ORDER BY archivo) AS previous FROM (SELECT DISTINCT archivo FROM flight_moves)),
 n AS (SELECT e.archivo, previous, column_name, value, COUNT(*) FILTER (WHERE v.archivo = e.archivo) AS a, COUNT(*) FILTER (WHERE v.archivo = previous) AS b
       FROM e JOIN v ON v.archivo IN (e.archivo, previous) WHERE previous IS NOT NULL GROUP BY ALL),
 c AS (SELECT *, SUM(a) OVER w / SUM(a) OVER t AS x, SUM(b) OVER w / SUM(b) OVER t AS y FROM n
       WINDOW w AS (PARTITION BY archivo, column_name ORDER BY value NULLS FIRST), t AS (PARTITION BY archivo, column_name))
SELECT archivo, previous, column_name, MAX(abs(x - y)) AS drift, MAX(abs(x - y)) > 0.1 AS drifted FROM c GROUP BY 1, 2, 3"""


EXTRACT_DRIFT_SQL = _extract_drift_sql()
