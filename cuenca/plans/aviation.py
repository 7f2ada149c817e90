"""Flight movements and airports: curation and the questions asked of them.

A row of the curated ``flights`` table is one reported movement (a take-off or a
landing) at an airport, so a domestic flight can count at both ends. Queries take
the curated DataFrame; a stored ``flights`` table lets date filters reach the
Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuenca.functions.codes import orient_route
from cuenca.functions.dates import parse_date_fallback
from cuenca.functions.numbers import decimal_comma_to_float, digits_to_int
from cuenca.functions.text import AIRLINE_PLACEHOLDERS, is_placeholder, normalise_code
from cuenca.operators.aggregate import (
    count_by,
    interpolated_percentiles,
    share_of_total,
    top_k,
    total_by,
    value_histogram,
)
from cuenca.operators.clean import (
    combine_extracts,
    exclude_containing,
    exclude_placeholders,
    keep_between,
    project_rename,
    trim_columns,
)
from cuenca.operators.graph import connected_components, weighted_pagerank
from cuenca.operators.relate import lookup_roles, materialized_broadcast

# Curated flight column <- raw extract header. fecha and pasajeros are typed below.
FLIGHT_COLUMNS = {
    "fecha": "fecha",
    "horautc": "hora_utc",
    "clase_de_vuelo": "clase_vuelo",
    "clasificacion_de_vuelo": "clasificacion_vuelo",
    "tipo_de_movimiento": "tipo_movimiento",
    "aeropuerto": "aeropuerto",
    "origen_destino": "origen_destino",
    "aerolinea_nombre": "aerolinea_nombre",
    "aeronave": "aeronave",
    "pasajeros": "pasajeros",
}

# Curated airport column <- raw registry header; the name feeds both aeropuerto and denominacion.
AIRPORT_COLUMNS = {
    "aeropuerto": "denominacion",
    "oac": "oaci",
    "iata": "iata",
    "tipo": "tipo",
    "denominacion": "denominacion",
    "coordenadas": "coordenadas",
    "latitud": "latitud",
    "longitud": "longitud",
    "elev": "elev",
    "uom_elev": "uom_elev",
    "ref": "ref",
    "distancia_ref": "distancia_ref",
    "direccion_ref": "direccion_ref",
    "condicion": "condicion",
    "control": "control",
    "region": "region",
    "uso": "uso",
    "trafico": "trafico",
    "sna": "sna",
    "concesionado": "concesionado",
    "provincia": "provincia",
}
AIRPORT_FLOAT_COLUMNS = ("elev", "distancia_ref")

# Movement classifications containing this text (lower case) are international.
INTERNATIONAL_MARK = "intern"
# Extract files the flight load expects.
EXPECTED_EXTRACTS = ("informe_2021.csv", "informe_202206.csv")

# Query parameters of the published aviation questions.
PERIOD_PEAK = (dt.date(2021, 12, 1), dt.date(2022, 1, 31))
PERIOD_ALL = (dt.date(2021, 1, 1), dt.date(2022, 6, 30))
PERIOD_2022H1 = (dt.date(2022, 1, 1), dt.date(2022, 6, 30))
FLAG_AIRLINE = "AEROLINEAS ARGENTINAS SA"


# --------------------------------------------------------------------------- curation


def curate_flights(*extracts: DataFrame) -> DataFrame:
    """Typed domestic movements from one or more raw extracts (combined by column name).

    International rows (classification containing ``intern`` in any case) and rows
    without classification are dropped; repeats stay. Text is trimmed, the date
    parsed day-first then ISO, and passengers keep only their digits (0 when
    empty). No shuffle: one narrow projection over the scan.
    """
    raw = combine_extracts(*extracts)
    domestic = exclude_containing(raw, "clasificacion_vuelo", INTERNATIONAL_MARK)
    renamed = project_rename(domestic, FLIGHT_COLUMNS)
    text = [c for c in FLIGHT_COLUMNS if c not in ("fecha", "pasajeros")]
    typed = renamed.withColumns(
        {"fecha": parse_date_fallback(F.col("fecha")), "pasajeros": digits_to_int(F.col("pasajeros"))}
    )
    return trim_columns(typed, text)


def split_extracts(raw: DataFrame, expected=EXPECTED_EXTRACTS, column: str = "archivo") -> list[DataFrame]:
    """The movements of each expected extract file, plus one frame for rows of any other file.

    Each frame is a filtered read of the same source; the filter on the file
    name reaches the Parquet reader, so when extracts are stored as separate
    files every read touches only its own files. Together the frames hold every
    input row exactly once.
    """
    name = F.col(column)
    frames = [raw.where(name == e) for e in expected]
    frames.append(raw.where(~name.isin(list(expected)) | name.isNull()))
    return frames


CURATED_FLIGHTS_SQL = """
SELECT
  COALESCE(CAST(TRY_STRPTIME(trim(fecha), '%d/%m/%Y') AS DATE),
           CAST(TRY_STRPTIME(substr(trim(fecha), 1, 10), '%Y-%m-%d') AS DATE)) AS fecha,
  trim(hora_utc) AS horautc,
  trim(clase_vuelo) AS clase_de_vuelo,
  trim(clasificacion_vuelo) AS clasificacion_de_vuelo,
  trim(tipo_movimiento) AS tipo_de_movimiento,
  trim(aeropuerto) AS aeropuerto,
  trim(origen_destino) AS origen_destino,
  trim(aerolinea_nombre) AS aerolinea_nombre,
  trim(aeronave) AS aeronave,
  COALESCE(TRY_CAST(regexp_replace(pasajeros, '[^0-9]', '', 'g') AS INTEGER), 0) AS pasajeros
FROM flight_moves
WHERE NOT contains(lower(clasificacion_vuelo), 'intern')
"""


def curate_airports(registry: DataFrame) -> DataFrame:
    """The 21-column airports table: trimmed text, decimal-comma floats, name copied to ``aeropuerto``."""
    renamed = project_rename(registry, AIRPORT_COLUMNS)
    text = [c for c in AIRPORT_COLUMNS if c not in AIRPORT_FLOAT_COLUMNS]
    typed = renamed.withColumns({c: decimal_comma_to_float(F.col(c)) for c in AIRPORT_FLOAT_COLUMNS})
    return trim_columns(typed, text)


CURATED_AIRPORTS_SQL = """
SELECT trim(denominacion) AS aeropuerto, trim(oaci) AS oac, trim(iata) AS iata, trim(tipo) AS tipo,
  trim(denominacion) AS denominacion, trim(coordenadas) AS coordenadas, trim(latitud) AS latitud,
  trim(longitud) AS longitud,
  CASE WHEN regexp_full_match(replace(trim(elev), ',', '.'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN TRY_CAST(replace(trim(elev), ',', '.') AS FLOAT) END AS elev,
  trim(uom_elev) AS uom_elev, trim(ref) AS ref,
  CASE WHEN regexp_full_match(replace(trim(distancia_ref), ',', '.'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN TRY_CAST(replace(trim(distancia_ref), ',', '.') AS FLOAT) END AS distancia_ref,
  trim(direccion_ref) AS direccion_ref, trim(condicion) AS condicion, trim(control) AS control,
  trim(region) AS region, trim(uso) AS uso, trim(trafico) AS trafico, trim(sna) AS sna,
  trim(concesionado) AS concesionado, trim(provincia) AS provincia
FROM airport_registry
"""


# SQL fragments: a take-off test and the two route ends of a curated movement.
_DEPARTS_SQL = "coalesce(starts_with(lower(tipo_de_movimiento), 'despeg'), false)"
_SALIDA_SQL = f"CASE WHEN {_DEPARTS_SQL} THEN aeropuerto ELSE origen_destino END"
_ARRIBO_SQL = f"CASE WHEN {_DEPARTS_SQL} THEN origen_destino ELSE aeropuerto END"


def with_flights(sql: str) -> str:
    """Prefix a reference query with the curated flights as a CTE named ``flights``."""
    return f"WITH flights AS ({CURATED_FLIGHTS_SQL})\n{sql}"


# --------------------------------------------------------------------------- helpers


def airline_key(c: Column) -> Column:
    """Group key of an airline name: trimmed and upper-cased, inner spaces kept."""
    return normalise_code(c)


def named_airlines(flights: DataFrame) -> DataFrame:
    """Curated rows with a real airline name, plus its group key ``aerolinea``."""
    return exclude_placeholders(flights, "aerolinea_nombre").withColumn(
        "aerolinea", airline_key(F.col("aerolinea_nombre"))
    )


def with_route(flights: DataFrame) -> DataFrame:
    """Add departure and arrival codes as reported (``salida_raw``, ``arribo_raw``)."""
    dep, arr = orient_route(F.col("tipo_de_movimiento"), F.col("aeropuerto"), F.col("origen_destino"))
    return flights.withColumns({"salida_raw": dep, "arribo_raw": arr})


def departs(kind: Column) -> Column:
    """True for take-offs: the lower-cased movement kind starts with ``despeg``."""
    return F.coalesce(F.lower(kind).startswith("despeg"), F.lit(False))


# --------------------------------------------------------------------------- published questions


def flights_in_period(flights: DataFrame, start=PERIOD_PEAK[0], end=PERIOD_PEAK[1]) -> DataFrame:
    """Number of curated movements dated from ``start`` to ``end`` inclusive (``cant_vuelos``)."""
    return keep_between(flights, "fecha", start, end).agg(F.count(F.lit(1)).alias("cant_vuelos"))


FLIGHTS_IN_PERIOD_SQL = with_flights(
    "SELECT COUNT(*) AS cant_vuelos FROM flights WHERE fecha BETWEEN DATE '2021-12-01' AND DATE '2022-01-31'"
)


def airline_passengers(
    flights: DataFrame, airline: str = FLAG_AIRLINE, start=PERIOD_ALL[0], end=PERIOD_ALL[1]
) -> DataFrame:
    """Total passengers of one exactly named airline in a period; NULL when no row matches."""
    rows = keep_between(flights.where(F.col("aerolinea_nombre") == airline), "fecha", start, end)
    return rows.agg(F.sum("pasajeros").cast("bigint").alias("pasajeros_total"))


AIRLINE_PASSENGERS_SQL = with_flights(
    """SELECT CAST(SUM(pasajeros) AS BIGINT) AS pasajeros_total FROM flights
WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' AND aerolinea_nombre = 'AEROLINEAS ARGENTINAS SA'"""
)


def flight_routes(
    flights: DataFrame,
    airports: DataFrame,
    start=PERIOD_2022H1[0],
    end=PERIOD_2022H1[1],
    *,
    with_cities: bool = False,
) -> DataFrame:
    """Movements of a period with departure and arrival codes, newest first.

    Each row is repeated once per airport whose trimmed upper-cased ``iata``
    matches the departure code (once when none does), times the same for the
    arrival code. With ``with_cities`` the matched airports' towns are added.
    Time of day is ordered as text, so ``'9:05'`` sorts after ``'10:00'``.
    """
    rows = with_route(keep_between(flights, "fecha", start, end))
    dim = airports.select("iata", F.trim("ref").alias("ref_town"))
    joined = lookup_roles(
        rows, dim, F.col("iata"), {"salida": "salida_raw", "arribo": "arribo_raw"}, {"ciudad": "ref_town"}
    )
    cols = [
        "fecha",
        "horautc",
        F.col("salida_raw").alias("cod_aeropuerto_salida"),
        *([F.col("ciudad_salida")] if with_cities else []),
        F.col("arribo_raw").alias("cod_aeropuerto_arribo"),
        *([F.col("ciudad_arribo")] if with_cities else []),
        "pasajeros",
    ]
    # Rows with equal (fecha, horautc) may come in any order; a hash of the whole
    # row as tie-breaker lets the range partitioner split such a block across
    # tasks when one moment holds a large share of the rows. The hash is
    # deterministic, so a recomputed task after an executor loss sorts the same.
    listed = joined.select(cols)
    tie = F.xxhash64(*[F.col(c) for c in listed.columns]).alias("__tie")
    return (
        listed.select("*", tie)
        .orderBy(F.col("fecha").desc(), F.col("horautc").desc(), F.col("__tie"))
        .drop("__tie")
    )


_ROUTES_BASE_SQL = f"""
, routed AS (
  SELECT fecha, horautc, pasajeros,
    {_SALIDA_SQL} AS salida,
    {_ARRIBO_SQL} AS arribo
  FROM flights WHERE fecha BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'),
 dim AS (SELECT upper(trim(iata)) AS k, trim(ref) AS town FROM airport_registry WHERE iata IS NOT NULL)
"""

def _routes_sql(with_cities: bool) -> str:
    cities_dep = ", d.town AS ciudad_salida" if with_cities else ""
    cities_arr = ", a.town AS ciudad_arribo" if with_cities else ""
    return (
        f"WITH flights AS ({CURATED_FLIGHTS_SQL})"
        + _ROUTES_BASE_SQL
        + f"""SELECT r.fecha, r.horautc, r.salida AS cod_aeropuerto_salida{cities_dep},
  r.arribo AS cod_aeropuerto_arribo{cities_arr}, r.pasajeros
FROM routed r
LEFT JOIN dim d ON upper(trim(r.salida)) = d.k
LEFT JOIN dim a ON upper(trim(r.arribo)) = a.k
ORDER BY r.fecha DESC, r.horautc DESC"""
    )


FLIGHT_ROUTES_SQL = _routes_sql(False)
FLIGHT_ROUTES_WITH_CITIES_SQL = _routes_sql(True)


def top_airlines(flights: DataFrame, start=PERIOD_ALL[0], end=PERIOD_ALL[1], k: int = 10) -> DataFrame:
    """The ``k`` named airlines with most passengers in a period, names folded to upper case."""
    named = exclude_placeholders(keep_between(flights, "fecha", start, end), "aerolinea_nombre")
    totals = total_by(named, airline_key(F.col("aerolinea_nombre")), F.col("pasajeros"), "aerolinea", "total_pasajeros")
    return top_k(totals, "total_pasajeros", k, ties=["aerolinea"])


_NAMED_SQL = "aerolinea_nombre IS NOT NULL AND trim(aerolinea_nombre) NOT IN ('', '0', 'N/A', 'NULL')"

TOP_AIRLINES_SQL = with_flights(
    f"""SELECT upper(trim(aerolinea_nombre)) AS aerolinea, CAST(SUM(pasajeros) AS BIGINT) AS total_pasajeros
FROM flights WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' AND {_NAMED_SQL}
GROUP BY 1 ORDER BY total_pasajeros DESC, aerolinea ASC NULLS LAST LIMIT 10"""
)


# --------------------------------------------------------------------------- reported findings


def airline_market_share(flights: DataFrame) -> DataFrame:
    """Each named airline's passengers over the whole period and its share of all named passengers."""
    totals = named_airlines(flights).groupBy("aerolinea").agg(
        F.sum("pasajeros").cast("bigint").alias("total_pasajeros")
    )
    return share_of_total(totals, "total_pasajeros")


AIRLINE_MARKET_SHARE_SQL = with_flights(
    f"""SELECT aerolinea, total_pasajeros,
  CASE WHEN SUM(total_pasajeros) OVER () = 0 THEN NULL
       ELSE CAST(total_pasajeros AS DOUBLE) / CAST(SUM(total_pasajeros) OVER () AS DOUBLE) END AS share
FROM (SELECT upper(trim(aerolinea_nombre)) AS aerolinea, CAST(SUM(pasajeros) AS BIGINT) AS total_pasajeros
      FROM flights WHERE {_NAMED_SQL} GROUP BY 1) t"""
)


def flight_seasonality(flights: DataFrame) -> DataFrame:
    """Movements per calendar month; undated rows form one row with NULL year and month."""
    return flights.groupBy(F.year("fecha").alias("year"), F.month("fecha").alias("month")).agg(
        F.count(F.lit(1)).alias("flights")
    )


FLIGHT_SEASONALITY_SQL = with_flights(
    """SELECT CAST(year(fecha) AS INTEGER) AS year, CAST(month(fecha) AS INTEGER) AS month, COUNT(*) AS flights
FROM flights GROUP BY 1, 2"""
)


def airport_concentration(flights: DataFrame) -> DataFrame:
    """Movements per reporting airport (as curated) and its share of all curated movements."""
    return share_of_total(count_by(flights, "aeropuerto", out="flights"), "flights")


AIRPORT_CONCENTRATION_SQL = with_flights(
    """SELECT aeropuerto, flights, CAST(flights AS DOUBLE) / CAST(SUM(flights) OVER () AS DOUBLE) AS share
FROM (SELECT aeropuerto, COUNT(*) AS flights FROM flights GROUP BY 1) t"""
)


def route_traffic(flights: DataFrame) -> DataFrame:
    """Movements and passengers per directed (departure, arrival) pair of normalised codes."""
    routed = with_route(flights).select(
        normalise_code(F.col("salida_raw")).alias("salida"),
        normalise_code(F.col("arribo_raw")).alias("arribo"),
        "pasajeros",
    )
    return (
        routed.where(F.col("salida").isNotNull() & F.col("arribo").isNotNull())
        .groupBy("salida", "arribo")
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").cast("bigint").alias("pasajeros"))
    )


ROUTE_TRAFFIC_SQL = with_flights(
    f"""SELECT salida, arribo, COUNT(*) AS movements, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros FROM (
  SELECT upper(trim({_SALIDA_SQL})) AS salida,
         upper(trim({_ARRIBO_SQL})) AS arribo,
         pasajeros FROM flights) t
WHERE salida IS NOT NULL AND arribo IS NOT NULL GROUP BY 1, 2"""
)


def airport_daily_movements(flights: DataFrame) -> DataFrame:
    """Daily take-offs, landings (all other movements) and passengers per normalised airport."""
    dated = flights.where(F.col("fecha").isNotNull())
    is_dep = departs(F.col("tipo_de_movimiento"))
    return dated.groupBy(normalise_code(F.col("aeropuerto")).alias("aeropuerto"), "fecha").agg(
        F.count_if(is_dep).cast("bigint").alias("departures"),
        F.count_if(~is_dep).cast("bigint").alias("arrivals"),
        F.sum("pasajeros").cast("bigint").alias("pasajeros"),
    )


AIRPORT_DAILY_MOVEMENTS_SQL = with_flights(
    f"""SELECT upper(trim(aeropuerto)) AS aeropuerto, fecha,
  CAST(SUM(CASE WHEN {_DEPARTS_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS departures,
  CAST(SUM(CASE WHEN {_DEPARTS_SQL} THEN 0 ELSE 1 END) AS BIGINT) AS arrivals,
  CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flights WHERE fecha IS NOT NULL GROUP BY 1, 2"""
)


def airline_monthly_passengers(flights: DataFrame) -> DataFrame:
    """Movements and passengers per named airline and calendar month (dated rows only)."""
    named = named_airlines(flights.where(F.col("fecha").isNotNull()))
    return named.groupBy("aerolinea", F.year("fecha").alias("year"), F.month("fecha").alias("month")).agg(
        F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").cast("bigint").alias("pasajeros")
    )


AIRLINE_MONTHLY_PASSENGERS_SQL = with_flights(
    f"""SELECT upper(trim(aerolinea_nombre)) AS aerolinea, CAST(year(fecha) AS INTEGER) AS year,
  CAST(month(fecha) AS INTEGER) AS month, COUNT(*) AS movements, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flights WHERE fecha IS NOT NULL AND {_NAMED_SQL} GROUP BY 1, 2, 3"""
)


def passenger_outliers(flights: DataFrame, flight_class: str = "Regular", fence: float = 1.5) -> DataFrame:
    """Per named airline on one flight class: exact quartiles and movements beyond the IQR fences.

    Rows are first compressed to a (airline, passengers, count) histogram, so the
    quartiles, the fences and the outlier count all work on distinct values; a
    dominant airline costs no more than a small one.
    """
    named = named_airlines(flights.where(F.col("clase_de_vuelo") == flight_class))
    hist = value_histogram(named, ["aerolinea"], F.col("pasajeros"), "pasajeros")
    stats = interpolated_percentiles(hist, ["aerolinea"], "pasajeros", [0.25, 0.75]).select(
        "aerolinea", "rows", F.col("p0").alias("q1"), F.col("p1").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("pasajeros") < F.col("q1") - fence * iqr) | (F.col("pasajeros") > F.col("q3") + fence * iqr)
    return (
        hist.join(stats, "aerolinea")
        .groupBy("aerolinea", "rows", "q1", "q3")
        .agg(F.sum(F.when(outside, F.col("__n")).otherwise(F.lit(0))).cast("bigint").alias("outliers"))
        .select("aerolinea", F.col("rows").cast("bigint").alias("rows"), "q1", "q3", "outliers")
    )


PASSENGER_OUTLIERS_SQL = with_flights(
    f"""
, named AS (SELECT upper(trim(aerolinea_nombre)) AS aerolinea, pasajeros FROM flights
            WHERE clase_de_vuelo = 'Regular' AND {_NAMED_SQL}),
 stats AS (SELECT aerolinea, COUNT(*) AS rows,
             quantile_cont(pasajeros, 0.25) AS q1, quantile_cont(pasajeros, 0.75) AS q3
           FROM named GROUP BY 1)
SELECT s.aerolinea, s.rows, CAST(s.q1 AS DOUBLE) AS q1, CAST(s.q3 AS DOUBLE) AS q3,
  CAST(SUM(CASE WHEN n.pasajeros < s.q1 - 1.5 * (s.q3 - s.q1) OR n.pasajeros > s.q3 + 1.5 * (s.q3 - s.q1)
           THEN 1 ELSE 0 END) AS BIGINT) AS outliers
FROM stats s JOIN named n ON n.aerolinea = s.aerolinea
GROUP BY s.aerolinea, s.rows, s.q1, s.q3"""
)


def approx_passenger_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of passengers per named airline.

    ``percentile_approx`` keeps a bounded-size digest per group and merges
    digests across tasks; the rank error is at most ``n / accuracy``.
    """
    return named_airlines(flights).groupBy("aerolinea").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("pasajeros", [0.5, 0.9], accuracy).alias("q"),
    ).select("aerolinea", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def with_plain_counts(raw: DataFrame) -> DataFrame:
    """Raw movements whose passenger count is written as plain digits, so that it reads as what it says."""
    return raw.where(F.trim(F.col("pasajeros")).rlike(r"^[0-9]{1,5}\z"))


def load_factor(flights: DataFrame, operations: DataFrame) -> DataFrame:
    """Share of seats filled per named airline and directed route.

    ``flights`` are curated movements with trustworthy counts (:func:`with_plain_counts`);
    the seats of each aircraft type come from the scheduled ``operations``. Movements
    without a named airline, both route ends or a type of known seats are left out, as
    are counts above the seats. The seat table has one row per aircraft type and is
    broadcast after a size check, so a dominant type causes no skewed join task.
    """
    aircraft = normalise_code(F.col("aeronave")).alias("aircraft")
    seats = operations.where("asientos > 0").groupBy(aircraft).agg(F.max("asientos").alias("capacity"))
    routed = with_route(named_airlines(flights)).select(
        "aerolinea",
        normalise_code(F.col("salida_raw")).alias("salida"),
        normalise_code(F.col("arribo_raw")).alias("arribo"),
        aircraft,
        "pasajeros",
    ).where(F.col("salida").isNotNull() & F.col("arribo").isNotNull())
    return (
        routed.join(materialized_broadcast(seats), "aircraft")
        .where("pasajeros <= capacity")
        .groupBy("aerolinea", "salida", "arribo")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.sum("pasajeros").cast("bigint").alias("pasajeros"),
            F.sum("capacity").cast("bigint").alias("seats"),
        )
        .withColumn("load_factor", F.col("pasajeros") / F.col("seats"))
    )


def route_seasonality(flights: DataFrame) -> DataFrame:
    """Movements and passengers per directed route and calendar month."""
    dated = with_route(flights.where(F.col("fecha").isNotNull())).select(
        normalise_code(F.col("salida_raw")).alias("salida"),
        normalise_code(F.col("arribo_raw")).alias("arribo"),
        F.year("fecha").alias("year"),
        F.month("fecha").alias("month"),
        "pasajeros",
    )
    return (
        dated.where(F.col("salida").isNotNull() & F.col("arribo").isNotNull())
        .groupBy("salida", "arribo", "year", "month")
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").cast("bigint").alias("pasajeros"))
    )


ROUTE_SEASONALITY_SQL = with_flights(
    f"""SELECT salida, arribo, CAST(year(fecha) AS INTEGER) AS year, CAST(month(fecha) AS INTEGER) AS month,
  COUNT(*) AS movements, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros FROM (
  SELECT upper(trim({_SALIDA_SQL})) AS salida, upper(trim({_ARRIBO_SQL})) AS arribo, fecha, pasajeros FROM flights) t
WHERE fecha IS NOT NULL AND salida IS NOT NULL AND arribo IS NOT NULL GROUP BY ALL"""
)


# --------------------------------------------------------------------------- route network


def airport_links(flights: DataFrame) -> DataFrame:
    """Distinct undirected links between normalised reporting and other-end codes."""
    links = flights.select(
        normalise_code(F.col("aeropuerto")).alias("src"), normalise_code(F.col("origen_destino")).alias("dst")
    )
    return links.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def airport_network_components(flights: DataFrame) -> DataFrame:
    """Connected parts of the route network: each airport, the smallest code of its part, and its size."""
    parts = connected_components(airport_links(flights))
    return parts.select(F.col("node").alias("airport"), "component", "size")


AIRPORT_NETWORK_COMPONENTS_SQL = (
    f"WITH RECURSIVE flights AS ({CURATED_FLIGHTS_SQL}),"
    """
 links AS (SELECT DISTINCT upper(trim(aeropuerto)) AS a, upper(trim(origen_destino)) AS b FROM flights
           WHERE aeropuerto IS NOT NULL AND origen_destino IS NOT NULL),
 e AS (SELECT a, b FROM links UNION SELECT b, a FROM links UNION SELECT a, a FROM links),
 closure(a, c) AS (SELECT a, b FROM e UNION SELECT cl.a, e.b FROM closure cl JOIN e ON cl.c = e.a),
 reach AS (SELECT a, min(c) AS component FROM closure GROUP BY a)
SELECT a AS airport, component, COUNT(*) OVER (PARTITION BY component) AS size FROM reach"""
)


def airport_hub_rank(routes: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over directed routes weighted by movements (``route_traffic`` rows)."""
    ranks = weighted_pagerank(routes, "salida", "arribo", "movements", damping=damping)
    return ranks.select(F.col("node").alias("airport"), "rank")


# --------------------------------------------------------------------------- route and hour concentration


def airline_route_share(flights: DataFrame) -> DataFrame:
    """Each named airline's movements on each directed route and its share of the route's named movements.

    Routes use normalised codes as in ``route_traffic``; rows without both ends
    or without a named airline are left out. The route total is a window over
    the (already aggregated) route rows, one small group per route.
    """
    routed = with_route(named_airlines(flights)).select(
        "aerolinea",
        normalise_code(F.col("salida_raw")).alias("salida"),
        normalise_code(F.col("arribo_raw")).alias("arribo"),
        "pasajeros",
    ).where(F.col("salida").isNotNull() & F.col("arribo").isNotNull())
    per_airline = routed.groupBy("salida", "arribo", "aerolinea").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").cast("bigint").alias("pasajeros")
    )
    route = Window.partitionBy("salida", "arribo")
    return per_airline.withColumn(
        "share", F.col("movements").cast("double") / F.sum("movements").over(route).cast("double")
    )


AIRLINE_ROUTE_SHARE_SQL = with_flights(
    f"""
, routed AS (
  SELECT upper(trim(aerolinea_nombre)) AS aerolinea,
    upper(trim({_SALIDA_SQL})) AS salida,
    upper(trim({_ARRIBO_SQL})) AS arribo,
    pasajeros FROM flights WHERE {_NAMED_SQL}),
 g AS (SELECT salida, arribo, aerolinea, COUNT(*) AS movements, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
       FROM routed WHERE salida IS NOT NULL AND arribo IS NOT NULL GROUP BY 1, 2, 3)
SELECT salida, arribo, aerolinea, movements, pasajeros,
  CAST(movements AS DOUBLE) / CAST(SUM(movements) OVER (PARTITION BY salida, arribo) AS DOUBLE) AS share
FROM g"""
)


def hour_of_day(c: Column) -> Column:
    """Hour of an ``H:mm`` or ``HH:mm`` time text (0-23); NULL for anything else."""
    t = F.trim(c)
    hour = F.regexp_extract(t, r"^([0-9]{1,2}):[0-5][0-9]$", 1).try_cast("int")
    return F.when(hour.between(0, 23), hour)


def airport_peak_hours(flights: DataFrame, k: int = 3) -> DataFrame:
    """Per normalised reporting airport, the ``k`` busiest hours of the day (UTC) by movements.

    Hours rank by movements descending, ties by the earlier hour; rows without a
    readable time are left out. The ranking window runs per airport over at
    most 24 pre-aggregated rows.
    """
    hourly = (
        flights.select(normalise_code(F.col("aeropuerto")).alias("aeropuerto"), hour_of_day(F.col("horautc")).alias("hour"))
        .where(F.col("aeropuerto").isNotNull() & F.col("hour").isNotNull())
        .groupBy("aeropuerto", "hour")
        .agg(F.count(F.lit(1)).alias("movements"))
    )
    rank = F.row_number().over(Window.partitionBy("aeropuerto").orderBy(F.col("movements").desc(), F.col("hour")))
    return hourly.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "aeropuerto", F.col("rank").cast("int").alias("rank"), "hour", "movements"
    )


AIRPORT_PEAK_HOURS_SQL = with_flights(
    """
, h AS (SELECT upper(trim(aeropuerto)) AS aeropuerto,
          CASE WHEN regexp_full_match(trim(horautc), '[0-9]{1,2}:[0-5][0-9]')
               AND CAST(split_part(trim(horautc), ':', 1) AS INTEGER) BETWEEN 0 AND 23
               THEN CAST(split_part(trim(horautc), ':', 1) AS INTEGER) END AS hour
        FROM flights),
 c AS (SELECT aeropuerto, hour, COUNT(*) AS movements FROM h
       WHERE aeropuerto IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2),
 r AS (SELECT *, row_number() OVER (PARTITION BY aeropuerto ORDER BY movements DESC, hour ASC) AS rank FROM c)
SELECT aeropuerto, CAST(rank AS INTEGER) AS rank, hour, movements FROM r WHERE rank <= 3"""
)


# --------------------------------------------------------------------------- reading the month-partitioned flights


def month_range_filter(start: dt.date, end: dt.date, year: str = "year", month: str = "month") -> Column:
    """A filter on ``year``/``month`` partition columns keeping the months that overlap ``[start, end]``.

    It only references partition columns, so Spark prunes whole month folders
    before reading any file.
    """
    y, m = F.col(year), F.col(month)
    after_start = (y > start.year) | ((y == start.year) & (m >= start.month))
    before_end = (y < end.year) | ((y == end.year) & (m <= end.month))
    return after_start & before_end


def flights_in_months(partitioned: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Curated flights dated ``start`` to ``end`` from the year/month-partitioned folder.

    Partition pruning skips other months entirely; the exact date filter then
    trims the first and last month.
    """
    return keep_between(partitioned.where(month_range_filter(start, end)), "fecha", start, end)
