"""Quality checks over the raw flight extracts, before curation.

These read the raw movements (all text) and report what curation would drop,
zero out or merge, so the extracts can be judged and bad rows set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuenca.functions.codes import text_digest
from cuenca.functions.dates import parse_date_fallback
from cuenca.functions.text import AIRLINE_PLACEHOLDERS, is_placeholder, normalise_code
from cuenca.operators.clean import exclude_placeholders, quoted
from cuenca.operators.relate import sized_broadcast
from cuenca.plans.aviation import EXPECTED_EXTRACTS
from cuenca.sources.tables import FLIGHT_MOVES_COLUMNS

# Movement kinds the extracts are expected to use (trimmed, lower case).
KNOWN_MOVEMENTS = ("despegue", "aterrizaje")
# Tokens that stand for "no value" in raw flight columns (trimmed, case-sensitive).
FLIGHT_PLACEHOLDERS = ("0", "N/A", "NULL", "s/d")


def fecha_unparsed(raw: DataFrame) -> Column:
    """The date is missing or no accepted format reads it."""
    return parse_date_fallback(F.col("fecha")).isNull()


def pasajeros_not_digits(raw: DataFrame) -> Column:
    """The passenger count, trimmed, is missing, empty or holds a non-digit."""
    return F.coalesce(~F.trim(F.col("pasajeros")).rlike(r"^[0-9]+\z"), F.lit(True))


def validate_flight_rules(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows breaking each not-null, format and reference rule, in one pass over the movements.

    The registry's codes are a small, size-checked broadcast; every rule is a
    ``count_if`` of one aggregation, unpivoted to one row per rule.
    """
    codes = sized_broadcast(registry.select(F.col("local").alias("__local")).distinct())
    flagged = raw.join(codes, normalise_code(F.col("aeropuerto")) == F.col("__local"), "left")
    movement = F.lower(F.trim(F.col("tipo_movimiento")))
    rules = {
        "fecha_unparsed": fecha_unparsed(raw),
        "pasajeros_not_digits": pasajeros_not_digits(raw),
        "movimiento_unknown": F.coalesce(~movement.isin(list(KNOWN_MOVEMENTS)), F.lit(True)),
        "aeropuerto_unregistered": F.col("__local").isNull(),
        "aerolinea_placeholder": is_placeholder(F.col("aerolinea_nombre")),
    }
    counts = flagged.agg(
        *[F.count_if(cond).cast("bigint").alias(name) for name, cond in rules.items()],
        F.count(F.lit(1)).alias("rows"),
    )
    return counts.unpivot(["rows"], list(rules), "rule", "failing").select("rule", "failing", "rows")


VALIDATE_FLIGHT_RULES_SQL = """
WITH f AS (
  SELECT m.*, r.local AS reg FROM flight_moves m
  LEFT JOIN (SELECT DISTINCT local FROM airport_registry) r ON upper(trim(m.aeropuerto)) = r.local),
 c AS (SELECT
  COUNT(*) AS rows,
  CAST(COUNT(*) FILTER (
    WHERE COALESCE(CAST(TRY_STRPTIME(trim(fecha), '%d/%m/%Y') AS DATE),
                   CAST(TRY_STRPTIME(substr(trim(fecha), 1, 10), '%Y-%m-%d') AS DATE)) IS NULL
  ) AS BIGINT) AS fecha_unparsed,
  CAST(COUNT(*) FILTER (
    WHERE coalesce(NOT regexp_full_match(trim(pasajeros), '[0-9]+'), true)
  ) AS BIGINT) AS pasajeros_not_digits,
  CAST(COUNT(*) FILTER (
    WHERE coalesce(lower(trim(tipo_movimiento)) NOT IN ('despegue', 'aterrizaje'), true)
  ) AS BIGINT) AS movimiento_unknown,
  CAST(COUNT(*) FILTER (WHERE reg IS NULL) AS BIGINT) AS aeropuerto_unregistered,
  CAST(COUNT(*) FILTER (
    WHERE aerolinea_nombre IS NULL OR trim(aerolinea_nombre) IN ('', '0', 'N/A', 'NULL')
  ) AS BIGINT) AS aerolinea_placeholder
  FROM f)
SELECT 'fecha_unparsed' AS rule, fecha_unparsed AS failing, rows FROM c
UNION ALL SELECT 'pasajeros_not_digits', pasajeros_not_digits, rows FROM c
UNION ALL SELECT 'movimiento_unknown', movimiento_unknown, rows FROM c
UNION ALL SELECT 'aeropuerto_unregistered', aeropuerto_unregistered, rows FROM c
UNION ALL SELECT 'aerolinea_placeholder', aerolinea_placeholder, rows FROM c
"""


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason``: why a raw movement cannot be loaded, NULL when it can."""
    reason = (
        F.when(fecha_unparsed(raw), F.lit("fecha_unparsed"))
        .when(pasajeros_not_digits(raw), F.lit("pasajeros_not_digits"))
    )
    return raw.withColumn("reason", reason)


QUARANTINE_FLIGHT_ROWS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN COALESCE(CAST(TRY_STRPTIME(trim(fecha), '%d/%m/%Y') AS DATE),
                  CAST(TRY_STRPTIME(substr(trim(fecha), 1, 10), '%Y-%m-%d') AS DATE)) IS NULL THEN 'fecha_unparsed'
    WHEN coalesce(NOT regexp_full_match(trim(pasajeros), '[0-9]+'), true) THEN 'pasajeros_not_digits' END AS reason
  FROM flight_moves) t
WHERE reason IS NOT NULL
"""


def flight_duplicate_report(raw: DataFrame, extracts: Sequence[str] = EXPECTED_EXTRACTS) -> DataFrame:
    """Exact repeats, and movements reported in both extracts, in one row.

    A movement is compared by the digest of its columns, so only 32 bytes of it are
    kept and shuffled, once. The rows of the two extracts meet in one group per movement,
    which tells in which of them it appears; rows of any other extract are grouped with
    their own copies only. Copies are combined before the shuffle, so a row copied a
    million times costs one row per task.
    """
    in_first, in_second = (F.col("archivo").eqNullSafe(name) for name in extracts)
    elsewhere = ~(in_first | in_second)
    movement = [F.col(c) for c in FLIGHT_MOVES_COLUMNS if c != "archivo"]
    groups = raw.groupBy(text_digest(*movement, elsewhere, F.when(elsewhere, F.col("archivo"))).alias("movement")).agg(
        F.count(F.lit(1)).alias("copies"), F.bit_or(F.when(in_first, 1).when(in_second, 2).otherwise(0)).alias("extracts")
    )
    # A group holds one distinct row, or two when both extracts (1 and 2, together 3) report the movement.
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("extracts") == 3).cast("bigint").alias("cross_extract"),
    ).select(
        "rows",
        (F.col("groups") + F.col("cross_extract")).alias("distinct_rows"),
        (F.col("rows") - F.col("groups") - F.col("cross_extract")).alias("repeated_rows"),
        "cross_extract",
    )


FLIGHT_DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT fecha, hora_utc, clase_vuelo, clasificacion_vuelo, tipo_movimiento, aeropuerto, origen_destino,
                  aerolinea_nombre, aeronave, pasajeros, calidad_dato, archivo, COUNT(*) AS n
           FROM flight_moves GROUP BY ALL),
 m AS (SELECT SUM(n) AS rows, COUNT(*) AS distinct_rows,
         bool_or(archivo = 'informe_2021.csv') AS a, bool_or(archivo = 'informe_202206.csv') AS b
       FROM d GROUP BY fecha, hora_utc, clase_vuelo, clasificacion_vuelo, tipo_movimiento, aeropuerto, origen_destino,
                aerolinea_nombre, aeronave, pasajeros, calidad_dato)
SELECT CAST(COALESCE(SUM(rows), 0) AS BIGINT) AS rows, CAST(COALESCE(SUM(distinct_rows), 0) AS BIGINT) AS distinct_rows,
  CAST(COALESCE(SUM(rows), 0) - COALESCE(SUM(distinct_rows), 0) AS BIGINT) AS repeated_rows,
  CAST(COUNT(*) FILTER (WHERE a AND b) AS BIGINT) AS cross_extract
FROM m
"""


def airline_name_variants(raw: DataFrame) -> DataFrame:
    """Airline groups (trimmed, upper-cased) written in at least two raw spellings."""
    named = exclude_placeholders(raw, "aerolinea_nombre", AIRLINE_PLACEHOLDERS)
    groups = named.groupBy(normalise_code(F.col("aerolinea_nombre")).alias("aerolinea")).agg(
        F.count_distinct("aerolinea_nombre").alias("spellings"), F.count(F.lit(1)).alias("rows")
    )
    return groups.where(F.col("spellings") >= 2)


AIRLINE_NAME_VARIANTS_SQL = """
SELECT upper(trim(aerolinea_nombre)) AS aerolinea, COUNT(DISTINCT aerolinea_nombre) AS spellings, COUNT(*) AS rows
FROM flight_moves
WHERE aerolinea_nombre IS NOT NULL AND trim(aerolinea_nombre) NOT IN ('', '0', 'N/A', 'NULL')
GROUP BY 1 HAVING COUNT(DISTINCT aerolinea_nombre) >= 2
"""


def profile_text_columns(raw: DataFrame, tokens: Sequence[str] = FLIGHT_PLACEHOLDERS) -> DataFrame:
    """Per text column: NULLs, blank values, placeholder tokens and distinct non-NULL values.

    The table is unpivoted to (column, value) pairs and collapsed to distinct
    pairs with counts before the shuffle; every measure then comes from that
    much smaller table, in one pass over the data.
    """
    cols = list(raw.columns)
    pairs = raw.select([quoted(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value"
    )
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("copies"))
    trimmed = F.trim(F.col("value"))
    return counted.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(trimmed == "", F.col("copies")).otherwise(0)).cast("bigint").alias("blanks"),
        F.sum(F.when(trimmed.isin(list(tokens)), F.col("copies")).otherwise(0)).cast("bigint").alias("placeholders"),
        F.count("value").alias("distinct_values"),
    )


def _profile_flight_columns_sql() -> str:
    parts = []
    for c in FLIGHT_MOVES_COLUMNS:
        parts.append(
            f"""SELECT '{c}' AS column_name,
  CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
  CAST(COUNT(*) FILTER (WHERE trim({c}) = '') AS BIGINT) AS blanks,
  CAST(COUNT(*) FILTER (WHERE trim({c}) IN ('0', 'N/A', 'NULL', 's/d')) AS BIGINT) AS placeholders,
  COUNT(DISTINCT {c}) AS distinct_values
FROM flight_moves"""
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_FLIGHT_COLUMNS_SQL = _profile_flight_columns_sql()


def audit_loaded_files(raw: DataFrame, expected: Sequence[str] = EXPECTED_EXTRACTS) -> DataFrame:
    """Rows loaded per extract file; fails at once when an expected file has no rows.

    The check runs before the result is returned, so no later use of it can skip the
    check; it reads the file-name column only.
    """
    counts = raw.groupBy("archivo").agg(F.count(F.lit(1)).alias("rows"))
    present = {r["archivo"] for r in counts.where(F.col("archivo").isin(list(expected))).select("archivo").collect()}
    if missing := sorted(set(expected) - present):
        raise FileNotFoundError(f"expected extracts have no rows: {', '.join(missing)}")
    return counts


AUDIT_LOADED_FILES_SQL = "SELECT archivo, COUNT(*) AS rows FROM flight_moves GROUP BY archivo"
