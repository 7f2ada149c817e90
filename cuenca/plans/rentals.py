"""Car-rental listings: curation and the questions asked of them.

One curated row is one listed vehicle, counted as one rental. The state lookup is
a small reference list joined by name, ignoring case; it is broadcast only after
its size is proven, so the join never shuffles the listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cuenca.functions.numbers import lenient_int, read_number, round_half_up_int
from cuenca.operators.aggregate import bottom_k, count_by, share_of_total, top_k
from cuenca.operators.clean import conform_schema, exclude_value_ci, first_present, quoted, require, sanitize_headers
from cuenca.operators.relate import canonicalize, sized_broadcast

# Columns and types of the curated rentals table, in order.
RENTALS_SCHEMA = StructType(
    [
        StructField("fuel_type", StringType()),
        StructField("rating", IntegerType()),
        StructField("renter_trips_taken", IntegerType()),
        StructField("review_count", IntegerType()),
        StructField("city", StringType()),
        StructField("state_name", StringType()),
        StructField("owner_id", IntegerType()),
        StructField("rate_daily", IntegerType()),
        StructField("make", StringType()),
        StructField("model", StringType()),
        StructField("year", IntegerType()),
    ]
)
# Integer columns read with the lenient rule (integer part of a decimal text).
LENIENT_INT_COLUMNS = ("renter_trips_taken", "review_count", "owner_id", "rate_daily", "year")
# Candidate headers of the listing's state, and of the lookup's state name, in order of preference.
LISTING_STATE_HEADERS = ("state_name", "state")
LOOKUP_NAME_HEADERS = ("name", "label_en")
# Fuel types counted as "eco" (lower case) and the state excluded from the analysis.
ECO_FUELS = ("hybrid", "electric")
EXCLUDED_STATE = "texas"


def listing_state(listings: DataFrame) -> Column:
    """The listing's state column (``state_name``, else ``state``); without either the job fails."""
    return first_present(listings, LISTING_STATE_HEADERS, required=True, what="rental listings")


def lookup_names(states: DataFrame) -> DataFrame:
    """Trimmed, non-NULL state names of the lookup (``name``, else ``label_en``, else none)."""
    name = first_present(states, LOOKUP_NAME_HEADERS, required=False, what="state lookup")
    return states.select(F.trim(name).alias("canonical")).where(F.col("canonical").isNotNull())


def curate_rentals(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Typed rentals: fixed headers, trimmed text, rounded required rating, lower-case fuel,
    canonical state names (a listing pairs with every lookup row of its state, ignoring case),
    Texas and state-less rows excluded."""
    clean = sanitize_headers(listings)
    state = listing_state(clean)
    trimmed = clean.select(
        *[F.trim(quoted(c)).alias(c) for c in RENTALS_SCHEMA.fieldNames() if c != "state_name" and c in clean.columns],
        F.trim(state).alias("state_name"),
    )
    rated = require(trimmed.withColumn("rating", round_half_up_int(F.col("rating"))), "rating")
    with_state = canonicalize(rated, lookup_names(states), "state_name", "canonical")
    kept = exclude_value_ci(require(with_state, "state_name"), "state_name", EXCLUDED_STATE)
    return conform_schema(kept.withColumn("fuel_type", F.lower("fuel_type")), RENTALS_SCHEMA, lenient_int)


_LENIENT_SQL = r"""CASE WHEN regexp_full_match({c}, '[+-]?\.[0-9]*') THEN 0
  WHEN regexp_full_match({c}, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"""
_NUMBER_SQL = r"regexp_full_match({c}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _curated_rentals_sql() -> str:
    ints = {c: _LENIENT_SQL.format(c=f"trim({c})") for c in LENIENT_INT_COLUMNS}
    number_ok = _NUMBER_SQL.format(c="trim(rating)")
    return f"""
SELECT fuel_type, rating, renter_trips_taken, review_count, city, state_name, owner_id, rate_daily, make, model, year
FROM (
  SELECT lower(trim(l.fuel_type)) AS fuel_type,
    CASE WHEN {number_ok} THEN TRY_CAST(round(TRY_CAST(trim(l.rating) AS DOUBLE)) AS INTEGER) END AS rating,
    {ints['renter_trips_taken']} AS renter_trips_taken,
    {ints['review_count']} AS review_count,
    trim(l.city) AS city,
    coalesce(s.canonical, trim(l.state_name)) AS state_name,
    {ints['owner_id']} AS owner_id,
    {ints['rate_daily']} AS rate_daily,
    trim(l.make) AS make, trim(l.model) AS model,
    {ints['year']} AS year
  FROM rental_listings l
  LEFT JOIN (SELECT trim(name) AS canonical FROM state_lookup WHERE name IS NOT NULL) s
    ON lower(trim(l.state_name)) = lower(s.canonical)
) t
WHERE rating IS NOT NULL AND state_name IS NOT NULL AND lower(state_name) <> 'texas'
"""


CURATED_RENTALS_SQL = _curated_rentals_sql()


def with_rentals(sql: str) -> str:
    """Prefix a reference query with the curated rentals as a CTE named ``rentals``."""
    return f"WITH rentals AS ({CURATED_RENTALS_SQL})\n{sql}"


def is_eco(rentals: DataFrame) -> Column:
    """Hybrid or electric (fuel already lower-cased)."""
    return F.col("fuel_type").isin(list(ECO_FUELS))


# --------------------------------------------------------------------------- published questions


def eco_rentals(rentals: DataFrame, min_rating: int = 4) -> DataFrame:
    """Rentals of hybrid or electric vehicles rated at least ``min_rating`` (after rounding)."""
    return rentals.where(is_eco(rentals) & (F.col("rating") >= min_rating)).agg(
        F.count(F.lit(1)).alias("rentals")
    )


ECO_RENTALS_SQL = with_rentals(
    "SELECT COUNT(*) AS rentals FROM rentals WHERE fuel_type IN ('hybrid', 'electric') AND rating >= 4"
)


def fewest_rentals_states(rentals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with fewest rentals among states with any; ties by name."""
    return bottom_k(count_by(rentals, "state_name", out="rentals"), "rentals", k, ties=["state_name"])


FEWEST_RENTALS_STATES_SQL = with_rentals(
    """SELECT state_name, COUNT(*) AS rentals FROM rentals GROUP BY 1
ORDER BY rentals ASC, state_name ASC NULLS LAST LIMIT 5"""
)


def top_models(rentals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rented (make, model) pairs; ties by make then model, NULLs last."""
    return top_k(count_by(rentals, "make", "model", out="rentals"), "rentals", k, ties=["make", "model"])


TOP_MODELS_SQL = with_rentals(
    """SELECT make, model, COUNT(*) AS rentals FROM rentals GROUP BY 1, 2
ORDER BY rentals DESC, make ASC NULLS LAST, model ASC NULLS LAST LIMIT 10"""
)


def rentals_by_model_year(rentals: DataFrame, low: int = 2010, high: int = 2015) -> DataFrame:
    """Rentals per vehicle model year within ``[low, high]``."""
    return (
        rentals.where(F.col("year").between(low, high))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )


RENTALS_BY_MODEL_YEAR_SQL = with_rentals(
    "SELECT year, COUNT(*) AS rentals FROM rentals WHERE year BETWEEN 2010 AND 2015 GROUP BY 1"
)


def top_eco_cities(rentals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with most hybrid or electric rentals; ties by city, NULL last."""
    counts = rentals.where(is_eco(rentals)).groupBy("city").agg(F.count(F.lit(1)).alias("rentals"))
    return top_k(counts, "rentals", k, ties=["city"])


TOP_ECO_CITIES_SQL = with_rentals(
    """SELECT city, COUNT(*) AS rentals FROM rentals WHERE fuel_type IN ('hybrid', 'electric') GROUP BY 1
ORDER BY rentals DESC, city ASC NULLS LAST LIMIT 5"""
)


def avg_reviews_by_fuel(rentals: DataFrame) -> DataFrame:
    """Mean review count per fuel type (NULL and empty fuel are groups of their own)."""
    return rentals.groupBy("fuel_type").agg(F.avg("review_count").alias("avg_reviews"))


AVG_REVIEWS_BY_FUEL_SQL = with_rentals(
    "SELECT fuel_type, AVG(review_count) AS avg_reviews FROM rentals GROUP BY 1"
)


# --------------------------------------------------------------------------- reported findings


def eco_fuel_breakdown(rentals: DataFrame, min_rating: int = 4) -> DataFrame:
    """Eco rentals per fuel type, their mean rating, and their share of all curated rentals.

    One aggregation counts eco rows per fuel and all rows per fuel; the total of
    all rows is then summed over that small grouped result.
    """
    eco = is_eco(rentals) & (F.col("rating") >= min_rating)
    per_fuel = rentals.groupBy("fuel_type").agg(
        F.count_if(eco).cast("bigint").alias("rentals"),
        F.avg(F.when(eco, F.col("rating"))).alias("avg_rating"),
        F.count(F.lit(1)).alias("all_rows"),
    )
    total = per_fuel.select(F.sum("all_rows")).scalar()
    return per_fuel.where(F.col("rentals") > 0).select(
        "fuel_type", "rentals", "avg_rating", (F.col("rentals") / total.cast("double")).alias("share")
    )


ECO_FUEL_BREAKDOWN_SQL = with_rentals(
    """SELECT fuel_type, COUNT(*) AS rentals, AVG(rating) AS avg_rating,
  CAST(COUNT(*) AS DOUBLE) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM rentals) AS share
FROM rentals WHERE fuel_type IN ('hybrid', 'electric') AND rating >= 4 GROUP BY 1"""
)


def make_share_of_top_models(rentals: DataFrame, k: int = 10) -> DataFrame:
    """Each make's share of the rentals of the ``k`` most rented models."""
    per_make = top_models(rentals, k).groupBy("make").agg(F.sum("rentals").cast("bigint").alias("rentals"))
    return share_of_total(per_make, "rentals")


MAKE_SHARE_OF_TOP_MODELS_SQL = with_rentals(
    """, top AS (SELECT make, model, COUNT(*) AS rentals FROM rentals GROUP BY 1, 2
             ORDER BY rentals DESC, make ASC NULLS LAST, model ASC NULLS LAST LIMIT 10)
SELECT make, CAST(SUM(rentals) AS BIGINT) AS rentals,
  CAST(SUM(rentals) AS DOUBLE) / CAST((SELECT SUM(rentals) FROM top) AS DOUBLE) AS share
FROM top GROUP BY 1"""
)


def unmatched_rental_states(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Trimmed raw state values that no lookup name matches (ignoring case), with listing counts."""
    clean = sanitize_headers(listings)
    state = F.trim(listing_state(clean)).alias("state")
    names = sized_broadcast(lookup_names(states).select(F.lower("canonical").alias("key")).distinct())
    raw_states = clean.select(state).where(F.col("state").isNotNull())
    unmatched = raw_states.join(names, F.lower(F.col("state")) == F.col("key"), "left_anti")
    return unmatched.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))


UNMATCHED_RENTAL_STATES_SQL = """
SELECT trim(state_name) AS state, COUNT(*) AS rows FROM rental_listings l
WHERE state_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM state_lookup s WHERE s.name IS NOT NULL AND lower(trim(s.name)) = lower(trim(l.state_name)))
GROUP BY 1
"""


def avg_rating_by_make(rentals: DataFrame) -> DataFrame:
    """Rentals and mean rounded rating per make."""
    return rentals.groupBy("make").agg(F.count(F.lit(1)).alias("rentals"), F.avg("rating").alias("avg_rating"))


AVG_RATING_BY_MAKE_SQL = with_rentals(
    "SELECT make, COUNT(*) AS rentals, AVG(rating) AS avg_rating FROM rentals GROUP BY 1"
)


def top_owners(rentals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` owners with most rentals and how many distinct cities they serve.

    The distinct-city count is planned as two aggregations (owner and city, then
    owner), each combined map-side, so a fleet owner with a large share of the
    listings does not land whole in one task.
    """
    per_owner = rentals.where(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_distinct("city").alias("cities")
    )
    return top_k(per_owner, "rentals", k, ties=["owner_id"])


TOP_OWNERS_SQL = with_rentals(
    """SELECT owner_id, COUNT(*) AS rentals, COUNT(DISTINCT city) AS cities FROM rentals
WHERE owner_id IS NOT NULL GROUP BY 1 ORDER BY rentals DESC, owner_id ASC LIMIT 10"""
)


def daily_rate_by_state(rentals: DataFrame) -> DataFrame:
    """Rentals, mean and largest daily rate per state."""
    return rentals.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.avg("rate_daily").alias("avg_rate_daily"),
        F.max("rate_daily").alias("max_rate_daily"),
    )


DAILY_RATE_BY_STATE_SQL = with_rentals(
    """SELECT state_name, COUNT(*) AS rentals, AVG(rate_daily) AS avg_rate_daily, MAX(rate_daily) AS max_rate_daily
FROM rentals GROUP BY 1"""
)


# Raw numeric columns checked by the quality report, in report order.
QUALITY_COLUMNS = ("rating", "renter_trips_taken", "review_count", "owner_id", "rate_daily", "year")


def rental_quality_report(listings: DataFrame) -> DataFrame:
    """Per raw numeric column: missing, unreadable and valid values under the curation's rules."""
    aggs = []
    for c in QUALITY_COLUMNS:
        t = F.trim(quoted(c))
        missing = t.isNull() | (t == "")
        parsed = read_number(t) if c == "rating" else lenient_int(t)
        aggs += [
            F.count_if(missing).cast("bigint").alias(f"{c}__missing"),
            F.count_if(~missing & parsed.isNull()).cast("bigint").alias(f"{c}__invalid"),
            F.count_if(~missing & parsed.isNotNull()).cast("bigint").alias(f"{c}__valid"),
        ]
    wide = listings.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__missing").alias("missing"),
            F.col(f"{c}__invalid").alias("invalid"),
            F.col(f"{c}__valid").alias("valid"),
        )
        for c in QUALITY_COLUMNS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _rental_quality_sql() -> str:
    parts = []
    for c in QUALITY_COLUMNS:
        t = f"trim({c})"
        parsed_ok = (
            f"({_NUMBER_SQL.format(c=t)} AND TRY_CAST({t} AS DOUBLE) IS NOT NULL)"
            if c == "rating"
            else f"(({_LENIENT_SQL.format(c=t)}) IS NOT NULL)"
        )
        parts.append(
            f"""SELECT '{c}' AS column_name,
  CAST(COUNT(*) FILTER (WHERE {t} IS NULL OR {t} = '') AS BIGINT) AS missing,
  CAST(COUNT(*) FILTER (WHERE NOT ({t} IS NULL OR {t} = '') AND NOT {parsed_ok}) AS BIGINT) AS invalid,
  CAST(COUNT(*) FILTER (WHERE NOT ({t} IS NULL OR {t} = '') AND {parsed_ok}) AS BIGINT) AS valid
FROM rental_listings"""
        )
    return "\nUNION ALL\n".join(parts)


RENTAL_QUALITY_REPORT_SQL = _rental_quality_sql()


def rental_owner_concentration(rentals: DataFrame) -> DataFrame:
    """Per state: rentals, distinct owners, and the largest owner with its rentals and share.

    Rows without an owner count towards the state's rentals but not as an owner.
    The largest owner has most rentals, ties to the smallest id. Counts per
    (state, owner) are combined map-side, then reduced per state with ``max_by``.
    """
    per_owner = rentals.groupBy("state_name", "owner_id").agg(F.count(F.lit(1)).alias("n"))
    owned = F.col("owner_id").isNotNull()
    return per_owner.groupBy("state_name").agg(
        F.sum("n").alias("rentals"),
        F.count("owner_id").alias("owners"),
        F.max_by(F.col("owner_id"), F.when(owned, F.struct("n", (-F.col("owner_id")).alias("k")))).alias(
            "top_owner_id"
        ),
        F.max(F.when(owned, F.col("n"))).alias("top_owner_rentals"),
    ).select(
        "state_name",
        F.col("rentals").cast("bigint").alias("rentals"),
        "owners",
        "top_owner_id",
        "top_owner_rentals",
        (F.col("top_owner_rentals") / F.col("rentals")).cast("double").alias("top_owner_share"),
    )


RENTAL_OWNER_CONCENTRATION_SQL = with_rentals(
    """, per AS (SELECT state_name, owner_id, COUNT(*) AS n FROM rentals GROUP BY 1, 2),
 ranked AS (SELECT *, row_number() OVER (PARTITION BY state_name ORDER BY n DESC, owner_id ASC) AS r
            FROM per WHERE owner_id IS NOT NULL)
SELECT p.state_name, CAST(SUM(p.n) AS BIGINT) AS rentals, COUNT(p.owner_id) AS owners,
  MAX(t.owner_id) AS top_owner_id, MAX(t.n) AS top_owner_rentals,
  CAST(MAX(t.n) AS DOUBLE) / CAST(SUM(p.n) AS DOUBLE) AS top_owner_share
FROM per p LEFT JOIN (SELECT state_name, owner_id, n FROM ranked WHERE r = 1) t ON p.state_name = t.state_name
GROUP BY p.state_name"""
)
