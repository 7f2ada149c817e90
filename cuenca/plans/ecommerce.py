"""Web-store hits: the revenue reporting table, traffic questions and profiles.

A visit is a ``(fullVisitorId, visitId)`` pair and its session totals repeat on
every hit, so visit-level measures are computed per visit first (with map-side
combining) and only then per channel, country or day. That keeps each visit's
revenue counted once, and a crawler with thousands of long visits never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuenca.functions.codes import ACTION_LABELS, concat_key, label_codes
from cuenca.functions.numbers import micros_to_decimal
from cuenca.operators import profile
from cuenca.operators.aggregate import top_k
from cuenca.operators.clean import quoted
from cuenca.operators.learn import fit_and_score
from cuenca.sources.tables import WEB_HITS_COLUMNS
from cuenca.sources.workspace import ensure_checkpoint_dir

# Columns known to be empty in the source export; the revenue table drops them.
EMPTY_ITEM_COLUMNS = ("itemQuantity", "itemRevenue")
# The day stored as its own table for exploration.
SNAPSHOT_DAY = "20170801"
# A visit: the visitor id together with the visit start id.
VISIT_KEY = ("fullVisitorId", "visitId")


def snapshot_day(hits: DataFrame, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Every hit whose date text equals ``day``; pushes down to the Parquet reader."""
    return hits.where(F.col("date") == day)


SNAPSHOT_HITS_DAY_SQL = "SELECT * FROM web_hits WHERE date = '20170801'"


def curate_revenue(hits: DataFrame) -> DataFrame:
    """The revenue reporting table: distinct ``PAGE`` hits with revenue, with a visit id,
    an action label and revenue in currency units.

    The row filter runs before deduplication (identical rows share type and
    revenue, so the result is the same) and shrinks the deduplication shuffle to
    the revenue hits. Two different hits of one visit both stay.
    """
    kept = [c for c in hits.columns if c not in EMPTY_ITEM_COLUMNS]
    rows = hits.where((F.col("type") == "PAGE") & F.col("totalTransactionRevenue").isNotNull()).select(kept)
    return rows.dropDuplicates().withColumns(
        {
            "unique_session_id": concat_key(F.col("fullVisitorId"), F.col("visitId")),
            "eCommerceAction_label": label_codes(F.col("eCommerceAction_type")),
            "totalTransactionRevenue1": micros_to_decimal(F.col("totalTransactionRevenue")),
        }
    )


_KEPT_SQL = ", ".join(c for c in WEB_HITS_COLUMNS if c not in EMPTY_ITEM_COLUMNS)
_LABEL_SQL = "CASE eCommerceAction_type " + " ".join(
    f"WHEN '{code}' THEN '{label}'" for code, label in ACTION_LABELS.items()
) + " END"

CURATE_REVENUE_SQL = f"""
SELECT *, fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS unique_session_id,
  {_LABEL_SQL} AS eCommerceAction_label,
  CAST(CAST(totalTransactionRevenue AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(19, 6)) AS totalTransactionRevenue1
FROM (SELECT DISTINCT {_KEPT_SQL} FROM web_hits WHERE type = 'PAGE' AND totalTransactionRevenue IS NOT NULL) t
"""


# --------------------------------------------------------------------------- raw traffic questions


def top_values(hits: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col`` with their row counts; ties by value."""
    counts = hits.where(quoted(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("hits"))
    return top_k(counts, "hits", k, ties=[col])


def _top_sql(col: str, k: int) -> str:
    return (
        f"SELECT {col}, COUNT(*) AS hits FROM web_hits WHERE {col} IS NOT NULL GROUP BY 1 "
        f"ORDER BY hits DESC, {col} ASC LIMIT {k}"
    )


TOP_CHANNEL_SQL = _top_sql("channelGrouping", 1)
TOP_COUNTRIES_SQL = _top_sql("country", 3)
TOP_PRODUCTS_SQL = _top_sql("v2ProductName", 10)
TOP_CATEGORIES_SQL = _top_sql("v2ProductCategory", 3)


def conversion_rate(hits: DataFrame) -> DataFrame:
    """Share of rows carrying a transaction id; NULL on an empty table."""
    return hits.agg(
        F.try_divide(F.count("transactionId").cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "conversion_rate"
        )
    )


CONVERSION_RATE_SQL = """
SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE CAST(COUNT(transactionId) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) END
  AS conversion_rate FROM web_hits
"""


def action_distribution(hits: DataFrame) -> DataFrame:
    """Rows per action code (NULL is a group) with the code's label."""
    counts = hits.groupBy("eCommerceAction_type").agg(F.count(F.lit(1)).alias("hits"))
    return counts.select(
        "eCommerceAction_type", label_codes(F.col("eCommerceAction_type")).alias("eCommerceAction_label"), "hits"
    )


ACTION_DISTRIBUTION_SQL = f"""
SELECT eCommerceAction_type, {_LABEL_SQL} AS eCommerceAction_label, COUNT(*) AS hits
FROM web_hits GROUP BY eCommerceAction_type
"""


def distinct_action_codes(hits: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL action codes."""
    return hits.agg(F.count_distinct("eCommerceAction_type").alias("distinct_codes"))


DISTINCT_ACTION_CODES_SQL = "SELECT COUNT(DISTINCT eCommerceAction_type) AS distinct_codes FROM web_hits"


def approx_distinct_visitors(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per country (HyperLogLog++, ``rsd`` relative error) and exact rows."""
    return hits.groupBy("country").agg(
        F.approx_count_distinct("fullVisitorId", rsd).cast("double").alias("visitors"),
        F.count(F.lit(1)).alias("rows"),
    )


# --------------------------------------------------------------------------- visit-level questions


def visit_revenue(hits: DataFrame, by: str) -> DataFrame:
    """One row per (``by``, visit) with the visit's revenue (largest on any of its rows)."""
    return (
        hits.where(F.col("visitId").isNotNull())
        .groupBy(by, *VISIT_KEY)
        .agg(F.max("totalTransactionRevenue").alias("revenue_micros"))
    )


def summarise_visits(visits: DataFrame, by: str) -> DataFrame:
    """Visits, buying visits and revenue per ``by`` from one row per visit (``revenue_micros``)."""
    return (
        visits.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count("revenue_micros").alias("buying_visits"),
            F.sum(F.col("revenue_micros").cast("decimal(38,0)")).alias("revenue_micros"),
        )
        .withColumn("revenue", micros_to_decimal(F.col("revenue_micros")))
        .drop("revenue_micros")
    )


def with_conversion(summary: DataFrame) -> DataFrame:
    """Add ``conversion``: buying visits over visits."""
    return summary.withColumn("conversion", F.col("buying_visits").cast("double") / F.col("visits").cast("double"))


def revenue_by(hits: DataFrame, by: str) -> DataFrame:
    """Visits, buying visits and revenue (each visit once) per value of ``by``."""
    return summarise_visits(visit_revenue(hits, by), by)


def revenue_by_channel(hits: DataFrame) -> DataFrame:
    """Visits, buying visits, revenue and visit conversion per traffic channel."""
    return with_conversion(revenue_by(hits, "channelGrouping"))


def _revenue_by_sql(by: str, conversion: bool) -> str:
    conv = ", CAST(COUNT(rev) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS conversion" if conversion else ""
    return f"""
SELECT {by}, COUNT(*) AS visits, COUNT(rev) AS buying_visits,
  CAST(CAST(SUM(rev) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(19, 6)) AS revenue{conv}
FROM (SELECT {by}, fullVisitorId, visitId, MAX(totalTransactionRevenue) AS rev FROM web_hits
      WHERE visitId IS NOT NULL GROUP BY 1, 2, 3) v
GROUP BY 1
"""


REVENUE_BY_CHANNEL_SQL = _revenue_by_sql("channelGrouping", True)


def revenue_by_country(hits: DataFrame) -> DataFrame:
    """Visits, buying visits and revenue per country, each visit's revenue once."""
    return revenue_by(hits, "country")


REVENUE_BY_COUNTRY_SQL = _revenue_by_sql("country", False)


def session_summary(hits: DataFrame) -> DataFrame:
    """One row per visit: distinct hits, page hits, first date, page views, time on site,
    revenue and whether it bought."""
    distinct = hits.where(F.col("visitId").isNotNull()).dropDuplicates()
    return distinct.groupBy(*VISIT_KEY).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("type") == "PAGE").cast("bigint").alias("page_hits"),
        F.min("date").alias("date"),
        F.max("pageviews").alias("pageviews"),
        F.max("timeOnSite").alias("time_on_site"),
        micros_to_decimal(F.max("totalTransactionRevenue")).alias("revenue"),
        F.bool_or(F.col("transactionId").isNotNull()).alias("converted"),
    )


SESSION_SUMMARY_SQL = """
SELECT fullVisitorId, visitId, COUNT(*) AS hits, CAST(COUNT(*) FILTER (WHERE type = 'PAGE') AS BIGINT) AS page_hits,
  MIN(date) AS date, MAX(pageviews) AS pageviews, MAX(timeOnSite) AS time_on_site,
  CAST(CAST(MAX(totalTransactionRevenue) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(19, 6)) AS revenue,
  bool_or(transactionId IS NOT NULL) AS converted
FROM (SELECT DISTINCT * FROM web_hits WHERE visitId IS NOT NULL) d
GROUP BY 1, 2
"""


def funnel_by_action(hits: DataFrame) -> DataFrame:
    """Per action code: distinct visits reaching it and rows carrying it."""
    rows = hits.where(F.col("visitId").isNotNull() & F.col("eCommerceAction_type").isNotNull())
    per_visit = rows.groupBy("eCommerceAction_type", *VISIT_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_visit.groupBy("eCommerceAction_type").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("n").cast("bigint").alias("hits")
    )


FUNNEL_BY_ACTION_SQL = """
SELECT eCommerceAction_type, COUNT(DISTINCT (fullVisitorId, visitId)) AS visits, COUNT(*) AS hits
FROM web_hits WHERE visitId IS NOT NULL AND eCommerceAction_type IS NOT NULL GROUP BY 1
"""


def channel_funnel(hits: DataFrame) -> DataFrame:
    """Per channel and action code: visits with that code and their share of the channel's visits."""
    rows = hits.where(F.col("visitId").isNotNull())
    visit = ["channelGrouping", *VISIT_KEY]
    reached = rows.groupBy(*visit, "eCommerceAction_type").agg(F.lit(1).alias("n"))
    reached = reached.groupBy("channelGrouping", "eCommerceAction_type").agg(F.count("n").alias("visits"))
    every = rows.select(*visit).distinct().groupBy("channelGrouping").agg(F.count(F.lit(1)).alias("all_visits"))
    return reached.join(every, "channelGrouping").select(
        "channelGrouping", "eCommerceAction_type", "visits", (F.col("visits") / F.col("all_visits")).alias("share")
    )


CHANNEL_FUNNEL_SQL = """
WITH h AS (SELECT * FROM web_hits WHERE visitId IS NOT NULL),
 every AS (SELECT channelGrouping, COUNT(DISTINCT (fullVisitorId, visitId)) AS n FROM h GROUP BY 1)
SELECT channelGrouping, eCommerceAction_type, COUNT(DISTINCT (fullVisitorId, visitId)) AS visits,
  CAST(COUNT(DISTINCT (fullVisitorId, visitId)) AS DOUBLE) / any_value(n) AS share
FROM h JOIN every USING (channelGrouping) GROUP BY 1, 2
"""


def product_revenue(hits: DataFrame) -> DataFrame:
    """Per SKU, over distinct purchase hits: purchases, units and product revenue in currency units."""
    purchases = hits.where(F.col("transactionId").isNotNull()).dropDuplicates()
    return purchases.groupBy("productSKU").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("productQuantity").cast("bigint").alias("units"),
        micros_to_decimal(F.sum(F.col("productRevenue").cast("decimal(38,0)"))).alias("revenue"),
    )


PRODUCT_REVENUE_SQL = """
SELECT productSKU, COUNT(*) AS purchases, CAST(SUM(productQuantity) AS BIGINT) AS units,
  CAST(CAST(SUM(productRevenue) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(19, 6)) AS revenue
FROM (SELECT DISTINCT * FROM web_hits WHERE transactionId IS NOT NULL) d GROUP BY 1
"""


def hits_by_day(hits: DataFrame) -> DataFrame:
    """Daily hits, visits, visitors and buying visits.

    Three nested aggregations (visit, visitor, day), each combined map-side,
    replace three distinct counts that Spark would otherwise plan by
    triplicating every row.
    """
    per_visit = hits.groupBy("date", *VISIT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.col("transactionId").isNotNull()).alias("bought")
    )
    per_visitor = per_visit.groupBy("date", "fullVisitorId").agg(
        F.sum("n").alias("n"),
        F.count("visitId").alias("visits"),
        F.count_if(F.col("visitId").isNotNull() & F.col("bought")).alias("buying"),
    )
    return per_visitor.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("hits"),
        F.sum("visits").cast("bigint").alias("visits"),
        F.count("fullVisitorId").alias("visitors"),
        F.sum("buying").cast("bigint").alias("buying_visits"),
    )


HITS_BY_DAY_SQL = """
SELECT date, COUNT(*) AS hits,
  COUNT(DISTINCT CASE WHEN visitId IS NOT NULL THEN (fullVisitorId, visitId) END) AS visits,
  COUNT(DISTINCT fullVisitorId) AS visitors,
  COUNT(DISTINCT CASE WHEN visitId IS NOT NULL AND transactionId IS NOT NULL THEN (fullVisitorId, visitId) END) AS buying_visits
FROM web_hits GROUP BY 1
"""


# --------------------------------------------------------------------------- profiles of the raw hits

# Raw hit columns compared as text in the range profile.
RANGE_TEXT_COLUMNS = ("date",)
HISTOGRAM = ("sessionQualityDim", 0, 100, 10)
DOMAIN_COLUMN = "type"
SAMPLE_FRACTION = 0.2


def sample_key(hits: DataFrame) -> Column:
    """Key text of a hit: visitor id, visit id (empty when NULL) and time, joined by '-'."""
    return F.concat(
        F.col("fullVisitorId"),
        F.lit("-"),
        F.coalesce(F.col("visitId").cast("string"), F.lit("")),
        F.lit("-"),
        F.col("time").cast("string"),
    )


def profile_sample(hits: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """A reproducible subset of about ``fraction`` of the hits (hash of the hit key)."""
    return profile.hashed_sample(hits, sample_key(hits), fraction)


PROFILE_SAMPLE_SQL = """
SELECT * FROM web_hits
WHERE CAST(('0x' || substr(md5(fullVisitorId || '-' || coalesce(CAST(visitId AS VARCHAR), '') || '-' || CAST(time AS VARCHAR)), 1, 8)) AS UBIGINT)
      < 0.2 * 4294967296
"""

PROFILE_SHAPE_SQL = "SELECT COUNT(*) AS rows, CAST(29 AS INTEGER) AS columns FROM web_hits"

PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
  CASE WHEN COUNT(*) = 0 THEN NULL ELSE CAST(COUNT(*) FILTER (WHERE "{c}" IS NULL) AS DOUBLE) / COUNT(*) END AS null_fraction,
  (COUNT(*) > 0 AND COUNT("{c}") = 0) AS all_null FROM web_hits"""
    for c in WEB_HITS_COLUMNS
)

PROFILE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN sessionQualityDim < 0 THEN 0 WHEN sessionQualityDim >= 100 THEN 11
            ELSE (sessionQualityDim - 0) * 10 // (100 - 0) + 1 END AS BIGINT) AS bucket, COUNT(*) AS hits
FROM web_hits WHERE sessionQualityDim IS NOT NULL GROUP BY 1
"""

PROFILE_TYPE_MISMATCH_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE ok) AS BIGINT) AS valid,
  CAST(COUNT(*) FILTER (WHERE productSKU IS NOT NULL AND NOT ok) AS BIGINT) AS mismatched,
  CAST(COUNT(*) FILTER (WHERE productSKU IS NULL) AS BIGINT) AS missing
FROM (
  SELECT productSKU,
    coalesce(regexp_full_match(trim(productSKU), '[+-]?[0-9]+')
             AND TRY_CAST(trim(productSKU) AS BIGINT) IS NOT NULL, false) AS ok
  FROM web_hits) t
"""

PROFILE_DOMAIN_SQL = "SELECT DISTINCT CAST(type AS VARCHAR) AS value FROM web_hits"

PROFILE_DUPLICATES_SQL = """
SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
  CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS repeated_rows
FROM (SELECT COUNT(*) AS n FROM web_hits GROUP BY {cols}) t
""".format(cols=", ".join(WEB_HITS_COLUMNS))


# --------------------------------------------------------------------------- purchase propensity

# Visit features the propensity model may use.
PROPENSITY_CATEGORICAL = ("channelGrouping", "country")
PROPENSITY_NUMERIC = ("pageviews", "timeOnSite", "sessionQualityDim", "hits")


def visit_features(hits: DataFrame) -> DataFrame:
    """One row per visit: allowed features and ``label`` (some hit carries a transaction id)."""
    return (
        hits.where(F.col("visitId").isNotNull())
        .groupBy(*VISIT_KEY)
        .agg(
            F.max("channelGrouping").alias("channelGrouping"),
            F.max("country").alias("country"),
            F.max("pageviews").alias("pageviews"),
            F.max("timeOnSite").alias("timeOnSite"),
            F.max("sessionQualityDim").alias("sessionQualityDim"),
            F.count(F.lit(1)).alias("hits"),
            F.bool_or(F.col("transactionId").isNotNull()).alias("label"),
        )
    )


def purchase_propensity(hits: DataFrame) -> DataFrame:
    """Train on visits with even ``visitId``, return held-out odd visits with buy probability.

    The visit features are checkpointed once (model fitting passes over them
    several times), so the hits are aggregated a single time.
    """
    ensure_checkpoint_dir(hits.sparkSession)
    visits = visit_features(hits).checkpoint()
    train = visits.where(F.col("visitId") % 2 == 0)
    held_out = visits.where(F.col("visitId") % 2 != 0)
    scored = fit_and_score(train, held_out, "label", PROPENSITY_CATEGORICAL, PROPENSITY_NUMERIC)
    return scored.select("fullVisitorId", "visitId", "label", "probability")


def _profile_ranges_sql() -> str:
    numeric = [
        "time", "totalTransactionRevenue", "transactions", "timeOnSite", "pageviews", "sessionQualityDim",
        "visitId", "productQuantity", "productPrice", "productRevenue", "itemQuantity", "itemRevenue",
        "eCommerceAction_step",
    ]
    parts = [
        f"""SELECT '{c}' AS column_name, CAST(MIN("{c}") AS VARCHAR) AS min_value, CAST(MAX("{c}") AS VARCHAR) AS max_value FROM web_hits"""
        for c in [*numeric, *RANGE_TEXT_COLUMNS]
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_RANGES_SQL = _profile_ranges_sql()


def _profile_modes_sql() -> str:
    parts = []
    for c in WEB_HITS_COLUMNS:
        best = f"""(SELECT "{c}" AS v, COUNT(*) AS n FROM web_hits WHERE "{c}" IS NOT NULL GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)"""
        parts.append(
            f"""SELECT '{c}' AS column_name, (SELECT CAST(v AS VARCHAR) FROM {best}) AS mode_value,
  COALESCE((SELECT n FROM {best}), 0) AS mode_count"""
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_MODES_SQL = _profile_modes_sql()
