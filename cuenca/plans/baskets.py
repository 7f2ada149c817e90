"""Products and visits of the web store: what is seen together, left in carts, and which channel brought the buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuenca.functions.numbers import micros_to_decimal

# Distinct products of a visit that are paired in one row; longer visits are split into blocks.
BLOCK = 100
ADDED_TO_CART, PURCHASED = "3", "6"


def _pairs(a_from: str) -> Column:
    """All pairs ``low < high`` of two blocks' products, or within one block when both are the same."""

    def partners(a: Column) -> Column:
        later = F.filter(a_from, lambda b: (b["sku"] > a["sku"]) & ((F.col("i") == F.col("j")) | (a["block"] != b["block"])))
        return F.transform(later, lambda b: F.struct(a["sku"].alias("low"), b["sku"].alias("high")))

    return F.flatten(F.transform(a_from, partners))


def products_seen_together(hits: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each product, the ``k`` others seen in most of its visits, with the share of its visits.

    A visit counts once per pair. Visits with more than ``block`` products are split into
    blocks and every two blocks meet in a row of their own, so the pairs of a crawler's
    endless visit are made by many tasks. Pairs are counted before they are shuffled.
    """
    seen = hits.where(F.col("visitId").isNotNull() & F.col("productSKU").isNotNull())
    seen = seen.select("fullVisitorId", "visitId", F.col("productSKU").alias("sku")).distinct()
    sizes = seen.groupBy("fullVisitorId", "visitId").agg(F.ceil(F.count(F.lit(1)) / block).alias("n_blocks"))
    placed = seen.join(sizes, ["fullVisitorId", "visitId"]).withColumn("block", F.pmod(F.xxhash64("sku"), "n_blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)))
    met = placed.groupBy("fullVisitorId", "visitId", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    pairs = met.agg(F.collect_list(F.struct("sku", "block")).alias("products")).select(F.explode(_pairs("products")).alias("pair"))
    counted = pairs.groupBy("pair.low", "pair.high").agg(F.count(F.lit(1)).alias("visits"))
    both_ways = [F.struct(F.col(a).alias("sku"), F.col(b).alias("other_sku")) for a, b in (("low", "high"), ("high", "low"))]
    best = Window.partitionBy("sku").orderBy(F.desc("visits"), "other_sku")
    top = counted.select(F.explode(F.array(*both_ways)).alias("p"), "visits").select("p.*", "visits").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    total = seen.groupBy("sku").agg(F.count(F.lit(1)).alias("total"))
    return top.join(total, "sku").select(F.col("sku").alias("productSKU"), "other_sku", "visits", (F.col("visits") / F.col("total")).alias("share"))


PRODUCTS_SEEN_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT fullVisitorId, visitId, productSKU AS sku FROM web_hits WHERE visitId IS NOT NULL AND productSKU IS NOT NULL),
 n AS (SELECT sku, COUNT(*) AS total FROM s GROUP BY 1),
 p AS (SELECT a.sku, b.sku AS other_sku, COUNT(*) AS visits FROM s a JOIN s b USING (fullVisitorId, visitId) WHERE a.sku <> b.sku GROUP BY 1, 2)
SELECT sku AS productSKU, other_sku, visits, visits / total AS share FROM p JOIN n USING (sku)
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY visits DESC, other_sku) <= 5
"""


def abandoned_carts(hits: DataFrame) -> DataFrame:
    """Visits that added products to the cart and bought nothing, with the cart's value and the next visit that did buy.

    Prices are reduced per product first, then per visit. A visitor's visits are put in order
    with one row each, so only their number matters, not that of their hits.
    """
    action = F.col("eCommerceAction_type")
    visits = hits.where(F.col("visitId").isNotNull() & action.isin(ADDED_TO_CART, PURCHASED))
    added = F.when(action == ADDED_TO_CART, F.col("productSKU"))
    priced = visits.groupBy("fullVisitorId", "visitId", added.alias("sku")).agg(
        F.max(F.when(action == ADDED_TO_CART, F.col("productPrice"))).alias("price"),
        F.bool_or(action == ADDED_TO_CART).alias("filled"),
        F.bool_or(action == PURCHASED).alias("bought"),
    )
    named_price = F.when(F.col("sku").isNotNull(), F.col("price"))
    carts = priced.groupBy("fullVisitorId", "visitId").agg(
        F.count("sku").alias("products"),
        micros_to_decimal(F.coalesce(F.sum(named_price), F.lit(0))).alias("value"),
        F.bool_or("filled").alias("filled"),
        F.bool_or("bought").alias("bought"),
    )
    later = Window.partitionBy("fullVisitorId").orderBy(F.desc("visitId")).rowsBetween(Window.unboundedPreceding, -1)
    recovered = F.last(F.when(F.col("bought"), F.col("visitId")), ignorenulls=True).over(later)
    found = carts.withColumn("recovered_visit", recovered).where(F.col("filled") & ~F.col("bought"))
    return found.select("fullVisitorId", "visitId", "products", "value", "recovered_visit")


ABANDONED_CARTS_SQL = """
WITH v AS (SELECT fullVisitorId, visitId, bool_or(eCommerceAction_type = '3') AS filled, bool_or(eCommerceAction_type = '6') AS bought
           FROM web_hits WHERE visitId IS NOT NULL GROUP BY 1, 2),
 p AS (SELECT fullVisitorId, visitId, productSKU, MAX(productPrice) AS price FROM web_hits
       WHERE eCommerceAction_type = '3' AND productSKU IS NOT NULL GROUP BY 1, 2, 3),
 c AS (SELECT fullVisitorId, visitId, COUNT(*) AS products, SUM(price) AS price FROM p GROUP BY 1, 2)
SELECT v.fullVisitorId, v.visitId, COALESCE(products, 0) AS products,
  CAST(CAST(COALESCE(price, 0) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(19, 6)) AS value,
  (SELECT MIN(b.visitId) FROM v b WHERE b.fullVisitorId = v.fullVisitorId AND b.visitId > v.visitId AND b.bought) AS recovered_visit
FROM v LEFT JOIN c USING (fullVisitorId, visitId) WHERE filled AND NOT COALESCE(bought, false)
"""


def channel_attribution(hits: DataFrame) -> DataFrame:
    """Buying visits and revenue by the channel of the visitor's first visit and that of the buying visit."""
    visits = hits.where(F.col("visitId").isNotNull()).groupBy("fullVisitorId", "visitId").agg(
        F.min("channelGrouping").alias("channel"), F.max("totalTransactionRevenue").alias("revenue")
    )
    first = visits.groupBy("fullVisitorId").agg(F.min_by("channel", "visitId").alias("first_channel"))
    buying = visits.where(F.col("revenue").isNotNull()).withColumnRenamed("channel", "buying_channel")
    return buying.join(first, "fullVisitorId").groupBy("first_channel", "buying_channel").agg(
        F.count(F.lit(1)).alias("buying_visits"), micros_to_decimal(F.sum("revenue")).alias("revenue")
    )


CHANNEL_ATTRIBUTION_SQL = """
WITH v AS (SELECT fullVisitorId, visitId, MIN(channelGrouping) AS channel, MAX(totalTransactionRevenue) AS revenue
           FROM web_hits WHERE visitId IS NOT NULL GROUP BY 1, 2),
 f AS (SELECT fullVisitorId, arg_min(channel, visitId) AS first_channel FROM v GROUP BY 1)
SELECT first_channel, channel AS buying_channel, COUNT(*) AS buying_visits,
  CAST(CAST(SUM(revenue) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(19, 6)) AS revenue
FROM v JOIN f USING (fullVisitorId) WHERE revenue IS NOT NULL GROUP BY 1, 2
"""
