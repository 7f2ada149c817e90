"""Web-store jobs over the raw ``web_hits`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuenca.operators import profile
from cuenca.plans import baskets
from cuenca.plans import ecommerce as plan
from cuenca.sources.catalog import drop_entry, publish, reset_namespace
from cuenca.sources.tables import WEB_HITS_COLUMNS, read_table
from cuenca.sources.workspace import fresh_path, work_path


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web hits as delivered."""
    return read_table(spark, data_dir, "web_hits", WEB_HITS_COLUMNS)


def _namespace(spark: SparkSession) -> str:
    reset_namespace(spark, "ecommerce", work_path(spark, "warehouse", "ecommerce.db"))
    return "ecommerce"


def snapshot_hits_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hits of 2017-08-01 as table ``ecommerce.hits_20170801``, replacing what it shows."""
    ns = _namespace(spark)
    table = f"hits_{plan.SNAPSHOT_DAY}"
    location = fresh_path(spark, "warehouse", "ecommerce.db", table)
    return publish(plan.snapshot_day(hits(spark, data_dir)), f"{ns}.{table}", location)


def curate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the revenue reporting table ``ecommerce.revenue_reporting``, re-declaring it over the new run."""
    ns = _namespace(spark)
    drop_entry(spark, f"{ns}.revenue_reporting")
    location = fresh_path(spark, "warehouse", "ecommerce.db", "revenue_reporting")
    return publish(plan.curate_revenue(hits(spark, data_dir)), f"{ns}.revenue_reporting", location)


def top_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent traffic channel."""
    return plan.top_values(hits(spark, data_dir), "channelGrouping", 1)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three countries with most hits."""
    return plan.top_values(hits(spark, data_dir), "country", 3)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent product names."""
    return plan.top_values(hits(spark, data_dir), "v2ProductName", 10)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent product categories."""
    return plan.top_values(hits(spark, data_dir), "v2ProductCategory", 3)


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hits with a transaction id."""
    return plan.conversion_rate(hits(spark, data_dir))


def action_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per action code with its label."""
    return plan.action_distribution(hits(spark, data_dir))


def distinct_action_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct action codes."""
    return plan.distinct_action_codes(hits(spark, data_dir))


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per country."""
    return plan.approx_distinct_visitors(hits(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, buying visits, revenue and conversion per channel."""
    return plan.revenue_by_channel(hits(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, buying visits and revenue per country."""
    return plan.revenue_by_country(hits(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit."""
    return plan.session_summary(hits(spark, data_dir))


def funnel_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and hits per action code."""
    return plan.funnel_by_action(hits(spark, data_dir))


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits reaching each action code per traffic channel."""
    return plan.channel_funnel(hits(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, units and revenue per SKU."""
    return plan.product_revenue(hits(spark, data_dir))


def hits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits, visits, visitors and buying visits."""
    return plan.hits_by_day(hits(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy probability of held-out visits from a model trained on the others."""
    return plan.purchase_propensity(hits(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw hits."""
    return profile.profile_shape(hits(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw hits column."""
    return profile.profile_nulls(hits(spark, data_dir))


def profile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest value of each integer column and of the date text."""
    h = hits(spark, data_dir)
    return profile.profile_ranges(h, profile.numeric_columns(h), plan.RANGE_TEXT_COLUMNS)


def profile_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each raw hits column."""
    return profile.profile_modes(hits(spark, data_dir))


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session quality across ten equal-width bins."""
    col, low, high, bins = plan.HISTOGRAM
    return profile.profile_histogram(hits(spark, data_dir), col, low, high, bins)


def profile_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product SKUs that do and do not read as whole numbers."""
    return profile.profile_type_mismatch(hits(spark, data_dir), "productSKU")


def profile_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the hit type."""
    return profile.profile_domain(hits(spark, data_dir), plan.DOMAIN_COLUMN)


def profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible fifth of the raw hits."""
    return plan.profile_sample(hits(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in the raw hits."""
    return profile.profile_duplicates(hits(spark, data_dir))


def products_seen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most often seen in the same visits as each product."""
    return baskets.products_seen_together(hits(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that filled a cart and bought nothing."""
    return baskets.abandoned_carts(hits(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying visits by the channel that first brought the visitor."""
    return baskets.channel_attribution(hits(spark, data_dir))
