"""Car-rental jobs over the raw ``rental_listings`` and ``state_lookup`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuenca.plans import rentals as plan
from cuenca.sources.catalog import register_external, reset_namespace
from cuenca.sources.files import write_parquet
from cuenca.sources.tables import read_table
from cuenca.sources.workspace import fresh_path, work_path


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental listings as delivered (all text)."""
    return read_table(spark, data_dir, "rental_listings")


def raw_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state reference list as delivered."""
    return read_table(spark, data_dir, "state_lookup")


def rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rentals, built lazily."""
    return plan.curate_rentals(raw_listings(spark, data_dir), raw_states(spark, data_dir))


def _write_and_register(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    path = fresh_path(spark, "rentals")
    write_parquet(rentals(spark, data_dir), path)
    reset_namespace(spark, "car_rental", work_path(spark, "warehouse", "car_rental.db"))
    return register_external(spark, "car_rental.rentals", plan.RENTALS_SCHEMA, path), path


def curate_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated rentals as a new Parquet folder and point the external table ``car_rental.rentals`` at it."""
    return _write_and_register(spark, data_dir)[0]


def register_rentals_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the rentals folder as an external table twice; rows read through the table."""
    _, path = _write_and_register(spark, data_dir)
    return register_external(spark, "car_rental.rentals", plan.RENTALS_SCHEMA, path)


def eco_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid or electric rentals rated 4 or more."""
    return plan.eco_rentals(rentals(spark, data_dir))


def fewest_rentals_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five states with fewest rentals."""
    return plan.fewest_rentals_states(rentals(spark, data_dir))


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most rented make and model pairs."""
    return plan.top_models(rentals(spark, data_dir))


def rentals_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per model year 2010 to 2015."""
    return plan.rentals_by_model_year(rentals(spark, data_dir))


def top_eco_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cities with most hybrid or electric rentals."""
    return plan.top_eco_cities(rentals(spark, data_dir))


def avg_reviews_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review count per fuel type."""
    return plan.avg_reviews_by_fuel(rentals(spark, data_dir))


def eco_fuel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eco rentals per fuel with mean rating and share of all rentals."""
    return plan.eco_fuel_breakdown(rentals(spark, data_dir))


def make_share_of_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each make's share of the ten most rented models."""
    return plan.make_share_of_top_models(rentals(spark, data_dir))


def unmatched_rental_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state values the lookup cannot match."""
    return plan.unmatched_rental_states(raw_listings(spark, data_dir), raw_states(spark, data_dir))


def avg_rating_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals and mean rating per make."""
    return plan.avg_rating_by_make(rentals(spark, data_dir))


def top_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten owners with most rentals."""
    return plan.top_owners(rentals(spark, data_dir))


def daily_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals and daily rate level per state."""
    return plan.daily_rate_by_state(rentals(spark, data_dir))


def rental_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable and valid values per raw numeric column."""
    return plan.rental_quality_report(raw_listings(spark, data_dir))


def rental_owner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the largest owner's share of rentals."""
    return plan.rental_owner_concentration(rentals(spark, data_dir))
