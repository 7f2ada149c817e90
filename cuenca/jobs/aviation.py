"""Aviation jobs over the raw ``flight_moves`` and ``airport_registry`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.operators.clean import combine_extracts
from cuenca.plans import aviation as plan
from cuenca.plans import flight_quality as quality
from cuenca.plans import monitoring, names, network, operations
from cuenca.sources.tables import AIRPORT_REGISTRY_COLUMNS, FLIGHT_MOVES_COLUMNS, read_table


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw movements of both extracts, as delivered (all text)."""
    return read_table(spark, data_dir, "flight_moves", FLIGHT_MOVES_COLUMNS)


def raw_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw airport registry, as delivered (all text)."""
    return read_table(spark, data_dir, "airport_registry", AIRPORT_REGISTRY_COLUMNS)


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated domestic movements, built lazily from the raw extracts."""
    return plan.curate_flights(raw_flights(spark, data_dir))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated airports, built lazily from the raw registry."""
    return plan.curate_airports(raw_airports(spark, data_dir))


def flights_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements dated December 2021 to January 2022."""
    return plan.flights_in_period(flights(spark, data_dir))


def airline_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers of the flag carrier, 2021-01-01 to 2022-06-30."""
    return plan.airline_passengers(flights(spark, data_dir))


def flight_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements of the first half of 2022 with both route ends, newest first."""
    return plan.flight_routes(flights(spark, data_dir), airports(spark, data_dir))


def flight_routes_with_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route listing with the towns of both matched airports."""
    return plan.flight_routes(flights(spark, data_dir), airports(spark, data_dir), with_cities=True)


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airlines with most passengers, 2021-01-01 to 2022-06-30."""
    return plan.top_airlines(flights(spark, data_dir))


def airline_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's share of all named-airline passengers."""
    return plan.airline_market_share(flights(spark, data_dir))


def flight_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements per calendar month."""
    return plan.flight_seasonality(flights(spark, data_dir))


def airport_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reporting airport's movements and share."""
    return plan.airport_concentration(flights(spark, data_dir))


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements and passengers per directed route."""
    return plan.route_traffic(flights(spark, data_dir))


def airport_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily take-offs, landings and passengers per airport."""
    return plan.airport_daily_movements(flights(spark, data_dir))


def airline_monthly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements and passengers per airline and month."""
    return plan.airline_monthly_passengers(flights(spark, data_dir))


def passenger_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger quartiles and outlier movements per airline on regular flights."""
    return plan.passenger_outliers(flights(spark, data_dir))


def approx_passenger_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate passenger median and 90th percentile per airline."""
    return plan.approx_passenger_quantiles(flights(spark, data_dir))


def load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of seats filled per airline and route."""
    counted = plan.curate_flights(plan.with_plain_counts(raw_flights(spark, data_dir)))
    return plan.load_factor(counted, read_table(spark, data_dir, "flight_operations"))


def route_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements and passengers per directed route and calendar month."""
    return plan.route_seasonality(flights(spark, data_dir))


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time share, mean delay, cancellations and diversions per airline."""
    return operations.airline_punctuality(read_table(spark, data_dir, "flight_operations"))


def weather_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations and delays by the weather at the airport."""
    moves, weather = (read_table(spark, data_dir, t) for t in ("flight_operations", "airport_weather"))
    return operations.weather_delay_impact(moves, weather)


def airport_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the domestic route network."""
    return plan.airport_network_components(flights(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport importance in the route network weighted by movements."""
    return plan.airport_hub_rank(plan.route_traffic(flights(spark, data_dir)))


def validate_flight_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw movements breaking each quality rule."""
    return quality.validate_flight_rules(raw_flights(spark, data_dir), raw_airports(spark, data_dir))


def flight_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and movements reported in both extracts."""
    return quality.flight_duplicate_report(raw_flights(spark, data_dir))


def airline_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline names written in more than one way."""
    return quality.airline_name_variants(raw_flights(spark, data_dir))


def profile_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, blanks, placeholders and distinct values per raw flight column."""
    return quality.profile_text_columns(raw_flights(spark, data_dir))


def audit_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per extract file; fails when an expected extract is missing."""
    return quality.audit_loaded_files(raw_flights(spark, data_dir))


def airline_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's movements and share per directed route."""
    return plan.airline_route_share(flights(spark, data_dir))


def airport_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest hours of the day per airport."""
    return plan.airport_peak_hours(flights(spark, data_dir))


def punctuality_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of being on time for every movement scheduled from 2022 on."""
    moves, weather = (read_table(spark, data_dir, t) for t in ("flight_operations", "airport_weather"))
    return operations.punctuality_prediction(moves, weather)


def delay_carried_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing with the take-off that follows it, and the delays of both."""
    return operations.delay_carried_over(read_table(spark, data_dir, "flight_operations"))


def alternative_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far passengers of other routes would detour if they connected at each airport."""
    return network.alternative_hubs(flights(spark, data_dir), raw_airports(spark, data_dir))


def demand_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily movements with trend, weekday season and peak days."""
    return monitoring.demand_peaks(flights(spark, data_dir))


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose values are distributed differently than in the extract before."""
    return monitoring.extract_drift(raw_flights(spark, data_dir))


def misspelt_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline, airport and city names that differ by one or two characters."""
    sources = (
        ("airline", "flight_moves", "aerolinea_nombre"),
        ("airline", "flight_operations", "aerolinea_nombre"),
        ("airport", "airport_registry", "denominacion"),
        ("city", "rental_listings", "city"),
    )
    rows = [read_table(spark, data_dir, table).select(F.lit(kind).alias("kind"), F.col(column).alias("name")) for kind, table, column in sources]
    return names.misspelt_names(combine_extracts(*rows))
