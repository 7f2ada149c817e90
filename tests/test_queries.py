"""Every query with a SQL statement of its result, against DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from cuenca.jobs import aviation as aj
from cuenca.jobs import ecommerce as ej
from cuenca.jobs import rentals as rj
from cuenca.jobs import warehouse as wj
from cuenca.plans import aviation as av
from cuenca.plans import baskets
from cuenca.plans import ecommerce as ec
from cuenca.plans import flight_quality as fq
from cuenca.plans import monitoring, operations
from cuenca.plans import rentals as rt
from cuenca.plans import star
from cuenca.plans import warehouse as wh
from tests.conftest import duck, normalise

CASES = [
    (wj.curate_flights, av.CURATED_FLIGHTS_SQL),
    (wj.curate_airports, av.CURATED_AIRPORTS_SQL),
    (wj.load_aviation_warehouse, wh.LOAD_AVIATION_WAREHOUSE_SQL),
    (wj.resume_aviation_load, wh.LOAD_AVIATION_WAREHOUSE_SQL),
    (wj.ingest_raw_zone, wh.INGEST_RAW_ZONE_SQL),
    (wj.stage_flights_text, wh.STAGE_FLIGHTS_TEXT_SQL),
    (wj.partitioned_flights_write, wh.PARTITIONED_FLIGHTS_WRITE_SQL),
    (wj.quarantine_flight_rows, fq.QUARANTINE_FLIGHT_ROWS_SQL),
    (aj.audit_loaded_files, fq.AUDIT_LOADED_FILES_SQL),
    (aj.validate_flight_rules, fq.VALIDATE_FLIGHT_RULES_SQL),
    (aj.flight_duplicate_report, fq.FLIGHT_DUPLICATE_REPORT_SQL),
    (aj.airline_name_variants, fq.AIRLINE_NAME_VARIANTS_SQL),
    (aj.profile_flight_columns, fq.PROFILE_FLIGHT_COLUMNS_SQL),
    (aj.flights_in_period, av.FLIGHTS_IN_PERIOD_SQL),
    (aj.airline_passengers, av.AIRLINE_PASSENGERS_SQL),
    (aj.flight_routes, av.FLIGHT_ROUTES_SQL),
    (aj.flight_routes_with_cities, av.FLIGHT_ROUTES_WITH_CITIES_SQL),
    (aj.top_airlines, av.TOP_AIRLINES_SQL),
    (aj.airline_market_share, av.AIRLINE_MARKET_SHARE_SQL),
    (aj.flight_seasonality, av.FLIGHT_SEASONALITY_SQL),
    (aj.airport_concentration, av.AIRPORT_CONCENTRATION_SQL),
    (aj.route_traffic, av.ROUTE_TRAFFIC_SQL),
    (aj.airport_daily_movements, av.AIRPORT_DAILY_MOVEMENTS_SQL),
    (aj.airline_monthly_passengers, av.AIRLINE_MONTHLY_PASSENGERS_SQL),
    (aj.passenger_outliers, av.PASSENGER_OUTLIERS_SQL),
    (aj.route_seasonality, av.ROUTE_SEASONALITY_SQL),
    (aj.airline_punctuality, operations.AIRLINE_PUNCTUALITY_SQL),
    (aj.weather_delay_impact, operations.WEATHER_DELAY_IMPACT_SQL),
    (wj.standard_airline_names, operations.STANDARD_AIRLINE_NAMES_SQL),
    (wj.publish_flight_star, star.FLIGHT_STAR_SQL),
    (aj.demand_peaks, monitoring.DEMAND_PEAKS_SQL),
    (aj.extract_drift, monitoring.EXTRACT_DRIFT_SQL),
    (ej.products_seen_together, baskets.PRODUCTS_SEEN_TOGETHER_SQL),
    (ej.abandoned_carts, baskets.ABANDONED_CARTS_SQL),
    (ej.channel_attribution, baskets.CHANNEL_ATTRIBUTION_SQL),
    (ej.channel_funnel, ec.CHANNEL_FUNNEL_SQL),
    (aj.airport_network_components, av.AIRPORT_NETWORK_COMPONENTS_SQL),
    (aj.airline_route_share, av.AIRLINE_ROUTE_SHARE_SQL),
    (aj.airport_peak_hours, av.AIRPORT_PEAK_HOURS_SQL),
    (rj.curate_rentals, rt.CURATED_RENTALS_SQL),
    (rj.register_rentals_external, rt.CURATED_RENTALS_SQL),
    (rj.eco_rentals, rt.ECO_RENTALS_SQL),
    (rj.fewest_rentals_states, rt.FEWEST_RENTALS_STATES_SQL),
    (rj.top_models, rt.TOP_MODELS_SQL),
    (rj.rentals_by_model_year, rt.RENTALS_BY_MODEL_YEAR_SQL),
    (rj.top_eco_cities, rt.TOP_ECO_CITIES_SQL),
    (rj.avg_reviews_by_fuel, rt.AVG_REVIEWS_BY_FUEL_SQL),
    (rj.eco_fuel_breakdown, rt.ECO_FUEL_BREAKDOWN_SQL),
    (rj.make_share_of_top_models, rt.MAKE_SHARE_OF_TOP_MODELS_SQL),
    (rj.unmatched_rental_states, rt.UNMATCHED_RENTAL_STATES_SQL),
    (rj.avg_rating_by_make, rt.AVG_RATING_BY_MAKE_SQL),
    (rj.top_owners, rt.TOP_OWNERS_SQL),
    (rj.daily_rate_by_state, rt.DAILY_RATE_BY_STATE_SQL),
    (rj.rental_quality_report, rt.RENTAL_QUALITY_REPORT_SQL),
    (rj.rental_owner_concentration, rt.RENTAL_OWNER_CONCENTRATION_SQL),
    (ej.snapshot_hits_day, ec.SNAPSHOT_HITS_DAY_SQL),
    (ej.curate_revenue, ec.CURATE_REVENUE_SQL),
    (ej.top_channel, ec.TOP_CHANNEL_SQL),
    (ej.top_countries, ec.TOP_COUNTRIES_SQL),
    (ej.top_products, ec.TOP_PRODUCTS_SQL),
    (ej.top_categories, ec.TOP_CATEGORIES_SQL),
    (ej.conversion_rate, ec.CONVERSION_RATE_SQL),
    (ej.action_distribution, ec.ACTION_DISTRIBUTION_SQL),
    (ej.distinct_action_codes, ec.DISTINCT_ACTION_CODES_SQL),
    (ej.revenue_by_channel, ec.REVENUE_BY_CHANNEL_SQL),
    (ej.revenue_by_country, ec.REVENUE_BY_COUNTRY_SQL),
    (ej.session_summary, ec.SESSION_SUMMARY_SQL),
    (ej.funnel_by_action, ec.FUNNEL_BY_ACTION_SQL),
    (ej.product_revenue, ec.PRODUCT_REVENUE_SQL),
    (ej.hits_by_day, ec.HITS_BY_DAY_SQL),
    (ej.profile_shape, ec.PROFILE_SHAPE_SQL),
    (ej.profile_nulls, ec.PROFILE_NULLS_SQL),
    (ej.profile_ranges, ec.PROFILE_RANGES_SQL),
    (ej.profile_modes, ec.PROFILE_MODES_SQL),
    (ej.profile_histogram, ec.PROFILE_HISTOGRAM_SQL),
    (ej.profile_type_mismatch, ec.PROFILE_TYPE_MISMATCH_SQL),
    (ej.profile_domain, ec.PROFILE_DOMAIN_SQL),
    (ej.profile_sample, ec.PROFILE_SAMPLE_SQL),
    (ej.profile_duplicates, ec.PROFILE_DUPLICATES_SQL),
]


# Spark type names and the DuckDB names of the same types.
SPARK_TO_DUCKDB = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "float": "FLOAT",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "decimal(19,6)": "DECIMAL(19,6)",
}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_query_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir)
    rel = duck(data_dir).sql(sql)
    assert df.columns == rel.columns
    assert [SPARK_TO_DUCKDB.get(t, t) for _, t in df.dtypes] == [str(t) for t in rel.types]
    assert normalise(df.collect()) == normalise(rel.fetchall())


ORDERED = [
    (aj.flight_routes, av.FLIGHT_ROUTES_SQL, ("fecha", "horautc")),
    (aj.top_airlines, av.TOP_AIRLINES_SQL, None),
    (rj.top_models, rt.TOP_MODELS_SQL, None),
    (rj.fewest_rentals_states, rt.FEWEST_RENTALS_STATES_SQL, None),
    (ej.top_countries, ec.TOP_COUNTRIES_SQL, None),
]


@pytest.mark.parametrize("job,sql,sort_keys", ORDERED, ids=[j.__name__ for j, _, _ in ORDERED])
def test_row_order(spark, odd_dir, job, sql, sort_keys):
    got = job(spark, odd_dir).collect()
    want = duck(odd_dir).execute(sql).fetchall()
    if sort_keys is None:
        assert [tuple(r) for r in got] == [tuple(r) for r in want]
    else:
        key = [tuple(r[k] for k in sort_keys) for r in got]
        assert key == [tuple(r[:len(sort_keys)]) for r in want]
