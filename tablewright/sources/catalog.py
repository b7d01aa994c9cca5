"""Definitions of the input tables used by jobs and queries."""

from tablewright.sources.tables import Table

REGISTRATIONS = Table(
    "ev_registrations",
    """row_id bigint, vin_prefix string, county string, city string, state_code string, postal_code double,
    model_year bigint, make string, model string, ev_type string, incentive_status string, electric_range double,
    base_msrp double, legislative_district double, dol_vehicle_id bigint, vehicle_location string,
    electric_utility string, census_tract double""",
    header_aliases={
        "vin": "vin_prefix",
        "vin_1_10": "vin_prefix",
        "state": "state_code",
        "electric_vehicle_type": "ev_type",
        "clean_alternative_fuel_vehicle_cafv_eligibility": "incentive_status",
        "2020_census_tract": "census_tract",
    },
)
REGISTRATION_LINES = Table(
    "registration_lines",
    "line_id bigint, file_name string, line_no bigint, line_text string",
)
REGIONS = Table(
    "county_subdivisions",
    "region_id bigint, region_name string, county string, boundary string",
)
LISTINGS = Table(
    "car_listings",
    """listing_id bigint, car_name string, price string, engine_capacity string, cylinder string,
    horse_power string, top_speed string, seats string, brand string, country string""",
)
CLEANED_LISTINGS = Table(
    "cleaned_listings",
    """listing_id bigint, car_name string, engine_capacity double, cylinder bigint, horse_power bigint,
    top_speed bigint, brand string, country string, num_seats bigint, price_z double""",
)
PRICED_CARS = Table(
    "priced_cars",
    """car_id bigint, car_name string, engine_capacity double, cylinder bigint, horse_power bigint,
    top_speed bigint, brand string, country string, num_seats bigint, price_z double""",
    header_aliases={"listing_id": "car_id", "price_usd": "price_z"},
)
CELL_SAMPLES = Table(
    "cell_samples", "sample_id bigint, features array<double>, target int"
)
CLASSIFIER_LOG = Table(
    "classifier_log",
    "log_id bigint, model string, scored_at timestamp_ntz, target int, predicted int, score double",
)
REGRESSOR_LOG = Table(
    "regressor_log",
    "log_id bigint, model string, split_name string, actual double, predicted double",
)
