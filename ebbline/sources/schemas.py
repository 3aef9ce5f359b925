"""Schema definitions for the input tables."""

EVENT_LOG_SCHEMA = """
    user_id bigint, ts bigint, session_id bigint, item_in_session bigint, page string,
    status bigint, method string, auth string, level string, gender string, first_name string,
    last_name string, location string, user_agent string, song string, artist string,
    length double, time timestamp, registration timestamp
"""
CUTOFF_REQUESTS_SCHEMA = "user_id bigint, cutoff_ts timestamp"
TEXT_LINES_SCHEMA = "line_id bigint, line string"
POWER_LINES_SCHEMA = "line_id bigint, meter_id bigint, line string"
FLIGHTS_SCHEMA = """
    flight_id bigint, date_of_departure string, departure string, arrival string,
    weeks_booked_ahead double, weeks_spread double, log_pax double
"""
CENSUS_SCHEMA = """
    person_id bigint, age int, workclass string, fnlwgt int, education string, education_num int,
    marital_status string, occupation string, relationship string, race string, sex string,
    capital_gain int, capital_loss int, hours_per_week int, native_country string,
    income_class string
"""
STAFF_FEATURES_SCHEMA = """
    employee_id bigint, gender string, department string, department_name string, division string,
    assignment_category string, employee_position_title string, date_first_hired string,
    year_first_hired int
"""
STAFF_SCHEMA = f"{STAFF_FEATURES_SCHEMA}, salary double"
CARE_SPENDING_SCHEMA = """
    recipient_id bigint, age_cohort string, age int, gender string, expenditures bigint,
    ethnicity string
"""
LABELLED_POINTS_SCHEMA = "point_id bigint, x1 double, x2 double, label int"

# `gdp_panel` and `embeddings` are omitted: their years and precision are inferred from the files.
TABLE_SCHEMAS = {
    "listen_log": EVENT_LOG_SCHEMA,
    "scoring_log": EVENT_LOG_SCHEMA,
    "cutoff_requests": CUTOFF_REQUESTS_SCHEMA,
    "power_lines": POWER_LINES_SCHEMA,
    "weather_lines": TEXT_LINES_SCHEMA,
    "car_lines": TEXT_LINES_SCHEMA,
    "flights": FLIGHTS_SCHEMA,
    "census": CENSUS_SCHEMA,
    "staff": STAFF_SCHEMA,
    "care_spending": CARE_SPENDING_SCHEMA,
    "labelled_points": LABELLED_POINTS_SCHEMA,
}
