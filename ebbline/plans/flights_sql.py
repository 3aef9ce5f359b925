"""DuckDB reference queries for the `flights` plans."""

FLIGHT_CALENDAR_INGEST = r"""
    SELECT flight_id,
           CASE WHEN regexp_full_match(date_of_departure, '\d{4}-\d\d-\d\d')
                THEN try_cast(date_of_departure AS DATE) END AS departure_date,
           departure, arrival,
           IF(isfinite(weeks_booked_ahead), weeks_booked_ahead, NULL) AS weeks_booked_ahead,
           IF(isfinite(weeks_spread), weeks_spread, NULL) AS weeks_spread,
           IF(isfinite(log_pax), log_pax, NULL) AS log_pax,
           day(departure_date)::INT AS day,
           isodow(departure_date)::INT AS weekday,
           week(departure_date)::INT AS week,
           month(departure_date)::INT AS month,
           year(departure_date)::INT AS year,
           (isodow(departure_date) > 5)::INT AS is_weekend,
           IF(departure_date IS NULL, NULL, 0) AS is_holiday
    FROM flights
"""
