"""DuckDB reference queries for the `energy` plans."""

from ebbline.plans.shared_sql import number

POWER_INGEST = rf"""
    WITH fields AS (
        SELECT line_id, meter_id,
               trim(split_part(line, ';', 1)) || ' ' || trim(split_part(line, ';', 2)) AS stamp,
               trim(split_part(line, ';', 3)) AS power
        FROM power_lines)
    SELECT line_id, meter_id, try_strptime(stamp, '%d/%m/%Y %H:%M:%S') AS reading_ts,
           {number("power")} AS global_active_power
    FROM fields
    WHERE regexp_full_match(stamp, '\d\d?/\d\d?/\d\d\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND reading_ts IS NOT NULL AND global_active_power IS NOT NULL
"""

WEATHER_INGEST = r"""
    WITH fields AS (
        SELECT line_id,
               trim(split_part(split_part(line, '#', 1), ',', 3)) AS digits,
               trim(split_part(split_part(line, '#', 1), ',', 4)) AS tenths
        FROM weather_lines)
    SELECT line_id, try_strptime(digits, '%Y%m%d')::DATE AS day,
           CASE WHEN regexp_full_match(tenths, '[+-]?\d+')
                THEN nullif(try_cast(tenths AS DOUBLE), -9999) / 10 END AS temperature_c
    FROM fields WHERE regexp_full_match(digits, '\d{8}') AND day IS NOT NULL
"""

DAILY_POWER_AND_TEMPERATURE = f"""
    WITH measured AS (
        SELECT *, reading_ts::DATE AS day FROM ({POWER_INGEST})
        WHERE day BETWEEN DATE '2007-01-01' AND DATE '2007-04-30'),
    calendar AS (
        SELECT meter_id, DATE '2007-01-01' + unnest(range(120))::INT AS day
        FROM (SELECT DISTINCT meter_id FROM measured)),
    weather AS (
        SELECT day, avg(temperature_c) AS temperature_c FROM ({WEATHER_INGEST}) GROUP BY day)
    SELECT meter_id, day, count(line_id) AS readings, avg(global_active_power) AS mean_power,
           temperature_c
    FROM calendar LEFT JOIN measured USING (meter_id, day) LEFT JOIN weather USING (day)
    GROUP BY ALL
"""
