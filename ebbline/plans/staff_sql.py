"""DuckDB reference queries for the plans in `staff`."""

from ebbline.plans.shared_sql import draw

TOP_JOB_TITLES = """
    SELECT row_number() OVER (ORDER BY n DESC, title)::INT AS position, title, n
    FROM (SELECT employee_position_title AS title, count(*) AS n FROM staff
          WHERE title IS NOT NULL GROUP BY title)
    QUALIFY position <= 15
"""

CARDINALITY_REPORT = """
    WITH cells AS (
        UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE (employee_id, year_first_hired, salary)))
                 FROM staff)
        ON COLUMNS(*) INTO NAME column_name VALUE n_unique),
    shares AS (
        SELECT *, round_even(10000 * n_unique / (SELECT count(*) FROM staff), 0) / 100 AS pct_unique
        FROM cells)
    SELECT *, n_unique > 50 AND pct_unique > 1 AS high_cardinality_risk FROM shares
"""

ROW_SAMPLE = f"SELECT * FROM staff ORDER BY {draw('sample', 'employee_id')} LIMIT 50"

TITLE_NEAR_DUPLICATES = """
    WITH titles AS (
        SELECT DISTINCT trim(regexp_replace(lower(employee_position_title), '[^a-z0-9]+', ' ', 'g'))
            AS title
        FROM staff WHERE title != ''),
    matches AS (
        SELECT a.title AS title, b.title AS other, levenshtein(a.title, b.title)::INT AS distance,
               greatest(length(a.title), length(b.title)) AS longer
        FROM titles AS a JOIN titles AS b
          ON 10 * length(a.title) >= 9 * length(b.title)
         AND 9 * length(a.title) <= 10 * length(b.title)
        WHERE distance > 0 AND 10 * distance <= longer)
    SELECT DISTINCT least(title, other) AS title_a, greatest(title, other) AS title_b, distance,
           1 - distance / longer AS similarity
    FROM matches
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY distance / longer, other) <= 4
"""
