"""DuckDB reference queries for the `cars` plans."""

from ebbline.plans.cars import NUMERIC_FIELDS
from ebbline.plans.shared_sql import number

_NUMERIC_FIELDS_SQL = ", ".join(
    f"{number(f'words[{i}]')} AS {name}" for i, name in enumerate(NUMERIC_FIELDS, 1)
)

CAR_INGEST = rf"""
    WITH split AS (SELECT line_id, regexp_extract_all(line, '[^ \t]+') AS words FROM car_lines),
    typed AS (
        SELECT line_id, {_NUMERIC_FIELDS_SQL}, replace(array_to_string(words[9:], ' '), '"', '') AS car_name
        FROM split WHERE len(words) >= 9)
    SELECT *, (origin = 1)::INT AS origin_usa, (origin = 2)::INT AS origin_europe,
           (origin = 3)::INT AS origin_japan
    FROM typed WHERE COLUMNS(*) IS NOT NULL
"""

FIRST_CARS_PER_ORIGIN = f"""
    SELECT origin, dense_rank() OVER (PARTITION BY origin ORDER BY model_year)::INT AS position,
           model_year, line_id, mpg, car_name
    FROM ({CAR_INGEST})
    QUALIFY position <= 3 AND line_id = min(line_id) OVER (PARTITION BY origin, model_year)
"""
