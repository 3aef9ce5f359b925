"""DuckDB reference queries for the `census` plans."""

import itertools

from ebbline.plans.census import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from ebbline.plans.shared_sql import draw, equal_width_bin_sql

_LABEL_SQL = "contains(income_class, '>')::INT"

NUMERIC_SUMMARY = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS max
    FROM (SELECT {name}::DOUBLE AS x FROM census)
    """ for name in NUMERIC_COLUMNS)

CATEGORY_COUNTS = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, {name} AS value, count(*) AS n,
           count(*) / sum(count(*)) OVER () AS share,
           row_number() OVER (ORDER BY count(*) DESC, {name})::INT AS position
    FROM census WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in ("income_class", *CATEGORICAL_COLUMNS))

EDUCATION_CROSSTAB = """
    WITH known AS (
        SELECT person_id, trim(education) AS education, education_num FROM census
        WHERE education IS NOT NULL AND education_num IS NOT NULL),
    cells AS (
        SELECT education, unnest((SELECT list(DISTINCT education_num) FROM known)) AS education_num
        FROM (SELECT DISTINCT education FROM known))
    SELECT education, education_num, count(person_id) AS n
    FROM cells LEFT JOIN known USING (education, education_num) GROUP BY ALL
"""

PAIR_DENSITY = "UNION ALL".join(
    f"""
    SELECT '{x}' AS column_x, '{y}' AS column_y, *, count(*) AS n
    FROM (SELECT {_LABEL_SQL} AS label, {equal_width_bin_sql(x)} AS bin_x, {equal_width_bin_sql(y)} AS bin_y FROM census
          WHERE COLUMNS('^(age|education_num|hours_per_week|income_class)$') IS NOT NULL)
    GROUP BY ALL
    """
    for x, y in itertools.combinations(("age", "education_num", "hours_per_week"), 2)
)

CORRELATION_MATRIX = "UNION ALL".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b})::BIGINT AS n,
           nullif(corr({a}, {b}), 'nan'::DOUBLE) AS r
    FROM census
    """ for a, b in itertools.product(NUMERIC_COLUMNS, repeat=2))

STRATIFIED_FOLDS = f"""
    SELECT person_id, {_LABEL_SQL} AS label,
           ((row_number() OVER (PARTITION BY {_LABEL_SQL} ORDER BY {draw("fold", "person_id")}) - 1)
            % 5)::INT AS fold
    FROM census WHERE income_class IS NOT NULL
"""


def _training_values_sql(column: str) -> str:
    return f"SELECT trim({column}) AS v FROM census WHERE income_class IS NOT NULL AND v != '?'"


def _code(column: str) -> str:
    mode = f"SELECT v FROM ({_training_values_sql(column)}) GROUP BY v ORDER BY count(*) DESC, v LIMIT 1"
    categories = (
        f"SELECT list(DISTINCT v ORDER BY v) FROM ({_training_values_sql(column)})"
    )
    imputed = f"coalesce(nullif(trim(person.{column}), '?'), ({mode}))"
    return f"(list_position(({categories}), {imputed}) - 1)"


def _width(columns: tuple[str, ...]) -> str:
    cardinalities = (
        f"(SELECT count(DISTINCT v) FROM ({_training_values_sql(name)}))"
        for name in columns
    )
    return f"({' + '.join([str(len(NUMERIC_COLUMNS)), *cardinalities])})::INT"


def _standardize_sql(column: str) -> str:
    from_training = "FROM census WHERE income_class IS NOT NULL"
    median = f"(SELECT median({column}) {from_training})"
    mean, stddev = (
        f"(SELECT {aggregate}(coalesce({column}, {median})) {from_training})"
        for aggregate in ("avg", "stddev_pop")
    )
    return f"coalesce((coalesce(person.{column}, {median}) - {mean}) / nullif({stddev}, 0), 0)"


_ORDINAL_CODES_SQL = ", ".join(
    f"coalesce({_code(name)}, -1)::INT AS {name}" for name in CATEGORICAL_COLUMNS
)

CENSUS_ORDINAL_ENCODING = f"SELECT person_id, {_ORDINAL_CODES_SQL}, {_LABEL_SQL} AS label FROM census AS person"

_SCALED_COLUMNS_SQL = ", ".join(
    f"{_standardize_sql(name)} AS {name}" for name in NUMERIC_COLUMNS
)
_ONE_HOT_INDICES_SQL = ", ".join(
    f"{_width(CATEGORICAL_COLUMNS[:i])} + {_code(name)}"
    for i, name in enumerate(CATEGORICAL_COLUMNS)
)

CENSUS_DESIGN_MATRIX = f"""
    SELECT person_id, {_SCALED_COLUMNS_SQL},
           list_sort(list_distinct([{_ONE_HOT_INDICES_SQL}]))::INT[] AS hot_positions, {_width(CATEGORICAL_COLUMNS)} AS width
    FROM census AS person
"""
