"""DuckDB reference queries for the plans in `spending`."""

import itertools

from ebbline.plans.shared_sql import box_stats_sql, equal_width_bin_sql

_NORMALIZED_COHORT_SQL = "IF(trim(age_cohort) = '6-12', '06-12', trim(age_cohort))"

SPENDING_DISPARITY_REPORT = "UNION ALL".join(
    f"""
    SELECT '{breakdown}' AS breakdown, {value} AS value, {cohort} AS cohort,
           count(expenditures) AS n, avg(expenditures) AS mean_spend,
           median(expenditures::DOUBLE) AS median_spend,
           coalesce(sum(expenditures), 0)::BIGINT AS total_spend, avg(age) AS mean_age
    FROM care_spending WHERE value IS NOT NULL AND cohort IS NOT NULL GROUP BY 1, 2, 3
    """
    for breakdown, value, cohort in (
        ("ethnicity", "ethnicity", "''"),
        ("gender", "gender", "''"),
        ("age_cohort", _NORMALIZED_COHORT_SQL, "''"),
        ("ethnicity_by_cohort", "ethnicity", _NORMALIZED_COHORT_SQL),
    )
)

SPENDING_HISTOGRAM = """
    WITH known AS (
        SELECT gender, expenditures AS x,
               min(expenditures) OVER () AS lo, max(expenditures) OVER () AS hi
        FROM care_spending WHERE gender IS NOT NULL AND expenditures IS NOT NULL)
    SELECT gender, bin, lo + (hi - lo) * bin / 10 AS bin_low,
           lo + (hi - lo) * (bin + 1) / 10 AS bin_high,
           count(*) FILTER (least(10 * (x - lo) // (hi - lo), 9) = bin) AS n,
           n / count(*) / ((hi - lo) / 10) AS density
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM known) GROUP BY gender, bin, lo, hi
"""

SPENDING_BOX_STATS = box_stats_sql(
    "SELECT ethnicity, expenditures::DOUBLE AS value FROM care_spending", "ethnicity"
)

SPENDING_SHARE_BY_AGE = """
    SELECT age, avg(expenditures) AS mean_spend,
           100 * mean_spend / nullif(sum(avg(expenditures)) OVER (), 0) AS share_pct,
           age BETWEEN 19 AND 24 AS in_focus
    FROM care_spending WHERE age IS NOT NULL GROUP BY age
"""

_CATEGORY_EXPRESSIONS = {
    "age": equal_width_bin_sql("age"),
    "age_cohort": "trim(age_cohort)",
    "ethnicity": "trim(ethnicity)",
    "expenditures": equal_width_bin_sql("expenditures"),
    "gender": "trim(gender)",
}

COLUMN_ASSOCIATIONS = "UNION ALL".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
           sum(observed) * (sum(observed * observed / total_a / total_b) - 1) AS chi_square,
           coalesce(sqrt(chi_square / sum(observed)
                         / nullif(least(count(DISTINCT [a]), count(DISTINCT [b])) - 1, 0)), 0)
               AS cramers_v
    FROM (SELECT a, b, count(*) AS observed,
                 sum(count(*)) OVER (PARTITION BY a) AS total_a,
                 sum(count(*)) OVER (PARTITION BY b) AS total_b
          FROM (SELECT {_CATEGORY_EXPRESSIONS[a]} AS a, {_CATEGORY_EXPRESSIONS[b]} AS b FROM care_spending)
          GROUP BY a, b)
    """ for a, b in itertools.combinations(_CATEGORY_EXPRESSIONS, 2))
