"""DuckDB reference queries for the `gdp` plans."""

GDP_PANEL_RESHAPE = """
    SELECT country, source_file, continent, right(name, 4)::INT AS year,
           IF(isnan(cell), NULL, cell) AS gdp_per_capita
    FROM gdp_panel UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^gdppercap_')))
"""

GDP_ABOVE_MEAN_SHARE = f"""
    SELECT country, source_file, (count(*) FILTER (gdp_per_capita > mean))::INT AS years_above,
           years_above / 12 AS share
    FROM (SELECT *, avg(gdp_per_capita) OVER (PARTITION BY source_file, year) AS mean
          FROM ({GDP_PANEL_RESHAPE}))
    GROUP BY country, source_file
"""

GDP_MASKED_STATS = f"""
    SELECT 'gdppercap_' || year AS column_name, count(*) AS n_rows, min(gdp_per_capita) AS min_all,
           count(*) FILTER (gdp_per_capita > 4500) AS n_above,
           min(gdp_per_capita) FILTER (gdp_per_capita > 4500) AS min_above,
           avg(gdp_per_capita) FILTER (gdp_per_capita >= 5000) AS mean_from
    FROM ({GDP_PANEL_RESHAPE})
    WHERE country BETWEEN 'Italy' AND 'Poland' AND year BETWEEN 1952 AND 1957 GROUP BY year
"""

GDP_TRANSPOSE = f"""
    SELECT source_file, year, names[1] AS country_1, names[2] AS country_2, names[3] AS country_3,
           cells[1] AS gdp_1, cells[2] AS gdp_2, cells[3] AS gdp_3
    FROM (SELECT source_file, year, list(country ORDER BY country) AS names,
                 list(gdp_per_capita ORDER BY country) AS cells
          FROM ({GDP_PANEL_RESHAPE}) GROUP BY source_file, year)
"""

GDP_LOWEST_VALUES = f"""
    SELECT country, year, gdp_per_capita,
           row_number() OVER (ORDER BY gdp_per_capita DESC, country, year) AS position
    FROM ({GDP_PANEL_RESHAPE}) WHERE gdp_per_capita IS NOT NULL
    QUALIFY position > count(*) OVER () - 20
"""
