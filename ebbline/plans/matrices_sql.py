"""DuckDB reference queries for the plans in `matrices`."""

_ENTRIES = """
    SELECT * FROM (
        SELECT vec_id, len(embedding) AS width, unnest(range(len(embedding)))::INT AS j,
               unnest(embedding)::DOUBLE AS entry
        FROM embeddings)
    QUALIFY bool_and(coalesce(isfinite(entry), false)) OVER (PARTITION BY vec_id)
"""

GRAM_MATRIX = f"""
    WITH entries AS (SELECT * FROM ({_ENTRIES}) WHERE width = 64)
    SELECT a.j AS i, b.j AS j, sum(a.entry * b.entry) AS value
    FROM entries AS a JOIN entries AS b USING (vec_id) GROUP BY a.j, b.j
"""

THINNED_CENTRED_VECTORS = f"""
    SELECT vec_id, j // 2 AS j, entry - avg(entry) OVER (PARTITION BY j) AS value
    FROM ({_ENTRIES}) WHERE width = 64 AND j % 2 = 0
"""

STRIDED_COLUMN_CENTRING = f"""
    SELECT vec_id, j // 3 AS j, entry AS sliced_value, -avg(entry) OVER (PARTITION BY j) AS shift,
           entry + shift AS value
    FROM ({_ENTRIES}) WHERE width = 64 AND j % 3 = 0
"""

ROW_VECTOR_TRANSFORM = f"""
    WITH clipped AS (
        SELECT *, greatest(entry - IF(j % 2 = 0, 2 * lead(entry, 1, 0) OVER along, 0), 0) AS x
        FROM ({_ENTRIES}) WINDOW along AS (PARTITION BY vec_id ORDER BY j)),
    centred AS (
        SELECT *, avg(x) OVER (PARTITION BY vec_id) AS row_mean, x - row_mean AS value FROM clipped)
    SELECT a.vec_id, a.j, a.value, b.value AS reversed_value, a.row_mean,
           sum(a.value * a.entry) OVER (PARTITION BY a.vec_id) AS dot_original
    FROM centred AS a JOIN centred AS b ON a.vec_id = b.vec_id AND a.j = b.width - 1 - b.j
"""
