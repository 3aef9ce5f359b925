"""DuckDB reference queries for the plans in `points`."""

KNN_CLASSIFY = """
    WITH placed AS (SELECT * FROM labelled_points WHERE isfinite(x1) AND isfinite(x2)),
    nearest AS (
        SELECT point_id, unnest((
            SELECT min({'squared': pow(known.x1 - asked.x1, 2) + pow(known.x2 - asked.x2, 2),
                        'id': known.point_id, 'label': known.label}, 5)
            FROM placed AS known WHERE known.label IS NOT NULL), recursive := true)
        FROM placed AS asked WHERE asked.label IS NULL)
    SELECT point_id, label AS prediction, count(*)::INT AS votes,
           sqrt(max(max(squared)) OVER (PARTITION BY point_id)) AS farthest_distance
    FROM nearest GROUP BY point_id, label
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY count(*) DESC, label) = 1
"""
