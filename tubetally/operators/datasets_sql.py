"""DuckDB SQL stating what the dataset-size job returns."""

from tubetally.sources.sources_sql import LIST_IMAGES_SQL

STEPS_PER_EPOCH_SQL = f"""
WITH n AS (SELECT split, count(*) AS n FROM ({LIST_IMAGES_SQL}) WHERE mode = 'masks' GROUP BY split)
SELECT s.split, coalesce(n.n, 0) AS n_images,
       CASE WHEN coalesce(n.n, 0) >= 4 THEN n.n // 4 ELSE 1 END AS steps
FROM (SELECT unnest(['train', 'valid', 'test']) AS split) s LEFT JOIN n USING (split)
"""
