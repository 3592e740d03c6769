"""DuckDB SQL stating what the exported training dataset holds."""

from tubetally.sql_fragments import LABEL_LINES, PHOTO_HEADERS, SPLIT_RE, image_ext, label_path

EXPORT_TRAINING_DATASET_SQL = f"""
WITH raw AS (
  SELECT path, unnest(lines) AS line, unnest(generate_series(1, len(lines))) AS line_no
  FROM (SELECT path, string_split(text, chr(10)) AS lines FROM label_files)
),
kept AS (
  SELECT l.path, count(*) AS n,
         string_agg(l.class_id || ' ' || list_aggregate(regexp_extract_all(r.line, '\\S+')[2:5], 'string_agg', ' ') || chr(10), ''
                    ORDER BY l.line_no) AS text
  FROM ({LABEL_LINES}) l JOIN raw r USING (path, line_no)
  WHERE l.class_id BETWEEN 0 AND 6 AND l.cx BETWEEN 0 AND 1 AND l.cy BETWEEN 0 AND 1 AND l.w BETWEEN 0 AND 1 AND l.h BETWEEN 0 AND 1
  GROUP BY 1
),
img AS (
  SELECT image_id, regexp_extract(path, '{SPLIT_RE}', 1) AS split, regexp_extract(path, '{SPLIT_RE}', 2) AS name, {label_path()} AS lp
  FROM ({PHOTO_HEADERS}) WHERE readable AND regexp_matches(path, '{SPLIT_RE}') AND {image_ext()}
)
SELECT image_id, split, split || '/images/' || name AS image_path,
       CASE WHEN f.path IS NOT NULL THEN split || '/labels/' || regexp_replace(name, '\\.[^.]*$', '') || '.txt' END AS label_path,
       CASE WHEN f.path IS NOT NULL THEN coalesce(k.text, '') END AS label_text, coalesce(k.n, 0) AS n_objects
FROM img LEFT JOIN label_files f ON f.path = img.lp LEFT JOIN kept k ON k.path = img.lp
"""
