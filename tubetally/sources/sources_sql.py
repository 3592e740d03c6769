"""DuckDB SQL stating what the listing and label readers return."""

from tubetally.sql_fragments import CLASS_RE, LABEL_LINES, SPLIT_RE

_PARTS = f"""
SELECT image_id, path,
       regexp_matches(path, '{CLASS_RE}') AS in_class,
       regexp_matches(path, '{SPLIT_RE}') AS in_split,
       regexp_extract(path, '([^/]*)$', 1) AS name
FROM photos
"""

LIST_IMAGES_SQL = f"""
WITH p AS ({_PARTS}),
q AS (
  SELECT *, regexp_extract(name, '\\.([^./]*)$', 1) AS raw_ext,
         CASE WHEN in_split THEN regexp_extract(path, '{SPLIT_RE}', 1) END AS split,
         CASE WHEN in_class THEN regexp_extract(path, '{CLASS_RE}', 1) END AS folder,
         in_class AND NOT contains(regexp_extract(path, '{CLASS_RE}', 2), '/') AS direct,
         CASE WHEN contains(name, '.') THEN regexp_extract(name, '^(.*)\\.[^.]*$', 1) ELSE name END AS stem
  FROM p
),
m AS (
  SELECT 'enhance' AS mode, * FROM q WHERE in_split AND contains(name, '.') AND raw_ext IN ('jpg', 'jpeg', 'png', 'bmp')
  UNION ALL SELECT 'plan1', * FROM q WHERE in_class AND contains(name, '.') AND lower(raw_ext) IN ('jpg', 'jpeg', 'png', 'bmp')
  UNION ALL SELECT 'plan2', * FROM q WHERE direct AND contains(name, '.') AND lower(raw_ext) IN ('jpg', 'jpeg', 'png', 'bmp')
  UNION ALL SELECT 'masks', * FROM q WHERE in_split AND contains(name, '.') AND lower(raw_ext) IN ('jpg', 'jpeg', 'png')
)
SELECT mode, image_id, path, split, folder, stem, lower(raw_ext) AS ext FROM m
"""

PARSE_LABEL_LINES_SQL = LABEL_LINES

GROUND_TRUTH_COUNTS_SQL = f"""
SELECT path, class_id, count(*) AS n_objects FROM ({LABEL_LINES}) GROUP BY 1, 2
"""
