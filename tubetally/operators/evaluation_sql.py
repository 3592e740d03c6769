"""DuckDB SQL stating what the pairing and accuracy operators return."""

from tubetally.sql_fragments import CLASS_RE, LABEL_LINES, PHOTO_HEADERS, image_ext, label_path

PAIR_LABELS_SQL = f"""
SELECT image_id, path, label_path, label_path IN (SELECT path FROM label_files) AS has_label
FROM (SELECT image_id, path, {label_path()} AS label_path FROM photos WHERE {image_ext()})
"""

RESOLVE_CLASSES_SQL = """
WITH f AS (
  SELECT regexp_extract(path, '^data/type/([^/]+)/', 1) AS folder, count(*) AS n_files
  FROM photos WHERE regexp_matches(path, '^data/type/[^/]+/') GROUP BY 1
),
c AS (SELECT class_id, class_name FROM pipe_classes WHERE NOT is_background)
SELECT folder,
       (SELECT class_id FROM c WHERE c.class_name = f.folder) AS exact_class_id,
       (SELECT class_id FROM c WHERE replace(lower(c.class_name), ' ', '') = replace(lower(f.folder), ' ', '')) AS norm_class_id,
       n_files
FROM f
"""

COMPARE_COUNTS_SQL = f"""
WITH cls AS (SELECT class_id, class_name FROM pipe_classes WHERE NOT is_background),
hdr AS ({PHOTO_HEADERS}),
img AS (
  SELECT h.image_id, h.path, c.class_id
  FROM hdr h JOIN cls c ON regexp_extract(h.path, '{CLASS_RE}', 1) = c.class_name
  WHERE h.readable AND regexp_matches(h.path, '{CLASS_RE}') AND {image_ext('h.path')}
),
lines AS ({LABEL_LINES}),
truth AS (
  SELECT i.image_id, i.class_id, count(l.line_no) AS truth
  FROM img i LEFT JOIN lines l ON l.path = {label_path('i.path')} AND l.class_id = i.class_id
  GROUP BY 1, 2
),
pred AS (
  SELECT image_id, class_id, count(DISTINCT det_id) AS n
  FROM detections WHERE confidence >= 0.34::FLOAT GROUP BY 1, 2
)
SELECT t.image_id, t.class_id, t.truth, coalesce(p.n, 0) AS predicted, coalesce(p.n, 0) = t.truth AS correct
FROM truth t LEFT JOIN pred p USING (image_id, class_id)
WHERE t.truth > 0
"""

CLASS_ACCURACY_SQL = f"""
WITH cc AS ({COMPARE_COUNTS_SQL}),
cls AS (SELECT class_id, class_name FROM pipe_classes WHERE NOT is_background)
SELECT c.class_id, c.class_name, count(cc.image_id) AS total,
       count(cc.image_id) FILTER (WHERE cc.correct) AS correct,
       CASE WHEN count(cc.image_id) = 0 THEN NULL
            ELSE round(100.0::DOUBLE * count(cc.image_id) FILTER (WHERE cc.correct) / count(cc.image_id), 2) END AS accuracy
FROM cls c LEFT JOIN cc USING (class_id)
GROUP BY 1, 2
"""

MODEL_ACCURACY_SQL = f"""
WITH cc AS ({COMPARE_COUNTS_SQL}),
scored AS (SELECT DISTINCT image_id, model FROM detections),
models AS (SELECT DISTINCT model FROM detections),
cls AS (SELECT class_id FROM pipe_classes WHERE NOT is_background),
found AS (
  SELECT image_id, class_id, model, count(DISTINCT det_id) AS n
  FROM detections WHERE confidence >= 0.34::FLOAT GROUP BY 1, 2, 3
),
s AS (
  SELECT s.model, cc.class_id, count(*) AS total, count(*) FILTER (WHERE coalesce(f.n, 0) = cc.truth) AS correct
  FROM cc JOIN scored s USING (image_id)
  LEFT JOIN found f ON f.image_id = cc.image_id AND f.class_id = cc.class_id AND f.model = s.model
  GROUP BY 1, 2
)
SELECT m.model, c.class_id, coalesce(s.total, 0) AS total, coalesce(s.correct, 0) AS correct,
       CASE WHEN coalesce(s.total, 0) = 0 THEN NULL ELSE round(100.0::DOUBLE * s.correct / s.total, 2) END AS accuracy
FROM models m CROSS JOIN cls c LEFT JOIN s ON s.model = m.model AND s.class_id = c.class_id
"""
