"""DuckDB SQL stating the lines of the draft label files."""

from tubetally.operators.suppression_sql import TOP_DETECTIONS_SQL
from tubetally.sql_fragments import CLASS_RE, PHOTO_HEADERS, SPLIT_RE, image_ext, label_path

DRAFT_LABELS_SQL = f"""
WITH img AS (
  SELECT image_id, width, height, {label_path()} AS label_path FROM ({PHOTO_HEADERS})
  WHERE readable AND {image_ext()} AND (regexp_matches(path, '{CLASS_RE}') OR regexp_matches(path, '{SPLIT_RE}'))
    AND {label_path()} NOT IN (SELECT path FROM label_files)
),
d AS (SELECT DISTINCT image_id, det_id, cx::DOUBLE AS cx, cy::DOUBLE AS cy, w::DOUBLE AS w, h::DOUBLE AS h FROM detections),
cut AS (
  SELECT img.*, t.keep_rank, t.class_id, greatest(cx - w / 2, 0) AS x1, least(cx + w / 2, width) AS x2,
         greatest(cy - h / 2, 0) AS y1, least(cy + h / 2, height) AS y2
  FROM ({TOP_DETECTIONS_SQL}) t JOIN d USING (image_id, det_id) JOIN img USING (image_id)
  WHERE t.confidence >= 0.34::FLOAT
)
SELECT image_id, label_path, row_number() OVER (PARTITION BY image_id ORDER BY keep_rank)::INT AS line_no, class_id,
       (x1 + x2) / 2 / width AS cx, (y1 + y2) / 2 / height AS cy, (x2 - x1) / width AS w, (y2 - y1) / height AS h
FROM cut WHERE x1 < x2 AND y1 < y2
"""
