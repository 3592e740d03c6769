"""DuckDB SQL stating what the quarantine and report tables return."""

from tubetally.operators.evaluation_sql import PAIR_LABELS_SQL, RESOLVE_CLASSES_SQL
from tubetally.sources.coco_sql import CHECKED_ANNOTATIONS
from tubetally.sql_fragments import PHOTO_HEADERS, image_ext

REJECT_LABEL_LINES_SQL = r"""
SELECT path, line_no, regexp_replace(line, '\r$', '') AS line
FROM (
  SELECT path, line, line_no, regexp_extract_all(line, '\S+') AS tokens
  FROM (SELECT path, unnest(lines) AS line, unnest(generate_series(1, len(lines)))::INT AS line_no
        FROM (SELECT path, string_split(text, chr(10)) AS lines FROM label_files))
)
WHERE len(tokens) > 0
  AND NOT (regexp_matches(tokens[1], '^[+-]?[0-9]+$') AND TRY_CAST(tokens[1] AS INT) IS NOT NULL)
"""

REJECTED_ANNOTATIONS_SQL = f"""
SELECT doc_id, pos, ann_id, coco_image_id, CASE WHEN NOT ok THEN 'malformed_bbox' ELSE 'orphan' END AS reason
FROM ({CHECKED_ANNOTATIONS}) WHERE NOT (ok AND listed)
"""

UNMATCHED_FOLDERS_SQL = f"SELECT folder, n_files FROM ({RESOLVE_CLASSES_SQL}) WHERE norm_class_id IS NULL"

UNLABELLED_IMAGES_SQL = f"SELECT image_id, path, label_path FROM ({PAIR_LABELS_SQL}) WHERE NOT has_label"

DECODE_ERRORS_SQL = f"SELECT image_id, path FROM ({PHOTO_HEADERS}) WHERE NOT readable AND {image_ext()}"

IMAGE_SIZES_SQL = f"SELECT image_id, width, height FROM ({PHOTO_HEADERS}) WHERE readable"
