"""DuckDB SQL stating what the cascade fusion and its evaluation return."""

from tubetally.operators.masks_sql import BLOBS, MASK_ROI_SQL
from tubetally.operators.suppression_sql import CONFIDENT, greedy_nms_sql
from tubetally.operators.evaluation_sql import COMPARE_COUNTS_SQL
from tubetally.sql_fragments import CLASS_RE, LABEL_LINES, image_ext, label_path

_KEPT = f"SELECT image_id, count(*) AS kept FROM ({greedy_nms_sql(CONFIDENT, 0.3, by_class=False)}) GROUP BY 1"


def _fused(kept_sql: str) -> str:
    return f"""
SELECT r.image_id,
       CASE WHEN r.x1 IS NULL THEN 0 ELSE coalesce(k.kept, 0) END AS yolo_count,
       b.n_blobs AS unet_count,
       CASE WHEN r.x1 IS NOT NULL AND coalesce(k.kept, 0) > 0 THEN k.kept ELSE b.n_blobs END AS final_count,
       CASE WHEN r.x1 IS NULL THEN NULL ELSE {{'x1': r.x1, 'y1': r.y1, 'x2': r.x2, 'y2': r.y2}} END AS roi
FROM ({MASK_ROI_SQL}) r JOIN ({BLOBS}) b USING (image_id) LEFT JOIN ({kept_sql}) k USING (image_id)
"""


CASCADE_COUNTS_SQL = _fused(_KEPT)

_PLAN2_IMAGES = f"""
SELECT p.image_id, p.path, c.class_id
FROM photos p
JOIN (SELECT class_id, replace(lower(class_name), ' ', '') AS k FROM pipe_classes WHERE NOT is_background) c
  ON replace(lower(regexp_extract(p.path, '{CLASS_RE}', 1)), ' ', '') = c.k
WHERE regexp_matches(p.path, '{CLASS_RE}') AND NOT contains(regexp_extract(p.path, '{CLASS_RE}', 2), '/')
  AND {image_ext('p.path')}
"""

_TRUTH = f"""
SELECT i.image_id, i.class_id, count(l.line_no) AS truth
FROM ({_PLAN2_IMAGES}) i LEFT JOIN ({LABEL_LINES}) l ON l.path = {label_path('i.path')} AND l.class_id = i.class_id
GROUP BY 1, 2
"""


def _evaluation(fused_sql: str) -> str:
    return f"""
WITH t AS ({_TRUTH}),
f AS ({fused_sql}),
cmp AS (SELECT t.class_id, f.final_count = t.truth AS correct FROM t JOIN f USING (image_id) WHERE t.truth > 0),
cls AS (SELECT class_id, class_name FROM pipe_classes WHERE NOT is_background)
SELECT c.class_id, c.class_name, count(cmp.class_id) AS total,
       count(cmp.class_id) FILTER (WHERE cmp.correct) AS correct,
       CASE WHEN count(cmp.class_id) = 0 THEN NULL
            ELSE round(100.0::DOUBLE * count(cmp.class_id) FILTER (WHERE cmp.correct) / count(cmp.class_id), 2) END AS accuracy
FROM cls c LEFT JOIN cmp USING (class_id) GROUP BY 1, 2
"""


EVALUATE_CASCADE_SQL = _evaluation(CASCADE_COUNTS_SQL)

_CLASS_CONFIDENT = f"""
SELECT b.* FROM ({CONFIDENT}) b JOIN ({_PLAN2_IMAGES}) i ON i.image_id = b.image_id AND i.class_id = b.class_id
"""

EVALUATE_CASCADE_CLASS_FILTERED_SQL = _evaluation(
    _fused(f"SELECT image_id, count(*) AS kept FROM ({greedy_nms_sql(_CLASS_CONFIDENT, 0.3, by_class=False)}) GROUP BY 1")
)

CASCADE_DISAGREEMENTS_SQL = f"""
SELECT image_id, yolo_count, unet_count, abs(yolo_count - unet_count) AS gap
FROM ({CASCADE_COUNTS_SQL}) WHERE roi IS NOT NULL AND abs(yolo_count - unet_count) > 2
"""

COMPARE_PLANS_SQL = f"""
WITH both_plans AS (
  SELECT c.class_id, c.correct AS one, k.final_count = c.truth AS two
  FROM ({COMPARE_COUNTS_SQL}) c JOIN ({CASCADE_COUNTS_SQL}) k USING (image_id) JOIN photos p USING (image_id)
  WHERE NOT contains(regexp_extract(p.path, '{CLASS_RE}', 2), '/')
)
SELECT *, CASE WHEN only_plan1 > only_plan2 THEN 1 WHEN only_plan2 > only_plan1 THEN 2 END AS better
FROM (
  SELECT c.class_id, c.class_name, count(b.class_id) AS total, count(*) FILTER (WHERE one AND two) AS both_right,
         count(*) FILTER (WHERE one AND NOT two) AS only_plan1, count(*) FILTER (WHERE NOT one AND two) AS only_plan2,
         count(*) FILTER (WHERE NOT one AND NOT two) AS neither
  FROM pipe_classes c LEFT JOIN both_plans b USING (class_id) WHERE NOT c.is_background GROUP BY 1, 2
)
"""
