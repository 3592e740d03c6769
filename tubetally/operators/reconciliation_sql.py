"""DuckDB SQL stating where label files and COCO documents disagree: every candidate pair is visited in turn."""

from tubetally.operators.metrics_sql import LABEL_BOXES_SQL, SPLIT_IMAGES, iou_sql
from tubetally.sources.coco_sql import CHECKED_ANNOTATIONS, COCO_IMAGES_SQL

RECONCILE_ANNOTATIONS_SQL = f"""
WITH RECURSIVE entry AS (
  SELECT DISTINCT p.image_id, i.doc_id, i.coco_image_id
  FROM photos p JOIN ({COCO_IMAGES_SQL}) i ON i.file_name = regexp_extract(p.path, '([^/]*)$', 1)
  JOIN coco_docs d ON d.doc_id = i.doc_id AND regexp_extract(d.path, '^(.*)/[^/]*$', 1) = regexp_extract(p.path, '^(.*)/images/[^/]+$', 1)
  WHERE p.image_id IN ({SPLIT_IMAGES})
),
t AS (SELECT * FROM ({LABEL_BOXES_SQL}) WHERE image_id IN (SELECT image_id FROM entry)),
a AS (
  SELECT e.image_id, c.doc_id, c.pos, c.category_id, bbox_x AS x1, bbox_y AS y1, bbox_x + bbox_w AS x2, bbox_y + bbox_h AS y2
  FROM ({CHECKED_ANNOTATIONS}) c JOIN entry e ON e.doc_id = c.doc_id AND e.coco_image_id = c.coco_image_id WHERE ok AND listed
),
pairs AS (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY iou DESC, line_no, doc_id, pos) AS rk
  FROM (SELECT t.image_id, t.line_no, t.class_id, a.doc_id, a.pos, a.category_id, {iou_sql('t', 'a')} AS iou
        FROM t JOIN a ON a.image_id = t.image_id)
  WHERE iou >= 0.5
),
walk(image_id, rk, lines, anns, matched) AS (
  SELECT DISTINCT image_id, 0::BIGINT, []::INT[], []::VARCHAR[], false FROM entry
  UNION ALL
  SELECT w.image_id, q.rk, CASE WHEN q.free THEN list_append(w.lines, q.line_no) ELSE w.lines END,
         CASE WHEN q.free THEN list_append(w.anns, q.ann) ELSE w.anns END, q.free
  FROM walk w, LATERAL (
    SELECT rk, line_no, doc_id || ':' || pos AS ann,
           NOT list_contains(w.lines, line_no) AND NOT list_contains(w.anns, doc_id || ':' || pos) AS free
    FROM pairs WHERE image_id = w.image_id AND rk = w.rk + 1
  ) q
),
m AS (SELECT pairs.* FROM pairs JOIN walk USING (image_id, rk) WHERE matched)
SELECT image_id, line_no, class_id AS label_class, doc_id, pos, category_id AS coco_class, iou
FROM m WHERE class_id IS DISTINCT FROM category_id
UNION ALL
SELECT image_id, line_no, class_id, NULL, NULL, NULL, NULL FROM t ANTI JOIN m USING (image_id, line_no)
UNION ALL
SELECT image_id, NULL, NULL, doc_id, pos, category_id, NULL FROM a ANTI JOIN m USING (image_id, doc_id, pos)
"""
