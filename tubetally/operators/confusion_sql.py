"""DuckDB SQL stating what the confusion matrix is: every candidate pair is visited in turn."""

from tubetally.operators.metrics_sql import LABEL_BOXES_SQL, SPLIT_IMAGES, iou_sql

CONFUSION_MATRIX_SQL = f"""
WITH RECURSIVE img AS ({SPLIT_IMAGES}),
scored AS (SELECT DISTINCT model, image_id FROM detections WHERE image_id IN (SELECT image_id FROM img)),
p AS (
  SELECT DISTINCT model, image_id, det_id, class_id, cx - w / 2 AS x1, cy - h / 2 AS y1, cx + w / 2 AS x2, cy + h / 2 AS y2
  FROM detections WHERE image_id IN (SELECT image_id FROM img) AND confidence >= 0.34::FLOAT AND class_id BETWEEN 0 AND 6
),
t AS (SELECT s.model, b.* FROM ({LABEL_BOXES_SQL}) b JOIN scored s USING (image_id)),
pairs AS (
  SELECT *, row_number() OVER (PARTITION BY model, image_id ORDER BY iou DESC, det_id, line_no) AS rk
  FROM (SELECT p.model, p.image_id, p.det_id, p.class_id AS pc, t.line_no, t.class_id AS tc, {iou_sql('p', 't')} AS iou
        FROM p JOIN t ON t.model = p.model AND t.image_id = p.image_id)
  WHERE iou >= 0.5
),
walk(model, image_id, rk, dets, lines, matched, det_id, line_no, tc, pc) AS (
  SELECT model, image_id, 0::BIGINT, []::BIGINT[], []::INT[], false, NULL::BIGINT, NULL::INT, NULL::INT, NULL::INT FROM scored
  UNION ALL
  SELECT w.model, w.image_id, q.rk,
         CASE WHEN q.free THEN list_append(w.dets, q.det_id) ELSE w.dets END,
         CASE WHEN q.free THEN list_append(w.lines, q.line_no) ELSE w.lines END,
         q.free, q.det_id, q.line_no, q.tc, q.pc
  FROM walk w, LATERAL (
    SELECT *, NOT list_contains(w.dets, det_id) AND NOT list_contains(w.lines, line_no) AS free
    FROM pairs WHERE model = w.model AND image_id = w.image_id AND rk = w.rk + 1
  ) q
),
m AS (SELECT * FROM walk WHERE matched),
found AS (
  SELECT model, tc AS true_class, pc AS predicted_class FROM m
  UNION ALL
  SELECT model, 7, class_id FROM p ANTI JOIN m USING (model, image_id, det_id)
  UNION ALL
  SELECT model, class_id, 7 FROM t ANTI JOIN m USING (model, image_id, line_no)
)
SELECT model, a::INT AS true_class, b::INT AS predicted_class,
       (SELECT count(*) FROM found f WHERE f.model = k.model AND f.true_class = a AND f.predicted_class = b) AS n
FROM (SELECT DISTINCT model FROM scored) k, range(8) x(a), range(8) y(b)
WHERE NOT (a = 7 AND b = 7)
"""
