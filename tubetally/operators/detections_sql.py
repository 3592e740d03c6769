"""DuckDB SQL stating what the detection operators return."""

from tubetally.sql_fragments import BOXES, image_ext

NORMALIZE_BOXES_SQL = BOXES

FILTER_DETECTIONS_SQL = f"""
SELECT image_id, det_id, class_id, confidence, x1, y1, x2, y2
FROM ({BOXES}) WHERE confidence >= 0.34::FLOAT
"""

COUNT_OBJECTS_SQL = f"""
WITH b AS ({BOXES}),
img AS (SELECT image_id FROM photos WHERE {image_ext()})
SELECT i.image_id,
       count(b.det_id) FILTER (WHERE b.confidence >= 0.34::FLOAT) AS n_boxes,
       count(b.det_id) AS n_all
FROM img i LEFT JOIN b USING (image_id)
GROUP BY i.image_id
"""

COUNT_OBJECTS_BY_CLASS_SQL = f"""
WITH b AS ({BOXES}),
imgs AS (SELECT DISTINCT image_id FROM b),
cls AS (SELECT class_id FROM pipe_classes WHERE NOT is_background)
SELECT i.image_id, c.class_id,
       count(b.det_id) FILTER (WHERE b.confidence >= 0.34::FLOAT) AS n_boxes
FROM imgs i CROSS JOIN cls c
LEFT JOIN b ON b.image_id = i.image_id AND b.class_id = c.class_id
GROUP BY 1, 2
"""

NUMBER_DETECTIONS_SQL = f"""
WITH k AS (SELECT * FROM ({BOXES}) WHERE confidence >= 0.34::FLOAT),
n AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY confidence DESC, det_id)::INT AS n FROM k)
SELECT image_id, det_id, n, n::VARCHAR AS caption_plain,
       printf('Class: %d, Conf: %.2f', class_id, confidence::DOUBLE) AS caption_class,
       'Count: ' || n::VARCHAR || ', ' || printf('Class: %d, Conf: %.2f', class_id, confidence::DOUBLE) AS caption_count,
       x1 AS label_x, y1 - 10 AS label_y
FROM n
"""
