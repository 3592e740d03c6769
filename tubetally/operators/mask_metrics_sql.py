"""DuckDB SQL stating what the segmentation metrics are: every pixel of every photo is looked up."""

from tubetally.operators.masks_sql import FOREGROUND, MASKED_IMAGES
from tubetally.sources.coco_sql import ANNOTATIONS_BY_FILE_SQL
from tubetally.sql_fragments import SPLIT_RE

SEGMENTATION_METRICS_SQL = f"""
WITH img AS (
  SELECT m.image_id, m.W, m.H, (SELECT any_value(model) FROM seg_maps s WHERE s.image_id = m.image_id) AS model,
         regexp_extract(p.path, '{SPLIT_RE}', 1) AS split, regexp_extract(p.path, '^(.*)/images/[^/]+$', 1) AS folder,
         regexp_extract(p.path, '([^/]*)$', 1) AS fname
  FROM ({MASKED_IMAGES}) m JOIN photos p USING (image_id)
  WHERE regexp_matches(p.path, '{SPLIT_RE}') AND regexp_matches(lower(p.path), '\\.(jpg|jpeg|png)$')
),
box AS (
  SELECT i.image_id, a.x1, a.y1, a.x2, a.y2
  FROM img i JOIN ({ANNOTATIONS_BY_FILE_SQL}) a ON a.file_name = i.fname
  JOIN coco_docs d ON d.doc_id = a.doc_id AND regexp_extract(d.path, '^(.*)/[^/]*$', 1) = i.folder
),
px AS (SELECT image_id, model, split, y, unnest(range(W)) AS x FROM (SELECT *, unnest(range(H)) AS y FROM img)),
true_px AS (
  SELECT DISTINCT px.image_id, px.y, px.x FROM px JOIN box b USING (image_id)
  WHERE px.x >= b.x1 AND px.x < b.x2 AND px.y >= b.y1 AND px.y < b.y2
),
flag AS (
  SELECT px.*, f.x IS NOT NULL AS p, t.x IS NOT NULL AS t
  FROM px LEFT JOIN ({FOREGROUND}) f ON f.image_id = px.image_id AND f.y = px.y AND f.x = px.x
  LEFT JOIN true_px t ON t.image_id = px.image_id AND t.y = px.y AND t.x = px.x
),
s AS (
  SELECT model, split, count(DISTINCT image_id) AS n_images, count(*) FILTER (WHERE p AND t) AS tp,
         count(*) FILTER (WHERE p AND NOT t) AS fp, count(*) FILTER (WHERE t AND NOT p) AS fn,
         count(*) FILTER (WHERE NOT p AND NOT t) AS tn
  FROM flag GROUP BY 1, 2
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall, CASE WHEN tp + fp + fn > 0 THEN tp / (tp + fp + fn) END AS iou
FROM s
"""
