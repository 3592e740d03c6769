"""DuckDB SQL stating what threshold tuning returns: every image is counted at every threshold."""

from tubetally.operators.evaluation_sql import COMPARE_COUNTS_SQL

TUNE_CONFIDENCE_SQL = f"""
WITH img AS (SELECT image_id, class_id, truth FROM ({COMPARE_COUNTS_SQL})),
d AS (SELECT DISTINCT image_id, class_id, det_id, confidence FROM detections),
n AS (
  SELECT i.image_id, i.class_id, i.truth, p.pct, count(d.det_id) AS n
  FROM img i CROSS JOIN range(101) p(pct)
  LEFT JOIN d ON d.image_id = i.image_id AND d.class_id = i.class_id AND d.confidence >= (p.pct / 100.0)::FLOAT
  GROUP BY 1, 2, 3, 4
),
s AS (
  SELECT c.class_id, p.pct::INT AS threshold_pct, count(n.image_id) AS total, count(n.image_id) FILTER (WHERE n.n = n.truth) AS correct
  FROM (SELECT class_id FROM pipe_classes WHERE NOT is_background) c CROSS JOIN range(101) p(pct)
  LEFT JOIN n ON n.class_id = c.class_id AND n.pct = p.pct
  GROUP BY 1, 2
)
SELECT *, CASE WHEN total > 0 THEN 100.0::DOUBLE * correct / total END AS accuracy,
       total > 0 AND row_number() OVER (PARTITION BY class_id ORDER BY correct DESC, threshold_pct) = 1 AS best
FROM s
"""
