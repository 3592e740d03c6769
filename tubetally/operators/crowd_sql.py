"""DuckDB SQL stating what crowd merging returns.

Components come from the transitive closure of the "centres within eps"
relation inside crowded images.
"""

from tubetally.operators.suppression_sql import NMS_SQL
from tubetally.sql_fragments import BOXES


def merge_crowded_sql(source: str, threshold: int = 50, eps: float = 20.0) -> str:
    return f"""
WITH RECURSIVE b AS (
  SELECT image_id, det_id, x1, y1, x2, y2,
         (x1 + x2) / 2.0 AS cx, (y1 + y2) / 2.0 AS cy,
         count(*) OVER (PARTITION BY image_id) AS n
  FROM ({source})
),
c AS (SELECT * FROM b WHERE n > {threshold}),
edge AS (
  SELECT p.image_id, p.det_id AS a, q.det_id AS b
  FROM c p JOIN c q ON p.image_id = q.image_id
  WHERE (p.cx - q.cx) * (p.cx - q.cx) + (p.cy - q.cy) * (p.cy - q.cy) <= {eps} * {eps}
),
reach(image_id, a, b) AS (
  SELECT image_id, a, b FROM edge
  UNION
  SELECT r.image_id, r.a, e.b FROM reach r JOIN edge e ON e.image_id = r.image_id AND e.a = r.b
),
label AS (SELECT image_id, a AS det_id, min(b) AS cluster_min_det FROM reach GROUP BY 1, 2)
SELECT image_id, det_id AS cluster_min_det, 1 AS n_members, x1, y1, x2, y2 FROM b WHERE n <= {threshold}
UNION ALL
SELECT c.image_id, l.cluster_min_det, count(*)::INT, min(x1), min(y1), max(x2), max(y2)
FROM c JOIN label l USING (image_id, det_id)
GROUP BY c.image_id, l.cluster_min_det
"""


MERGE_CROWDED_SQL = merge_crowded_sql(BOXES)

CROWD_ADJUSTED_COUNTS_SQL = f"""
WITH k AS ({NMS_SQL}),
m AS ({merge_crowded_sql("SELECT * FROM k")})
SELECT image_id, count(*) AS n_kept, count(*) > 50 AS crowded,
       (SELECT count(*) FROM m WHERE m.image_id = k.image_id) AS final_count
FROM k GROUP BY image_id
"""
