"""DuckDB SQL stating what greedy suppression returns.

A recursive walk visits each image's (or image-class group's) boxes in order
and carries the list of kept boxes.
"""

from tubetally.sql_fragments import BOXES


def _iou(a: str, b: str) -> str:
    inter = (
        f"(greatest(0, least({a}.x2, {b}.x2) - greatest({a}.x1, {b}.x1))::DOUBLE"
        f" * greatest(0, least({a}.y2, {b}.y2) - greatest({a}.y1, {b}.y1))::DOUBLE)"
    )
    union = (
        f"(({a}.x2 - {a}.x1)::DOUBLE * ({a}.y2 - {a}.y1)::DOUBLE"
        f" + ({b}.x2 - {b}.x1)::DOUBLE * ({b}.y2 - {b}.y1)::DOUBLE - {inter})"
    )
    return f"(CASE WHEN {union} <= 0 THEN 0.0 ELSE {inter} / {union} END)"


def greedy_nms_sql(source: str, threshold: float, by_class: bool) -> str:
    """Kept boxes of ``source`` with keep_rank, by a recursive walk."""
    grp = "image_id, class_id" if by_class else "image_id"
    join_grp = "b.image_id = w.image_id" + (" AND b.class_id = w.class_id" if by_class else "")
    cls_sel = "class_id" if by_class else "NULL::INT AS class_id"
    return f"""
WITH RECURSIVE b AS (
  SELECT *, row_number() OVER (PARTITION BY {grp} ORDER BY confidence DESC, det_id) AS rk FROM ({source})
),
walk(image_id, class_id, rk, kept) AS (
  SELECT DISTINCT image_id, {cls_sel}, 0::BIGINT,
         []::STRUCT(det_id BIGINT, class_id INT, confidence FLOAT, x1 INT, y1 INT, x2 INT, y2 INT)[]
  FROM b
  UNION ALL
  SELECT w.image_id, w.class_id, w.rk + 1,
         CASE WHEN len(list_filter(w.kept, lambda k: {_iou('k', 'b')} > {threshold})) > 0 THEN w.kept
              ELSE list_append(w.kept, {{'det_id': b.det_id, 'class_id': b.class_id, 'confidence': b.confidence,
                                         'x1': b.x1, 'y1': b.y1, 'x2': b.x2, 'y2': b.y2}}) END
  FROM walk w JOIN b ON {join_grp} AND b.rk = w.rk + 1
),
final AS (
  SELECT image_id, kept FROM walk
  QUALIFY rk = max(rk) OVER (PARTITION BY image_id, class_id)
)
SELECT image_id, k.det_id, pos::INT AS keep_rank, k.class_id, k.confidence, k.x1, k.y1, k.x2, k.y2
FROM (SELECT image_id, unnest(kept) AS k, unnest(generate_series(1, len(kept))) AS pos FROM final)
"""


CONFIDENT = f"SELECT * FROM ({BOXES}) WHERE confidence > 0.3::FLOAT"

NMS_SQL = greedy_nms_sql(CONFIDENT, 0.3, by_class=False)

NMS_PER_CLASS_SQL = greedy_nms_sql(CONFIDENT, 0.3, by_class=True)

TOP_DETECTIONS_SQL = f"""
SELECT image_id, det_id, keep_rank, class_id, confidence, x1, y1, x2, y2 FROM (
  SELECT image_id, det_id, class_id, confidence, x1, y1, x2, y2,
         row_number() OVER (PARTITION BY image_id ORDER BY confidence DESC, det_id)::INT AS keep_rank
  FROM ({greedy_nms_sql(BOXES, 0.7, by_class=True)})
) WHERE keep_rank <= 300
"""
