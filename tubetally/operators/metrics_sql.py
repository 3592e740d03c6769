"""DuckDB SQL stating what the ground-truth boxes are."""

from tubetally.sql_fragments import LABEL_LINES, PHOTO_HEADERS, image_ext, label_path

LABEL_BOXES_SQL = f"""
WITH img AS (
  SELECT image_id, width, height, {label_path()} AS lp FROM ({PHOTO_HEADERS})
  WHERE readable AND regexp_matches(path, '^data/pipes/[^/]+/images/[^/]+$') AND {image_ext()}
)
SELECT i.image_id, l.line_no, l.class_id,
       (l.cx - l.w / 2) * i.width AS x1, (l.cy - l.h / 2) * i.height AS y1,
       (l.cx + l.w / 2) * i.width AS x2, (l.cy + l.h / 2) * i.height AS y2
FROM img i JOIN ({LABEL_LINES}) l ON l.path = i.lp
WHERE l.cx IS NOT NULL AND l.class_id BETWEEN 0 AND 6
"""

SPLIT_IMAGES = f"""
SELECT image_id FROM ({PHOTO_HEADERS})
WHERE readable AND regexp_matches(path, '^data/pipes/[^/]+/images/[^/]+$') AND {image_ext()}
  AND {label_path()} IN (SELECT path FROM label_files)
"""

_PREDS = f"""
SELECT DISTINCT model, image_id, class_id, det_id, confidence,
       cx - w / 2 AS x1, cy - h / 2 AS y1, cx + w / 2 AS x2, cy + h / 2 AS y2
FROM detections WHERE image_id IN ({SPLIT_IMAGES}) AND class_id BETWEEN 0 AND 6
"""


def iou_sql(a: str, b: str) -> str:
    inter = (
        f"(greatest(0, least({a}.x2, {b}.x2) - greatest({a}.x1, {b}.x1))"
        f" * greatest(0, least({a}.y2, {b}.y2) - greatest({a}.y1, {b}.y1)))"
    )
    union = f"(({a}.x2 - {a}.x1) * ({a}.y2 - {a}.y1) + ({b}.x2 - {b}.x1) * ({b}.y2 - {b}.y1) - {inter})"
    return f"(CASE WHEN {union} <= 0 THEN 0.0 ELSE {inter} / {union} END)"


DETECTION_METRICS_SQL = f"""
WITH RECURSIVE p AS ({_PREDS}),
scored AS (SELECT DISTINCT model, image_id FROM detections WHERE image_id IN ({SPLIT_IMAGES})),
mt AS (SELECT s.model, t.* FROM ({LABEL_BOXES_SQL}) t JOIN scored s USING (image_id)),
n_truth AS (SELECT model, class_id, count(*) AS n_truth FROM mt GROUP BY 1, 2),
d AS (SELECT *, row_number() OVER (PARTITION BY model, image_id, class_id ORDER BY confidence DESC, det_id) AS rk FROM p),
th AS (SELECT unnest(range(50, 100, 5)) AS t_pct),
walk(model, image_id, class_id, t_pct, rk, used, det_id, confidence, tp) AS (
  SELECT DISTINCT model, image_id, class_id, t_pct, 0::BIGINT, []::INT[], NULL::BIGINT, NULL::FLOAT, NULL::BOOLEAN
  FROM d, th
  UNION ALL
  SELECT w.model, w.image_id, w.class_id, w.t_pct, w.rk + 1,
         CASE WHEN b.best IS NULL THEN w.used ELSE list_append(w.used, b.best.line) END,
         d.det_id, d.confidence, b.best IS NOT NULL
  FROM walk w
  JOIN d ON d.model = w.model AND d.image_id = w.image_id AND d.class_id = w.class_id AND d.rk = w.rk + 1,
  LATERAL (
    SELECT max({{'iou': {iou_sql('d', 'mt')}, 'neg': -mt.line_no, 'line': mt.line_no}}) AS best
    FROM mt
    WHERE mt.model = w.model AND mt.image_id = w.image_id AND mt.class_id = w.class_id
      AND NOT list_contains(w.used, mt.line_no) AND {iou_sql('d', 'mt')} >= w.t_pct / 100.0
  ) b
),
flags AS (SELECT model, class_id, t_pct, det_id, confidence, tp FROM walk WHERE rk > 0),
ranked AS (
  SELECT f.*, n.n_truth,
         sum(tp::INT) OVER w AS hits, row_number() OVER w AS rnk
  FROM flags f JOIN n_truth n USING (model, class_id)
  WINDOW w AS (PARTITION BY model, class_id, t_pct ORDER BY confidence DESC, det_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pts AS (SELECT unnest(range(0, 101)) AS r),
ap AS (
  SELECT k.model, k.class_id, k.t_pct,
         sum(coalesce((SELECT max(x.hits / x.rnk) FROM ranked x
                       WHERE x.model = k.model AND x.class_id = k.class_id AND x.t_pct = k.t_pct
                         AND x.tp AND 100 * x.hits >= pts.r * x.n_truth), 0)) / 101 AS ap
  FROM (SELECT DISTINCT model, class_id, t_pct FROM ranked) k, pts
  GROUP BY 1, 2, 3
),
at50 AS (SELECT model, class_id, count(*) AS n_det, count(*) FILTER (WHERE tp) AS tp50 FROM flags WHERE t_pct = 50 GROUP BY 1, 2)
SELECT n.model, n.class_id, n.n_truth, coalesce(a.n_det, 0) AS n_det,
       CASE WHEN coalesce(a.n_det, 0) > 0 THEN a.tp50 / a.n_det END AS precision50,
       CASE WHEN coalesce(a.n_det, 0) > 0 THEN a.tp50 / n.n_truth END AS recall50,
       coalesce((SELECT ap FROM ap WHERE ap.model = n.model AND ap.class_id = n.class_id AND ap.t_pct = 50), 0) AS ap50,
       coalesce((SELECT sum(ap) FROM ap WHERE ap.model = n.model AND ap.class_id = n.class_id), 0) / 10 AS ap50_95
FROM n_truth n LEFT JOIN at50 a USING (model, class_id)
"""
