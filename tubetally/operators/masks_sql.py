"""DuckDB SQL stating what the mask jobs return.

Pixels are enumerated explicitly: every photo pixel looks up its source cell
of the map, foreground pixels form runs by gaps-and-islands, and blobs are
the transitive closure of touching runs in adjacent rows.
"""

from tubetally.sources.coco_sql import ANNOTATIONS_BY_FILE_SQL
from tubetally.sql_fragments import PHOTO_HEADERS, SPLIT_RE

MAPS = """
SELECT image_id, height AS mh, width AS mw, prob
FROM (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY scored_at) AS rn FROM seg_maps
      WHERE prob IS NOT NULL AND len(prob) = height * width)
WHERE rn = 1
"""

MASKED_IMAGES = f"""
SELECT h.image_id, h.width AS W, h.height AS H, m.mh, m.mw, m.prob
FROM ({PHOTO_HEADERS}) h JOIN ({MAPS}) m USING (image_id)
WHERE h.readable
"""

FOREGROUND = f"""
SELECT image_id, y, x FROM (
  SELECT image_id, y, x,
         prob[least(y * mh // H, mh - 1) * mw + least(x * mw // W, mw - 1) + 1] AS p
  FROM (SELECT image_id, W, H, mh, mw, prob, y, unnest(range(W)) AS x
        FROM (SELECT *, unnest(range(H)) AS y FROM ({MASKED_IMAGES})))
)
WHERE p > 0.4::FLOAT AND p < 'infinity'::FLOAT
"""

RUNS = f"""
SELECT image_id, y, min(x)::INT AS x_start, (max(x) + 1)::INT AS x_end
FROM (SELECT *, x - row_number() OVER (PARTITION BY image_id, y ORDER BY x) AS grp FROM ({FOREGROUND}))
GROUP BY image_id, y, grp
"""

THRESHOLD_MASKS_SQL = f"SELECT image_id, y::INT AS y, x_start, x_end FROM ({RUNS})"

MASK_ROI_SQL = f"""
WITH f AS (SELECT image_id, min(x) AS minx, max(x) AS maxx, min(y) AS miny, max(y) AS maxy FROM ({FOREGROUND}) GROUP BY 1)
SELECT i.image_id, i.W AS width, i.H AS height,
       CASE WHEN f.minx IS NOT NULL THEN greatest(f.minx - 5, 0) END::INT AS x1,
       CASE WHEN f.minx IS NOT NULL THEN greatest(f.miny - 5, 0) END::INT AS y1,
       CASE WHEN f.minx IS NOT NULL THEN least(f.maxx + 1 + 5, i.W - 1) END::INT AS x2,
       CASE WHEN f.minx IS NOT NULL THEN least(f.maxy + 1 + 5, i.H - 1) END::INT AS y2
FROM ({MASKED_IMAGES}) i LEFT JOIN f USING (image_id)
"""

BLOBS = f"""
WITH RECURSIVE r AS (SELECT *, row_number() OVER () AS rid FROM ({RUNS})),
edge AS (
  SELECT a.image_id, a.rid AS a, b.rid AS b FROM r a JOIN r b
    ON a.image_id = b.image_id AND b.y = a.y + 1 AND a.x_start <= b.x_end AND b.x_start <= a.x_end
  UNION ALL
  SELECT a.image_id, b.rid AS a, a.rid AS b FROM r a JOIN r b
    ON a.image_id = b.image_id AND b.y = a.y + 1 AND a.x_start <= b.x_end AND b.x_start <= a.x_end
  UNION ALL
  SELECT image_id, rid, rid FROM r
),
reach(image_id, a, b) AS (
  SELECT image_id, a, b FROM edge
  UNION
  SELECT reach.image_id, reach.a, edge.b FROM reach JOIN edge ON edge.image_id = reach.image_id AND edge.a = reach.b
),
comp AS (SELECT image_id, a, min(b) AS c FROM reach GROUP BY 1, 2)
SELECT i.image_id, count(DISTINCT comp.c) AS n_blobs
FROM ({MASKED_IMAGES}) i LEFT JOIN comp USING (image_id)
GROUP BY i.image_id
"""

COUNT_BLOBS_SQL = BLOBS


def _rasterize_sql() -> str:
    return f"""
WITH imgs AS (
  SELECT image_id, width AS W, height AS H,
         regexp_extract(path, '^(.*)/images/[^/]+$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS fname
  FROM ({PHOTO_HEADERS})
  WHERE readable AND regexp_matches(path, '{SPLIT_RE}') AND regexp_matches(lower(path), '\\.(jpg|jpeg|png)$')
),
docs AS (SELECT doc_id, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder FROM coco_docs),
a AS (
  SELECT i.image_id, an.doc_id, an.seq, an.category_id + 1 AS val,
         least(greatest(an.x1, 0), i.W) AS x1, least(greatest(an.x2, 0), i.W) AS x2,
         least(greatest(an.y1, 0), i.H) AS y1, least(greatest(an.y2, 0), i.H) AS y2
  FROM imgs i JOIN ({ANNOTATIONS_BY_FILE_SQL}) an ON an.file_name = i.fname
  JOIN docs d ON d.doc_id = an.doc_id AND d.folder = i.folder
),
cells AS (
  SELECT i.image_id, t1.v, t2.u, (t1.v * i.H) // 256 AS sy, (t2.u * i.W) // 256 AS sx
  FROM imgs i, range(256) t1(v), range(256) t2(u)
  WHERE i.image_id IN (SELECT image_id FROM a)
),
val AS (
  SELECT c.image_id, c.v, c.u, arg_max(a.val, {{'d': a.doc_id, 's': a.seq}}) AS value
  FROM cells c JOIN a ON a.image_id = c.image_id AND c.sy >= a.y1 AND c.sy < a.y2 AND c.sx >= a.x1 AND c.sx < a.x2
  GROUP BY 1, 2, 3
),
g AS (SELECT *, u - row_number() OVER (PARTITION BY image_id, v, value ORDER BY u) AS grp FROM val)
SELECT image_id, v::INT AS v, min(u)::INT AS x_start, (max(u) + 1)::INT AS x_end, value::INT AS value
FROM g GROUP BY image_id, v, value, grp
"""


RASTERIZE_MASKS_SQL = _rasterize_sql()
