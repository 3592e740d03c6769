"""DuckDB SQL stating what BMP decoding and cropping return.

Pixel rows are cut out of the hex text of the body: row ``r`` of a
bottom-up image is stored at ``offset + (H - 1 - r) * stride``.
"""

from tubetally.operators.masks_sql import MASK_ROI_SQL
from tubetally.sql_fragments import PHOTO_HEADERS, decoded_pixels, i32, image_ext, u32

_ROWS = f"""
SELECT image_id, path, readable, W, H, off, hgt, hx, (W * 3 + 3) // 4 * 4 AS stride
FROM (
  SELECT h.image_id, h.path, h.readable, h.width AS W, h.height AS H, hx,
         {u32(10)} AS off, {i32(22)} AS hgt
  FROM (SELECT image_id, path, content, hex(content) AS hx FROM photos WHERE {image_ext()}) p
  JOIN ({PHOTO_HEADERS}) h USING (image_id)
)
"""


def _row_hex(row: str, x0: str = "0", width: str = "W") -> str:
    start = f"(off + (CASE WHEN hgt > 0 THEN H - 1 - {row} ELSE {row} END) * stride + ({x0}) * 3) * 2 + 1"
    return f"substr(hx, {start}, ({width}) * 6)"


DECODE_IMAGES_SQL = f"""
WITH d AS ({_ROWS}),
px AS ({decoded_pixels("SELECT * FROM d", "image_id")})
SELECT d.image_id, d.path,
       CASE WHEN d.readable THEN d.H END AS height, CASE WHEN d.readable THEN d.W END AS width,
       CASE WHEN d.readable THEN 3 END AS channels, px.data, NOT d.readable AS is_error
FROM d LEFT JOIN px USING (image_id)
"""

CROP_TO_ROI_SQL = f"""
WITH d AS ({_ROWS}),
r AS (SELECT * FROM ({MASK_ROI_SQL}) WHERE x1 IS NOT NULL),
j AS (SELECT d.*, r.x1, r.y1, r.x2, r.y2 FROM d JOIN r USING (image_id) WHERE d.readable)
SELECT image_id, (y2 - y1)::INT AS height, (x2 - x1)::INT AS width,
       unhex(string_agg({_row_hex('rr', 'x1', 'x2 - x1')}, '' ORDER BY rr)) AS data
FROM (SELECT *, unnest(range(y1, y2)) AS rr FROM j)
GROUP BY image_id, x1, y1, x2, y2
"""
