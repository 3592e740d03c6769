"""Shared fragments of the DuckDB SQL that states what jobs return.

The DuckDB SQL of each job lives beside the job's module (``*_sql.py``);
these helpers keep the common parts (BMP header bytes, layout patterns,
label-line parsing, distinct boxes) written once.
"""

CLASS_RE = r"^data/type/([^/]+)/(.+)$"
SPLIT_RE = r"^data/pipes/([^/]+)/images/([^/]+)$"
IMAGE_EXT = r"regexp_matches(lower({p}), '\.(jpg|jpeg|png|bmp)$')"


def image_ext(col: str = "path") -> str:
    return IMAGE_EXT.format(p=col)


def _hex_byte(offset: int) -> str:
    return f"substr(hx, {2 * offset + 1}, 2)"


def u16(offset: int) -> str:
    return f"TRY_CAST('0x' || {_hex_byte(offset + 1)} || {_hex_byte(offset)} AS BIGINT)"


def u32(offset: int) -> str:
    parts = " || ".join(_hex_byte(offset + i) for i in (3, 2, 1, 0))
    return f"TRY_CAST('0x' || {parts} AS BIGINT)"


def i32(offset: int) -> str:
    v = u32(offset)
    return f"(CASE WHEN {v} >= 2147483648 THEN {v} - 4294967296 ELSE {v} END)"


def bmp_rows(source: str, keys: str, blob: str) -> str:
    """Rows of ``source`` with BMP header facts of ``blob``: the ``keys`` columns,
    ``hx`` (hex text), ``off``, ``hgt`` (signed height), ``W``, ``H`` and ``readable``."""
    return f"""
SELECT {keys}, hx, off, hgt,
       CASE WHEN readable THEN w END::INT AS W,
       CASE WHEN readable THEN abs(hgt) END::INT AS H,
       readable
FROM (
  SELECT {keys}, hx, off, w, hgt,
         coalesce(n >= 54 AND substr(hx, 1, 4) = '424D' AND bpp = 24 AND comp = 0
                  AND w > 0 AND hgt <> 0 AND n >= off + ((w * 3 + 3) // 4) * 4 * abs(hgt)::DOUBLE, false) AS readable
  FROM (
    SELECT {keys}, octet_length({blob}) AS n, hx,
           {u16(28)} AS bpp, {u32(30)} AS comp, {i32(18)} AS w, {i32(22)} AS hgt, {u32(10)} AS off
    FROM (SELECT *, hex({blob}) AS hx FROM ({source}))
  )
)
"""


# Photos with their BMP header facts: image_id, path, width, height, readable.
PHOTO_HEADERS = f"""
SELECT image_id, path, W AS width, H AS height, readable
FROM ({bmp_rows("SELECT image_id, path, content FROM photos", "image_id, path", "content")})
"""


def decoded_pixels(rows_sql: str, keys: str) -> str:
    """Top-down BGR pixel bytes of readable rows produced by :func:`bmp_rows`."""
    stride = "((W * 3 + 3) // 4 * 4)"
    start = f"(off + (CASE WHEN hgt > 0 THEN H - 1 - r ELSE r END) * {stride}) * 2 + 1"
    return f"""
SELECT {keys}, unhex(string_agg(substr(hx, {start}, W * 6), '' ORDER BY r)) AS data
FROM (SELECT *, unnest(range(H)) AS r FROM ({rows_sql}) WHERE readable)
GROUP BY {keys}
"""


# Distinct detections as integer corner boxes.
BOXES = """
SELECT DISTINCT image_id, det_id, model, class_id, confidence,
       trunc(cx - w / 2)::INT AS x1, trunc(cy - h / 2)::INT AS y1,
       trunc(cx + w / 2)::INT AS x2, trunc(cy + h / 2)::INT AS y2
FROM detections
"""

# Label lines whose first token is an integer.
LABEL_LINES = r"""
SELECT path, line_no, TRY_CAST(tokens[1] AS INT) AS class_id,
       CASE WHEN ok THEN c1 END AS cx, CASE WHEN ok THEN c2 END AS cy,
       CASE WHEN ok THEN c3 END AS w, CASE WHEN ok THEN c4 END AS h
FROM (
  SELECT path, line_no, tokens,
         TRY_CAST(regexp_extract(tokens[2], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS c1, TRY_CAST(regexp_extract(tokens[3], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS c2,
         TRY_CAST(regexp_extract(tokens[4], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS c3, TRY_CAST(regexp_extract(tokens[5], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS c4,
         len(tokens) >= 5 AND TRY_CAST(regexp_extract(tokens[2], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) IS NOT NULL AND TRY_CAST(regexp_extract(tokens[3], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) IS NOT NULL
           AND TRY_CAST(regexp_extract(tokens[4], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) IS NOT NULL AND TRY_CAST(regexp_extract(tokens[5], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) IS NOT NULL AS ok
  FROM (
    SELECT path, line_no, regexp_extract_all(line, '\S+') AS tokens
    FROM (
      SELECT path, unnest(lines) AS line, unnest(generate_series(1, len(lines))) AS line_no
      FROM (SELECT path, string_split(text, chr(10)) AS lines FROM label_files)
    )
  )
)
WHERE regexp_matches(coalesce(tokens[1], ''), '^[+-]?[0-9]+$') AND TRY_CAST(tokens[1] AS INT) IS NOT NULL
"""


def label_path(col: str = "path") -> str:
    """SQL for the label path of an image path."""
    txt = f"regexp_replace({col}, '\\.[^./]*$', '.txt')"
    return (
        f"(CASE WHEN regexp_matches({col}, '^data/pipes/[^/]+/images/[^/]+$') "
        f"THEN regexp_replace({txt}, '^(data/pipes/[^/]+/)images/', '\\1labels/') ELSE {txt} END)"
    )
