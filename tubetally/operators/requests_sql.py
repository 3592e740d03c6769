"""DuckDB SQL stating what request parsing and payload decoding return.

DuckDB's JSON reader is strict (double quotes only, nothing after the value),
which makes it an independent statement of the acceptance rule.
"""

from tubetally.sql_fragments import bmp_rows, decoded_pixels

_MESSAGES = r"""
SELECT kafka_partition, kafka_offset, msg_key, msg_time, msg_value,
       trim(txt, ' ' || chr(9) || chr(10) || chr(13)) AS t
FROM (
  SELECT *, try(decode(msg_value)) AS txt
  FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_key, msg_time, msg_value FROM pipe_requests)
)
"""

_CLASSIFIED = f"""
SELECT *,
  CASE WHEN msg_value IS NULL THEN 'null_value'
       WHEN t IS NULL OR NOT coalesce(json_valid(t), false) THEN 'not_json'
       WHEN json_type(CASE WHEN json_valid(t) THEN t END) <> 'OBJECT' THEN 'not_object'
       WHEN json_type(CASE WHEN json_valid(t) THEN t END, '$.image') IS NULL THEN 'no_image_key'
  END AS reason
FROM ({_MESSAGES})
"""

PARSE_REQUESTS_SQL = f"""
SELECT kafka_partition, kafka_offset, decode(msg_key) AS msg_key, msg_time,
       CASE WHEN json_type(t, '$.image') = 'VARCHAR' THEN json_extract_string(t, '$.image') END AS image
FROM ({_CLASSIFIED}) WHERE reason IS NULL
"""

REJECT_REQUESTS_SQL = f"""
SELECT kafka_partition, kafka_offset, reason, msg_value FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL
"""

_CLEAN = f"""
SELECT kafka_partition, kafka_offset, image,
       regexp_replace(CASE WHEN starts_with(image, 'data:') THEN regexp_replace(image, '^data:[^,]*,', '') ELSE image END,
                      '[^A-Za-z0-9+/=]', '', 'g') AS c
FROM ({PARSE_REQUESTS_SQL})
"""

DECODE_PAYLOADS_SQL = f"""
SELECT kafka_partition, kafka_offset,
       CASE WHEN ok THEN from_base64(c) END AS payload, NOT ok AS is_error
FROM (
  SELECT *, coalesce(image IS NOT NULL AND length(c) % 4 = 0
                     AND regexp_full_match(c, '[A-Za-z0-9+/]*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?'), false) AS ok
  FROM ({_CLEAN})
)
"""

_PAYLOAD_ROWS = bmp_rows(
    "SELECT kafka_partition, kafka_offset, payload FROM p WHERE NOT is_error",
    "kafka_partition, kafka_offset",
    "payload",
)

DECODE_REQUEST_IMAGES_SQL = f"""
WITH p AS MATERIALIZED ({DECODE_PAYLOADS_SQL}),
d AS ({_PAYLOAD_ROWS}),
px AS ({decoded_pixels("SELECT * FROM d", "kafka_partition, kafka_offset")})
SELECT p.kafka_partition, p.kafka_offset,
       CASE WHEN d.readable THEN d.H END AS height, CASE WHEN d.readable THEN d.W END AS width,
       CASE WHEN d.readable THEN 3 END AS channels, px.data,
       NOT coalesce(d.readable, false) AS is_error
FROM p LEFT JOIN d USING (kafka_partition, kafka_offset) LEFT JOIN px USING (kafka_partition, kafka_offset)
"""

DEVICE_HEALTH_SQL = f"""
WITH m AS (
  SELECT DISTINCT kafka_partition, kafka_offset, coalesce(TRY(decode(msg_key)), '') AS device, msg_time::DATE AS day FROM pipe_requests
),
r AS (SELECT kafka_partition, kafka_offset, true AS rejected FROM ({REJECT_REQUESTS_SQL})),
d AS (SELECT kafka_partition, kafka_offset, is_error FROM ({DECODE_REQUEST_IMAGES_SQL}))
SELECT device, day, count(*) AS n_messages, count(*) FILTER (WHERE rejected) AS n_rejected,
       count(*) FILTER (WHERE is_error) AS n_unreadable, count(*) FILTER (WHERE NOT is_error) AS n_images
FROM m LEFT JOIN r USING (kafka_partition, kafka_offset) LEFT JOIN d USING (kafka_partition, kafka_offset)
GROUP BY 1, 2
"""
