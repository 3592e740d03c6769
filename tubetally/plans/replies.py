"""Counting objects in request images and building replies.

Batch backfill and the streaming counter share these transforms: accepted
messages, their payload bytes, one detector pass per image inside an Arrow
task, then reply columns. A reply is ``success`` with the number of boxes the
detector returns (no confidence filter) and the image re-encoded, or
``error`` with a message; requests the parser rejects get no reply.
"""

from __future__ import annotations

import base64

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubetally.functions.arrow import map_rows
from tubetally.functions.codecs import default_codec
from tubetally.operators.inference import default_detector
from tubetally.operators.requests import parse_requests, payload_column

REPLY_SCHEMA = (
    "kafka_partition int, kafka_offset long, msg_key string, status string, "
    "total_pipe long, error_message string, out_image string"
)


def accepted_payloads(parsed: DataFrame, *more: Column) -> DataFrame:
    payload, is_error = payload_column(F.col("image"))
    return parsed.select(
        "kafka_partition", "kafka_offset", "msg_key", payload.alias("payload"), is_error.alias("payload_error"),
        (F.col("image").isNull()).alias("image_null"), *more,
    )


def count_replies(
    payloads: DataFrame, detector=None, codec=None, reply_codec=None, with_image: bool = True, carried: str | None = None
) -> DataFrame:
    """One reply per accepted message: status, box count, error text, re-encoded image.

    ``carried`` names a further column of ``payloads``, with its type, that every reply keeps.
    """
    detector = detector or default_detector()
    codec = codec or default_codec()
    reply_codec = reply_codec or default_codec()
    keys = ["kafka_partition", "kafka_offset", "msg_key", *([carried.split()[0]] if carried else [])]

    def per_row(row):
        base = {name: row[name] for name in keys}
        if row["image_null"]:
            yield {**base, "status": "error", "error_message": "image field is null or not a string"}
            return
        if row["payload_error"]:
            yield {**base, "status": "error", "error_message": "image field is not valid base64"}
            return
        arr = codec.decode(row["payload"])
        if arr is None:
            yield {**base, "status": "error", "error_message": "payload is not a decodable image"}
            return
        try:
            found = len(detector.predict(arr))
        except Exception as failure:  # a supplied model may raise anything; the other messages are still answered
            yield {**base, "status": "error", "error_message": f"detector failed: {failure}"}
            return
        out = {**base, "status": "success", "total_pipe": found}
        if with_image:
            out["out_image"] = base64.b64encode(reply_codec.encode(arr)).decode("ascii")
        yield out

    return map_rows(payloads, per_row, f"{REPLY_SCHEMA}, {carried}" if carried else REPLY_SCHEMA)


def count_requests_batch(requests: DataFrame, detector=None, codec=None) -> DataFrame:
    """Backfill over a landed request table: the replies the stream would send."""
    replies = count_replies(accepted_payloads(parse_requests(requests)), detector, codec, with_image=False)
    return replies.select("kafka_partition", "kafka_offset", "msg_key", "status", "total_pipe", "error_message")

