"""Image request messages: acceptance, quarantine and payload decoding.

A message is accepted when its value is valid UTF-8 holding exactly one
strict JSON value (double quotes only; white space around it allowed) that
is an object with the key ``image``. The check runs in the JVM with the
variant parser: wrapped as ``[text]`` and ``[text,0]`` the trimmed text must
give arrays of one and two elements, which rejects trailing content the
parser would otherwise ignore. A key may be repeated; the last value counts.
Everything the parser does not accept goes to a quarantine table with its reason, so no
message disappears silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubetally.functions.arrow import map_rows
from tubetally.functions.codecs import default_codec

_JSON_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"
# Standard JSON only, with strings of any length (an image of 36 MB is 48 million characters).
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}
_BASE64 = r"^[A-Za-z0-9+/]*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def distinct_messages(requests: DataFrame) -> DataFrame:
    """One row per (partition, offset); landed copies are equal rows."""
    return requests.dropDuplicates(["kafka_partition", "kafka_offset"])


def _array_of(v: Column, n: int) -> Column:
    """The variant is an array of exactly ``n`` elements."""
    return (
        F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))
        & F.variant_get(v, f"$[{n - 1}]", "variant").isNotNull()
        & F.variant_get(v, f"$[{n}]", "variant").isNull()
    )


def classify(requests: DataFrame) -> DataFrame:
    """Adds ``_doc`` (the parsed value) and ``reason`` (null when accepted).

    The text is parsed wrapped as ``[text]`` (the value is its only element)
    and as ``[text,0]`` (two elements), each once per row: the parse sits in
    a generator, so the optimiser cannot copy it into later filters.
    """
    text = F.when(F.is_valid_utf8(F.col("msg_value")), F.col("msg_value").cast("string"))
    trimmed = F.regexp_replace(text, _JSON_SPACE, "")
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    single = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "variant", _STRICT_JSON)
    pair = F.from_json(F.concat(F.lit("["), trimmed, F.lit(",0]")), "variant", _STRICT_JSON)
    one_value = F.coalesce(_array_of(single, 1) & _array_of(pair, 2), F.lit(False))
    parsed = F.struct(F.when(one_value, F.variant_get(single, "$[0]", "variant")).alias("_doc"))
    staged = requests.select("*", F.inline(F.array(parsed)))
    is_object = F.coalesce(F.schema_of_variant(F.col("_doc")).startswith("OBJECT"), F.lit(False))
    has_image = F.variant_get(F.col("_doc"), "$.image", "variant").isNotNull()
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(~has_image, F.lit("no_image_key"))
    )
    return staged.withColumn("reason", reason)


def image_field(doc: Column) -> Column:
    """The ``image`` text of a parsed message, null unless it is a JSON string."""
    field = F.variant_get(doc, "$.image", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(doc, "$.image", "string"))


def parse_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted messages with their image field (null unless it is a JSON string).

    ``dedupe`` drops landed copies of a (partition, offset); a source that never
    repeats an offset (a Kafka subscription) can skip it.
    """
    source = distinct_messages(requests) if dedupe else requests
    return (
        classify(source)
        .where(F.col("reason").isNull())
        .select(
            "kafka_partition",
            "kafka_offset",
            F.make_valid_utf8(F.col("msg_key").cast("string")).alias("msg_key"),
            "msg_time",
            image_field(F.col("_doc")).alias("image"),
        )
    )


def reject_requests(requests: DataFrame) -> DataFrame:
    """Quarantine: messages the parser does not accept, with the first reason that applies."""
    return (
        classify(distinct_messages(requests))
        .where(F.col("reason").isNotNull())
        .select("kafka_partition", "kafka_offset", "reason", "msg_value")
    )


def payload_column(image: Column) -> tuple[Column, Column]:
    """``(payload, is_error)`` from base64 image text.

    A ``data:`` prefix up to the first comma is removed, characters outside
    the base64 alphabet are ignored, and the rest must be padded base64 whose
    length is a multiple of 4 (an empty rest decodes to empty bytes).
    """
    stripped = F.when(image.startswith("data:"), F.regexp_replace(image, r"^data:[^,]*,", "")).otherwise(image)
    clean = F.regexp_replace(stripped, r"[^A-Za-z0-9+/=]", "")
    valid = (F.length(clean) % 4 == 0) & clean.rlike(_BASE64)
    ok = F.coalesce(image.isNotNull() & valid, F.lit(False))
    return F.when(ok, F.unbase64(clean)), ~ok


def decode_payloads(parsed: DataFrame) -> DataFrame:
    """Each accepted message's image text as bytes, or an error flag."""
    payload, is_error = payload_column(F.col("image"))
    return parsed.select("kafka_partition", "kafka_offset", payload.alias("payload"), is_error.alias("is_error"))


def decode_request_images(payloads: DataFrame, codec=None) -> DataFrame:
    """Rasters of request payloads; payloads that are no image are flagged."""
    codec = codec or default_codec()

    def per_row(row):
        arr = None if row["is_error"] else codec.decode(row["payload"])
        base = {"kafka_partition": row["kafka_partition"], "kafka_offset": row["kafka_offset"]}
        if arr is None:
            yield {**base, "is_error": True}
        else:
            yield {**base, "height": int(arr.shape[0]), "width": int(arr.shape[1]), "channels": 3,
                   "data": arr.tobytes(), "is_error": False}

    return map_rows(
        payloads.select("kafka_partition", "kafka_offset", "payload", "is_error"),
        per_row,
        "kafka_partition int, kafka_offset long, height int, width int, channels int, data binary, is_error boolean",
    )
