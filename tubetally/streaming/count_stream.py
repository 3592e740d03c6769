"""The streaming request counter.

Requests arrive on a topic as ``{"image": "<base64>"}``; every accepted
message gets one JSON reply on the reply topic, keyed by the request key:
``{"status": "success", "processed_time", "total_pipe", "out_image"}`` or
``{"status": "error", "processed_time", "error_message"}``. The query is a
stateless append pipeline apart from remembering which offsets were answered,
with its progress in a checkpoint folder, so a restart resumes where it
stopped. Malformed messages are dropped from the reply path (and can be
written to a quarantine sink with :func:`quarantine_stream`); they never fail
the query. Empty micro-batches write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubetally.functions.codecs import reply_codec as default_reply_codec
from tubetally.operators.requests import classify, parse_requests
from tubetally.plans.replies import accepted_payloads, count_replies
from tubetally.streaming.deliveries import first_deliveries

REQUEST_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset long, msg_time timestamp, msg_key binary, msg_value binary"
)


def read_requests_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to ``topic``; columns as in :data:`REQUEST_SCHEMA`."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_requests_files(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int = 64) -> DataFrame:
    """Landed request files (parquet, :data:`REQUEST_SCHEMA`) read as a stream."""
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def count_stream(requests: DataFrame, detector=None, codec=None, reply_codec=None, dedupe: bool = True) -> DataFrame:
    """Streaming replies with processed time, the re-encoded image and the JSON value.

    With ``dedupe`` (the default) landed copies of a message are answered once;
    the state holds a few intervals of offsets per partition. A Kafka subscription
    never delivers an offset twice, so ``dedupe=False`` keeps that query stateless.
    """
    payloads = accepted_payloads(parse_requests(requests, dedupe=False))
    if dedupe:
        payloads = first_deliveries(payloads)
    replies = count_replies(payloads, detector, codec, reply_codec or default_reply_codec())
    processed = F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
    out = replies.withColumn("processed_time", processed)
    value = F.to_json(F.struct("status", "processed_time", "total_pipe", "out_image", "error_message"))
    return out.withColumn("value", value)


def quarantine_stream(requests: DataFrame) -> DataFrame:
    """Rejected messages with their reason, for a quarantine sink."""
    return classify(requests).where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "reason", "msg_value"
    )


def start_reply_sink(
    replies: DataFrame,
    checkpoint: str,
    path: str | None = None,
    servers: str | None = None,
    topic: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write replies to a Kafka topic (``servers``/``topic``) or a parquet folder (``path``)."""
    if servers:
        writer = (
            replies.select(F.col("msg_key").cast("binary").alias("key"), F.col("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
        )
    else:
        writer = replies.writeStream.format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
