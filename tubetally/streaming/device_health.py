"""Following on the request stream which cameras send messages without a usable image.

Every micro-batch adds its counts per device and day to a table, each message
once. Summing up that table gives the state of all devices at any time, also while
the stream runs. A message counts on the day it was sent, however late it arrives.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubetally.functions.bmp import header_columns
from tubetally.operators.requests import classify, image_field, payload_column
from tubetally.streaming.deliveries import first_deliveries

COUNTS = ["n_messages", "n_rejected", "n_unreadable", "n_images"]
INCREMENTS = "device string, day date, " + ", ".join(f"{name} long" for name in COUNTS)


def message_health(requests: DataFrame) -> DataFrame:
    """Per message its device, its UTC day, and whether it is rejected, unreadable or an image.

    ``device`` is empty when the key is missing or no valid UTF-8 text.
    """
    payload, is_error = payload_column(image_field(F.col("_doc")))
    rejected = F.col("reason").isNotNull()
    readable = ~is_error & F.coalesce(header_columns(payload).getField("readable"), F.lit(False))
    return classify(requests).select(
        "kafka_partition",
        "kafka_offset",
        F.coalesce(F.when(F.is_valid_utf8("msg_key"), F.col("msg_key").cast("string")), F.lit("")).alias("device"),
        F.date_from_unix_date(F.floor(F.unix_seconds("msg_time") / 86400).cast("int")).alias("day"),
        F.lit(1).cast("long").alias("n_messages"),
        rejected.cast("long").alias("n_rejected"),
        (~rejected & ~readable).cast("long").alias("n_unreadable"),
        (~rejected & readable).cast("long").alias("n_images"),
    )


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby(["device", "day"], as_index=False)[COUNTS].sum()


def health_increments(requests: DataFrame) -> DataFrame:
    """The streaming counts that each micro-batch adds; repeated deliveries add nothing."""
    return first_deliveries(message_health(requests), _summed, INCREMENTS)


def start_health_sink(increments: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Add the counts to a parquet table; after a restart with the same checkpoint nothing is lost or counted twice."""
    writer = increments.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).outputMode("append").start()


def device_health(spark: SparkSession, path: str) -> DataFrame:
    """Per device and day the messages so far: all, rejected, without a readable image, and with one."""
    counted = spark.read.schema(INCREMENTS).parquet(path)
    return counted.groupBy("device", "day").agg(*[F.sum(name).alias(name) for name in COUNTS])
