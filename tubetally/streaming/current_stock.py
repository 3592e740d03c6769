"""How many pipes lie in front of each camera now, kept up to date from the request stream.

The state holds one message per camera, the newest that was counted. Whenever a newer
one arrives, the stream adds a row to a table; the newest row of a camera is its
current stock, so the table can be read at any time while the stream runs. Late
and repeated messages change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tubetally.operators.requests import parse_requests
from tubetally.plans.replies import accepted_payloads, count_replies
from tubetally.session import ship_package

#: What tells which message is newer, in this order, and its count.
NEWEST = ["sent", "kafka_partition", "kafka_offset", "total_pipe"]
STATE = "sent long, kafka_partition int, kafka_offset long, total_pipe long"
CHANGES = f"device string, {STATE}"


def camera_counts(requests: DataFrame, detector=None, codec=None) -> DataFrame:
    """Counted messages as ``device`` and the columns of :data:`STATE`; ``sent`` is in microseconds.

    Messages whose key is missing or no valid UTF-8 text belong to no camera.
    """
    named = requests.where(F.col("msg_key").isNotNull() & F.is_valid_utf8("msg_key"))
    parsed = parse_requests(named, dedupe=False)
    payloads = accepted_payloads(parsed, F.unix_micros("msg_time").alias("sent"))
    replies = count_replies(payloads, detector, codec, with_image=False, carried="sent long")
    return replies.where("status = 'success'").select(F.col("msg_key").alias("device"), *NEWEST)


def stock_changes(counts: DataFrame) -> DataFrame:
    """The streaming rows of :data:`CHANGES`, at most one per camera and micro-batch."""
    ship_package(counts.sparkSession)

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = tuple(state.get) if state.exists else ()
        newest = max([known, *(tuple(map(int, row)) for frame in frames for row in frame[NEWEST].to_numpy())])
        if newest > known:
            state.update(newest)
            yield pd.DataFrame([(*key, *newest)], columns=["device", *NEWEST])

    return counts.groupBy("device").applyInPandasWithState(run, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)


def current_stock(spark: SparkSession, path: str) -> DataFrame:
    """Per camera the newest counted message of the table that the stream writes to ``path``."""
    newest = spark.read.schema(CHANGES).parquet(path).groupBy("device").agg(F.max(F.struct(*NEWEST)).alias("newest"))
    return newest.select("device", "newest.*").select(
        "device", F.timestamp_micros("sent").alias("msg_time"), "kafka_partition", "kafka_offset", "total_pipe"
    )
