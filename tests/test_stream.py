"""The streaming counter equals the batch backfill and resumes from its checkpoint."""

import os
import re
import tempfile

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from tubetally import jobs
from tubetally.operators.inference import default_detector
from tubetally.streaming import count_stream as cs
from tubetally.streaming import current_stock as stock
from tubetally.streaming import deliveries
from tubetally.streaming import device_health as dh

KEY = ["kafka_partition", "kafka_offset"]


def test_stream_equals_batch(spark):
    tables = data_dir("sf0.01")
    stream = jobs.count_stream(spark, tables)
    batch = jobs.count_requests_batch(spark, tables)
    cols = KEY + ["msg_key", "status", "total_pipe"]
    assert sorted(stream.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    rows = stream.collect()
    assert len({(r.kafka_partition, r.kafka_offset) for r in rows}) == len(rows)
    for r in rows:
        assert (r.error_message is not None) == (r.status == "error")
        assert (r.out_image is not None) == (r.status == "success")
        assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", r.processed_time)


def test_restart_resumes_without_losing_or_repeating_replies(spark):
    requests = spark.read.parquet(os.path.join(data_dir("sf0.001"), "pipe_requests.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    requests.where("kafka_offset % 2 = 0").coalesce(1).write.mode("overwrite").parquet(f"{landing}/part=a")

    def run():
        source = cs.read_requests_files(spark, landing, glob="*.parquet")
        q = cs.start_reply_sink(
            cs.count_stream(source, default_detector()).drop("value"),
            checkpoint=f"{work}/ckpt",
            path=f"{work}/out",
            available_now=True,
        )
        q.awaitTermination()

    run()
    first = spark.read.parquet(f"{work}/out").count()
    requests.where("kafka_offset % 2 = 1").coalesce(1).write.mode("overwrite").parquet(f"{landing}/part=b")
    run()
    run()
    replies = spark.read.parquet(f"{work}/out")
    whole = jobs.count_requests_batch(spark, data_dir("sf0.001"))
    assert first < replies.count()
    assert sorted(replies.select(*KEY, "status").collect()) == sorted(whole.select(*KEY, "status").collect())
    assert replies.groupBy(*KEY).count().where(F.col("count") > 1).count() == 0


def test_device_health_survives_restarts_and_repeated_deliveries(spark):
    requests = spark.read.parquet(os.path.join(data_dir("sf0.001"), "pipe_requests.parquet"))
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="health-")

    def run():
        source = cs.read_requests_files(spark, landing, max_files=1)
        dh.start_health_sink(dh.health_increments(source), f"{work}/out", f"{work}/ckpt", available_now=True).awaitTermination()

    # Later files deliver part of the earlier ones again.
    requests.where("kafka_offset % 3 = 0").coalesce(1).write.parquet(f"{landing}/part=a")
    run()
    requests.where("kafka_offset % 3 < 2").repartition(2).write.parquet(f"{landing}/part=b")
    run()
    run()
    requests.coalesce(1).write.parquet(f"{landing}/part=c")
    run()
    whole = jobs.device_health_stream(spark, data_dir("sf0.001"))
    assert sorted(dh.device_health(spark, f"{work}/out").collect()) == sorted(whole.collect())


def test_current_stock_is_the_newest_counted_message_whatever_the_order_of_arrival(spark):
    tables = data_dir("sf0.001")
    requests = spark.read.parquet(os.path.join(tables, "pipe_requests.parquet"))
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stock-")

    def run():
        source = cs.read_requests_files(spark, landing, max_files=1)
        changes = stock.stock_changes(stock.camera_counts(source))
        cs.start_reply_sink(changes, f"{work}/ckpt", path=f"{work}/out", available_now=True).awaitTermination()

    # The newest messages come first, and some come again.
    for part in ("kafka_offset % 3 = 2", "kafka_offset % 3 > 0", "kafka_offset % 3 = 0"):
        requests.where(part).orderBy(F.desc("msg_time")).coalesce(1).write.mode("append").parquet(landing)
        run()
    sent = {(r.kafka_partition, r.kafka_offset): (r.msg_key, r.msg_time) for r in requests.drop("msg_value").collect()}
    newest = {}
    for r in jobs.count_requests_batch(spark, tables).where("status = 'success'").collect():
        key, time = sent[r.kafka_partition, r.kafka_offset]
        if key is not None and bytes(key).decode(errors="ignore").encode() == bytes(key):
            found = (time, r.kafka_partition, r.kafka_offset, r.total_pipe)
            newest[bytes(key).decode()] = max(newest.get(bytes(key).decode(), found), found)
    assert newest
    for table in (stock.current_stock(spark, f"{work}/out"), jobs.current_stock_stream(spark, tables)):
        assert {row.device: tuple(row)[1:] for row in table.collect()} == newest


def test_offsets_are_remembered_as_few_intervals():
    rng = np.random.default_rng(2)
    starts, ends, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), set()
    for _ in range(200):
        offsets = rng.integers(0, 300, rng.integers(1, 20))
        new = deliveries.unseen(offsets, starts, ends)
        assert set(offsets[new]) == set(offsets) - seen and new.sum() == len(set(offsets) - seen)
        if new.any():
            starts, ends = deliveries.with_offsets(offsets[new], starts, ends)
        seen |= set(offsets.tolist())
        assert {i for a, b in zip(starts, ends, strict=True) for i in range(a, b)} == seen
        assert (starts[1:] > ends[:-1]).all()
