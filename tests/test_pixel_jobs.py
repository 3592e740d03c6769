"""Pixel jobs against slow loops on the small scale tables, the metrics CSV
round trip, and the stream's behaviour on batches that yield no reply."""

import datetime
import glob
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from conftest import data_dir
from tubetally import jobs
from tubetally.functions import bmp
from tubetally.operators import training
from tubetally.operators.inference import default_detector
from tubetally.streaming import count_stream as cs


def _photos(scale):
    return {r["image_id"]: r for r in pq.read_table(os.path.join(data_dir(scale), "photos.parquet")).to_pylist()}


def test_rasterize_masks_match_plain_fill(spark):
    tables = data_dir("sf0.01")
    photos = _photos("sf0.01")
    docs = {r["doc_id"]: r["path"].rsplit("/", 1)[0] for r in pq.read_table(os.path.join(tables, "coco_docs.parquet")).to_pylist()}
    anns = jobs.annotations_by_file(spark, tables).collect()
    listed = jobs.list_images(spark, tables).where("mode = 'masks'").collect()
    want = set()
    for img in listed:
        arr = bmp.decode(photos[img.image_id]["content"])
        if arr is None:
            continue
        h, w = arr.shape[:2]
        folder, name = img.path.rsplit("/images/", 1)
        mine = sorted((a for a in anns if docs[a.doc_id] == folder and a.file_name == name), key=lambda a: (a.doc_id, a.seq))
        mask = np.zeros((h, w), int)
        for a in mine:
            mask[max(0, min(a.y1, h)) : max(0, min(a.y2, h)), max(0, min(a.x1, w)) : max(0, min(a.x2, w))] = a.category_id + 1
        for v in range(256):
            row = [mask[v * h // 256][u * w // 256] for u in range(256)]
            u = 0
            while u < 256:
                end = u
                while end < 256 and row[end] == row[u]:
                    end += 1
                if row[u]:
                    want.add((img.image_id, v, u, end, row[u]))
                u = end
    got = {tuple(r) for r in jobs.rasterize_masks(spark, tables).collect()}
    assert got == want and want


def test_prepare_tensors_within_one_grey_level(spark):
    photos = _photos("sf0.01")
    rows = jobs.prepare_tensors(spark, data_dir("sf0.01")).limit(5).collect()
    assert rows
    for r in rows:
        arr = bmp.decode(photos[r.image_id]["content"]).astype(float)
        h, w = arr.shape[:2]
        t = np.array(r.tensor, dtype=np.float32).reshape(256, 256, 3)
        for v in (0, 77, 255):
            for u in (0, 128, 255):
                sy = min(max((v + 0.5) * h / 256 - 0.5, 0), h - 1)
                sx = min(max((u + 0.5) * w / 256 - 0.5, 0), w - 1)
                y0, x0 = int(sy), int(sx)
                y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
                fy, fx = sy - y0, sx - x0
                exact = ((arr[y0, x0] * (1 - fx) + arr[y0, x1] * fx) * (1 - fy) + (arr[y1, x0] * (1 - fx) + arr[y1, x1] * fx) * fy) / 255
                assert np.max(np.abs(t[v, u] - exact)) <= 0.004


def test_decode_request_images_match_bmp_decoder(spark):
    tables = data_dir("sf0.01")
    payloads = {(r.kafka_partition, r.kafka_offset): r for r in jobs.decode_payloads(spark, tables).collect()}
    images = jobs.decode_request_images(spark, tables).collect()
    assert len(images) == len(payloads)
    for r in images:
        p = payloads[(r.kafka_partition, r.kafka_offset)]
        arr = None if p.is_error else bmp.decode(p.payload)
        assert r.is_error == (arr is None)
        if arr is not None:
            assert (r.height, r.width, r.channels, r.data) == (arr.shape[0], arr.shape[1], 3, arr.tobytes())


def test_metric_history_csv_one_file_per_run(spark):
    history = jobs.metric_history(spark, data_dir("sf0.1"))
    out = tempfile.mkdtemp(prefix="metrics-csv-")
    training.write_metric_history_csv(history, out)
    runs = {r.run_id for r in history.select("run_id").distinct().collect()}
    for run in runs:
        files = glob.glob(os.path.join(out, f"run_id={run}", "*.csv"))
        assert len(files) == 1
        with open(files[0]) as fh:
            assert fh.readline().strip() == "Epoch,Box Loss,Class Loss,DFL Loss,Precision,Recall,mAP50,mAP50-95"
    back = training.read_metric_history_csv(spark, out)
    assert back.count() == history.count()


def test_stream_writes_nothing_for_batches_without_replies(spark):
    # Messages made up for the test: none is a JSON object with an image key.
    t = datetime.datetime(2026, 3, 1)
    rows = [("t", 0, i, t, None, v) for i, v in enumerate([b"{x", b"5", b'{"a":1}'])]
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame(rows, cs.REQUEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part=a")
    work = tempfile.mkdtemp(prefix="stream-")
    q = cs.start_reply_sink(
        cs.count_stream(cs.read_requests_files(spark, landing), default_detector()).drop("value"),
        checkpoint=f"{work}/ckpt",
        path=f"{work}/out",
        available_now=True,
    )
    q.awaitTermination()
    assert sum(p["numInputRows"] for p in q.recentProgress) == 3
    written = glob.glob(os.path.join(work, "out", "part-*"))
    assert sum(pq.read_table(f).num_rows for f in written) == 0
