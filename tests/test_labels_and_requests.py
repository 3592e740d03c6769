"""Label-line parsing and request acceptance on small rows built here.

The label texts and request messages below are made up for the test.
"""

import base64
import datetime

from tubetally.functions import bmp
from tubetally.operators import requests as rq
from tubetally.plans import replies
from tubetally.sources import labels

import numpy as np


def test_label_lines_skip_junk_and_accept_tabs_and_plus(spark):
    text = "\n".join(["", "abc 0.1 0.2 0.3 0.4", "1.0 0.5 0.5 0.1 0.1", "\t+1 0.5 0.5 0.2 0.2", "2  0.1   0.1 0.1 0.1\r", "3 0.1"])
    df = spark.createDataFrame([("a.txt", text)], "path string, text string")
    rows = sorted((r.line_no, r.class_id, r.cx) for r in labels.parse_label_lines(df).collect())
    assert rows == [(4, 1, 0.5), (5, 2, 0.1), (6, 3, None)]
    rejected = sorted((r.line_no, r.line) for r in labels.reject_label_lines(df).collect())
    assert [n for n, _ in rejected] == [2, 3]


def test_ground_truth_counts_per_class(spark):
    df = spark.createDataFrame([("a.txt", "1 0 0 0 0\n1 0 0 0 0\n7 0 0 0 0\n")], "path string, text string")
    assert sorted((r.class_id, r.n_objects) for r in labels.ground_truth_counts(df).collect()) == [(1, 2), (7, 1)]


SCHEMA = "topic string, kafka_partition int, kafka_offset long, msg_time timestamp, msg_key binary, msg_value binary"


def _messages(spark, values):
    t = datetime.datetime(2026, 3, 1)
    rows = [("t", 0, i, t, b"dev-1", v) for i, v in enumerate(values)]
    rows.append(rows[0])  # a message landed twice
    return spark.createDataFrame(rows, SCHEMA)


def test_requests_rejected_with_their_reason(spark):
    image = base64.b64encode(bmp.encode(np.zeros((4, 5, 3), np.uint8))).decode()
    values = [
        b"{x", b'{"a":1}', b"5", b'["image"]', None, b"", b"\xff\xfe{", b"{'image': 'QQ=='}",
        b'{"IMAGE":"QQ=="}', b'{"image":"QQ=="} x', b'{"image":null}', b'{"image":42}',
        f'  {{"image": "{image}", "note": "n"}}  '.encode(),
    ]
    df = _messages(spark, values)
    reasons = {r.kafka_offset: r.reason for r in rq.reject_requests(df).collect()}
    assert reasons == {
        0: "not_json", 1: "no_image_key", 2: "not_object", 3: "not_object", 4: "null_value", 5: "not_json",
        6: "not_json", 7: "not_json", 8: "no_image_key", 9: "not_json",
    }
    accepted = {r.kafka_offset: r.image for r in rq.parse_requests(df).collect()}
    assert accepted == {10: None, 11: None, 12: image}
    assert set(reasons).isdisjoint(accepted)


def test_payloads_strict_base64_and_data_uri(spark):
    raw = bmp.encode(np.full((3, 3, 3), 9, np.uint8))
    good = base64.b64encode(raw).decode()
    df = spark.createDataFrame(
        [
            (0, 0, "k", None, "data:image/bmp;base64," + good),
            (0, 1, "k", None, good[:20] + "\r\n" + good[20:]),
            (0, 2, "k", None, good.rstrip("=")) if good.endswith("=") else (0, 2, "k", None, good[:-1]),
            (0, 3, "k", None, None),
            (0, 4, "k", None, ""),
            (0, 5, "k", None, "!!!!"),
        ],
        "kafka_partition int, kafka_offset long, msg_key string, msg_time timestamp, image string",
    )
    out = {r.kafka_offset: (r.payload, r.is_error) for r in rq.decode_payloads(df).collect()}
    assert out[0] == (raw, False) and out[1] == (raw, False)
    assert out[2] == (None, True) and out[3] == (None, True)
    assert out[4] == (b"", False)
    assert out[5] == (b"", False)
    images = {r.kafka_offset: r.is_error for r in rq.decode_request_images(rq.decode_payloads(df)).collect()}
    assert images == {0: False, 1: False, 2: True, 3: True, 4: True, 5: True}


def test_replies_error_for_null_image_and_non_image_bytes(spark):
    not_image = base64.b64encode(b"hello world!").decode()
    image = base64.b64encode(bmp.encode(np.zeros((6, 6, 3), np.uint8))).decode()
    values = [b'{"image":null}', f'{{"image":"{not_image}"}}'.encode(), f'{{"image":"{image}"}}'.encode()]
    out = {r.kafka_offset: r for r in replies.count_requests_batch(_messages(spark, values)).collect()}
    assert out[0].status == "error" and out[0].total_pipe is None and out[0].error_message
    assert out[1].status == "error" and out[1].error_message
    assert out[2].status == "success" and out[2].total_pipe == 0 and out[2].error_message is None
    assert out[2].msg_key == "dev-1"
