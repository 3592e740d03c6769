"""Inputs that are rare in stored tables: large and odd messages, failing models,
images scored by two models, odd label tokens, captions. All rows are made up here."""

import base64
import json

import numpy as np
import pytest

from tubetally.functions import bmp
from tubetally.functions.captions import draw_caption
from tubetally.operators import evaluation as ev
from tubetally.operators import requests as rq
from tubetally.plans import enhanced as enh
from tubetally.plans import replies as rp
from tubetally.sources.images import scan_images
from tubetally.sources.labels import parse_label_lines

REQUEST = "topic string, kafka_partition int, kafka_offset long, msg_time timestamp, msg_key binary, msg_value binary"


def messages(spark, values, key=b"k"):
    return spark.createDataFrame([("t", 0, i, None, key, value) for i, value in enumerate(values)], REQUEST)


def test_large_and_repeated_keys_are_accepted(spark):
    large = b'{"image":"' + b"A" * 24_000_000 + b'"}'
    values = [large, b'{"image":"x","a":1,"a":2}', b"{'image':'x'}", b'{"image":NaN} x', b'{"image":NaN}']
    assert [row.kafka_offset for row in rq.parse_requests(messages(spark, values)).select("kafka_offset").collect()] in (
        [0, 1],
        [1, 0],
    )


def test_odd_key_and_failing_model_still_get_replies(spark):
    class FailsOnWide:  # stand-in model that raises for some images
        def predict(self, image):
            if image.shape[1] > 4:
                raise RuntimeError("out of memory")
            return []

    images = [bmp.encode(np.zeros((4, width, 3), np.uint8)) for width in (4, 8)]
    values = [json.dumps({"image": base64.b64encode(image).decode()}).encode() for image in images]
    replies = {r.kafka_offset: r for r in rp.count_requests_batch(messages(spark, values, b"\xff\xfe"), FailsOnWide()).collect()}
    assert [replies[i].status for i in (0, 1)] == ["success", "error"]
    assert "out of memory" in replies[1].error_message


def test_accuracy_of_two_models_on_one_image(spark):
    compared = spark.createDataFrame([(1, 0, 2)], "image_id long, class_id int, truth long")
    boxes = spark.createDataFrame(
        [(1, "a", 0, 0.9), (1, "a", 0, 0.8), (1, "b", 0, 0.9)], "image_id long, model string, class_id int, confidence float"
    )
    classes = spark.createDataFrame([(0, "P", False)], "class_id int, class_name string, is_background boolean")
    found = {row.model: row.correct for row in ev.model_accuracy(compared, boxes, classes).collect()}
    assert found == {"a": 1, "b": 0}


@pytest.mark.parametrize("token", ["nan", "inf", "0.5f", "0.5d", "1e"])
def test_coordinates_are_decimal_numbers(spark, token):
    files = spark.createDataFrame([("a.txt", f"0 {token} .5 1. 5e-1\n0 0.5 .5 1. 5e-1")], "path string, text string")
    found = [row.cx for row in parse_label_lines(files).orderBy("line_no").collect()]
    assert found == [None, 0.5]


def test_extensions_in_any_case(spark, tmp_path):
    for name in ("a.jpg", "b.JPG", "c.Jpg", "d.txt"):
        (tmp_path / name).write_bytes(b"x")
    assert sorted(row.path for row in scan_images(spark, str(tmp_path)).select("path").collect()) == ["a.jpg", "b.JPG", "c.Jpg"]


def test_caption_pixels():
    image = np.zeros((12, 14, 3), np.uint8)
    draw_caption(image, "1.", 1, 9)
    assert image[9, 2:5, 1].tolist() == [255] * 3 and image[3, 3, 1] == 255
    assert image[:, :, 0].sum() == 0 and image[10:].sum() == 0
    draw_caption(image, "Count: 12", -3, 2)


def test_dataset_copy_leaves_labels_of_broken_images_out(spark, tmp_path):
    good = bmp.encode(np.full((8, 8, 3), 90, np.uint8))
    rows = [(1, "data/pipes/train/images/a.png", good), (2, "data/pipes/train/images/b.png", b"broken")]
    photos = spark.createDataFrame(rows, "image_id long, path string, content binary")
    texts = [(f"data/pipes/train/labels/{name}.txt", "0 .5 .5 1 1") for name in "ab"]
    labels = spark.createDataFrame(texts, "path string, text string")
    listed, images, of_images, _ = enh.enhanced_dataset(photos, labels)
    enh.write_dataset(images, of_images, str(tmp_path / "out"))
    assert listed.count() == 2
    assert [row.file_name for row in spark.read.parquet(str(tmp_path / "out" / "labels")).collect()] == ["a.txt"]
