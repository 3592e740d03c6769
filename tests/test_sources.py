"""Readers of raw folders, on small files the test writes (names, labels and
COCO content are made up for the test)."""

import json
import os
import tempfile

import numpy as np

from tubetally.functions import bmp
from tubetally.sources import coco, images, labels


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_scan_images_lists_relative_paths_and_skips_other_files(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    body = bmp.encode(np.zeros((3, 4, 3), np.uint8))
    names = [
        "data/type/TYPE 2 - IQA1425/ống nước 1.bmp",
        "data/type/TYPE 2 - IQA1425/batch1/a+b.JPG",
        "data/pipes/train/images/x.png",
    ]
    for n in names:
        _write(os.path.join(root, n), body)
    _write(os.path.join(root, "data/type/TYPE 2 - IQA1425/Thumbs.db"), b"junk")
    df = images.scan_images(spark, root)
    rows = {r.path: r for r in df.collect()}
    assert set(rows) == set(names)
    assert all(r.content == body and r.length == len(body) for r in rows.values())
    assert len({r.image_id for r in rows.values()}) == 3
    listed = {(r.mode, r.path) for r in images.list_images(df).collect()}
    assert ("plan2", names[0]) in listed and ("plan1", names[1]) in listed and ("masks", names[2]) in listed


def test_read_label_files_and_parse(spark):
    root = tempfile.mkdtemp(prefix="labels-")
    _write(os.path.join(root, "data/pipes/train/labels/x.txt"), b"1 0.5 0.5 0.1 0.1\r\nabc\n2 0.1 0.1 0.1 0.1")
    df = labels.read_label_files(spark, root)
    assert [r.path for r in df.collect()] == ["data/pipes/train/labels/x.txt"]
    assert sorted((r.line_no, r.class_id) for r in labels.parse_label_lines(df).collect()) == [(1, 1), (3, 2)]


def test_read_coco_flattens_documents(spark):
    root = tempfile.mkdtemp(prefix="coco-")
    doc = {
        "images": [{"id": 0, "file_name": "a.jpg", "width": 10, "height": 10},
                   {"id": 0, "file_name": "b.jpg", "width": 10, "height": 10}],
        "annotations": [{"id": 0, "image_id": 0, "category_id": 1, "bbox": [2.5, 3.5, 1, 1], "area": 1, "iscrowd": 0},
                        {"id": 1, "image_id": 9, "category_id": 1, "bbox": [0, 0, 1, 1], "area": 1, "iscrowd": 0},
                        {"id": 2, "image_id": 0, "category_id": 1, "bbox": [0, 0, 1], "area": 1, "iscrowd": 0}],
        "categories": [{"id": 1, "name": "p", "supercategory": "pipe"}],
    }
    _write(os.path.join(root, "train/annotations.coco.json"), json.dumps(doc).encode())
    docs = coco.read_coco(spark, os.path.join(root, "train"))
    imgs = coco.coco_images(docs).collect()
    assert [(r.coco_image_id, r.pos, r.file_name) for r in imgs] == [(0, 1, "b.jpg")]
    by_file = coco.annotations_by_file(docs).collect()
    assert [(r.file_name, r.x1, r.y1, r.x2, r.y2) for r in by_file] == [("b.jpg", 2, 4, 4, 4)]
    reasons = sorted(r.reason for r in coco.rejected_annotations(docs).collect())
    assert reasons == ["malformed_bbox", "orphan"]
