"""Draft labels and the comparison of two annotation sources, on made-up photos and boxes."""

import pytest
from pyspark.sql import Row

from tubetally.operators.reconciliation import reconcile_annotations
from tubetally.plans import draft_labels as dl

PHOTOS = "image_id long, path string, width int, height int"
DETECTIONS = "image_id long, det_id long, model string, class_id int, confidence float, cx double, cy double, w double, h double"


def test_objects_that_label_files_and_coco_documents_disagree_about(spark):
    folder = "data/pipes/train"
    photos = spark.createDataFrame(
        [(1, f"{folder}/images/a.jpg", 100, 100), (2, f"{folder}/images/b.jpg", 100, 100), (3, f"{folder}/images/c.jpg", 100, 100)], PHOTOS
    )
    # Photo 1: a box both agree on, one of another class, one only in the labels. Photo 2 is in no document.
    lines = "0 0.1 0.1 0.2 0.2\n1 0.5 0.5 0.2 0.2\n2 0.9 0.9 0.1 0.1\n"
    files = [(f"{folder}/labels/{name}.txt", text) for name, text in (("a", lines), ("b", lines), ("c", ""))]
    labels = spark.createDataFrame(files, "path string, text string")
    boxes = [(1, 1, 0, [0.0, 0.0, 20.0, 20.0]), (2, 1, 3, [40.0, 40.0, 20.0, 16.0]), (3, 1, 4, [0.0, 60.0, 9.0, 9.0]), (4, 3, None, [1.0, 1.0, 5.0, 5.0])]
    docs = spark.createDataFrame(
        [(7, f"{folder}/coco.json", [(1, "a.jpg", 100, 100), (3, "c.jpg", 100, 100)], boxes)],
        "doc_id long, path string, images array<struct<id long, file_name string, width int, height int>>, "
        "annotations array<struct<id long, image_id long, category_id int, bbox array<double>>>",
    )
    found = {tuple(row)[:6]: row.iou for row in reconcile_annotations(photos, labels, docs).collect()}
    assert found == {
        (1, 2, 1, 7, 1, 3): pytest.approx(0.8),
        (1, 3, 2, None, None, None): None,
        (1, None, None, 7, 2, 4): None,
        (3, None, None, 7, 3, None): None,
    }


def test_draft_labels_are_cut_to_the_photo(spark):
    photos = spark.createDataFrame([(1, "data/type/Round/x.jpg", 200, 100), (2, "data/type/Round/y.jpg", 200, 100), (3, "other/z.jpg", 9, 9)], PHOTOS)
    labels = spark.createDataFrame([("data/type/Round/y.txt", "")], "path string, text string")
    detections = spark.createDataFrame(
        [
            (1, 1, "m", 4, 0.5, 10.0, 50.0, 40.0, 20.0),
            (1, 2, "m", 5, 0.9, 100.0, 50.0, 50.0, 50.0),
            (1, 2, "m", 5, 0.9, 100.0, 50.0, 50.0, 50.0),
            (1, 3, "m", 5, 0.8, 300.0, 50.0, 50.0, 50.0),
            (1, 4, "m", 6, 0.2, 150.0, 50.0, 10.0, 10.0),
            (2, 5, "m", 1, 0.9, 100.0, 50.0, 50.0, 50.0),
        ],
        DETECTIONS,
    )
    unlabelled = dl.unlabelled_photos(photos, labels)
    lines = dl.draft_labels(unlabelled, detections)
    assert sorted(lines.drop("label_path").collect()) == [
        Row(image_id=1, line_no=1, class_id=5, cx=0.5, cy=0.5, w=0.25, h=0.5),
        Row(image_id=1, line_no=2, class_id=4, cx=0.075, cy=0.5, w=0.15, h=0.2),
    ]
    (file,) = dl.label_file_rows(lines).collect()
    assert (file.path, file.text) == ("data/type/Round/x.txt", "5 0.5 0.5 0.25 0.5\n4 0.075 0.5 0.15 0.2\n")
    assert file.length == len(file.text)
