"""What image jobs store and what their Python workers hold, on photos made up here."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tubetally.functions import bmp
from tubetally.functions.arrow import map_rows
from tubetally.operators import images, inference, requests, segmenter_training
from tubetally.plans import enhanced, training_data
from tubetally.session import BATCH_BYTES

FOLDER = "data/pipes/train"

#: Jobs that hand whole images to Python.
JOBS = {
    "enhanced_counts_by_class": lambda photos: enhanced.enhanced_counts_by_class(photos, inference.default_detector()),
    "decode_request_images": lambda photos: requests.decode_request_images(
        photos.selectExpr("0 kafka_partition", "image_id kafka_offset", "content payload", "false is_error")
    ),
    "decode_images": images.decode_images,
}


@pytest.fixture(scope="module")
def photos(spark):
    """Eight grey photos of made-up noise."""
    rng = np.random.default_rng(3)
    rows = [
        (i, f"{FOLDER}/images/{i}.png", bytearray(bmp.encode(rng.integers(0, 256, (30, 40), np.uint8)))) for i in range(8)
    ]
    return spark.createDataFrame(rows, "image_id long, path string, content binary")


def stored_bytes(df, folder):
    """Bytes of the table's files when one task writes it."""
    df.coalesce(1).write.parquet(str(folder))
    return sum(os.path.getsize(folder / name) for name in os.listdir(folder) if name.endswith(".parquet"))


def test_a_stored_tensor_takes_about_a_byte_for_each_value(photos, tmp_path):
    tensors = images.prepare_tensors(images.image_files(photos))
    assert stored_bytes(tensors, tmp_path / "tensors") < 1.1 * 8 * 256 * 256 * 3
    levels = np.array(tensors.first().tensor) * 255
    assert np.abs(levels - np.rint(levels)).max() < 1e-4


def test_a_stored_map_of_a_grey_photo_takes_about_a_byte_for_each_pixel(photos, tmp_path):
    maps = inference.segment_images(images.image_files(photos))
    assert stored_bytes(maps, tmp_path / "maps") < 1.6 * 8 * 256 * 256


def test_a_stored_map_of_a_colour_photo_takes_about_two_bytes_for_each_pixel(spark, tmp_path):
    """On forty photos of made-up coloured noise."""
    rng = np.random.default_rng(5)
    rows = [(i, bytearray(bmp.encode(rng.integers(0, 256, (200, 240, 3), np.uint8)))) for i in range(40)]
    maps = inference.segment_images(spark.createDataFrame(rows, "image_id long, content binary"))
    assert stored_bytes(maps, tmp_path / "maps") < 2.5 * 40 * 256 * 256
    assert maps.where("size(prob) = 256 * 256").count() == 40


def test_stored_training_batches_take_about_a_byte_for_each_value(spark, photos, tmp_path):
    boxes = [(0, 0, 2, [5.0, 5.0, 10.0, 8.0])]
    docs = spark.createDataFrame(
        [(0, f"{FOLDER}/_annotations.coco.json", None, [(0, "0.png", 40, 30)], boxes)],
        "doc_id long, path string, exported_at timestamp, images array<struct<id long, file_name string, width int, height int>>, "
        "annotations array<struct<id long, image_id long, category_id int, bbox array<double>>>",
    )
    batches = training_data.prepare_mask_batches(photos, docs, epochs=2)
    assert stored_bytes(batches, tmp_path / "batches") < 1.1 * 2 * 8 * 256 * 256 * 3
    assert batches.count() == 2 * 8
    assert {max(row.mask) for row in batches.where("image_id = 0").collect()} == {3}


def test_learned_pixels_do_not_keep_the_features_of_all_pixels(photos, spark, monkeypatch):
    taken = []
    monkeypatch.setattr(segmenter_training, "map_rows", lambda df, per_row, schema: taken.append(per_row))
    monkeypatch.setattr(segmenter_training, "image_boxes", lambda photos, docs: photos.select("image_id"))
    segmenter_training.sampled_pixels(photos, None)
    row = {**photos.first().asDict(), "split": "train", "boxes": [[5, 5, 15, 13]]}
    features = [out["features"] for out in taken[0](row)]
    held = {id(array): array.nbytes for one in features for array in (one, one.base) if array is not None and array.base is None}
    assert len(features) == segmenter_training.SAMPLED
    assert sum(held.values()) <= sum(one.nbytes for one in features)


def test_lists_of_numbers_reach_python_as_arrays(spark):
    maps = spark.createDataFrame([(0, [0.25, None, 0.5]), (1, None), (2, [])], "image_id long, prob array<float>")

    def per_row(row):
        kind = type(row["prob"]).__name__
        yield {"image_id": row["image_id"], "kind": kind, "total": None if row["prob"] is None else float(np.nansum(row["prob"]))}

    found = map_rows(maps, per_row, "image_id long, kind string, total double").orderBy("image_id").collect()
    assert [tuple(row) for row in found] == [(0, "ndarray", 0.75), (1, "NoneType", None), (2, "ndarray", 0.0)]


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_python_gets_small_batches_in_a_session_without_a_limit(spark, photos, job):
    limit = spark.conf.get(BATCH_BYTES)
    spark.conf.unset(BATCH_BYTES)
    try:
        job(photos)
        rows = spark.range(0, 64, 1, 1).select(F.repeat(F.lit("x"), 500_000).alias("content"))
        sizes = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"mb": [b.nbytes / 1e6]}) for b in batches), "mb double")
        assert max(row.mb for row in sizes.collect()) < 10
    finally:
        spark.conf.set(BATCH_BYTES, limit)
