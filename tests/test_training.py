"""Fitted models against what they replace, on photos they were not fitted on."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from conftest import data_dir
from tubetally import jobs
from tubetally.functions import bmp
from tubetally.operators import detector_training, learning
from tubetally.operators.matching import match_boxes
from tubetally.operators.metrics import label_boxes
from tubetally.plans import enhanced


def table(spark, name, scale="sf0.1"):
    return spark.read.parquet(f"{data_dir(scale)}/{name}.parquet")


def test_network_gives_the_probabilities_of_the_fitted_model(spark):
    rng = np.random.default_rng(1)
    features, labels = rng.normal(size=(60, 4)), rng.integers(0, 3, 60)
    rows = spark.createDataFrame([(Vectors.dense(x), float(y)) for x, y in zip(features, labels, strict=True)], ["features", "label"])
    model = MultilayerPerceptronClassifier(layers=[4, 5, 3], maxIter=20, seed=1).fit(rows)
    wanted = np.array([row.probability.toArray() for row in model.transform(rows).collect()])
    network = learning.Network.from_json(learning.Network([4, 5, 3], model.weights.toArray().tolist()).to_json())
    assert np.allclose(network.probabilities(features), wanted)


@pytest.fixture(scope="module")
def detector(spark):
    return detector_training.train_detector(table(spark, "typed_photos"), table(spark, "typed_labels"), epochs=4)[0]


def test_detector_tells_pipe_types_apart(spark, detector):
    photos = table(spark, "typed_photos").where(F.col("path").contains("/test/"))
    truth = {}
    for box in label_boxes(photos, table(spark, "typed_labels")).collect():
        truth.setdefault(box.image_id, []).append(box)
    objects = found = right = 0
    for row in photos.collect():
        if (labels := truth.get(row.image_id)) and (pixels := bmp.decode(row.content)) is not None:
            sure = [box for box in detector.predict(pixels) if box[4] >= 0.34]
            corners = [[x - w / 2, y - h / 2, x + w / 2, y + h / 2] for x, y, w, h, *_ in sure]
            pairs = match_boxes(corners, [[box.x1, box.y1, box.x2, box.y2] for box in labels])
            objects, found = objects + len(labels), found + len(sure)
            right += sum(sure[i][5] == labels[j].class_id for i, j, _ in pairs)
    assert objects > 300 and right > 0.95 * objects and right > 0.95 * found


def test_counts_by_class_add_up_to_the_enhanced_count(spark, detector):
    photos = table(spark, "typed_photos", "sf0.01")
    counts = enhanced.enhanced_counts_by_class(photos, detector)
    summed = {row.image_id: row.n for row in counts.groupBy("image_id").agg(F.sum("n_enhanced").alias("n")).collect()}
    whole = enhanced.count_enhanced(photos, detector).select("image_id", "n_objects").collect()
    assert summed == {row.image_id: row.n_objects for row in whole}
    assert counts.count() == 7 * len(whole) and counts.where("n_plain > 0").select("class_id").distinct().count() > 3


def test_training_jobs_keep_their_networks(spark):
    log = jobs.train_segmenter(spark, data_dir("sf0.01")).collect()
    assert [row.epoch for row in log] == list(range(1, len(log) + 1)) and sum(row.kept for row in log) == 1
    assert jobs.enhanced_counts_by_class(spark, data_dir("sf0.01")).count() > 0
