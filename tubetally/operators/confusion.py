"""Which pipe types a detector takes for one another, misses or makes up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubetally.functions.arrow import map_rows
from tubetally.functions.boxes import confidence_passes
from tubetally.operators.detections import distinct_detections
from tubetally.operators.matching import match_boxes
from tubetally.operators.metrics import label_boxes, split_images

#: Stands for the missing side: an object nothing was found for, or a box with no object.
BACKGROUND = 7


def confusion_counts(truth: DataFrame, predictions: DataFrame, scored: DataFrame, min_iou: float = 0.5) -> DataFrame:
    """``model, true_class, predicted_class, n`` for the pairs that occur.

    ``truth`` has ``image_id, line_no, class_id`` and corners, ``predictions``
    the same with ``model`` and ``det_id``. ``scored`` (``model, image_id``)
    tells whose misses count where. Boxes of one image meet in one row, at
    most as many as a detector returns; only counts leave it.
    """
    corners = ["x1", "y1", "x2", "y2"]
    labels = truth.groupBy("image_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "class_id", F.array(*corners).alias("box")))).alias("labels")
    )
    found = predictions.groupBy("model", "image_id").agg(
        F.sort_array(F.collect_list(F.struct("det_id", "class_id", F.array(*corners).alias("box")))).alias("found")
    )
    images = scored.join(found, ["model", "image_id"], "left").join(labels, "image_id", "left")

    def per_row(row):
        found, labels = row["found"] or [], row["labels"] or []
        pairs = match_boxes([box["box"] for box in found], [box["box"] for box in labels], min_iou)
        missed, made_up = set(range(len(labels))), set(range(len(found)))
        counts = Counter()
        for i, j, _ in pairs:
            counts[labels[j]["class_id"], found[i]["class_id"]] += 1
            missed.discard(j)
            made_up.discard(i)
        counts.update((labels[j]["class_id"], BACKGROUND) for j in missed)
        counts.update((BACKGROUND, found[i]["class_id"]) for i in made_up)
        for (true_class, predicted_class), n in counts.items():
            yield {"model": row["model"], "true_class": true_class, "predicted_class": predicted_class, "n": n}

    counts = map_rows(images, per_row, "model string, true_class int, predicted_class int, n long")
    return counts.groupBy("model", "true_class", "predicted_class").agg(F.sum("n").alias("n"))


def confusion_matrix(photos: DataFrame, label_files: DataFrame, detections: DataFrame, min_conf: float = 0.34) -> DataFrame:
    """Per detector model a full matrix of true and predicted classes, zeros included.

    Truth and images are those of the detection metrics. An image counts for
    every model that found anything there, at any confidence. Class 7 stands
    for the missing side. Boxes match one to one at an IoU of 0.5, whatever
    their classes, the best overlap first.
    """
    images = split_images(photos, label_files)
    distinct = distinct_detections(detections).join(images.select("image_id"), "image_id", "left_semi")
    scored = distinct.select("model", "image_id").distinct()
    half_w, half_h = F.col("w") / 2, F.col("h") / 2
    predictions = distinct.where(confidence_passes(F.col("confidence"), min_conf) & F.col("class_id").between(0, 6)).select(
        "model", "image_id", "det_id", "class_id",
        (F.col("cx") - half_w).alias("x1"), (F.col("cy") - half_h).alias("y1"),
        (F.col("cx") + half_w).alias("x2"), (F.col("cy") + half_h).alias("y2"),
    )
    counts = confusion_counts(label_boxes(photos, label_files, images), predictions, scored)
    classes = F.sequence(F.lit(0), F.lit(BACKGROUND))
    cells = scored.select("model").distinct().select("model", F.explode(classes).alias("true_class")).select(
        "*", F.explode(classes).alias("predicted_class")
    )
    return (
        cells.where(~((F.col("true_class") == BACKGROUND) & (F.col("predicted_class") == BACKGROUND)))
        .join(counts, ["model", "true_class", "predicted_class"], "left")
        .select("model", "true_class", "predicted_class", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )
