"""How well segmenter masks cover the annotated objects, pixel by pixel.

Neither side is ever drawn. A mask is a list of runs; the annotated boxes of an
image cut its rows into bands, and within a band the boxes cover the same columns
in every row. How many covered columns lie left of a pixel is a line with a few
corners, so the covered part of a run is the difference between its two ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubetally.functions.arrow import map_rows
from tubetally.operators.evaluation import size_source
from tubetally.operators.masks import image_masks
from tubetally.sources.coco import annotations_by_file
from tubetally.sources.images import file_name, list_images


def covered_columns(boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Corners of the line that counts covered columns left of ``x``, for boxes ``x1, x2`` in one row."""
    edges, inverse = np.unique(boxes, return_inverse=True)
    steps = np.zeros(len(edges), np.int64)
    np.add.at(steps, inverse.reshape(boxes.shape)[:, 0], 1)
    np.add.at(steps, inverse.reshape(boxes.shape)[:, 1], -1)
    covered = np.cumsum(steps)[:-1] > 0
    return edges, np.append(0, np.cumsum(np.diff(edges) * covered))


def overlap(runs: np.ndarray, boxes: np.ndarray) -> tuple[int, int]:
    """Pixels in both the runs ``y, x_start, x_end`` and the boxes, and pixels in the boxes.

    Boxes are ``x1, y1, x2, y2``, half-open; a pixel under several boxes counts
    once. Runs must not overlap each other.
    """
    boxes = boxes[(boxes[:, 0] < boxes[:, 2]) & (boxes[:, 1] < boxes[:, 3])]
    rows = np.unique(boxes[:, [1, 3]])
    both = area = 0
    for top, bottom in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        there = boxes[(boxes[:, 1] <= top) & (boxes[:, 3] >= bottom)]
        if len(there):
            edges, left = covered_columns(there[:, [0, 2]])
            band = runs[(runs[:, 0] >= top) & (runs[:, 0] < bottom)]
            both += int(round((np.interp(band[:, 2], edges, left) - np.interp(band[:, 1], edges, left)).sum()))
            area += int(left[-1]) * (bottom - top)
    return both, area


def image_boxes(photos: DataFrame, coco_docs: DataFrame) -> DataFrame:
    """``image_id, split`` of the segmentation listing with the annotated ``boxes`` of each image."""
    listed = list_images(photos).where(F.col("mode") == "masks").select(
        "image_id",
        "split",
        F.regexp_extract("path", r"^(.*)/images/[^/]+$", 1).alias("folder"),
        file_name(F.col("path")).alias("file_name"),
    )
    folders = coco_docs.select("doc_id", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"))
    boxes = annotations_by_file(coco_docs).join(folders, "doc_id").groupBy("folder", "file_name").agg(
        F.collect_list(F.array("x1", "y1", "x2", "y2")).alias("boxes")
    )
    return listed.join(boxes, ["folder", "file_name"], "left").select("image_id", "split", "boxes")


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole``, null when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def segmentation_metrics(photos: DataFrame, coco_docs: DataFrame, seg_maps: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Per segmenter and split, pixels rightly and wrongly taken for objects, with accuracy, precision, recall and IoU.

    An image takes part when its photo is readable and its map usable; without
    annotations all its pixels are background. Corners past the edge of a photo
    are moved to the edge.
    """
    images = photos.select("image_id", "path", *size_source(photos))
    masks = image_masks(images, seg_maps, threshold).drop("n_blobs")
    models = seg_maps.select("image_id", "model").distinct()
    joined = masks.join(image_boxes(photos, coco_docs), "image_id").join(models, "image_id")

    def per_row(row):
        width, height = row["width"], row["height"]
        runs = np.array([row["run_y"], row["run_x_start"], row["run_x_end"]], np.int64).reshape(3, -1).T
        boxes = np.array(row["boxes"] or [], np.int64).reshape(-1, 4).clip(0, [width, height, width, height])
        both, true = overlap(runs, boxes)
        predicted = int((runs[:, 2] - runs[:, 1]).sum())
        yield {"model": row["model"], "split": row["split"], "tp": both, "fp": predicted - both, "fn": true - both,
               "tn": width * height - predicted - true + both}

    pixels = map_rows(joined, per_row, "model string, split string, tp long, fp long, fn long, tn long")
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return (
        pixels.groupBy("model", "split")
        .agg(F.count(F.lit(1)).alias("n_images"), *[F.sum(name).alias(name) for name in ("tp", "fp", "fn", "tn")])
        .select(
            "*", ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"), ratio(tp, tp + fp).alias("precision"),
            ratio(tp, tp + fn).alias("recall"), ratio(tp, tp + fp + fn).alias("iou"),
        )
    )
