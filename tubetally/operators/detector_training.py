"""Fitting a detector that tells pipe types apart.

The dark opening of a pipe end is easy to find, so every opening proposes boxes: one
for each thickness that the wall round it may have. A network learns from the colours
on rings round the opening which pipe type a proposal shows, or that it fits none.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubetally.functions.arrow import map_rows, spread
from tubetally.functions.codecs import default_codec
from tubetally.functions.components import component_boxes
from tubetally.functions.pixels import to_grey
from tubetally.operators.confusion import BACKGROUND
from tubetally.operators.learning import Epoch, Network, fit_network
from tubetally.operators.metrics import iou_matrix, label_boxes, split_images
from tubetally.session import scratch_path

#: Wall thicknesses that are tried, in pixels, and how dark an opening is against the photo's usual grey.
WALLS, DARK = range(0, 9), 0.55
#: Where rings lie, as parts of the proposal's radius, and in how many directions they are looked at.
RINGS, DIRECTIONS = (0.2, 0.45, 0.6, 0.7, 0.8, 0.9, 1.0, 1.12, 1.25), 16
#: Overlap from which a proposal shows the object, and above which two results are one.
SHOWS, SAME = 0.75, 0.3


def proposals(bgr: np.ndarray) -> np.ndarray:
    """Boxes ``x1, y1, x2, y2`` round every dark opening. Mud may hide its lower part, so the width counts."""
    grey = to_grey(bgr)
    found = []
    for x1, y1, x2, y2, area in component_boxes(grey < DARK * np.median(grey)):
        if area >= 6 and x2 - x1 >= 3:
            radius = (x2 - x1) / 2
            for wall in WALLS:
                x, y, r = (x1 + x2) / 2, y1 + radius, radius + wall
                found.append((x - r, y - r, x + r, y + r))
    return np.array(found, np.float64).reshape(-1, 4)


def ring_features(bgr: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Per box its size and the mean colour of each ring, against the photo's usual colour, and how even it is."""
    height, width = bgr.shape[:2]
    contrast = (bgr.astype(np.float64) - np.median(bgr, axis=(0, 1))) / 64
    angles = 2 * np.pi * np.arange(DIRECTIONS) / DIRECTIONS
    centre, radius = (boxes[:, :2] + boxes[:, 2:]) / 2, (boxes[:, 2] - boxes[:, 0]) / 2
    away = radius[:, None, None] * np.array(RINGS)[:, None]
    x = (centre[:, 0, None, None] + away * np.cos(angles)).astype(int).clip(0, width - 1)
    y = (centre[:, 1, None, None] + away * np.sin(angles)).astype(int).clip(0, height - 1)
    rings = contrast[y, x]
    # Mud and shadow lie below, so the upper half is looked at by itself.
    upper = rings[:, :, np.sin(angles) < 0.1].mean(axis=2)
    return np.concatenate([radius[:, None] / 8, upper.reshape(len(boxes), 3 * len(RINGS)), rings.std(axis=2).mean(axis=2)], axis=1)


class RingDetector:
    """Boxes with pipe type and confidence from a fitted network."""

    name = "ring-network"
    class_agnostic = False

    def __init__(self, network: Network) -> None:
        self.network = network

    def predict(self, bgr: np.ndarray) -> list[tuple]:
        boxes = proposals(bgr)
        if not len(boxes):
            return []
        chances = self.network.probabilities(ring_features(bgr, boxes))
        type_, sure = chances[:, :BACKGROUND].argmax(axis=1), 1 - chances[:, BACKGROUND]
        boxes = boxes.clip(0, [bgr.shape[1], bgr.shape[0]] * 2)
        kept: list[int] = []
        ious = iou_matrix(boxes, boxes)
        for i in np.argsort(-sure, kind="stable").tolist():
            if sure[i] >= 0.05 and not (ious[i, kept] > SAME).any():
                kept.append(i)
        return [
            ((x1 + x2) / 2, (y1 + y2) / 2, x2 - x1, y2 - y1, float(sure[i]), int(type_[i]))
            for i in kept for x1, y1, x2, y2 in [boxes[i].tolist()]
        ]


def labelled_proposals(photos: DataFrame, label_files: DataFrame, codec=None) -> DataFrame:
    """``split, features, label`` of every proposal in the readable photos that have a label file.

    The label is the pipe type of the object that the proposal overlaps most, if
    that is enough, else background.
    """
    codec = codec or default_codec()
    images = split_images(photos, label_files)
    boxes = label_boxes(photos, label_files, images).groupBy("image_id").agg(
        F.collect_list(F.struct("class_id", F.array("x1", "y1", "x2", "y2").alias("box"))).alias("truth")
    )
    split = F.regexp_extract("path", r"([^/]+)/images/[^/]+$", 1).alias("split")
    truth = images.select("image_id").join(boxes, "image_id", "left")
    joined = photos.select("image_id", split, "content").join(truth, "image_id")

    def per_row(row):
        pixels = codec.decode(row["content"])
        found = proposals(pixels)
        label = np.full(len(found), BACKGROUND)
        if len(found) and row["truth"]:
            inside = found.clip(0, [pixels.shape[1], pixels.shape[0]] * 2)
            ious = iou_matrix(inside, np.array([box["box"] for box in row["truth"]], np.float64))
            shown = ious.max(axis=1) >= SHOWS
            label[shown] = np.array([box["class_id"] for box in row["truth"]])[ious.argmax(axis=1)][shown]
        for features, one in zip(ring_features(pixels, found), label.tolist(), strict=True):
            yield {"split": row["split"], "features": features, "label": one}

    return map_rows(spread(joined), per_row, "split string, features array<double>, label int")


def train_detector(photos: DataFrame, label_files: DataFrame, epochs: int = 5, seed: int = 0) -> tuple[RingDetector | None, list[Epoch]]:
    """Learn from the train split; keep the weights with the lowest loss on the valid split.

    There is no model if the train split has nothing to learn from.
    """
    path = scratch_path(photos.sparkSession, "labelled-proposals")
    labelled_proposals(photos, label_files).write.parquet(path)
    rows = photos.sparkSession.read.parquet(path)
    train, valid = (rows.where(rows["split"] == split) for split in ("train", "valid"))
    network, log = fit_network(train, valid, hidden=[24], classes=BACKGROUND + 1, background=BACKGROUND, epochs=epochs, steps=25, seed=seed)
    return network and RingDetector(network), log
