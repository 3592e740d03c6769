"""Fitting a pixel segmenter on photos with annotated boxes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tubetally.functions.arrow import map_rows, spread
from tubetally.functions.codecs import default_codec
from tubetally.operators.images import tensor_of
from tubetally.operators.learning import Epoch, Network, fit_network
from tubetally.operators.mask_metrics import image_boxes
from tubetally.operators.masks import coco_mask
from tubetally.session import scratch_path

#: Side of the square that photos are resized to, and how far around a pixel its features reach.
SIZE, RADII = 64, (0, 1, 3, 6)
#: Pixels of each photo that are learned from.
SAMPLED = 300


def box_means(image: np.ndarray, radius: int) -> np.ndarray:
    """Mean of the square around every pixel, cut at the edges."""
    sums = np.pad(image, ((1, 0), (1, 0), (0, 0))).cumsum(0).cumsum(1)
    (top, bottom), (left, right) = (
        (np.maximum(np.arange(n) - radius, 0), np.minimum(np.arange(n) + radius + 1, n)) for n in image.shape[:2]
    )
    total = sums[bottom][:, right] - sums[top][:, right] - sums[bottom][:, left] + sums[top][:, left]
    return total / ((bottom - top)[:, None] * (right - left))[..., None]


def pixel_features(tensor: np.ndarray) -> np.ndarray:
    """Per pixel, how its surroundings differ from the photo's usual colour, and how uneven they are."""
    contrast = 4 * (tensor.astype(np.float64) - np.median(tensor, axis=(0, 1)))
    means = [box_means(contrast, radius) for radius in RADII]
    rough = [np.sqrt(np.maximum(box_means(contrast**2, r) - mean**2, 0)).mean(axis=2, keepdims=True) for r, mean in zip(RADII[1:], means[1:], strict=True)]
    return np.concatenate([*means, *rough], axis=2).reshape(tensor.shape[0] * tensor.shape[1], -1)


class PixelSegmenter:
    """Foreground probability of every pixel from a fitted network."""

    name = "pixel-network"
    order = "bgr"
    size = SIZE

    def __init__(self, network: Network) -> None:
        self.network = network

    def segment(self, tensors: list[np.ndarray]) -> list[np.ndarray]:
        found = (self.network.probabilities(pixel_features(tensor))[:, 1] for tensor in tensors)
        return [p.reshape(*tensor.shape[:2], 1).astype(np.float32) for p, tensor in zip(found, tensors, strict=True)]


def sampled_pixels(photos: DataFrame, coco_docs: DataFrame, codec=None) -> DataFrame:
    """``split, features, label`` of ``SAMPLED`` pixels per readable photo; label 1 lies in an annotated box."""
    codec = codec or default_codec()
    joined = photos.select("image_id", "content").join(image_boxes(photos, coco_docs), "image_id")

    def per_row(row):
        pixels = codec.decode(row["content"])
        if pixels is None:
            return
        boxes = [dict(zip(("x1", "y1", "x2", "y2"), box, strict=True), category_id=0) for box in row["boxes"] or []]
        label = coco_mask(boxes, *pixels.shape[:2], SIZE).ravel()
        chosen = np.random.default_rng(abs(row["image_id"])).choice(len(label), SAMPLED, replace=False)
        # A copy of the chosen pixels: a view would keep the features of all pixels in memory.
        features = pixel_features(tensor_of(pixels, SIZE, PixelSegmenter.order))[chosen]
        for one, value in zip(features, label[chosen].tolist(), strict=True):
            yield {"split": row["split"], "features": one, "label": value}

    return map_rows(spread(joined), per_row, "split string, features array<double>, label int")


def train_segmenter(photos: DataFrame, coco_docs: DataFrame, epochs: int = 5, seed: int = 0) -> tuple[PixelSegmenter | None, list[Epoch]]:
    """Learn from the train split; keep the weights with the lowest loss on the valid split.

    There is no model if the train split has nothing to learn from.
    """
    path = scratch_path(photos.sparkSession, "sampled-pixels")
    sampled_pixels(photos, coco_docs).write.parquet(path)
    pixels = photos.sparkSession.read.parquet(path)
    train, valid = (pixels.where(pixels["split"] == split) for split in ("train", "valid"))
    network, log = fit_network(train, valid, hidden=[16], classes=2, background=0, epochs=epochs, seed=seed)
    return network and PixelSegmenter(network), log
