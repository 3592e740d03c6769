"""Scoring images with user-supplied models.

A *detector* maps a BGR uint8 image to boxes ``(cx, cy, w, h, confidence,
class_id)`` in pixels; a *segmenter* maps a batch of ``S x S x 3`` float
tensors in [0, 1] to ``S x S x C`` probability maps. Models are plain Python
objects pickled into the task; heavy ones load their weights lazily, once per
Python worker, and keep them for the worker's lifetime.

Two model-free stand-ins ship with the library so that every pipeline runs
end to end without weights: :class:`ContrastBlobDetector` boxes connected
regions that differ strongly from the image's median grey level, and
:class:`ContrastSegmenter` turns the same contrast into a foreground
probability. They exercise the dataflow; they say nothing about accuracy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubetally.functions import pixels as px
from tubetally.functions.arrow import map_rows
from tubetally.functions.components import component_boxes
from tubetally.operators.images import tensor_of, to_array

DETECTION_SCHEMA = "image_id long, box_index int, class_id int, confidence float, cx double, cy double, w double, h double"

_LOADED: dict = {}


class ContrastBlobDetector:
    """Boxes of 8-connected regions whose grey level differs from the median by
    more than ``delta``; confidence is the region's fill of its box."""

    name = "contrast-blobs"
    class_agnostic = True

    def __init__(self, delta: int = 48, min_area: int = 4, class_id: int = 0):
        self.delta = delta
        self.min_area = min_area
        self.class_id = class_id

    def predict(self, bgr: np.ndarray) -> list[tuple]:
        grey = px.to_grey(bgr).astype(np.int16)
        fg = np.abs(grey - np.int16(np.median(grey))) > self.delta
        boxes = []
        for x1, y1, x2, y2, area in component_boxes(fg):
            if area < self.min_area:
                continue
            w, h = x2 - x1, y2 - y1
            boxes.append((x1 + w / 2.0, y1 + h / 2.0, float(w), float(h), min(1.0, area / float(w * h)), self.class_id))
        return boxes


class ContrastSegmenter:
    """Foreground probability from the distance to the median grey level.

    Grey levels are exact thousandths, so equal distances give equal values: the
    maps of all photos share few enough of them for a table to store each in about two bytes.
    """

    name = "contrast-seg"
    order = "bgr"
    size = 256

    def __init__(self, gain: float = 4.0):
        self.gain = gain

    def segment(self, tensors: list[np.ndarray]) -> list[np.ndarray]:
        out = []
        for t in tensors:
            b, g, r = (px.saturate(t[..., i] * 255.0).astype(np.int32) for i in range(3))
            grey = b * 114 + g * 587 + r * 299
            prob = np.clip(np.abs(grey - np.median(grey)) * self.gain / 255_000.0, 0.0, 1.0).astype(np.float32)
            out.append(prob[..., None])
        return out


class OnnxSegmenter:
    """A segmentation network exported to ONNX (input NHWC float32 in [0, 1]).

    The session is created on first use in each Python worker and reused.
    """

    def __init__(self, model_path: str, size: int = 256, order: str = "bgr"):
        self.name = model_path
        self.model_path = model_path
        self.size = size
        self.order = order

    def _session(self):
        if self.model_path not in _LOADED:
            import onnxruntime

            _LOADED[self.model_path] = onnxruntime.InferenceSession(self.model_path)
        return _LOADED[self.model_path]

    def segment(self, tensors: list[np.ndarray]) -> list[np.ndarray]:
        session = self._session()
        name = session.get_inputs()[0].name
        batch = np.stack(tensors).astype(np.float32)
        return list(session.run(None, {name: batch})[0])


class OnnxDetector:
    """A detector exported to ONNX whose single output is ``N x 6`` rows of
    ``cx, cy, w, h, confidence, class_id`` in input pixels (NMS already applied).
    """

    class_agnostic = False

    def __init__(self, model_path: str, size: int = 640):
        self.name = model_path
        self.model_path = model_path
        self.size = size

    def predict(self, bgr: np.ndarray) -> list[tuple]:
        if self.model_path not in _LOADED:
            import onnxruntime

            _LOADED[self.model_path] = onnxruntime.InferenceSession(self.model_path)
        session = _LOADED[self.model_path]
        h, w = bgr.shape[:2]
        x = tensor_of(bgr, self.size, "rgb").transpose(2, 0, 1)[None]
        rows = session.run(None, {session.get_inputs()[0].name: x})[0].reshape(-1, 6)
        sx, sy = w / self.size, h / self.size
        return [(r[0] * sx, r[1] * sy, r[2] * sx, r[3] * sy, float(r[4]), int(r[5])) for r in rows]


def default_detector() -> ContrastBlobDetector:
    return ContrastBlobDetector()


def default_segmenter() -> ContrastSegmenter:
    return ContrastSegmenter()


def detect_objects(rasters: DataFrame, detector=None) -> DataFrame:
    """One row per box the detector returns for each image (no confidence filter)."""
    detector = detector or default_detector()

    def per_row(row):
        arr = to_array(row)
        if arr is None:
            return
        for i, (cx, cy, w, h, conf, cls) in enumerate(detector.predict(arr)):
            yield {"image_id": row["image_id"], "box_index": i, "class_id": int(cls), "confidence": float(conf),
                   "cx": float(cx), "cy": float(cy), "w": float(w), "h": float(h)}

    return map_rows(rasters, per_row, DETECTION_SCHEMA)


def as_detections(boxes: DataFrame, model_name: str) -> DataFrame:
    """Detector rows in the shape of the ``detections`` table."""
    return boxes.select(
        "image_id",
        F.xxhash64(F.lit(model_name), "image_id", "box_index").alias("det_id"),
        F.lit(model_name).alias("model"),
        "class_id",
        "confidence",
        "cx",
        "cy",
        "w",
        "h",
        F.current_timestamp().alias("scored_at"),
    )


def segment_images(rasters: DataFrame, segmenter=None, channel: int = 0, invert: bool = False) -> DataFrame:
    """The segmenter's probability map (one channel) per image, at its input size.

    ``invert`` returns ``1 - p``, for networks whose channel is the background.
    """
    segmenter = segmenter or default_segmenter()
    size = getattr(segmenter, "size", 256)
    order = getattr(segmenter, "order", "bgr")

    def per_row(row):
        arr = to_array(row)
        if arr is None:
            return
        prob = segmenter.segment([tensor_of(arr, size, order)])[0][..., channel]
        if invert:
            prob = 1.0 - prob
        yield {"image_id": row["image_id"], "height": int(prob.shape[0]), "width": int(prob.shape[1]),
               "prob": prob.astype(np.float32).ravel()}

    return map_rows(rasters, per_row, "image_id long, height int, width int, prob array<float>")
