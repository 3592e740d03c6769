"""Counting on edge-enhanced images, its evaluation, and the enhanced dataset.

Per image, one Arrow pass decodes, computes the edge map, paints strong edges
onto the original, runs the detector on that overlay, keeps boxes at
confidence >= 0.34 (optionally of one class), numbers them by confidence,
draws them and encodes the annotated image. A bad image gives count 0 and no
image. The pass runs where the photos are read. Only the evaluation selects
labelled images first, as a detector costs more than moving an image.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubetally.functions.captions import draw_caption
from tubetally.functions import pixels as px
from tubetally.functions.arrow import map_rows, spread
from tubetally.functions.codecs import default_codec
from tubetally.operators import evaluation as ev
from tubetally.operators.inference import default_detector
from tubetally.sources.images import file_name, has_image_extension, list_images

#: Pipe types that detectors tell apart; their ids start at 0.
N_CLASSES = 7

ENHANCED_SCHEMA = (
    "image_id long, path string, is_error boolean, n_objects long, "
    "boxes array<struct<n int, class_id int, confidence float, x1 int, y1 int, x2 int, y2 int, caption string>>, "
    "annotated binary"
)


def caption(n: int, class_id: int, confidence: float) -> str:
    return f"Count: {n}, Class: {class_id}, Conf: {float(np.float32(confidence)):.2f}"


def enhanced_counts(
    images: DataFrame,
    detector=None,
    min_conf: float = 0.34,
    class_column: str | None = None,
    codec=None,
    reply_codec=None,
    draw: bool = True,
) -> DataFrame:
    """The enhanced counting pass over ``image_id, path, content`` rows.

    With ``class_column``, only boxes of that row's class are kept (a
    class-agnostic detector's boxes all count).
    """
    detector = detector or default_detector()
    codec = codec or default_codec()
    reply_codec = reply_codec or default_codec()
    agnostic = getattr(detector, "class_agnostic", False)
    floor = np.float32(min_conf)

    def per_row(row):
        base = {"image_id": row["image_id"], "path": row["path"]}
        arr = codec.decode(row["content"])
        if arr is None:
            yield {**base, "is_error": True, "n_objects": 0, "boxes": []}
            return
        overlay = px.overlay_edges(arr, px.edge_map(arr))
        expected = row.get(class_column) if class_column else None
        found = []
        for i, (cx, cy, w, h, conf, cls) in enumerate(detector.predict(overlay)):
            if np.float32(conf) < floor:
                continue
            if expected is not None and not agnostic and int(cls) != expected:
                continue
            found.append((-float(np.float32(conf)), i, int(cls), cx, cy, w, h))
        found.sort()
        boxes = []
        for n, (neg, _, cls, cx, cy, w, h) in enumerate(found, start=1):
            x1, y1, x2, y2 = int(cx - w / 2), int(cy - h / 2), int(cx + w / 2), int(cy + h / 2)
            boxes.append({"n": n, "class_id": cls, "confidence": -neg, "x1": x1, "y1": y1, "x2": x2, "y2": y2,
                          "caption": caption(n, cls, -neg)})
            if draw:
                px.draw_box(overlay, x1, y1, x2, y2, (0, 255, 0), 2)
                draw_caption(overlay, boxes[-1]["caption"], x1, y1 - 10)
        yield {**base, "is_error": False, "n_objects": len(boxes), "boxes": boxes,
               "annotated": reply_codec.encode(overlay) if draw else None}

    keep = ["image_id", "path", "content"] + ([class_column] if class_column else [])
    return map_rows(spread(images.select(*keep)), per_row, ENHANCED_SCHEMA)


def count_enhanced(photos: DataFrame, detector=None, expected_class: int | None = None, **kw) -> DataFrame:
    """Enhanced counting over every image file (any class, or one ``expected_class``)."""
    images = photos.where(has_image_extension(F.col("path")))
    if expected_class is not None:
        images = images.withColumn("_expected", F.lit(int(expected_class)))
        return enhanced_counts(images, detector, class_column="_expected", **kw)
    return enhanced_counts(images, detector, **kw)


def enhanced_counts_by_class(photos: DataFrame, detector, min_conf: float = 0.34, codec=None) -> DataFrame:
    """Per image file and pipe class, what a detector counts in the photo and in the photo with its edges painted over.

    Both are counted in one pass over the photo. Unreadable photos count 0.
    """
    codec = codec or default_codec()

    def per_row(row):
        counts = np.zeros((2, N_CLASSES), np.int64)
        pixels = codec.decode(row["content"])
        if pixels is not None:
            for found, image in zip(counts, (px.overlay_edges(pixels, px.edge_map(pixels)), pixels), strict=True):
                for *_, confidence, class_id in detector.predict(image):
                    if np.float32(confidence) >= np.float32(min_conf) and 0 <= class_id < N_CLASSES:
                        found[class_id] += 1
        for class_id, (enhanced, plain) in enumerate(counts.T.tolist()):
            yield {"image_id": row["image_id"], "class_id": class_id, "n_enhanced": enhanced, "n_plain": plain}

    images = spread(photos.where(has_image_extension(F.col("path"))).select("image_id", "content"))
    return map_rows(images, per_row, "image_id long, class_id int, n_enhanced long, n_plain long")


def evaluate_enhanced(photos: DataFrame, label_files: DataFrame, classes: DataFrame, detector=None) -> DataFrame:
    """Per pipe class: class-folder images whose enhanced count of the folder's
    class equals the labelled count, as total, correct and accuracy. The
    detector runs on labelled images only."""
    with_content = ev.class_folder_images(photos, classes, "plan1", "exact", extra=("content",))
    folder_images = with_content.select("image_id", "path", "class_id")
    truth = ev.labelled_truth(folder_images, label_files).where(F.col("truth") > 0)
    labelled = with_content.join(truth.select("image_id"), "image_id", "left_semi")
    counts = enhanced_counts(labelled, detector, class_column="class_id", draw=False).where(~F.col("is_error"))
    compared = truth.join(counts.select("image_id", "n_objects"), "image_id").select(
        "image_id", "class_id", "truth", (F.col("n_objects") == F.col("truth")).alias("correct")
    )
    return ev.class_accuracy(compared, classes)


def enhanced_dataset(photos: DataFrame, label_files: DataFrame, codec=None) -> tuple[DataFrame, ...]:
    """The enhanced copy of a split dataset: ``(listed, images, labels, unlabelled)``.

    ``listed``: ``split, file_name, image_id`` of every image file it covers.
    ``images``: ``split, file_name, image_id, content`` holding the encoded
    edge map of every readable split image (lower-case image extensions),
    computed in one pass where the photos are read. ``labels``: the label
    files of those images, unchanged, with their split (only paths are
    joined). ``unlabelled``: images of the split that have no label file.
    """
    codec = codec or default_codec()
    listed = list_images(photos, extra=("content",)).where(F.col("mode") == "enhance")

    def per_row(row):
        arr = codec.decode(row["content"])
        if arr is None:
            return
        yield {"split": row["split"], "file_name": row["path"].rsplit("/", 1)[-1], "image_id": row["image_id"],
               "content": codec.encode(px.edge_map(arr))}

    images = map_rows(
        spread(listed.select("image_id", "split", "path", "content")),
        per_row,
        "split string, file_name string, image_id long, content binary",
    )
    paths = list_images(photos).where(F.col("mode") == "enhance").select("image_id", "split", "path")
    label_paths = paths.select("image_id", "split", ev.label_path(F.col("path")).alias("path"))
    labels = label_files.join(label_paths, "path").select(
        "image_id", "split", file_name(F.col("path")).alias("file_name"), "path", "text"
    )
    pairs = ev.pair_labels(photos.join(paths.select("image_id"), "image_id", "left_semi"), label_files)
    unlabelled = ev.unlabelled_images(pairs)
    return paths.select("split", file_name(F.col("path")).alias("file_name"), "image_id"), images, labels, unlabelled


def write_dataset(images: DataFrame, labels: DataFrame, out_dir: str) -> None:
    """Store an image dataset and the labels of its images as parquet tables partitioned by split."""
    path = f"{out_dir.rstrip('/')}/images"
    images.write.mode("overwrite").partitionBy("split").parquet(path)
    written = images.sparkSession.read.parquet(path).select("image_id")
    labels.join(written, "image_id", "left_semi").write.mode("overwrite").partitionBy("split").parquet(f"{out_dir.rstrip('/')}/labels")
