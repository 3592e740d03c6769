"""Detection accuracy against labelled boxes: precision, recall, AP50, AP50-95.

Ground truth comes from label files of split-layout images (box fractions
times the image size). Per model, image and class, detections are matched
greedily by confidence to the unmatched truth box of highest IoU at each
threshold 0.50, 0.55, ..., 0.95 — a small sequential step per image and
class, done with numpy inside one Arrow pass. Average precision then needs running true-positive
counts in confidence order across all images of a (model, class,
threshold); those come from :func:`tubetally.functions.prefix.running_counts`,
so no task ever holds a whole class. AP averages, over recall points
0, 0.01, ..., 1, the best precision reached at or beyond that recall.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubetally.functions.arrow import map_rows
from tubetally.functions.prefix import running_counts
from tubetally.session import scratch_path
from tubetally.operators.detections import distinct_detections
from tubetally.operators.evaluation import label_path, size_source, with_size
from tubetally.sources.images import SPLIT_ROOT, has_image_extension
from tubetally.sources.labels import parse_label_lines

# IoU thresholds of AP50-95, in hundredths.
THRESHOLDS = list(range(50, 100, 5))


def split_images(
    photos: DataFrame, label_files: DataFrame, split_root: str = SPLIT_ROOT, sizes: DataFrame | None = None
) -> DataFrame:
    """Readable split-layout images that have a label file: ``image_id, width, height, label_path``.

    Sizes come from ``sizes`` (``image_id, width, height``) when given, else
    from ``photos``: catalogued ones, or the BMP headers in the same scan.
    """
    pattern = "^" + re.escape(split_root.rstrip("/")) + "/[^/]+/images/[^/]+$"
    selected = photos.where(F.col("path").rlike(pattern) & has_image_extension(F.col("path")))
    lp = label_path(F.col("path"), split_root).alias("label_path")
    if sizes is None:
        listed = with_size(selected.select("image_id", lp, *size_source(photos)))
    else:
        listed = selected.select("image_id", lp).join(sizes.select("image_id", "width", "height"), "image_id")
    return listed.join(label_files.select(F.col("path").alias("label_path")), "label_path", "left_semi")


def label_boxes(photos: DataFrame, label_files: DataFrame, images: DataFrame | None = None) -> DataFrame:
    """Labelled objects of split-layout images as pixel corner boxes (double, unclamped).

    ``images`` may carry a precomputed :func:`split_images` result.
    """
    images = images if images is not None else split_images(photos, label_files)
    lines = parse_label_lines(label_files).where(
        F.col("cx").isNotNull() & F.col("class_id").between(0, 6)
    ).withColumnRenamed("path", "label_path")
    joined = images.join(lines, "label_path")
    w, h = F.col("width").cast("double"), F.col("height").cast("double")
    return joined.select(
        "image_id",
        "line_no",
        "class_id",
        ((F.col("cx") - F.col("w") / 2) * w).alias("x1"),
        ((F.col("cy") - F.col("h") / 2) * h).alias("y1"),
        ((F.col("cx") + F.col("w") / 2) * w).alias("x2"),
        ((F.col("cy") + F.col("h") / 2) * h).alias("y2"),
    )


def iou_matrix(dets: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """IoU of every detection (rows) with every truth box (columns), corners in double."""
    ix = np.clip(np.minimum(dets[:, None, 2], truth[None, :, 2]) - np.maximum(dets[:, None, 0], truth[None, :, 0]), 0, None)
    iy = np.clip(np.minimum(dets[:, None, 3], truth[None, :, 3]) - np.maximum(dets[:, None, 1], truth[None, :, 1]), 0, None)
    inter = ix * iy
    area_d = (dets[:, 2] - dets[:, 0]) * (dets[:, 3] - dets[:, 1])
    area_t = (truth[:, 2] - truth[:, 0]) * (truth[:, 3] - truth[:, 1])
    union = area_d[:, None] + area_t[None, :] - inter
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(union > 0, inter / np.where(union > 0, union, 1), 0.0)


def match_flags(dets: list, truth: list) -> dict[int, list[bool]]:
    """Greedy matching of one image and class at every threshold.

    ``dets`` are visited in the given order (confidence descending, ties by
    ``det_id``); each takes the unmatched truth box of highest IoU (ties: the
    lowest line) with IoU at or above the threshold.
    """
    n = len(dets)
    if not truth:
        return {t: [False] * n for t in THRESHOLDS}
    order = np.argsort([g["line_no"] for g in truth], kind="stable")
    truth = [truth[i] for i in order]
    ious = iou_matrix(
        np.array([[d["x1"], d["y1"], d["x2"], d["y2"]] for d in dets], dtype=np.float64),
        np.array([[g["x1"], g["y1"], g["x2"], g["y2"]] for g in truth], dtype=np.float64),
    )
    out = {}
    for t in THRESHOLDS:
        threshold = t / 100
        free = np.ones(len(truth), dtype=bool)
        flags = []
        for i in range(n):
            cand = np.where(free & (ious[i] >= threshold), ious[i], -1.0)
            j = int(np.argmax(cand))
            if cand[j] >= 0:
                free[j] = False
                flags.append(True)
            else:
                flags.append(False)
        out[t] = flags
    return out


def matched_detections(groups: DataFrame) -> DataFrame:
    """Per threshold, whether each detection matched a truth box (one Arrow pass per image group)."""

    def per_row(row):
        flags = match_flags(row["dets"], row["truth"] or [])
        for t, marks in flags.items():
            for d, tp in zip(row["dets"], marks):
                yield {"model": row["model"], "class_id": row["class_id"], "t_pct": t, "det_id": d["det_id"],
                       "confidence": d["confidence"], "tp": tp}

    return map_rows(
        groups, per_row, "model string, class_id int, t_pct int, det_id long, confidence float, tp boolean"
    )


def detection_metrics(
    photos: DataFrame, label_files: DataFrame, detections: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Per model and pipe class with truth: counts, precision/recall at 0.5, AP50 and AP50-95.

    The labelled images (small rows) are written once to the checkpoint
    folder, so the photos are scanned a single time however often the plan
    uses them.
    """
    spark = photos.sparkSession
    images_path = scratch_path(spark, "metric-images")
    split_images(photos, label_files, sizes=sizes).write.mode("overwrite").parquet(images_path)
    labelled = spark.read.parquet(images_path)
    images = labelled.select("image_id")
    truth = label_boxes(photos, label_files, images=labelled)
    preds = distinct_detections(detections).join(images, "image_id", "left_semi").select(
        "model",
        "image_id",
        "class_id",
        "det_id",
        "confidence",
        (F.col("cx") - F.col("w") / 2).alias("x1"),
        (F.col("cy") - F.col("h") / 2).alias("y1"),
        (F.col("cx") + F.col("w") / 2).alias("x2"),
        (F.col("cy") + F.col("h") / 2).alias("y2"),
    )
    # An image counts for a model that scored it, whatever classes it found there.
    scored = preds.select("model", "image_id").distinct()
    preds = preds.where(F.col("class_id").between(0, 6))
    model_truth = truth.join(scored, "image_id")
    n_truth = model_truth.groupBy("model", "class_id").agg(F.count(F.lit(1)).alias("n_truth"))

    det_lists = preds.groupBy("model", "image_id", "class_id").agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("confidence")).alias("neg"), "det_id", "confidence", "x1", "y1", "x2", "y2"))
        ).alias("dets")
    )
    truth_lists = model_truth.groupBy("model", "image_id", "class_id").agg(
        F.collect_list(F.struct("line_no", "x1", "y1", "x2", "y2")).alias("truth")
    )
    groups = det_lists.join(truth_lists, ["model", "image_id", "class_id"], "left")
    flags = matched_detections(groups)
    keys = ["model", "class_id", "t_pct"]
    ranked = running_counts(flags, keys, [F.desc("confidence"), F.asc("det_id")], "tp")
    at50 = ranked.where(F.col("t_pct") == 50).groupBy("model", "class_id").agg(
        F.count(F.lit(1)).alias("n_det"), F.count_if("tp").alias("tp50")
    )
    tps = ranked.where(F.col("tp")).join(n_truth, ["model", "class_id"])
    bucket = F.floor(F.col("hits") * 100 / F.col("n_truth"))
    best = tps.groupBy(*keys, bucket.alias("b")).agg(F.max(F.col("hits") / F.col("rank")).alias("p"))
    ap = best.groupBy(*keys).agg(F.collect_list(F.struct("b", "p")).alias("curve")).select(
        *keys,
        F.expr(
            "aggregate(sequence(0, 100), 0D, (s, r) -> s + coalesce(array_max(transform(filter(curve, c -> c.b >= r), c -> c.p)), 0D)) / 101"
        ).alias("ap"),
    )
    ap_by_class = ap.groupBy("model", "class_id").agg(
        F.max(F.when(F.col("t_pct") == 50, F.col("ap"))).alias("ap50"), F.sum("ap").alias("_ap_sum")
    )
    summary = (
        n_truth.where(F.col("class_id").between(0, 6))
        .join(at50, ["model", "class_id"], "left")
        .join(ap_by_class, ["model", "class_id"], "left")
    )
    n_det_col = F.coalesce("n_det", F.lit(0))
    return summary.select(
        "model",
        "class_id",
        F.col("n_truth").cast("long"),
        n_det_col.cast("long").alias("n_det"),
        F.when(n_det_col > 0, F.coalesce("tp50", F.lit(0)) / n_det_col).alias("precision50"),
        F.when(n_det_col > 0, F.coalesce("tp50", F.lit(0)) / F.col("n_truth")).alias("recall50"),
        F.coalesce("ap50", F.lit(0.0)).alias("ap50"),
        (F.coalesce("_ap_sum", F.lit(0.0)) / len(THRESHOLDS)).alias("ap50_95"),
    )
