"""Merging boxes of crowded images.

In an image with more than ``crowded_threshold`` boxes, boxes whose centres
lie within ``eps`` of each other (inclusive, Euclidean) are linked, and each
connected component of that relation becomes one enclosing box. This is
density clustering with a minimum of one sample, so chains merge. Sparse
images pass through unchanged, in pure column expressions; only crowded
images go to a grouped Arrow task, whose size is bounded by the detector's
per-image box cap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubetally.session import ship_package

MERGED_SCHEMA = "image_id long, cluster_min_det long, n_members int, x1 int, y1 int, x2 int, y2 int"


def _find(parent: np.ndarray, i: int) -> int:
    root = i
    while parent[root] != root:
        root = parent[root]
    while parent[i] != root:
        parent[i], i = root, parent[i]
    return root


def centre_components(cx: np.ndarray, cy: np.ndarray, eps: float) -> np.ndarray:
    """Component label of each point, linking points at distance <= eps.

    A sweep over points sorted by x compares each point only with those
    within ``eps`` in x, then unions the linked pairs.
    """
    n = len(cx)
    parent = np.arange(n)
    order = np.argsort(cx, kind="stable")
    xs = cx[order]
    ys = cy[order]
    limit = eps * eps
    for a in range(n):
        end = np.searchsorted(xs, xs[a] + eps, side="right")
        if end <= a + 1:
            continue
        dx = xs[a + 1 : end] - xs[a]
        dy = ys[a + 1 : end] - ys[a]
        for off in np.nonzero(dx * dx + dy * dy <= limit)[0]:
            ra = _find(parent, order[a])
            rb = _find(parent, order[a + 1 + off])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return np.array([_find(parent, i) for i in range(n)])


def _merge_image(eps: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cx = (pdf["x1"].to_numpy(float) + pdf["x2"].to_numpy(float)) / 2.0
        cy = (pdf["y1"].to_numpy(float) + pdf["y2"].to_numpy(float)) / 2.0
        pdf = pdf.assign(_label=centre_components(cx, cy, eps))
        out = pdf.groupby("_label").agg(
            image_id=("image_id", "first"),
            cluster_min_det=("det_id", "min"),
            n_members=("det_id", "size"),
            x1=("x1", "min"),
            y1=("y1", "min"),
            x2=("x2", "max"),
            y2=("y2", "max"),
        )
        return out.reset_index(drop=True).astype(
            {"image_id": "int64", "cluster_min_det": "int64", "n_members": "int32",
             "x1": "int32", "y1": "int32", "x2": "int32", "y2": "int32"}
        )

    return run


def merge_crowded(boxes: DataFrame, crowded_threshold: int = 50, eps: float = 20.0) -> DataFrame:
    """One row per box of sparse images, one row per cluster of crowded images.

    Output: ``image_id, cluster_min_det, n_members, x1, y1, x2, y2`` with no
    class or confidence. ``cluster_min_det`` is the smallest ``det_id`` of the
    cluster (the box's own id for sparse images).
    """
    ship_package(boxes.sparkSession)
    counted = boxes.select("image_id", "det_id", "x1", "y1", "x2", "y2").withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("image_id"))
    )
    sparse = counted.where(F.col("_n") <= crowded_threshold).select(
        "image_id",
        F.col("det_id").alias("cluster_min_det"),
        F.lit(1).alias("n_members"),
        "x1",
        "y1",
        "x2",
        "y2",
    )
    crowded = (
        counted.where(F.col("_n") > crowded_threshold)
        .drop("_n")
        .groupBy("image_id")
        .applyInPandas(_merge_image(float(eps)), MERGED_SCHEMA)
    )
    return sparse.unionByName(crowded)


def crowd_adjusted_counts(kept: DataFrame, crowded_threshold: int = 50, eps: float = 20.0) -> DataFrame:
    """Per image with kept boxes: how many were kept, whether it is crowded, and
    the count after crowd merging (equal to the kept count when not crowded)."""
    # Every kept box lands in exactly one output row, so the kept count is the
    # sum of the members and one pass over the merge output gives both counts.
    per_image = merge_crowded(kept, crowded_threshold, eps).groupBy("image_id").agg(
        F.sum("n_members").alias("n_kept"), F.count(F.lit(1)).alias("final_count")
    )
    return per_image.select(
        "image_id",
        F.col("n_kept").cast("long"),
        (F.col("n_kept") > crowded_threshold).alias("crowded"),
        F.col("final_count").cast("long"),
    )
