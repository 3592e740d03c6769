"""Detector output as a table: normalising, filtering, counting and numbering.

Raw detections arrive as centre/size boxes in pixels, possibly with whole
batches written twice (rows with the same ``det_id`` are equal copies). The
first step gathers each image's distinct rows in one aggregation (copies are
dropped before the shuffle); every later per-image step (counting,
numbering, suppression) reuses its partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubetally.functions.boxes import centre_to_corners, confidence_passes

BOX_COLUMNS = ["image_id", "det_id", "class_id", "confidence", "x1", "y1", "x2", "y2"]

# Detection fields the box jobs read; the scan prunes everything else.
DETECTION_FIELDS = ["det_id", "model", "class_id", "confidence", "cx", "cy", "w", "h"]


def distinct_detections(detections: DataFrame, fields: list[str] = DETECTION_FIELDS) -> DataFrame:
    """One row per ``det_id``, partitioned by ``image_id`` for per-image work.

    Copies are equal rows, so a per-image set of rows removes them. The set is
    built partially before the shuffle, so however many copies a batch was
    written, each map task sends at most one per detection; the result comes
    out hash-partitioned by ``image_id`` and bounded per image by the
    detector's box cap.
    """
    sets = detections.groupBy("image_id").agg(F.collect_set(F.struct(*fields)).alias("_rows"))
    return sets.select("image_id", F.inline("_rows"))


def normalize_boxes(detections: DataFrame) -> DataFrame:
    """Centre/size detections -> integer corner boxes, one row per detection.

    Corners are computed in double and truncated toward zero; boxes are not
    clamped to the image. Confidence stays single precision.
    """
    return distinct_detections(detections).select(
        "image_id",
        "det_id",
        "model",
        "class_id",
        "confidence",
        *centre_to_corners(F.col("cx"), F.col("cy"), F.col("w"), F.col("h")),
    )


def filter_detections(
    boxes: DataFrame,
    min_conf: float = 0.34,
    strict: bool = False,
    class_id: int | Column | None = None,
) -> DataFrame:
    """Keep boxes with confidence ``>= min_conf`` (``>`` when strict), optionally of one class."""
    cond = confidence_passes(F.col("confidence"), min_conf, strict)
    if class_id is not None:
        cond = cond & (F.col("class_id") == (class_id if isinstance(class_id, Column) else F.lit(class_id)))
    return boxes.where(cond)


def count_objects(images: DataFrame, boxes: DataFrame, min_conf: float = 0.34) -> DataFrame:
    """Boxes per image, zero for images with none.

    ``images`` holds ``image_id`` (one row each); ``n_boxes`` counts boxes at or
    above ``min_conf``, ``n_all`` all boxes. Detections of unknown images are
    ignored.
    """
    per_image = boxes.groupBy("image_id").agg(
        F.count_if(confidence_passes(F.col("confidence"), min_conf)).alias("n_boxes"),
        F.count(F.lit(1)).alias("n_all"),
    )
    return images.select("image_id").join(per_image, "image_id", "left").select(
        "image_id",
        F.coalesce("n_boxes", F.lit(0)).cast("long").alias("n_boxes"),
        F.coalesce("n_all", F.lit(0)).cast("long").alias("n_all"),
    )


def pipe_class_ids(classes: DataFrame) -> Column:
    """Sorted array of the non-background class ids, as a scalar subquery.

    The class table is a fixed dimension; its ids are evaluated once and
    handed to every row, which avoids pairing tables with a cross join.
    """
    return (
        classes.where(~F.col("is_background"))
        .select(F.array_sort(F.collect_list("class_id")))
        .scalar()
    )


def count_objects_by_class(boxes: DataFrame, classes: DataFrame, min_conf: float = 0.34) -> DataFrame:
    """Per image with any detection and per pipe class, the boxes kept by the filter.

    One aggregation per image gathers the classes of its kept boxes (at most
    the detector's per-image cap); the class grid is then exploded from the
    class ids, so zero counts appear without a join.
    """
    kept = F.when(confidence_passes(F.col("confidence"), min_conf), F.col("class_id"))
    per_image = boxes.groupBy("image_id").agg(F.collect_list(kept).alias("_kept"))
    return per_image.select(
        "image_id",
        F.explode(pipe_class_ids(classes)).alias("class_id"),
        "_kept",
    ).select(
        "image_id",
        "class_id",
        F.size(F.filter("_kept", lambda c: c == F.col("class_id"))).cast("long").alias("n_boxes"),
    )


def two_decimals(value: Column) -> Column:
    """Format a number with two decimals, halves of the exact value to even."""
    exact = value.cast("double").cast("decimal(38,18)")
    return F.bround(exact, 2).cast("decimal(38,2)").cast("string")


def number_detections(kept: DataFrame) -> DataFrame:
    """Number boxes per image from 1 by confidence (ties by det_id) and build captions.

    Captions come in the three styles used on annotated images: the number,
    ``Class: c, Conf: 0.00``, and that prefixed with ``Count: n, ``. The caption
    is anchored 10 pixels above the box's top-left corner.
    """
    order = Window.partitionBy("image_id").orderBy(F.desc("confidence"), F.asc("det_id"))
    n = F.row_number().over(order).cast("int")
    caption_class = F.format_string("Class: %d, Conf: %s", F.col("class_id"), two_decimals(F.col("confidence")))
    return kept.select(
        "image_id",
        "det_id",
        n.alias("n"),
        caption_class.alias("caption_class"),
        "x1",
        "y1",
    ).select(
        "image_id",
        "det_id",
        "n",
        F.col("n").cast("string").alias("caption_plain"),
        "caption_class",
        F.concat(F.lit("Count: "), F.col("n").cast("string"), F.lit(", "), F.col("caption_class")).alias(
            "caption_count"
        ),
        F.col("x1").alias("label_x"),
        (F.col("y1") - 10).alias("label_y"),
    )
