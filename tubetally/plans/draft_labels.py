"""Draft label files for photos that have none, from what the detector found.

People then correct labels instead of drawing them. Photos where the detector
found nothing get no file, because an empty one would say that they show no pipes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubetally.functions.boxes import confidence_passes
from tubetally.operators.detections import distinct_detections, normalize_boxes
from tubetally.operators.evaluation import label_path, size_source, with_size
from tubetally.operators.suppression import top_detections
from tubetally.sources.images import has_image_extension, path_parts


def unlabelled_photos(photos: DataFrame, label_files: DataFrame) -> DataFrame:
    """Readable photos of either layout without a label file: ``image_id, label_path, width, height``."""
    layout = path_parts(F.col("path"))
    files = photos.where(has_image_extension(F.col("path")) & (layout.getField("in_class") | layout.getField("in_split")))
    sized = with_size(files.select("image_id", label_path(F.col("path")).alias("label_path"), *size_source(photos)))
    return sized.join(label_files.select(F.col("path").alias("label_path")), "label_path", "left_anti")


def draft_labels(unlabelled: DataFrame, detections: DataFrame, min_conf: float = 0.34) -> DataFrame:
    """One row per line of the new label files, the most confident box of a photo first.

    Boxes are those the detector itself would return, cut to the photo's area;
    ``cx, cy, w, h`` are fractions of its size.
    """
    found = detections.join(unlabelled.select("image_id"), "image_id", "left_semi")
    kept = top_detections(normalize_boxes(found)).where(confidence_passes(F.col("confidence"), min_conf))
    exact = distinct_detections(found).select("image_id", "det_id", *[F.col(name).cast("double") for name in ("cx", "cy", "w", "h")])
    boxes = kept.select("image_id", "det_id", "keep_rank", "class_id").join(exact, ["image_id", "det_id"]).join(unlabelled, "image_id")
    zero = F.lit(0.0)
    cut = boxes.select(
        "image_id", "label_path", "keep_rank", "class_id", "width", "height",
        F.greatest(F.col("cx") - F.col("w") / 2, zero).alias("x1"), F.least(F.col("cx") + F.col("w") / 2, "width").alias("x2"),
        F.greatest(F.col("cy") - F.col("h") / 2, zero).alias("y1"), F.least(F.col("cy") + F.col("h") / 2, "height").alias("y2"),
    ).where("x1 < x2 and y1 < y2")
    return cut.select(
        "image_id",
        "label_path",
        F.row_number().over(Window.partitionBy("image_id").orderBy("keep_rank")).cast("int").alias("line_no"),
        "class_id",
        ((F.col("x1") + F.col("x2")) / 2 / F.col("width")).alias("cx"),
        ((F.col("y1") + F.col("y2")) / 2 / F.col("height")).alias("cy"),
        ((F.col("x2") - F.col("x1")) / F.col("width")).alias("w"),
        ((F.col("y2") - F.col("y1")) / F.col("height")).alias("h"),
    )


def label_file_rows(lines: DataFrame) -> DataFrame:
    """The label files as rows ``path, modification_time, length, text``.

    Photos that differ in their extension alone share a label file; it gets the
    lines of the one with the smallest id.
    """
    line = F.concat_ws(" ", *[F.col(name).cast("string") for name in ("class_id", "cx", "cy", "w", "h")])
    texts = lines.groupBy("label_path", "image_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", F.concat(line, F.lit("\n")).alias("line")))).alias("lines")
    )
    files = texts.groupBy(F.col("label_path").alias("path")).agg(
        F.min_by(F.concat_ws("", F.col("lines.line")), "image_id").alias("text")
    )
    return files.select("path", F.current_timestamp().alias("modification_time"), F.octet_length("text").cast("long").alias("length"), "text")
