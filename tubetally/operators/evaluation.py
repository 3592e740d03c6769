"""Pairing images with labels and classes, and exact-count accuracy per class.

Evaluation asks, per pipe type, what share of labelled images is counted
exactly. The pieces are relational: a label path derived from the image path,
a folder-to-class lookup, label lines of the expected class, predicted boxes
of that class, and a per-class roll-up that keeps untested classes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubetally.functions.bmp import header_columns
from tubetally.operators.detections import pipe_class_ids
from tubetally.sources.images import CLASS_ROOT, SPLIT_ROOT, has_image_extension, list_images
from tubetally.sources.labels import parse_label_lines


def label_path(path: Column, split_root: str = SPLIT_ROOT) -> Column:
    """The label file of an image: last extension -> ``.txt``; in the split
    layout the ``images`` directory becomes ``labels``."""
    txt = F.regexp_replace(path, r"\.[^./]*$", ".txt")
    split_images = "^(" + re.escape(split_root.rstrip("/")) + "/[^/]+/)images/([^/]+)$"
    return F.when(path.rlike(split_images), F.regexp_replace(txt, split_images, "$1labels/$2")).otherwise(txt)


def pair_labels(photos: DataFrame, label_files: DataFrame, split_root: str = SPLIT_ROOT) -> DataFrame:
    """Every image file with its label path and whether that label file exists.

    Images without a label are kept with ``has_label`` false; label files that
    match no image are not output.
    """
    images = photos.where(has_image_extension(F.col("path"))).select(
        "image_id", "path", label_path(F.col("path"), split_root).alias("label_path")
    )
    labels = label_files.select(F.col("path").alias("label_path"), F.lit(True).alias("has_label"))
    return images.join(labels, "label_path", "left").select(
        "image_id", "path", "label_path", F.coalesce("has_label", F.lit(False)).alias("has_label")
    )


def unlabelled_images(pairs: DataFrame) -> DataFrame:
    """Report of images that have no label file."""
    return pairs.where(~F.col("has_label")).select("image_id", "path", "label_path")


def normalized_name(name: Column) -> Column:
    """Lower case with U+0020 spaces removed (tabs and dashes stay)."""
    return F.replace(F.lower(name), F.lit(" "), F.lit(""))


def resolve_classes(photos: DataFrame, classes: DataFrame, class_root: str = CLASS_ROOT) -> DataFrame:
    """Each class folder with its exact and normalised class match and file count.

    Background never matches. The class table is a fixed 8-row dimension, so it
    is broadcast to the folder aggregate.
    """
    pattern = "^" + re.escape(class_root.rstrip("/")) + "/([^/]+)/"
    folders = (
        photos.select(F.regexp_extract("path", pattern, 1).alias("folder"))
        .where(F.col("folder") != "")
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    pipes = classes.where(~F.col("is_background")).select("class_id", "class_name")
    exact = F.broadcast(pipes.select(F.col("class_name").alias("folder"), F.col("class_id").alias("exact_class_id")))
    norm = F.broadcast(
        pipes.select(normalized_name(F.col("class_name")).alias("_norm"), F.col("class_id").alias("norm_class_id"))
    )
    return (
        folders.join(exact, "folder", "left")
        .withColumn("_norm", normalized_name(F.col("folder")))
        .join(norm, "_norm", "left")
        .select("folder", "exact_class_id", "norm_class_id", F.col("n_files").cast("long"))
    )


def unmatched_folders(resolved: DataFrame) -> DataFrame:
    """Report of class folders that match no pipe class even after normalising."""
    return resolved.where(F.col("norm_class_id").isNull()).select("folder", "n_files")


def labelled_truth(images: DataFrame, label_files: DataFrame) -> DataFrame:
    """Per image with an expected class, the label lines of that class (0 without a file).

    ``images`` carries ``image_id, path, class_id``.
    """
    lines = parse_label_lines(label_files).groupBy(F.col("path").alias("label_path"), "class_id").agg(
        F.count(F.lit(1)).alias("truth")
    )
    return (
        images.withColumn("label_path", label_path(F.col("path")))
        .join(lines, ["label_path", "class_id"], "left")
        .select("image_id", "class_id", F.coalesce("truth", F.lit(0)).cast("long").alias("truth"))
    )


def class_folder_images(
    photos: DataFrame, classes: DataFrame, mode: str = "plan1", match: str = "exact", extra: tuple = ()
) -> DataFrame:
    """Images of class folders with the folder's class id.

    ``mode`` picks the listing (``plan1`` any depth, ``plan2`` direct files);
    ``match`` is ``exact`` (folder equals a class name) or ``normalized``. The
    class table is broadcast, so ``extra`` columns such as ``content`` stay
    where they were read.
    """
    listed = list_images(photos, extra=extra).where(F.col("mode") == mode).select("image_id", "path", "folder", *extra)
    pipes = classes.where(~F.col("is_background")).select("class_id", "class_name")
    if match == "exact":
        lookup = F.broadcast(pipes.select(F.col("class_name").alias("_key"), "class_id"))
        key = F.col("folder")
    else:
        lookup = F.broadcast(pipes.select(normalized_name(F.col("class_name")).alias("_key"), "class_id"))
        key = normalized_name(F.col("folder"))
    return listed.withColumn("_key", key).join(lookup, "_key", "inner").drop("_key")


def size_source(photos: DataFrame) -> tuple[str, ...]:
    """The columns that tell an image's size: ``width, height`` of a catalogued listing, else ``content``."""
    return ("width", "height") if "width" in photos.columns else ("content",)


def with_size(df: DataFrame) -> DataFrame:
    """Keep rows of readable images, with ``width, height`` in place of ``content``.

    Sizes that a catalogue has filled in are used as they are. Otherwise the
    header is parsed by JVM expressions in the same scan, so selecting readable
    images never needs a second pass over the photos.
    """
    if "width" in df.columns:
        return df.where(F.col("width").isNotNull()).drop("content")
    h = header_columns(F.col("content"))
    return (
        df.withColumn("_h", h)
        .where(F.col("_h.readable"))
        .withColumn("width", F.col("_h.width"))
        .withColumn("height", F.col("_h.height"))
        .drop("_h", "content")
    )


def readable_images(photos: DataFrame) -> DataFrame:
    """``image_id, width, height`` of readable photos, catalogued or by their headers."""
    return with_size(photos.select("image_id", *size_source(photos)))


def counted_images(photos: DataFrame, label_files: DataFrame, classes: DataFrame) -> DataFrame:
    """``image_id, class_id, truth`` of readable class-folder images with labels of the folder's class."""
    images = with_size(class_folder_images(photos, classes, "plan1", "exact", extra=size_source(photos)))
    return labelled_truth(images, label_files).where(F.col("truth") > 0)


def compare_counts(
    photos: DataFrame,
    label_files: DataFrame,
    boxes: DataFrame,
    classes: DataFrame,
    min_conf: float = 0.34,
) -> DataFrame:
    """Per class-folder image: labelled count of the folder's class, detected
    count of that class (confidence >= ``min_conf``) and whether they agree.

    Unreadable images and images whose truth is 0 are skipped.
    """
    from tubetally.functions.boxes import confidence_passes

    truth = counted_images(photos, label_files, classes)
    predicted = (
        boxes.where(confidence_passes(F.col("confidence"), min_conf))
        .groupBy("image_id", "class_id")
        .agg(F.count(F.lit(1)).alias("predicted"))
    )
    return truth.join(predicted, ["image_id", "class_id"], "left").select(
        "image_id",
        "class_id",
        "truth",
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        (F.coalesce("predicted", F.lit(0)) == F.col("truth")).alias("correct"),
    )


def accuracy_column(correct: Column, total: Column) -> Column:
    """``100 * correct / total`` rounded to 2 decimals, null when total is 0."""
    return F.round(F.try_divide(correct * F.lit(100.0), F.when(total > 0, total.cast("double"))), 2)


def class_accuracy(compared: DataFrame, classes: DataFrame) -> DataFrame:
    """Per pipe class: images compared, exactly counted, and accuracy in percent.

    Untested classes are kept with total 0 and null accuracy.
    """
    stats = compared.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("correct")).alias("correct")
    )
    pipes = classes.where(~F.col("is_background")).select("class_id", "class_name")
    return (
        pipes.join(stats, "class_id", "left")
        .select(
            "class_id",
            "class_name",
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
            F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        )
        .withColumn("accuracy", accuracy_column(F.col("correct"), F.col("total")))
    )


def model_accuracy(compared: DataFrame, boxes: DataFrame, classes: DataFrame, min_conf: float = 0.34) -> DataFrame:
    """Exact-count accuracy per detector model and pipe class.

    An image counts for every model that scored it, each with its own boxes;
    images no model scored are left out. Every (model, class) pair appears,
    untested ones with total 0.
    """
    from tubetally.functions.boxes import confidence_passes

    kept = F.count_if(confidence_passes(F.col("confidence"), min_conf))
    scored = boxes.select("image_id", "model").distinct()
    counted = boxes.groupBy("image_id", "class_id", "model").agg(kept.alias("found"))
    stats = (
        compared.select("image_id", "class_id", "truth")
        .join(scored, "image_id")
        .join(counted, ["image_id", "class_id", "model"], "left")
        .groupBy("model", "class_id")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.coalesce("found", F.lit(0)) == F.col("truth")).alias("correct"))
    )
    grid = scored.select("model").distinct().select("model", F.explode(pipe_class_ids(classes)).alias("class_id"))
    return (
        grid.join(stats, ["model", "class_id"], "left")
        .select(
            "model",
            "class_id",
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
            F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        )
        .withColumn("accuracy", accuracy_column(F.col("correct"), F.col("total")))
    )
