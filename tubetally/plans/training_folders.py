"""The split dataset as the folders that a detector trainer reads.

``<split>/images/<name>`` holds the photos, ``<split>/labels/<stem>.txt`` their
labels, and ``data.yaml`` tells the trainer where both are and what the classes are
called. Label lines that the trainer would refuse are left out.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubetally.functions.bmp import header_columns
from tubetally.operators.evaluation import label_path, size_source, with_size
from tubetally.sources.file_tree import write_files
from tubetally.sources.images import SPLIT_ROOT, file_name, has_image_extension, stem
from tubetally.sources.labels import label_lines

def _split_photos(photos: DataFrame, split_root: str) -> DataFrame:
    """Photos of the split folders with their ``split`` and ``image_path``."""
    pattern = "^" + re.escape(split_root.rstrip("/")) + "/([^/]+)/images/[^/]+$"
    split = F.regexp_extract("path", pattern, 1)
    return photos.where(F.col("path").rlike(pattern) & has_image_extension(F.col("path"))).select(
        "*", split.alias("split"), F.concat(split, F.lit("/images/"), file_name(F.col("path"))).alias("image_path")
    )


def trainer_labels(label_files: DataFrame) -> DataFrame:
    """``label_path, label_text, n_objects``: each label file with the lines a trainer accepts.

    Those have a pipe class and four numbers from 0 to 1. They are written with the
    class in plain digits, the numbers as they stand, and single spaces.
    """
    lines = label_lines(label_files)
    fraction = [F.col(name).between(0, 1) for name in ("cx", "cy", "w", "h")]
    fits = F.col("class_id").between(0, 6) & fraction[0] & fraction[1] & fraction[2] & fraction[3]
    text = F.concat_ws(" ", F.col("class_id").cast("string"), F.slice("tokens", 2, 4))
    kept = lines.where(fits).groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("line_no", F.concat(text, F.lit("\n")).alias("text")))).alias("lines")
    )
    files = label_files.select("path").join(kept, "path", "left")
    return files.select(
        F.col("path").alias("label_path"),
        F.coalesce(F.concat_ws("", F.col("lines.text")), F.lit("")).alias("label_text"),
        F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("n_objects"),
    )


def training_dataset(photos: DataFrame, label_files: DataFrame, split_root: str = SPLIT_ROOT) -> DataFrame:
    """One row per readable split photo: where it goes, and its label file's place and text.

    A photo without a label file has neither, and is written all the same.
    """
    images = with_size(_split_photos(photos, split_root).select("image_id", "path", "split", "image_path", *size_source(photos)))
    placed = images.select(
        "image_id",
        "split",
        "image_path",
        F.concat("split", F.lit("/labels/"), stem(F.col("path")), F.lit(".txt")).alias("_place"),
        label_path(F.col("path"), split_root).alias("label_path"),
    )
    labelled = placed.join(trainer_labels(label_files), "label_path", "left")
    return labelled.select(
        "image_id",
        "split",
        "image_path",
        F.when(F.col("label_text").isNotNull(), F.col("_place")).alias("label_path"),
        "label_text",
        F.coalesce("n_objects", F.lit(0)).cast("long").alias("n_objects"),
    )


def data_file(classes: DataFrame, splits: Column) -> DataFrame:
    """The trainer's ``data.yaml`` as one ``path, content`` row: split folders and class names by id.

    ``splits`` is an array of split names; the trainer calls its ``valid`` split ``val``.
    """
    line = F.concat(F.lit("  "), F.col("class_id").cast("string"), F.lit(": "), F.to_json(F.array("class_name")).substr(F.lit(2), F.length(F.to_json(F.array("class_name"))) - 2))
    names = classes.where(~F.col("is_background")).agg(F.sort_array(F.collect_list(F.struct("class_id", line.alias("line")))).alias("names"))
    folders = F.transform(splits, lambda split: F.concat(F.when(split == "valid", "val").otherwise(split), F.lit(": "), split, F.lit("/images")))
    text = F.concat_ws("\n", folders, F.format_string("nc: %d", F.size("names")), F.lit("names:"), F.col("names.line"), F.lit(""))
    return names.select(F.lit("data.yaml").alias("path"), F.encode(text, "utf-8").alias("content"))


def write_training_folders(
    photos: DataFrame, dataset: DataFrame, classes: DataFrame, folder: str, split_root: str = SPLIT_ROOT, splits=("train", "valid", "test")
) -> None:
    """Write the photos unchanged, the label files of ``dataset`` and ``data.yaml`` below a new ``folder``.

    Photos are written where they are read; only label texts are shuffled.
    """
    images = _split_photos(photos, split_root).where(header_columns(F.col("content")).getField("readable"))
    # Photos that differ in their extension alone share a label file.
    labels = dataset.where("label_path is not null").dropDuplicates(["label_path"])
    files = (
        images.select(F.col("image_path").alias("path"), "content")
        .unionByName(labels.select(F.col("label_path").alias("path"), F.encode("label_text", "utf-8").alias("content")))
        .unionByName(data_file(classes, F.array(*map(F.lit, splits))))
    )
    write_files(files, folder)
