"""COCO exports: one document per row, flattened into image and annotation tables.

Ids are local to a document. An image id listed twice keeps its later entry.
Annotations keep list order; a box is usable when it has exactly four
non-null numbers, and an annotation is valid when its box is usable and its
image id names an image of the same document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubetally.functions.boxes import round_half_even

COCO_SCHEMA = (
    "images array<struct<id long, file_name string, width int, height int>>, "
    "annotations array<struct<id long, image_id long, category_id int, bbox array<double>, "
    "area double, iscrowd int>>, "
    "categories array<struct<id int, name string, supercategory string>>"
)


def read_coco(spark: SparkSession, path: str) -> DataFrame:
    """Read COCO JSON files (one document per file) into the ``coco_docs`` shape.

    Spark's file sources skip files whose names start with ``_`` or ``.``
    (even when named explicitly), so exports called ``_annotations.coco.json``
    must be stored under another name, e.g. ``annotations.coco.json``.
    """
    raw = spark.read.schema(COCO_SCHEMA).option("multiLine", True).json(path)
    return raw.select(
        F.xxhash64(F.input_file_name()).alias("doc_id"),
        F.input_file_name().alias("path"),
        F.current_timestamp().alias("exported_at"),
        "images",
        "annotations",
        "categories",
    )


def coco_images(docs: DataFrame) -> DataFrame:
    """One row per (document, image id), the later list entry winning."""
    entries = docs.select("doc_id", F.posexplode("images").alias("pos", "img"))
    return (
        entries.groupBy("doc_id", F.col("img.id").alias("coco_image_id"))
        .agg(F.max_by(F.struct("pos", "img"), "pos").alias("_w"))
        .select(
            "doc_id",
            "coco_image_id",
            F.col("_w.pos").cast("int").alias("pos"),
            F.col("_w.img.file_name").alias("file_name"),
            F.col("_w.img.width").alias("width"),
            F.col("_w.img.height").alias("height"),
        )
    )


def _annotations_with_images(docs: DataFrame) -> DataFrame:
    anns = docs.select("doc_id", F.posexplode("annotations").alias("pos", "a"))
    bbox = F.col("a.bbox")
    usable = F.coalesce(
        bbox.isNotNull() & (F.size(bbox) == 4) & F.forall(bbox, lambda v: v.isNotNull()), F.lit(False)
    )
    flat = anns.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.id").alias("ann_id"),
        F.col("a.image_id").alias("coco_image_id"),
        F.col("a.category_id").alias("category_id"),
        *[F.when(usable, F.get(bbox, i)).alias(n) for i, n in enumerate(["bbox_x", "bbox_y", "bbox_w", "bbox_h"])],
        usable.alias("_usable"),
    )
    images = coco_images(docs).select("doc_id", "coco_image_id", "file_name", F.lit(True).alias("_listed"))
    return flat.join(images, ["doc_id", "coco_image_id"], "left").withColumn(
        "valid", F.col("_usable") & F.coalesce(F.col("_listed"), F.lit(False))
    )


def coco_annotations(docs: DataFrame) -> DataFrame:
    """Annotations in list order with their checked box and validity."""
    return _annotations_with_images(docs).select(
        "doc_id", "pos", "ann_id", "coco_image_id", "category_id", "bbox_x", "bbox_y", "bbox_w", "bbox_h", "valid"
    )


def rejected_annotations(docs: DataFrame) -> DataFrame:
    """Quarantine: orphan annotations and those with a malformed box, with the reason."""
    return _annotations_with_images(docs).where(~F.col("valid")).select(
        "doc_id",
        "pos",
        "ann_id",
        "coco_image_id",
        F.when(~F.col("_usable"), F.lit("malformed_bbox")).otherwise(F.lit("orphan")).alias("reason"),
    )


def annotations_by_file(docs: DataFrame) -> DataFrame:
    """Valid annotations attached to their image file name, with corners rounded
    half to even, numbered per (document, file) in list order from 0."""
    valid = _annotations_with_images(docs).where(F.col("valid"))
    seq = F.row_number().over(Window.partitionBy("doc_id", "file_name").orderBy("pos")) - 1
    return valid.select(
        "doc_id",
        "file_name",
        seq.cast("int").alias("seq"),
        "ann_id",
        "category_id",
        round_half_even(F.col("bbox_x")).alias("x1"),
        round_half_even(F.col("bbox_y")).alias("y1"),
        round_half_even(F.col("bbox_x") + F.col("bbox_w")).alias("x2"),
        round_half_even(F.col("bbox_y") + F.col("bbox_h")).alias("y2"),
    )
