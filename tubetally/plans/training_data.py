"""Segmentation training data: per epoch, batches of RGB tensors with their masks.

Batch assignment and COCO annotations are small per-image rows; they are
gathered per image and joined to the photos once, and a single Arrow pass
per image produces the resized RGB tensor and the rasterised mask for every
(epoch, batch) the image belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubetally.functions.arrow import map_rows
from tubetally.functions.codecs import default_codec
from tubetally.operators.datasets import training_batches
from tubetally.operators.images import tensor_of
from tubetally.operators.masks import coco_mask
from tubetally.sources.coco import annotations_by_file
from tubetally.sources.images import file_name, list_images


def prepare_mask_batches(
    photos: DataFrame,
    coco_docs: DataFrame,
    batch_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
    size: int = 256,
    codec=None,
) -> DataFrame:
    """Rows ``split, epoch, batch, image_id, tensor, mask`` (both flattened ``size x size``)."""
    codec = codec or default_codec()
    batches = training_batches(photos, batch_size, epochs, seed, readable_only=False)
    per_image = batches.groupBy("image_id").agg(
        F.first("split").alias("split"), F.collect_list(F.struct("epoch", "batch")).alias("slots")
    )
    listed = list_images(photos).where(F.col("mode") == "masks").select(
        "image_id",
        F.regexp_extract("path", r"^(.*)/images/[^/]+$", 1).alias("folder"),
        file_name(F.col("path")).alias("file_name"),
    )
    docs = coco_docs.select("doc_id", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"))
    anns = annotations_by_file(coco_docs).join(docs, "doc_id").groupBy("folder", "file_name").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "seq", "category_id", "x1", "y1", "x2", "y2"))).alias("anns")
    )
    image_anns = listed.join(anns, ["folder", "file_name"], "left").select("image_id", "anns")
    plan = per_image.join(image_anns, "image_id", "left")
    joined = photos.select("image_id", "content").join(plan, "image_id")

    def per_row(row):
        arr = codec.decode(row["content"])
        if arr is None:
            return
        tensor = tensor_of(arr, size, "rgb").ravel()
        mask = coco_mask(row["anns"], arr.shape[0], arr.shape[1], size).ravel()
        for slot in row["slots"]:
            yield {"split": row["split"], "epoch": slot["epoch"], "batch": slot["batch"], "image_id": row["image_id"],
                   "tensor": tensor, "mask": mask}

    return map_rows(
        joined,
        per_row,
        "split string, epoch int, batch int, image_id long, tensor array<float>, mask array<int>",
    )
