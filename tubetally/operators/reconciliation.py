"""Where two annotations of the same photo disagree: its label file and the COCO exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubetally.functions.arrow import map_rows
from tubetally.operators.matching import match_boxes
from tubetally.operators.metrics import label_boxes, split_images
from tubetally.sources.coco import coco_annotations, coco_images
from tubetally.sources.images import file_name


def listed_photos(photos: DataFrame, coco_docs: DataFrame) -> DataFrame:
    """``image_id, doc_id, coco_image_id``: the entries of each photo in the documents of its split folder."""
    files = photos.select(
        "image_id",
        F.regexp_extract("path", r"^(.*)/images/[^/]+$", 1).alias("folder"),
        file_name(F.col("path")).alias("file_name"),
    )
    folders = coco_docs.select("doc_id", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"))
    entries = coco_images(coco_docs).select("doc_id", "coco_image_id", "file_name").join(folders, "doc_id")
    return files.join(entries, ["folder", "file_name"]).select("image_id", "doc_id", "coco_image_id")


def reconcile_annotations(photos: DataFrame, label_files: DataFrame, coco_docs: DataFrame, min_iou: float = 0.5) -> DataFrame:
    """One row per object that the two sources class differently or that only one of them has.

    Takes readable photos of the split folders that have a label file and are listed
    in a COCO document. Boxes match one to one at ``min_iou``, the best overlap first,
    whatever their classes. The columns of a missing side are null.
    """
    images = split_images(photos, label_files)
    entries = listed_photos(photos.join(images.select("image_id"), "image_id", "left_semi"), coco_docs)
    labels = label_boxes(photos, label_files, images).groupBy("image_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "class_id", F.array("x1", "y1", "x2", "y2").alias("box")))).alias("labels")
    )
    corners = F.array("bbox_x", "bbox_y", F.col("bbox_x") + F.col("bbox_w"), F.col("bbox_y") + F.col("bbox_h")).alias("box")
    annotations = coco_annotations(coco_docs).where("valid").join(entries, ["doc_id", "coco_image_id"]).groupBy("image_id").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "pos", "category_id", corners))).alias("annotations")
    )
    both = entries.select("image_id").distinct().join(labels, "image_id", "left").join(annotations, "image_id", "left")

    def per_row(row):
        labels, annotations = row["labels"] or [], row["annotations"] or []
        pairs = match_boxes([label["box"] for label in labels], [one["box"] for one in annotations], min_iou)
        found = [(labels[i], annotations[j], iou) for i, j, iou in pairs if labels[i]["class_id"] != annotations[j]["category_id"]]
        matched, covered = {i for i, _, _ in pairs}, {j for _, j, _ in pairs}
        found += [(label, {}, None) for i, label in enumerate(labels) if i not in matched]
        found += [({}, one, None) for j, one in enumerate(annotations) if j not in covered]
        for label, one, iou in found:
            yield {"image_id": row["image_id"], "line_no": label.get("line_no"), "label_class": label.get("class_id"),
                   "doc_id": one.get("doc_id"), "pos": one.get("pos"), "coco_class": one.get("category_id"), "iou": iou}

    schema = "image_id long, line_no int, label_class int, doc_id long, pos int, coco_class int, iou double"
    return map_rows(both, per_row, schema)
