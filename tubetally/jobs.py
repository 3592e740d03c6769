"""Every job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the workload tables as
``<name>.parquet`` (see :mod:`tubetally.sources.tables`). Each function
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubetally.functions.codecs import reply_codec

from tubetally.operators import confidence as tune
from tubetally.operators import confusion as cf
from tubetally.operators import crowd
from tubetally.operators import datasets as ds
from tubetally.operators import detector_training as dt
from tubetally.operators import detections as det
from tubetally.operators import evaluation as ev
from tubetally.operators import images as ims
from tubetally.operators import inference as inf
from tubetally.operators import learning as ln
from tubetally.operators import mask_metrics as mm
from tubetally.operators import masks as mk
from tubetally.operators import metrics as mt
from tubetally.operators import reconciliation as rec
from tubetally.operators import requests as rq
from tubetally.operators import result_files as rf
from tubetally.operators import segmenter_training as st
from tubetally.operators import suppression as sup
from tubetally.operators import training as tr
from tubetally.plans import cascade as cas
from tubetally.plans import draft_labels as dl
from tubetally.plans import enhanced as enh
from tubetally.plans import training_data as td
from tubetally.plans import training_folders as tf
from tubetally.plans import replies as rp
from tubetally.sources import coco
from tubetally.sources import images as img
from tubetally.sources import labels as lab
from tubetally.session import kept_path, scratch_path
from tubetally.sources.size_catalogue import with_catalogued_sizes
from tubetally.sources.tables import read_table
from tubetally.streaming import count_stream as cs
from tubetally.streaming import current_stock as cst
from tubetally.streaming import device_health as dh


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _listed_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The photo listing with catalogued sizes, for jobs that look at no pixels."""
    return with_catalogued_sizes(_t(spark, tables_dir, "photos"), kept_path(spark, "image-sizes", tables_dir))


def _boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.normalize_boxes(_t(spark, tables_dir, "detections"))


# ---- boxes -----------------------------------------------------------------


def normalize_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw centre-size detections as integer corner boxes, copies counted once."""
    return _boxes(spark, tables_dir)


def filter_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections at or above confidence 0.34 (single precision)."""
    return det.filter_detections(_boxes(spark, tables_dir), 0.34).select(*det.BOX_COLUMNS)


def count_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes per image file, zero for images with none."""
    photos = _t(spark, tables_dir, "photos")
    images = photos.where(img.has_image_extension(photos["path"])).select("image_id")
    return det.count_objects(images, _boxes(spark, tables_dir), 0.34)


def count_objects_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept boxes per image and pipe class, zeros included."""
    return det.count_objects_by_class(_boxes(spark, tables_dir), _t(spark, tables_dir, "pipe_classes"), 0.34)


def number_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept boxes numbered per image with their three caption styles."""
    return det.number_detections(det.filter_detections(_boxes(spark, tables_dir), 0.34))


# ---- files, labels and classes ----------------------------------------------


def list_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The image files each workflow visits, with parsed layout fields."""
    return img.list_images(_t(spark, tables_dir, "photos"))


def parse_label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object lines of every label file."""
    return lab.parse_label_lines(_t(spark, tables_dir, "label_files"))


def ground_truth_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled objects per label file and class id."""
    return lab.ground_truth_counts(_t(spark, tables_dir, "label_files"))


def pair_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files with their label path and whether it exists."""
    return ev.pair_labels(_t(spark, tables_dir, "photos"), _t(spark, tables_dir, "label_files"))


def resolve_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class folders matched to pipe classes exactly and after normalising."""
    return ev.resolve_classes(_t(spark, tables_dir, "photos"), _t(spark, tables_dir, "pipe_classes"))


# ---- accuracy ------------------------------------------------------------------


def compare_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled vs detected count of the folder's class per class-folder image."""
    return ev.compare_counts(
        _listed_photos(spark, tables_dir),
        _t(spark, tables_dir, "label_files"),
        _boxes(spark, tables_dir),
        _t(spark, tables_dir, "pipe_classes"),
    )


def class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipe type, the share of labelled images counted exactly."""
    classes = _t(spark, tables_dir, "pipe_classes")
    return ev.class_accuracy(compare_counts(spark, tables_dir), classes)


def model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-count accuracy per detector model and pipe type."""
    classes = _t(spark, tables_dir, "pipe_classes")
    return ev.model_accuracy(compare_counts(spark, tables_dir), _boxes(spark, tables_dir), classes)


# ---- suppression and crowding ------------------------------------------------


def _confident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes entering suppression: confidence > 0.3 in single precision."""
    return det.filter_detections(_boxes(spark, tables_dir), 0.3, strict=True)


def nms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy class-agnostic suppression at IoU 0.3 over confident boxes."""
    return sup.greedy_nms(_confident(spark, tables_dir), 0.3)


def nms_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy suppression at IoU 0.3 run separately per class."""
    return sup.greedy_nms(_confident(spark, tables_dir), 0.3, by_class=True)


def top_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class suppression at 0.7, then at most 300 boxes per image."""
    return sup.top_detections(_boxes(spark, tables_dir), 0.7, 300)


def merge_crowded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes of images with more than 50 boxes merged by centre chains within 20 px."""
    return crowd.merge_crowded(_boxes(spark, tables_dir), 50, 20.0)


def crowd_adjusted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-image count after filter, suppression and crowd merging."""
    return crowd.crowd_adjusted_counts(nms(spark, tables_dir), 50, 20.0)


# ---- training logs -------------------------------------------------------------


def metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and epoch, the seven headline metrics of the latest log entry."""
    return tr.metric_history(_t(spark, tables_dir, "train_logs"))


def best_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the best epoch on validation box loss and the patience stop."""
    return tr.best_checkpoints(_t(spark, tables_dir, "train_logs"), "val_box_loss", "min", 100)


def training_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form loss, metric and learning-rate series with seconds per epoch."""
    return tr.training_curves(_t(spark, tables_dir, "train_logs"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: length, timing and final/best precision, recall and mAP."""
    return tr.run_summary(_t(spark, tables_dir, "train_logs"))


def import_training_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trainers' own result files of many runs as one log table; lines that don't fit are set aside in a table."""
    files = _t(spark, tables_dir, "result_files")
    rf.rejected_result_lines(files).write.parquet(scratch_path(spark, "rejected-result-lines"))
    return rf.import_training_results(files)


def rejected_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of trainers' result files that the import leaves out, with path and line number."""
    return rf.rejected_result_lines(_t(spark, tables_dir, "result_files"))


# ---- datasets and COCO ------------------------------------------------------------


def steps_per_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images and batches of 4 per split."""
    return ds.steps_per_epoch(_t(spark, tables_dir, "photos"), 4)


def training_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffled batches of 4 per split for one epoch, seed 42."""
    return ds.training_batches(_listed_photos(spark, tables_dir), batch_size=4, epochs=1, seed=42)


def coco_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened COCO image lists, later duplicates winning."""
    return coco.coco_images(_t(spark, tables_dir, "coco_docs"))


def coco_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened COCO annotations with box checks and validity."""
    return coco.coco_annotations(_t(spark, tables_dir, "coco_docs"))


def annotations_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid COCO annotations per image file name with integer corners."""
    return coco.annotations_by_file(_t(spark, tables_dir, "coco_docs"))


# ---- images and masks ----------------------------------------------------------------


def decode_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files decoded to BGR rasters; unreadable bodies flagged."""
    return ims.decode_images(_t(spark, tables_dir, "photos"))


def encode_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rasters encoded back to image bytes (reply codec)."""
    return ims.encode_images(ims.image_files(_t(spark, tables_dir, "photos")), reply_codec())


def enhance_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grey edge map of every readable image."""
    return ims.enhance_images(ims.image_files(_t(spark, tables_dir, "photos")))


def overlay_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strong edges painted black onto every readable image."""
    return ims.overlay_edges(ims.image_files(_t(spark, tables_dir, "photos")), 120, 100)


def balance_brightness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lightness-equalised copy of every readable image."""
    return ims.balance_brightness(ims.image_files(_t(spark, tables_dir, "photos")))


def prepare_tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """256 x 256 BGR tensors in [0, 1] of every readable image."""
    return ims.prepare_tensors(ims.image_files(_t(spark, tables_dir, "photos")), 256, "bgr")


def _masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.image_masks(_listed_photos(spark, tables_dir), _t(spark, tables_dir, "seg_maps"), 0.4)


def threshold_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreground runs of segmenter maps thresholded at 0.4 at photo size."""
    return mk.threshold_masks(_masks(spark, tables_dir))


def mask_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded, clamped region of interest per image (null when empty)."""
    return mk.mask_roi(_masks(spark, tables_dir), 5)


def count_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """8-connected foreground regions per image."""
    return mk.count_blobs(_masks(spark, tables_dir))


def crop_to_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each photo cut to its region of interest, half-open."""
    return mk.crop_to_roi(_t(spark, tables_dir, "photos"), _t(spark, tables_dir, "seg_maps"), 0.4, 5)


def cascade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector count after suppression when positive, else the blob count."""
    return cas.cascade_counts(_listed_photos(spark, tables_dir), _t(spark, tables_dir, "seg_maps"), _boxes(spark, tables_dir))


def compare_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipe type, how often plain detection and the cascade are right on the same labelled images."""
    return cas.compare_plans(
        compare_counts(spark, tables_dir),
        cascade_counts(spark, tables_dir),
        _t(spark, tables_dir, "photos"),
        _t(spark, tables_dir, "pipe_classes"),
    )


def evaluate_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipe class, the share of images whose fused count equals the label count."""
    return cas.evaluate_cascade(
        _listed_photos(spark, tables_dir),
        _t(spark, tables_dir, "label_files"),
        _t(spark, tables_dir, "seg_maps"),
        _boxes(spark, tables_dir),
        _t(spark, tables_dir, "pipe_classes"),
    )


def evaluate_cascade_class_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the cascade evaluation, counting only detector boxes of the folder's class."""
    return cas.evaluate_cascade(
        _listed_photos(spark, tables_dir),
        _t(spark, tables_dir, "label_files"),
        _t(spark, tables_dir, "seg_maps"),
        _boxes(spark, tables_dir),
        _t(spark, tables_dir, "pipe_classes"),
        class_filtered=True,
    )


def rasterize_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """256 x 256 segmentation training masks from COCO boxes, as value runs."""
    docs = _t(spark, tables_dir, "coco_docs")
    return mk.rasterize_masks(_listed_photos(spark, tables_dir), coco.annotations_by_file(docs), docs, 256)


def detect_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes of the model-free contrast detector on every readable image."""
    return inf.detect_objects(ims.image_files(_t(spark, tables_dir, "photos")), inf.default_detector())


def segment_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreground maps of the model-free contrast segmenter on every readable image."""
    return inf.segment_images(ims.image_files(_t(spark, tables_dir, "photos")), inf.default_segmenter(), 0)


def count_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cascade with both (model-free) models on every image file."""
    return cas.count_cascade(_t(spark, tables_dir, "photos"), inf.default_segmenter(), inf.default_detector())


# ---- requests and replies ------------------------------------------------------------------


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted request messages with their image field."""
    return rq.parse_requests(_t(spark, tables_dir, "pipe_requests"))


def reject_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request messages the parser drops, with the reason."""
    return rq.reject_requests(_t(spark, tables_dir, "pipe_requests"))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests' base64 image text as bytes, or an error flag."""
    return rq.decode_payloads(rq.parse_requests(_t(spark, tables_dir, "pipe_requests")))


def decode_request_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rasters of accepted requests' payloads, non-images flagged."""
    return rq.decode_request_images(decode_payloads(spark, tables_dir))


def count_requests_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill replies over the landed request table (model-free detector)."""
    return rp.count_requests_batch(_t(spark, tables_dir, "pipe_requests"), inf.default_detector())


def _caught_up(spark: SparkSession, tables_dir: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Run a stream over the landed requests until it has read all of them.

    A new streaming query fixes its state partitioning at start, so that is sized to the cluster.
    """
    # A pattern that matches just this name: Spark then takes one file as well as a folder of files.
    requests = cs.read_requests_files(spark, f"{tables_dir.rstrip('/')}/pipe_requests.parque[t]")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    try:
        query = start(requests)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()


def count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming counter over the landed requests until caught up; return its replies.

    The stream reads the request table as a file stream, writes replies to a
    parquet sink with its checkpoint in the session's checkpoint folder, and
    the sink is read back.
    """
    base = scratch_path(spark, "count-stream")

    def start(requests: DataFrame) -> StreamingQuery:
        replies = cs.count_stream(requests, inf.default_detector()).drop("value")
        return cs.start_reply_sink(replies, checkpoint=f"{base}/checkpoint", path=f"{base}/replies", available_now=True)

    _caught_up(spark, tables_dir, start)
    return spark.read.parquet(f"{base}/replies").select(
        "kafka_partition", "kafka_offset", "msg_key", "status", "total_pipe", "error_message", "processed_time", "out_image"
    )


def device_health_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the landed requests as a stream; per camera and day, messages with and without a usable image."""
    base = scratch_path(spark, "device-health")

    def start(requests: DataFrame) -> StreamingQuery:
        return dh.start_health_sink(dh.health_increments(requests), f"{base}/counts", f"{base}/checkpoint", available_now=True)

    _caught_up(spark, tables_dir, start)
    return dh.device_health(spark, f"{base}/counts")


def current_stock_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the landed requests as a stream; per camera, the pipes on its newest readable image."""
    base = scratch_path(spark, "current-stock")

    def start(requests: DataFrame) -> StreamingQuery:
        changes = cst.stock_changes(cst.camera_counts(requests, inf.default_detector()))
        return cs.start_reply_sink(changes, checkpoint=f"{base}/checkpoint", path=f"{base}/changes", available_now=True)

    _caught_up(spark, tables_dir, start)
    return cst.current_stock(spark, f"{base}/changes")


# ---- enhanced counting, annotation and training data ------------------------------------------


def count_enhanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge-enhance, overlay, detect, keep >= 0.34, number, draw: per image file."""
    return enh.count_enhanced(_t(spark, tables_dir, "photos"), inf.default_detector(), reply_codec=reply_codec())


def evaluate_enhanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipe class, the share of labelled images whose enhanced count is exact."""
    return enh.evaluate_enhanced(
        _t(spark, tables_dir, "photos"),
        _t(spark, tables_dir, "label_files"),
        _t(spark, tables_dir, "pipe_classes"),
        inf.default_detector(),
    )


def enhance_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the edge-enhanced split dataset with unchanged labels; return its manifest.

    The manifest lists every image file of the split folders with the bytes
    written and whether it has a label file. An unreadable image is not written,
    nor is its label; it is listed with null bytes.
    """
    listed, images, labels, unlabelled = enh.enhanced_dataset(_t(spark, tables_dir, "photos"), _t(spark, tables_dir, "label_files"))
    out = scratch_path(spark, "enhanced-dataset")
    enh.write_dataset(images, labels, out)
    written = spark.read.parquet(f"{out}/images").select("image_id", F.length("content").alias("n_bytes"))
    missing = unlabelled.select("image_id", F.lit(False).alias("has_label"))
    return listed.join(written, "image_id", "left").join(missing, "image_id", "left").select(
        "split", "file_name", "image_id", "n_bytes", F.coalesce("has_label", F.lit(True)).alias("has_label")
    )


def export_training_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the split dataset as a trainer's folders of images and labels; return what went where.

    Images without a label file are also listed in a table of their own.
    """
    out = scratch_path(spark, "training-dataset")
    labels, classes = _t(spark, tables_dir, "label_files"), _t(spark, tables_dir, "pipe_classes")
    dataset = tf.training_dataset(_listed_photos(spark, tables_dir), labels)
    tf.write_training_folders(_t(spark, tables_dir, "photos"), dataset, classes, out)
    dataset.where("label_path is null").select("image_id", "image_path").write.parquet(scratch_path(spark, "unlabelled-images"))
    return dataset


def draft_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft label lines for photos without a label file, from the detector's boxes.

    Writes the drafts as label files, and a list of the photos that stay without labels.
    """
    unlabelled = dl.unlabelled_photos(_listed_photos(spark, tables_dir), _t(spark, tables_dir, "label_files"))
    out = scratch_path(spark, "draft-labels")
    dl.draft_labels(unlabelled, _t(spark, tables_dir, "detections")).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    dl.label_file_rows(lines).write.parquet(f"{out}/label_files")
    unlabelled.join(lines, "image_id", "left_anti").select("image_id", "label_path").write.parquet(f"{out}/unlabelled")
    return lines


def reconcile_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that the label files and the COCO documents class differently, or that one of them lacks."""
    photos = _listed_photos(spark, tables_dir)
    return rec.reconcile_annotations(photos, _t(spark, tables_dir, "label_files"), _t(spark, tables_dir, "coco_docs"))


def annotate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept detections (>= 0.34) drawn as green boxes with captions onto each photo, encoded.

    Every readable photo is returned, also without boxes.
    """
    photos = _t(spark, tables_dir, "photos")
    numbered = det.number_detections(det.filter_detections(_boxes(spark, tables_dir), 0.34))
    kept = det.filter_detections(_boxes(spark, tables_dir), 0.34).select("image_id", "det_id", "x2", "y2")
    boxes = numbered.join(kept, ["image_id", "det_id"]).groupBy("image_id").agg(
        F.collect_list(
            F.struct("n", F.col("label_x").alias("x1"), (F.col("label_y") + 10).alias("y1"), "x2", "y2", "caption_count")
        ).alias("boxes")
    )
    return ims.annotate_images(photos.join(boxes, "image_id", "left"), reply_codec=reply_codec())


def prepare_mask_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per epoch, batches of 4 resized RGB tensors with their COCO masks (2 epochs, seed 42)."""
    return td.prepare_mask_batches(
        _t(spark, tables_dir, "photos"), _t(spark, tables_dir, "coco_docs"), batch_size=4, epochs=2, seed=42
    )


# ---- detection accuracy ------------------------------------------------------------------------


def label_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled objects of split-layout images as pixel corner boxes."""
    return mt.label_boxes(_listed_photos(spark, tables_dir), _t(spark, tables_dir, "label_files"))


def detection_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, AP50 and AP50-95 per detector model and pipe class."""
    return mt.detection_metrics(
        _listed_photos(spark, tables_dir), _t(spark, tables_dir, "label_files"), _t(spark, tables_dir, "detections")
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector model, how often each pipe type is found as which, missed or made up."""
    return cf.confusion_matrix(
        _listed_photos(spark, tables_dir), _t(spark, tables_dir, "label_files"), _t(spark, tables_dir, "detections")
    )


def tune_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipe type, exact counts at every confidence threshold and the best threshold."""
    return tune.tune_confidence(
        _listed_photos(spark, tables_dir),
        _t(spark, tables_dir, "label_files"),
        _t(spark, tables_dir, "detections"),
        _t(spark, tables_dir, "pipe_classes"),
    )


def segmentation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segmenter and split, how well its masks cover the annotated pipes."""
    return mm.segmentation_metrics(
        _listed_photos(spark, tables_dir), _t(spark, tables_dir, "coco_docs"), _t(spark, tables_dir, "seg_maps")
    )


# ---- training ----------------------------------------------------------------------------------


def train_segmenter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the pixel segmenter on annotated photos; keep its best weights and return the log of its epochs."""
    segmenter, log = st.train_segmenter(_t(spark, tables_dir, "photos"), _t(spark, tables_dir, "coco_docs"))
    ln.save_network(spark, segmenter and segmenter.network, kept_path(spark, "segmenter", tables_dir))
    return ln.log_rows(spark, log)


def train_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the detector that tells pipe types apart; keep its best weights and return the log of its epochs."""
    detector, log = dt.train_detector(_t(spark, tables_dir, "typed_photos"), _t(spark, tables_dir, "typed_labels"))
    ln.save_network(spark, detector and detector.network, kept_path(spark, "detector", tables_dir))
    return ln.log_rows(spark, log)


def enhanced_counts_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image and pipe type, what the trained detector counts with and without edge enhancement."""
    path = kept_path(spark, "detector", tables_dir)
    if (network := ln.latest_network(spark, path)) is None:
        train_detector(spark, tables_dir)
        network = ln.latest_network(spark, path)
    return enh.enhanced_counts_by_class(
        _t(spark, tables_dir, "photos"), dt.RingDetector(network) if network else inf.default_detector()
    )


# ---- quarantine and reports ------------------------------------------------------------------------


def reject_label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank label lines the parser skips, with path, line number and text."""
    return lab.reject_label_lines(_t(spark, tables_dir, "label_files"))


def rejected_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan COCO annotations and those with a malformed box, with the reason."""
    return coco.rejected_annotations(_t(spark, tables_dir, "coco_docs"))


def unmatched_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class folders that match no pipe class even after normalising."""
    return ev.unmatched_folders(resolve_classes(spark, tables_dir))


def unlabelled_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files without a label file."""
    return ev.unlabelled_images(pair_labels(spark, tables_dir))


def decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files whose bytes do not decode."""
    return ims.decode_errors(ims.decode_images(_t(spark, tables_dir, "photos")))


def image_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width and height of every readable photo, the table mask jobs can use instead of photo bytes."""
    return mk.readable_images(_t(spark, tables_dir, "photos"))


def cascade_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images whose detector and blob counts differ by more than 2 inside a region."""
    return cas.cascade_disagreements(cascade_counts(spark, tables_dir), 2)
