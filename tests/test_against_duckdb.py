"""Each relational job returns the same rows as its DuckDB SQL on the shared tables.

Runs on the small scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from compare import assert_same_rows, duckdb_result
from conftest import data_dir
from tubetally import jobs
from tubetally.operators import (
    confidence_sql,
    confusion_sql,
    crowd_sql,
    datasets_sql,
    detections_sql,
    evaluation_sql,
    images_sql,
    mask_metrics_sql,
    masks_sql,
    metrics_sql,
    reconciliation_sql,
    reports_sql,
    requests_sql,
    result_files_sql,
    suppression_sql,
    training_sql,
)
from tubetally.plans import cascade_sql, draft_labels_sql, training_folders_sql
from tubetally.sources import coco_sql, sources_sql
from tubetally.sources.tables import WORKLOAD_TABLES

CASES = {
    "normalize_boxes": (jobs.normalize_boxes, detections_sql.NORMALIZE_BOXES_SQL),
    "filter_detections": (jobs.filter_detections, detections_sql.FILTER_DETECTIONS_SQL),
    "count_objects": (jobs.count_objects, detections_sql.COUNT_OBJECTS_SQL),
    "count_objects_by_class": (jobs.count_objects_by_class, detections_sql.COUNT_OBJECTS_BY_CLASS_SQL),
    "number_detections": (jobs.number_detections, detections_sql.NUMBER_DETECTIONS_SQL),
    "list_images": (jobs.list_images, sources_sql.LIST_IMAGES_SQL),
    "parse_label_lines": (jobs.parse_label_lines, sources_sql.PARSE_LABEL_LINES_SQL),
    "ground_truth_counts": (jobs.ground_truth_counts, sources_sql.GROUND_TRUTH_COUNTS_SQL),
    "pair_labels": (jobs.pair_labels, evaluation_sql.PAIR_LABELS_SQL),
    "resolve_classes": (jobs.resolve_classes, evaluation_sql.RESOLVE_CLASSES_SQL),
    "compare_counts": (jobs.compare_counts, evaluation_sql.COMPARE_COUNTS_SQL),
    "class_accuracy": (jobs.class_accuracy, evaluation_sql.CLASS_ACCURACY_SQL),
    "model_accuracy": (jobs.model_accuracy, evaluation_sql.MODEL_ACCURACY_SQL),
    "nms": (jobs.nms, suppression_sql.NMS_SQL),
    "nms_per_class": (jobs.nms_per_class, suppression_sql.NMS_PER_CLASS_SQL),
    "top_detections": (jobs.top_detections, suppression_sql.TOP_DETECTIONS_SQL),
    "merge_crowded": (jobs.merge_crowded, crowd_sql.MERGE_CROWDED_SQL),
    "crowd_adjusted_counts": (jobs.crowd_adjusted_counts, crowd_sql.CROWD_ADJUSTED_COUNTS_SQL),
    "metric_history": (jobs.metric_history, training_sql.METRIC_HISTORY_SQL),
    "best_checkpoints": (jobs.best_checkpoints, training_sql.BEST_CHECKPOINTS_SQL),
    "training_curves": (jobs.training_curves, training_sql.TRAINING_CURVES_SQL),
    "run_summary": (jobs.run_summary, training_sql.RUN_SUMMARY_SQL),
    "steps_per_epoch": (jobs.steps_per_epoch, datasets_sql.STEPS_PER_EPOCH_SQL),
    "coco_images": (jobs.coco_images, coco_sql.COCO_IMAGES_SQL),
    "coco_annotations": (jobs.coco_annotations, coco_sql.COCO_ANNOTATIONS_SQL),
    "annotations_by_file": (jobs.annotations_by_file, coco_sql.ANNOTATIONS_BY_FILE_SQL),
    "threshold_masks": (jobs.threshold_masks, masks_sql.THRESHOLD_MASKS_SQL),
    "mask_roi": (jobs.mask_roi, masks_sql.MASK_ROI_SQL),
    "count_blobs": (jobs.count_blobs, masks_sql.COUNT_BLOBS_SQL),
    "rasterize_masks": (jobs.rasterize_masks, masks_sql.RASTERIZE_MASKS_SQL),
    "decode_images": (jobs.decode_images, images_sql.DECODE_IMAGES_SQL),
    "crop_to_roi": (jobs.crop_to_roi, images_sql.CROP_TO_ROI_SQL),
    "cascade_counts": (jobs.cascade_counts, cascade_sql.CASCADE_COUNTS_SQL),
    "evaluate_cascade": (jobs.evaluate_cascade, cascade_sql.EVALUATE_CASCADE_SQL),
    "evaluate_cascade_class_filtered": (
        jobs.evaluate_cascade_class_filtered,
        cascade_sql.EVALUATE_CASCADE_CLASS_FILTERED_SQL,
    ),
    "parse_requests": (jobs.parse_requests, requests_sql.PARSE_REQUESTS_SQL),
    "reject_requests": (jobs.reject_requests, requests_sql.REJECT_REQUESTS_SQL),
    "decode_payloads": (jobs.decode_payloads, requests_sql.DECODE_PAYLOADS_SQL),
    "decode_request_images": (jobs.decode_request_images, requests_sql.DECODE_REQUEST_IMAGES_SQL),
    "device_health_stream": (jobs.device_health_stream, requests_sql.DEVICE_HEALTH_SQL),
    "export_training_dataset": (jobs.export_training_dataset, training_folders_sql.EXPORT_TRAINING_DATASET_SQL),
    "draft_labels": (jobs.draft_labels, draft_labels_sql.DRAFT_LABELS_SQL),
    "reconcile_annotations": (jobs.reconcile_annotations, reconciliation_sql.RECONCILE_ANNOTATIONS_SQL),
    "label_boxes": (jobs.label_boxes,metrics_sql.LABEL_BOXES_SQL),
    "image_sizes": (jobs.image_sizes, reports_sql.IMAGE_SIZES_SQL),
    "cascade_disagreements": (jobs.cascade_disagreements, cascade_sql.CASCADE_DISAGREEMENTS_SQL),
    "detection_metrics": (jobs.detection_metrics, metrics_sql.DETECTION_METRICS_SQL),
    "compare_plans": (jobs.compare_plans, cascade_sql.COMPARE_PLANS_SQL),
    "confusion_matrix": (jobs.confusion_matrix, confusion_sql.CONFUSION_MATRIX_SQL),
    "tune_confidence": (jobs.tune_confidence, confidence_sql.TUNE_CONFIDENCE_SQL),
    "segmentation_metrics": (jobs.segmentation_metrics, mask_metrics_sql.SEGMENTATION_METRICS_SQL),
    "import_training_results": (jobs.import_training_results, result_files_sql.IMPORT_TRAINING_RESULTS_SQL),
    "rejected_result_lines": (jobs.rejected_result_lines, result_files_sql.REJECTED_RESULT_LINES_SQL),
    "reject_label_lines": (jobs.reject_label_lines, reports_sql.REJECT_LABEL_LINES_SQL),
    "rejected_annotations": (jobs.rejected_annotations, reports_sql.REJECTED_ANNOTATIONS_SQL),
    "unmatched_folders": (jobs.unmatched_folders, reports_sql.UNMATCHED_FOLDERS_SQL),
    "unlabelled_images": (jobs.unlabelled_images, reports_sql.UNLABELLED_IMAGES_SQL),
    "decode_errors": (jobs.decode_errors, reports_sql.DECODE_ERRORS_SQL),
}

# Jobs whose interesting cases (crowded images, long runs, many labelled images) show at the larger scale.
LARGER_SCALE = [
    "merge_crowded",
    "crowd_adjusted_counts",
    "nms",
    "best_checkpoints",
    "run_summary",
    "detection_metrics",
    "evaluate_cascade",
    "count_blobs",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    expected = duckdb_result(tables, sql, WORKLOAD_TABLES)
    assert_same_rows(job(spark, tables), expected)


@pytest.mark.parametrize("name", LARGER_SCALE)
def test_matches_duckdb_larger_scale(spark, name):
    job, sql = CASES[name]
    tables = data_dir("sf0.1")
    expected = duckdb_result(tables, sql, WORKLOAD_TABLES)
    assert_same_rows(job(spark, tables), expected)
