"""Plan shapes: no cartesian products, scans prune columns and push filters,
and the fused image pipelines cross into Python once."""

import pytest

from conftest import data_dir
from tubetally import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["class_accuracy", "model_accuracy", "count_objects_by_class", "merge_crowded", "evaluate_cascade", "steps_per_epoch"],
)
def test_no_cartesian_products(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_box_jobs_never_read_image_bytes(spark):
    for name in ("nms", "count_objects", "crowd_adjusted_counts"):
        plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_mask_and_accuracy_jobs_take_sizes_from_the_catalogue(spark):
    for name in (
        "compare_counts", "class_accuracy", "model_accuracy", "tune_confidence", "confusion_matrix", "label_boxes",
        "training_batches", "rasterize_masks", "threshold_masks", "mask_roi", "count_blobs", "segmentation_metrics",
        "cascade_counts", "cascade_disagreements", "evaluate_cascade", "evaluate_cascade_class_filtered",
    ):
        plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "content" not in plan, name


def test_fused_pipelines_cross_into_python_once(spark):
    for name in (
        "count_cascade",
        "count_enhanced",
        "count_requests_batch",
        "crop_to_roi",
        "enhance_images",
        "overlay_edges",
        "balance_brightness",
        "prepare_tensors",
        "detect_objects",
        "segment_images",
        "encode_images",
        "annotate_images",
    ):
        plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert plan.count("MapInArrow") == 1, name


def test_suppression_adds_no_shuffle_after_dedupe(spark):
    plan = plan_of(jobs.nms(spark, data_dir("sf0.001")))
    assert plan.count("Exchange") == 1


# Jobs that write an intermediate table while their plan is built.
MATERIALIZING = {"count_stream", "device_health_stream", "export_training_dataset", "import_training_results", "train_segmenter", "train_detector", "enhance_dataset", "detection_metrics"}


def _job_names():
    import inspect

    return [
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in MATERIALIZING
    ]


def _unpartitioned_windows(df) -> int:
    """Count window operators without a partition key in the physical plan."""
    root = df._jdf.queryExecution().executedPlan()
    if root.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        root = root.inputPlan()
    found, stack = 0, [root]
    while stack:
        node = stack.pop()
        if node.getClass().getSimpleName() == "WindowExec" and node.partitionSpec().isEmpty():
            found += 1
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return found


def test_window_check_detects_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    whole = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    keyed = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert _unpartitioned_windows(whole) == 1 and _unpartitioned_windows(keyed) == 0


@pytest.mark.parametrize("name", _job_names())
def test_every_window_is_partitioned(spark, name):
    assert _unpartitioned_windows(getattr(jobs, name)(spark, data_dir("sf0.001"))) == 0, name


@pytest.mark.parametrize("name", _job_names())
def test_photo_bytes_are_read_at_most_once(spark, name):
    import re

    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet \[[^\]]*content#", plan)) <= 1, name


def test_spread_only_touches_under_partitioned_inputs(spark):
    from tubetally.functions.arrow import spread

    target = spark.sparkContext.defaultParallelism
    small = spark.range(100).coalesce(1)
    assert spread(small).rdd.getNumPartitions() == target
    wide = spark.range(0, 1000, numPartitions=target * 2)
    assert spread(wide) is wide
