"""Reading the workload's parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables of the object-counting workload.
WORKLOAD_TABLES = (
    "pipe_classes",
    "photos",
    "label_files",
    "coco_docs",
    "detections",
    "seg_maps",
    "pipe_requests",
    "train_logs",
    "result_files",
    "typed_photos",
    "typed_labels",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Selections made on the result are pruned into the scan, so a job that only
    needs paths never reads image bytes.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
