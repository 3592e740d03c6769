"""Readers and writers: parquet tables, image listings, label files, COCO
documents, request streams and dataset sinks."""

from tubetally.sources.tables import WORKLOAD_TABLES, read_table

__all__ = ["WORKLOAD_TABLES", "read_table"]
