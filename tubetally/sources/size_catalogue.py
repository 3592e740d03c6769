"""A stored catalogue of image sizes, so that jobs which only need width and height never read photos.

Entries are keyed by the file's id, path, length and modification time. A refresh
lists the photos, reads the bytes of those without an entry only, and adds their
entries. A file that was replaced has another time or length, so it gets a new
entry; the old one is never matched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.functions.bmp import header_columns
from tubetally.session import folder_exists

KEYS = ["image_id", "path", "length", "modification_time"]
SCHEMA = "image_id long, path string, length long, modification_time timestamp, width int, height int"


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """All entries; ``width`` and ``height`` are null for files that are no readable image."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    # Two sessions that refresh at once may both add an entry.
    return spark.read.schema(SCHEMA).parquet(path).dropDuplicates(KEYS)


def refresh_catalogue(photos: DataFrame, path: str) -> int:
    """Add entries for photos that have none; return how many were read.

    The listing alone tells what is new. The photo scan then takes only the span
    of modification times in which new files lie, and nothing at all if there are none.
    """
    known = read_catalogue(photos.sparkSession, path)
    time = F.col("modification_time")
    new = photos.select(KEYS).join(known, KEYS, "left_anti").agg(F.count(F.lit(1)), F.min(time), F.max(time)).first()
    if new[0]:
        header = header_columns(F.col("content"))
        size = [F.when(F.col("_h.readable"), F.col(f"_h.{name}")).cast("int").alias(name) for name in ("width", "height")]
        recent = photos.where(time.between(F.lit(new[1]), F.lit(new[2]))).select(*KEYS, header.alias("_h"))
        recent.join(known, KEYS, "left_anti").select(*KEYS, *size).write.mode("append").parquet(path)
    return new[0]


def with_catalogued_sizes(photos: DataFrame, path: str) -> DataFrame:
    """``photos`` with ``width`` and ``height`` in place of ``content``, after a refresh."""
    refresh_catalogue(photos, path)
    return photos.drop("content").join(read_catalogue(photos.sparkSession, path), KEYS, "left")
