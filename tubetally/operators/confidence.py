"""Finding the confidence threshold at which most images are counted exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubetally.operators.detections import distinct_detections
from tubetally.operators.evaluation import counted_images


def highest_percent(confidence: Column) -> Column:
    """The largest whole percentage, up to 100, that a single-precision confidence reaches; -1 if it misses 0 too."""
    near = F.least(F.greatest(F.round(confidence.cast("double") * 100), F.lit(-1)), F.lit(100)).cast("int")
    reached = confidence >= (near / F.lit(100.0)).cast("float")
    return F.when(F.isnan(confidence), -1).when(reached, near).otherwise(near - 1)


def tune_confidence(photos: DataFrame, label_files: DataFrame, detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Exact counts per pipe class at every threshold from 0 to 100 percent, and the best one.

    As the threshold rises, an image's count only falls, in steps at the
    confidences of its boxes. So it equals the labelled count on one stretch of
    thresholds: up to the confidence of the last box wanted and beyond that of
    the next one. An image adds 1 where its stretch starts and takes it away behind
    its end; running sums of these differences give all thresholds at once,
    without an image ever meeting each threshold.
    """
    images = counted_images(photos, label_files, classes)
    boxes = distinct_detections(detections, ["det_id", "class_id", "confidence"])
    reached = boxes.groupBy("image_id", "class_id").agg(
        F.sort_array(F.collect_list(highest_percent(F.col("confidence"))), asc=False).alias("reached")
    )
    counted = images.join(reached, ["image_id", "class_id"], "left")
    last, following = (F.get("reached", (F.col("truth") - shift).cast("int")) for shift in (1, 0))
    start, end = F.coalesce(following, F.lit(-1)) + 1, F.coalesce(last, F.lit(-1)) + 1
    steps = F.array(F.struct(start.alias("threshold_pct"), F.lit(1).alias("step")), F.struct(end.alias("threshold_pct"), F.lit(-1).alias("step")))
    changes = counted.where(end > start).select("class_id", F.inline(steps)).groupBy("class_id", "threshold_pct").agg(F.sum("step").alias("step"))
    totals = images.groupBy("class_id").agg(F.count(F.lit(1)).alias("total"))
    grid = classes.where(~F.col("is_background")).select("class_id", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("threshold_pct"))
    rising = Window.partitionBy("class_id").orderBy("threshold_pct")
    best_first = Window.partitionBy("class_id").orderBy(F.desc("correct"), "threshold_pct")
    correct = F.coalesce(F.sum("step").over(rising), F.lit(0))
    summed = grid.join(changes, ["class_id", "threshold_pct"], "left").join(totals, "class_id", "left").select(
        "class_id", "threshold_pct", F.coalesce("total", F.lit(0)).cast("long").alias("total"), correct.cast("long").alias("correct")
    )
    return summed.select(
        "*",
        F.try_divide(F.lit(100.0) * F.col("correct"), F.col("total").cast("double")).alias("accuracy"),
        ((F.row_number().over(best_first) == 1) & (F.col("total") > 0)).alias("best"),
    )
