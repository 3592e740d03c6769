"""Training logs: per-epoch history, best checkpoints, curves and run summaries.

A trainer logs one row per epoch; a resumed run logs some epochs again later.
The latest ``logged_at`` wins (then the larger cumulative ``time``). Every job
below starts from that de-duplicated history; windows are partitioned by run,
so a run's epochs are the largest unit any task holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Logged numeric columns, in the trainer's CSV order.
SERIES = [
    "train_box_loss",
    "train_cls_loss",
    "train_dfl_loss",
    "precision_b",
    "recall_b",
    "map50_b",
    "map50_95_b",
    "val_box_loss",
    "val_cls_loss",
    "val_dfl_loss",
    "lr_pg0",
    "lr_pg1",
    "lr_pg2",
]

# Header of the per-run metrics CSV and the history column each one holds.
CSV_HEADER = [
    ("Epoch", "epoch"),
    ("Box Loss", "box_loss"),
    ("Class Loss", "cls_loss"),
    ("DFL Loss", "dfl_loss"),
    ("Precision", "precision"),
    ("Recall", "recall"),
    ("mAP50", "map50"),
    ("mAP50-95", "map50_95"),
]


def latest_epochs(logs: DataFrame) -> DataFrame:
    """One row per (run, epoch): the entry logged last (then the larger time)."""
    cols = ["time", *SERIES]
    picked = logs.groupBy("run_id", "epoch").agg(
        F.max_by(F.struct(*cols), F.struct("logged_at", "time")).alias("_r")
    )
    return picked.select("run_id", "epoch", *[F.col(f"_r.{c}").alias(c) for c in cols])


def metric_history(logs: DataFrame) -> DataFrame:
    """Per run and epoch, the seven headline training metrics."""
    return latest_epochs(logs).select(
        "run_id",
        "epoch",
        F.col("train_box_loss").alias("box_loss"),
        F.col("train_cls_loss").alias("cls_loss"),
        F.col("train_dfl_loss").alias("dfl_loss"),
        F.col("precision_b").alias("precision"),
        F.col("recall_b").alias("recall"),
        F.col("map50_b").alias("map50"),
        F.col("map50_95_b").alias("map50_95"),
    )


def write_metric_history_csv(history: DataFrame, out_dir: str) -> None:
    """Write one CSV per run (``run_id=<id>/part-*.csv``) with the report header.

    Rows are hash-partitioned by run so each run lands in a single file.
    """
    (
        history.repartition("run_id")
        .sortWithinPartitions("run_id", "epoch")
        .select("run_id", *[F.col(src).alias(name) for name, src in CSV_HEADER])
        .write.mode("overwrite")
        .partitionBy("run_id")
        .option("header", True)
        .csv(out_dir)
    )


def read_metric_history_csv(spark, path: str) -> DataFrame:
    """Read per-run metric CSVs written by :func:`write_metric_history_csv`."""
    schema = ", ".join(f"`{name}` {'int' if src == 'epoch' else 'double'}" for name, src in CSV_HEADER)
    return spark.read.schema(schema + ", run_id string").option("header", True).csv(path)


def _valid(value: Column) -> Column:
    """The value, or null when it is NaN."""
    return F.when(~F.isnan(value), value)


def best_checkpoints(
    logs: DataFrame, metric: str = "val_box_loss", mode: str = "min", patience: int = 100
) -> DataFrame:
    """Per run: the epoch kept as best on ``metric`` and where patience would stop.

    An epoch improves when its value is valid (not null or NaN) and strictly
    better than every earlier valid value. ``stop_epoch`` is the first epoch at
    least ``patience`` epochs after the last improvement at or before it
    (counting from epoch 0 before any improvement).
    """
    if mode not in ("min", "max"):
        raise ValueError("mode must be 'min' or 'max'")
    epochs = latest_epochs(logs).select("run_id", "epoch", _valid(F.col(metric)).alias("_m"))
    run = Window.partitionBy("run_id").orderBy("epoch")
    earlier = run.rowsBetween(Window.unboundedPreceding, -1)
    prior = (F.min if mode == "min" else F.max)("_m").over(earlier)
    better = (F.col("_m") < F.col("_prior")) if mode == "min" else (F.col("_m") > F.col("_prior"))
    flagged = epochs.withColumn("_prior", prior).withColumn(
        "_improves", F.col("_m").isNotNull() & (F.col("_prior").isNull() | better)
    )
    last_improved = F.max(F.when(F.col("_improves"), F.col("epoch"))).over(
        run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flagged = flagged.withColumn("_since", F.col("epoch") - F.coalesce(last_improved, F.lit(0)))
    return flagged.groupBy("run_id").agg(
        F.max(F.when(F.col("_improves"), F.col("epoch"))).alias("best_epoch"),
        F.max_by(F.col("_m"), F.when(F.col("_improves"), F.col("epoch"))).alias("best_value"),
        F.count_if(F.col("_improves")).cast("int").alias("n_improved"),
        F.min(F.when(F.col("_since") >= patience, F.col("epoch"))).alias("stop_epoch"),
        F.max("epoch").alias("last_epoch"),
    )


def epoch_seconds(logs: DataFrame) -> DataFrame:
    """Latest epochs with seconds spent per epoch (time minus the previous epoch's)."""
    epochs = latest_epochs(logs)
    run = Window.partitionBy("run_id").orderBy("epoch")
    has_previous = F.lag(F.lit(1)).over(run).isNotNull()
    return epochs.withColumn(
        "epoch_seconds", F.when(has_previous, F.col("time") - F.lag("time").over(run)).otherwise(F.col("time"))
    )


def training_curves(logs: DataFrame) -> DataFrame:
    """Long form: one row per run, epoch and logged series, with epoch seconds."""
    wide = epoch_seconds(logs)
    return wide.unpivot(["run_id", "epoch", "epoch_seconds"], SERIES, "series", "value").select(
        "run_id", "epoch", "series", "value", "epoch_seconds"
    )


def run_summary(logs: DataFrame) -> DataFrame:
    """Per run: length, timing, final and best precision/recall/mAP."""
    e = epoch_seconds(logs)
    secs = F.col("epoch_seconds")
    best_5095 = F.max(F.when(_valid(F.col("map50_95_b")).isNotNull(), F.struct(_valid(F.col("map50_95_b")).alias("v"), (-F.col("epoch")).alias("neg"))))
    return e.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        F.max_by("time", "epoch").alias("total_time"),
        F.avg(secs).alias("mean_epoch_s"),
        F.min(secs).alias("min_epoch_s"),
        F.max(secs).alias("max_epoch_s"),
        F.min(F.when(secs.isNotNull(), F.struct(secs.alias("s"), F.col("epoch").alias("e")))).getField("e").alias(
            "fastest_epoch"
        ),
        (-F.max(F.when(secs.isNotNull(), F.struct(secs.alias("s"), (-F.col("epoch")).alias("e")))).getField("e")).alias(
            "slowest_epoch"
        ),
        F.max_by("map50_b", "epoch").alias("final_map50"),
        F.max_by("map50_95_b", "epoch").alias("final_map50_95"),
        F.max(_valid(F.col("precision_b"))).alias("best_precision"),
        F.max(_valid(F.col("recall_b"))).alias("best_recall"),
        F.max(_valid(F.col("map50_b"))).alias("best_map50"),
        F.max(_valid(F.col("map50_95_b"))).alias("best_map50_95"),
        (-best_5095.getField("neg")).alias("best_map50_95_epoch"),
    )
