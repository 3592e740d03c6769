"""Result files that trainers write, one per run, as one log table.

A file's first line names its columns, which differ in number, order and padding
between versions of the trainer. Every value is therefore looked up by the header of
its own file. Lines that do not fit it are kept apart with their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.operators.training import SERIES
from tubetally.sources.labels import DECIMAL

#: Names that the trainer gives its columns, in the order of ``time`` and ``SERIES``.
TRAINER_NAMES = [
    "time",
    "train/box_loss",
    "train/cls_loss",
    "train/dfl_loss",
    "metrics/precision(B)",
    "metrics/recall(B)",
    "metrics/mAP50(B)",
    "metrics/mAP50-95(B)",
    "val/box_loss",
    "val/cls_loss",
    "val/dfl_loss",
    "lr/pg0",
    "lr/pg1",
    "lr/pg2",
]
VALUES = ["time", *SERIES]


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, ","), lambda field: F.regexp_replace(field, r"^\s+|\s+$", ""))


def _number(field: Column) -> Column:
    special = F.lower(field).isin("nan", "inf", "-inf")
    return F.when(special | field.rlike(DECIMAL), F.replace(F.lower(field), F.lit("inf"), F.lit("infinity")).try_cast("double"))


def result_lines(files: DataFrame) -> DataFrame:
    """Lines of ``path, modification_time, text`` files below their header, repeats of it left out.

    Columns: ``path, modification_time, line_no, line, epoch``, the values, and
    ``accepted``. A line is accepted when it has as many fields as the header, a
    whole epoch number, and nothing but numbers, ``nan``, ``inf``, ``-inf`` or
    nothing in the other known columns. White space around a field doesn't count.
    """
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("line")))
    written = F.filter(numbered, lambda line: line["line"].rlike(r"\S"))
    files = files.select("path", "modification_time", written.alias("_lines")).withColumn("_header", _fields(F.get("_lines", F.lit(0))["line"]))
    # A column may go by the trainer's name or by its name in the log table; 0 means that the file lacks it.
    places = [
        F.greatest(F.array_position("_header", F.lit(name)), F.array_position("_header", F.lit(own))).cast("int")
        for name, own in zip(["epoch", *TRAINER_NAMES], ["epoch", *VALUES], strict=True)
    ]
    below = F.slice("_lines", F.lit(2), F.greatest(F.size("_lines") - 1, F.lit(0)))
    lines = files.select("path", "modification_time", "_header", F.array(*places).alias("_places"), F.inline(below))
    lines = lines.withColumn("_fields", _fields(F.col("line"))).where("_fields != _header")
    texts = [F.get("_fields", F.get("_places", F.lit(i)) - 1) for i in range(len(places))]
    lines = lines.withColumn("_known", F.array(*[F.coalesce(text, F.lit("")) for text in texts]))
    epoch = F.when(F.get("_known", F.lit(0)).rlike(r"^[+-]?[0-9]+$"), F.get("_known", F.lit(0)).try_cast("int"))
    numeric = F.forall(F.slice("_known", 2, len(VALUES)), lambda text: (text == "") | _number(text).isNotNull())
    return lines.select(
        "path", "modification_time", "line_no", F.regexp_replace("line", "\r$", "").alias("line"),
        epoch.alias("epoch"),
        *[_number(F.get("_known", F.lit(i + 1))).alias(name) for i, name in enumerate(VALUES)],
        ((F.size("_fields") == F.size("_header")) & epoch.isNotNull() & numeric).alias("accepted"),
    )


def import_training_results(files: DataFrame) -> DataFrame:
    """One row per file and epoch, in the columns of the training log.

    ``run_id`` is the path and ``logged_at`` the file's time. Of several lines
    with one epoch, as a resumed run writes them, the last accepted one counts.
    A value is null when the file lacks its column or the field is empty.
    """
    latest = result_lines(files).where("accepted").groupBy("path", "modification_time", "epoch").agg(
        F.max_by(F.struct(*VALUES), "line_no").alias("_last")
    )
    return latest.select(F.col("path").alias("run_id"), "epoch", F.col("modification_time").alias("logged_at"), "_last.*")


def rejected_result_lines(files: DataFrame) -> DataFrame:
    """Quarantine: ``path, line_no, line`` of lines below a header that were not accepted."""
    return result_lines(files).where("not accepted").select("path", "line_no", "line")


def read_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files below ``path`` (a file, a folder or a glob) as ``path, modification_time, text``."""
    read = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return read.select(name.alias("path"), F.col("_metadata.file_modification_time").alias("modification_time"), F.col("value").alias("text"))


def read_trainer_logs(spark: SparkSession, path: str) -> DataFrame:
    """Trainers' own ``results.csv`` files, one folder per run, as a training log.

    As :func:`import_training_results`, with each run named after its file's folder.
    """
    folder = F.element_at(F.split("run_id", "/"), -2)
    return import_training_results(read_result_files(spark, path)).withColumn("run_id", folder)
