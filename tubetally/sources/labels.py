"""Label text files: one object per line, ``class cx cy w h``.

The class is the first token; lines whose first token is not an integer
(blank lines, ``abc ...``, ``1.0 ...``) are skipped. Tokens are runs of
non-white-space, so tabs, runs of spaces and CR before LF are all tolerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.sources.images import relative_path

_INTEGER = r"^[+-]?[0-9]+$"


def _lines(label_files: DataFrame) -> DataFrame:
    return label_files.select(
        "path",
        F.posexplode(F.split(F.col("text"), "\n")).alias("_pos", "_line"),
    ).select(
        "path",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_line").alias("line"),
        F.regexp_extract_all(F.col("_line"), F.lit(r"(\S+)"), 1).alias("tokens"),
    )


# A decimal number: a cast alone would also take nan, inf and 0.5f.
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_label_lines(label_files: DataFrame) -> DataFrame:
    """Object lines of every label file.

    Columns: ``path, line_no int, class_id int, cx, cy, w, h`` (doubles, all
    null unless the line has at least five tokens and tokens 2-5 all parse).
    """
    return label_lines(label_files).drop("tokens")


def label_lines(label_files: DataFrame) -> DataFrame:
    """The same with the line's ``tokens`` as they were written."""
    lines = _lines(label_files)
    first = F.get(F.col("tokens"), 0)
    tokens = [F.get(F.col("tokens"), i) for i in range(1, 5)]
    coords = [F.when(token.rlike(DECIMAL), token.try_cast("double")) for token in tokens]
    complete = (F.size("tokens") >= 5) & F.coalesce(
        coords[0].isNotNull() & coords[1].isNotNull() & coords[2].isNotNull() & coords[3].isNotNull(),
        F.lit(False),
    )
    return lines.where(first.rlike(_INTEGER) & first.try_cast("int").isNotNull()).select(
        "path",
        "line_no",
        first.try_cast("int").alias("class_id"),
        *[F.when(complete, c).alias(n) for c, n in zip(coords, ["cx", "cy", "w", "h"])],
        "tokens",
    )


def reject_label_lines(label_files: DataFrame) -> DataFrame:
    """Quarantine: non-blank lines skipped by the parser, with path and line number."""
    lines = _lines(label_files)
    first = F.get(F.col("tokens"), 0)
    kept = first.rlike(_INTEGER) & first.try_cast("int").isNotNull()
    return lines.where((F.size("tokens") > 0) & ~F.coalesce(kept, F.lit(False))).select(
        "path", "line_no", F.regexp_replace("line", "\r$", "").alias("line")
    )


def ground_truth_counts(label_files: DataFrame) -> DataFrame:
    """Labelled objects per (label file, class id), for every class id that occurs."""
    return (
        parse_label_lines(label_files)
        .groupBy("path", "class_id")
        .agg(F.count(F.lit(1)).alias("n_objects"))
    )


def read_label_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``*.txt`` label files below ``root`` as ``path, modification_time, length, text``.

    Uses the binary-file reader so each file stays one row (its lines are then
    split by :func:`parse_label_lines`). That reader skips empty files, so an
    empty label file read this way looks like a missing one; both give a
    labelled count of 0, but pairing reports such an image as unlabelled.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.txt")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return raw.select(
        relative_path(F.col("path"), root).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        F.col("content").cast("string").alias("text"),
    )
