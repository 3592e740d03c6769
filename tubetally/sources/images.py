"""Image file listings: which files each workflow visits, parsed from paths.

Two dataset layouts exist side by side:

* class layout ``<class_root>/<folder>/[subdirs/]<stem>.<ext>`` with the label
  file next to the image, and
* split layout ``<split_root>/<split>/images/<stem>.<ext>`` with the label in
  ``<split_root>/<split>/labels/<stem>.txt``.

The workflows differ in which files they pick up:

* ``enhance``: split layout, lower-case ``.jpg .jpeg .png .bmp`` only
* ``plan1``: class layout at any depth, extension ignoring case
* ``plan2``: class layout directly inside the folder, ignoring case
* ``masks``: split layout, ``.jpg .jpeg .png`` ignoring case (no bmp)
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLASS_ROOT = "data/type"
SPLIT_ROOT = "data/pipes"
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp")
MASK_EXTENSIONS = ("jpg", "jpeg", "png")
MODES = ("enhance", "plan1", "plan2", "masks")


def _class_pattern(class_root: str) -> str:
    return "^" + re.escape(class_root.rstrip("/")) + "/([^/]+)/(.+)$"


def _split_pattern(split_root: str) -> str:
    return "^" + re.escape(split_root.rstrip("/")) + "/([^/]+)/images/([^/]+)$"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def raw_extension(path: Column) -> Column:
    """The text after the last dot of the file name, as stored ('' when none)."""
    return F.regexp_extract(file_name(path), r"\.([^./]*)$", 1)


def stem(path: Column) -> Column:
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def has_image_extension(path: Column, extensions=IMAGE_EXTENSIONS, ignore_case=True) -> Column:
    ext = raw_extension(path)
    if ignore_case:
        ext = F.lower(ext)
    return file_name(path).contains(".") & ext.isin(*extensions)


def path_parts(path: Column, class_root: str = CLASS_ROOT, split_root: str = SPLIT_ROOT) -> Column:
    """Struct of layout facts parsed from a relative path."""
    cls = _class_pattern(class_root)
    spl = _split_pattern(split_root)
    in_class = path.rlike(cls)
    in_split = path.rlike(spl)
    return F.struct(
        in_class.alias("in_class"),
        in_split.alias("in_split"),
        F.when(in_class, F.regexp_extract(path, cls, 1)).alias("folder"),
        (in_class & ~F.regexp_extract(path, cls, 2).contains("/")).alias("direct"),
        F.when(in_split, F.regexp_extract(path, spl, 1)).alias("split"),
    )


def list_images(
    photos: DataFrame, class_root: str = CLASS_ROOT, split_root: str = SPLIT_ROOT, extra: tuple = ()
) -> DataFrame:
    """One row per (mode, file) that the mode's workflow visits.

    A single pass over the listing: each file carries the array of modes that
    select it, which is then exploded, so the four listings cost one scan.
    Content is not looked at, so junk bodies with an image extension are listed.
    ``extra`` columns (such as ``content``) are carried along without a join.
    """
    p = path_parts(F.col("path"), class_root, split_root)
    modes = F.array_compact(
        F.array(
            F.when(F.col("_p.in_split") & has_image_extension(F.col("path"), ignore_case=False), F.lit("enhance")),
            F.when(F.col("_p.in_class") & has_image_extension(F.col("path")), F.lit("plan1")),
            F.when(F.col("_p.direct") & has_image_extension(F.col("path")), F.lit("plan2")),
            F.when(F.col("_p.in_split") & has_image_extension(F.col("path"), MASK_EXTENSIONS), F.lit("masks")),
        )
    )
    return (
        photos.select("image_id", "path", *extra)
        .withColumn("_p", p)
        .select(
            F.explode(modes).alias("mode"),
            "image_id",
            "path",
            F.col("_p.split").alias("split"),
            F.col("_p.folder").alias("folder"),
            stem(F.col("path")).alias("stem"),
            F.lower(raw_extension(F.col("path"))).alias("ext"),
            *extra,
        )
    )


def scan_images(
    spark: SparkSession,
    root: str,
    extensions=IMAGE_EXTENSIONS,
    recursive: bool = True,
) -> DataFrame:
    """List image files below ``root`` with the binary-file reader.

    Returns the ``photos`` schema: ``image_id`` (a 64-bit hash of the relative
    path), ``path`` relative to ``root``, ``modification_time``, ``length`` and
    ``content``. The extension filter is matched ignoring case by the reader's
    glob, so other files are never opened.
    """
    any_case = ("".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in x) for x in sorted(extensions))
    glob = "*.{" + ",".join(any_case) + "}"
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.load(root)
    rel = relative_path(F.col("path"), root)
    return raw.select(
        F.xxhash64(rel).alias("image_id"),
        rel.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def relative_path(path: Column, root: str) -> Column:
    """A file-source path (``file:/...`` or ``scheme://...``) relative to ``root``.

    The binary-file reader reports paths as stored, without URL encoding.
    """
    if "://" in root:
        prefix = "^" + re.escape(root.rstrip("/") + "/")
    else:
        prefix = "^(file:)?" + re.escape(os.path.abspath(root).rstrip("/") + "/")
    return F.regexp_replace(path, prefix, "")


def union_splits(frames: dict[str, DataFrame]) -> DataFrame:
    """Treat per-split tables (``{"train": df, "valid": df, ...}``) as one dataset with a ``split`` column."""
    tagged = [df.withColumn("split", F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
