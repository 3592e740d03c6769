"""Training dataset preparation: batches per epoch and steps per epoch.

Shuffling is done without a global sort: each image gets a seeded 64-bit hash
per (split, epoch); the hash picks one of ``n_buckets`` buckets and orders
images inside it. Bucket sizes give each bucket its offset (a table of
splits x epochs x buckets rows, independent of the image count), and the
position of an image is its bucket offset plus its rank inside the bucket. So
no window ever spans a whole split, and the order depends only on the seed,
split, epoch and image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubetally.functions.bmp import header_columns
from tubetally.operators.evaluation import size_source
from tubetally.sources.images import list_images

SPLITS = ("train", "valid", "test")


def steps_per_epoch(photos: DataFrame, batch_size: int = 4, splits=SPLITS) -> DataFrame:
    """Images per split (the ``masks`` listing) and batches per epoch.

    ``steps`` is ``n_images // batch_size``, and 1 when there are fewer images
    than one batch. Every split appears, also with no files.
    """
    counts = (
        list_images(photos)
        .where(F.col("mode") == "masks")
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("n_images"))
    )
    names = photos.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s in splits])).alias("split"))
    return names.join(counts, "split", "left").select(
        "split",
        F.coalesce("n_images", F.lit(0)).cast("long").alias("n_images"),
        F.when(F.coalesce("n_images", F.lit(0)) >= batch_size, F.floor(F.col("n_images") / batch_size))
        .otherwise(F.lit(1))
        .cast("long")
        .alias("steps"),
    )


def shuffled_positions(images: DataFrame, epochs: int, seed: int, n_buckets: int = 1024) -> DataFrame:
    """Position of each image in a seeded pseudo-random order per (split, epoch).

    ``images`` holds ``split, image_id`` (other columns are carried along).
    Output adds ``epoch`` and ``pos`` (0-based, dense per split and epoch).
    """
    if int(epochs) < 1:
        # sequence(1, 0) would count down to [1, 0] instead of being empty
        raise ValueError("epochs must be at least 1")
    keyed = images.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))).alias("epoch")
    ).withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col("split"), F.col("epoch"), F.col("image_id")))
    keyed = keyed.withColumn("_b", F.pmod(F.col("_h"), F.lit(n_buckets)))
    within = F.row_number().over(Window.partitionBy("split", "epoch", "_b").orderBy("_h", "image_id")) - 1
    ranked = keyed.withColumn("_r", within)
    sizes = ranked.groupBy("split", "epoch", "_b").agg((F.max("_r") + 1).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("split", "epoch").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    extra = [c for c in images.columns if c not in ("split", "image_id")]
    return ranked.join(offsets, ["split", "epoch", "_b"]).select(
        "split", "epoch", "image_id", (F.col("_off") + F.col("_r")).alias("pos"), *extra
    )


def training_batches(
    photos: DataFrame,
    batch_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
    n_buckets: int = 1024,
    readable_only: bool = True,
) -> DataFrame:
    """Per split and epoch, shuffled batches of the ``masks`` listing.

    Batches are cut over all listed files; files that do not decode are then
    left out, so a batch may shrink but is never refilled. A caller that
    decodes the images itself (and drops unreadable ones there) can pass
    ``readable_only=False`` to avoid reading the bytes twice.
    """
    source = size_source(photos) if readable_only else ()
    listed = list_images(photos, extra=source).where(F.col("mode") == "masks")
    ok = header_columns(F.col("content")).getField("readable") if "content" in source else F.lit(True)
    if "width" in source:
        ok = F.col("width").isNotNull()
    flagged = listed.select("split", "image_id", ok.alias("_ok"))
    positions = shuffled_positions(flagged, epochs, seed, n_buckets)
    return positions.where(F.col("_ok")).select(
        "split", F.col("epoch").cast("int"), "image_id", F.floor(F.col("pos") / batch_size).cast("int").alias("batch")
    )
