"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubetally.llm.frames import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest one: larger neighbours (large star) or smaller ones and oneself."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sided = both if large else both.where("b < a")
    least = sided.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = both.where("b > a") if large else sided
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not large:
        hung = hung.unionByName(least.select("a", F.col("root").alias("b")))
    return hung.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is linked with over any path, for
    every linked id but the roots themselves.

    Links ``(a, b)`` are rewritten by alternating large and small stars until
    every id hangs on its root; the number of rounds grows with the logarithm of
    the longest path. Ids must not be null.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, seen = stored(links, "links"), None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return state.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen, state = now, stored(_star(_star(state, large=True), large=False), "links")
