"""Near-duplicate detection with one-permutation MinHash.

A document is its set of word shingles. One hash deals the shingles into bins
whose smallest members form the signature; empty bins borrow from a filled one
picked at random (optimal densification). Documents that agree on a whole band
of bins meet in a bucket. There each is compared with the bucket's centre. Members
that this leaves in different groups meet again only if they share one of their
rarest shingles, as all texts do that are alike enough. Full sets confirm every
pair, and documents linked over any path form a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.llm.components import components
from tubetally.llm.frames import map_slices, stored
from tubetally.llm.words import WordHashes, mix, sequence_hashes, split_words
from tubetally.sources.tables import read_table

#: Sets with a similarity of 0.8 miss each other in all bands once in ten million pairs.
BANDS, BAND_BINS = 40, 5
BINS = BANDS * BAND_BINS
_EDGES = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
#: For every bin the order in which it looks for a filled one.
_ORDER = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1).argsort(axis=1)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words, or of all words if there are fewer."""
    return np.unique(sequence_hashes(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


def band_keys(members: np.ndarray) -> np.ndarray:
    """One hash per band of the signature of a sorted, non-empty set."""
    at = np.searchsorted(members, _EDGES)
    ends = np.append(at[1:], len(members))
    filled = np.flatnonzero(at < ends)
    source = filled[_ORDER[:, filled].argmin(axis=1)]
    source[filled] = filled
    signature = members[at[source]].reshape(BANDS, BAND_BINS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, members``: the shingle hashes of each document."""

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        hashes = WordHashes()
        for part in slices:
            sets = [shingles(hashes.of([w.lower() for w in split_words(text)]), size) for text in part["text"]]
            yield {"doc_id": part["doc_id"], "members": [members.view(np.int64) for members in sets]}

    return map_slices(docs.select("doc_id", "text"), "doc_id long, members array<long>", rows)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands``; documents without words have no key and no bands."""

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        hashes = WordHashes()
        for part in slices:
            sets = [shingles(hashes.of([w.lower() for w in split_words(text)]), size) for text in part["text"]]
            yield {
                "doc_id": part["doc_id"],
                "n_shingles": [len(members) for members in sets],
                "set_key": [hashlib.sha256(m.tobytes()).digest()[:16] if len(m) else None for m in sets],
                "bands": [band_keys(members) if len(members) else None for members in sets],
            }

    return map_slices(
        docs.select("doc_id", "text"), "doc_id long, n_shingles long, set_key binary, bands array<long>", rows
    )


def bucket_members(classes: DataFrame) -> DataFrame:
    """``bucket, doc_id, centre`` for buckets of several members.

    The centre is the member that meets most others over all its buckets. In a
    family of edited copies that is the text nearest to all of them.
    """
    buckets = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(buckets.join(shared, "bucket"), "bucket-members")
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    first = F.max_by("doc_id", F.struct("met", -F.col("doc_id"))).alias("centre")
    centres = members.join(met, "doc_id").groupBy("bucket").agg(first)
    return members.select("bucket", "doc_id").join(centres, "bucket")


def centre_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a > b`` of each bucket's members with its centre."""
    pair = F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")
    return members.where("doc_id != centre").select(*pair).distinct()


def in_several_groups(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs with several values of ``root``; adds the commonest one as ``most``."""
    sizes = rows.groupBy(key, "root").agg(F.count(F.lit(1)).alias("size"))
    groups = sizes.groupBy(key).agg(F.max_by("root", F.struct("size", "root")).alias("most"), F.count(F.lit(1)).alias("groups"))
    return rows.join(groups.where("groups > 1").drop("groups"), key)


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, doc_id, root, n, rest``: the rarest shingles of each set.

    Sets that are alike share one of these, because what remains of a set is
    smaller than the part they have in common. ``rest`` counts the shingle itself
    and those after it, from rare to frequent.
    """
    # An id that comes with several texts has several sets.
    each = sets.select("doc_id", "root", "key", F.explode("members").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("held_by"))
    ordered = each.join(counts, "shingle").groupBy("doc_id", "root", "key").agg(
        F.sort_array(F.collect_set(F.struct("held_by", "shingle"))).alias("ordered")
    )
    n = F.size("ordered")
    first = F.slice("ordered", 1, (n - F.ceil(n * percent / 100) + 1).cast("int"))
    rows = ordered.select("doc_id", "root", n.alias("n"), F.posexplode(first).alias("at", "one")).where("one.held_by > 1")
    return rows.select("one.shingle", "doc_id", "root", "n", (F.col("n") - F.col("at")).alias("rest"))


def cross_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a > b`` of sets in different groups that can be alike by their sizes and rare shingles."""
    rows = stored(in_several_groups(rare_shingles(sets, percent), "shingle"), "rare-shingles")
    # Of two groups one at least is not the commonest, whose members never meet each other here.
    others = rows.where("root != most").select(
        "shingle", *(F.col(name).alias(f"other_{name}") for name in ("doc_id", "root", "n", "rest"))
    )
    # The first shingle that two sets share bounds what they have in common.
    enough = (100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("n") + F.col("other_n"))
    met = rows.join(others, "shingle").where((F.col("root") != F.col("other_root")) & enough)
    return met.select(F.greatest("doc_id", "other_doc_id").alias("a"), F.least("doc_id", "other_doc_id").alias("b")).distinct()


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` of their union."""
    one, other = (sets.select(F.col("doc_id").alias(name), F.col("members").alias(f"of_{name}")) for name in "ab")
    both = pairs.join(one, "a").join(other, "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def link_groups(classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``id`` and ``root`` of the groups that alike members of any bucket form.

    Members meet their bucket's centre first, which joins most copies. Those of
    buckets that still hold several groups meet again by their rare shingles.
    """
    members = stored(bucket_members(classes), "bucket-centres")
    # The ids grow with the documents, so they are never broadcast, whatever their size today.
    wanted = members.select("doc_id").distinct().hint("merge")
    sets = stored(shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), size), "shingle-sets")
    roots = components(confirm(centre_pairs(members), sets, percent))
    rooted = members.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    rooted = rooted.select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    unsettled = in_several_groups(rooted, "bucket").select("doc_id", "root").distinct().hint("merge")
    # The key is stored, or Spark would work it out again for every shingle.
    unsettled = stored(sets.join(unsettled, "doc_id").withColumn("key", F.xxhash64("members")), "unsettled-sets")
    found = confirm(cross_pairs(unsettled, percent), sets, percent)
    return components(found.unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are alike.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id of the group) and ``kept`` (true for that document). A
    document without words is a group of its own, as is a row without an id.
    Letters A to Z count in either case. Other columns are ignored.
    """
    signed = stored(signatures(docs, size), "signatures")
    # Equal sets are one class, so that copies meet no bucket and no pair check.
    least = F.min(F.struct("doc_id", "n_shingles", "bands")).alias("least")
    classes = signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(least)
    classes = stored(classes.select("set_key", "least.*"), "shingle-classes")
    roots = link_groups(classes, docs, size, percent)
    classes = classes.select("set_key", F.col("doc_id").alias("least"))
    classes = classes.join(roots, F.col("least") == F.col("id"), "left")
    classes = classes.select("set_key", F.coalesce("root", "least").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return signed.drop("bands").join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies in the ``documents`` table, on shingles of two words."""
    return group_near_copies(read_table(spark, tables_dir, "documents"), size=2)
