"""Exact de-duplication of a new batch against an immutable snapshot.

The snapshot's digests are summarised once in static binary-fuse filters, about
nine bits a digest. Digests of the incoming batch are screened by them; only
those that may be known are joined with the snapshot's digests, where the full
SHA-256 decides. The others can only repeat within the batch and are grouped
there. Texts themselves are never moved.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.llm.frames import stored
from tubetally.llm.words import mix
from tubetally.session import ship_package
from tubetally.sources.tables import read_table

#: White space that does not tell two texts apart: space and U+0009 to U+000D.
BLANKS = " \t\n\x0b\x0c\r"
#: A snapshot has at least this many filters, and more once they pass this many digests each.
MIN_FILTERS, FILTER_DIGESTS = 256, 2_000_000


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``length`` (code points of the text as it is) and ``digest``,
    the SHA-256 of the text without white space. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    bare = reduce(lambda column, blank: F.replace(column, F.lit(blank), F.lit("")), BLANKS, text)
    return docs.select("doc_id", F.char_length(text).alias("length"), F.unhex(F.sha2(bare, 256)).alias("digest"))


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    return mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Each key's three slots, one in each of three neighbouring segments."""
    first = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64)


def build_filter(keys: np.ndarray) -> tuple[int, int, bytes]:
    """A binary-fuse filter of distinct 64-bit keys: seed, segment length, table.

    Keys are peeled off in rounds: a slot that only one key uses is free for
    it. Slots are then filled in reverse order, so that a key's three slots
    xor to its fingerprint.
    """
    n = len(keys)
    segment = 2 ** min(18, max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 1000):
        h = _mix(keys, seed)
        slots = _slots(h, segment, segments)
        size = (segments + 2) * segment
        used = np.bincount(slots.ravel(), minlength=size)
        # The sum of the keys' positions in a slot names the key once it is alone.
        owner = np.bincount(slots.ravel(), np.tile(np.arange(n), 3), minlength=size).astype(np.int64)
        rounds, free = [], np.flatnonzero(used == 1)
        while len(free):
            alone, at = np.unique(owner[free], return_index=True)
            rounds.append((alone, free[at]))
            touched = slots[:, alone].ravel()
            np.subtract.at(used, touched, 1)
            np.subtract.at(owner, touched, np.tile(alone, 3))
            touched = np.unique(touched)
            free = touched[used[touched] == 1]
        if sum(len(alone) for alone, _ in rounds) == n:
            table, mark = np.zeros(size, np.uint8), (h & np.uint64(255)).astype(np.uint8)
            for alone, slot in reversed(rounds):
                table[slot] = 0
                table[slot] = mark[alone] ^ np.bitwise_xor.reduce(table[slots[:, alone]], axis=0)
            return seed, segment, table.tobytes()
    raise ValueError("keys are not distinct")


def may_contain(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """True for every key of the filter, and for about 1 in 256 others."""
    slots = np.frombuffer(table, np.uint8)
    h = _mix(keys, seed)
    found = np.bitwise_xor.reduce(slots[_slots(h, segment, len(slots) // segment - 2)], axis=0)
    return found == (h & np.uint64(255)).astype(np.uint8)


def _keyed(digests: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return digests.select("digest", key.alias("key"), F.pmod(F.shiftright(key, 44), F.lit(buckets)).alias("bucket"))


def snapshot_filters(digests: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket of a snapshot's distinct digests."""
    ship_package(digests.sparkSession)

    def build(key: tuple, table: pa.Table) -> pa.Table:
        keys = np.unique(table.column("key").to_numpy().astype(np.int64).view(np.uint64))
        seed, segment, slots = build_filter(keys)
        return pa.table({"bucket": [key[0].as_py()], "seed": [seed], "segment": [segment], "slots": [slots]})

    keyed = _keyed(digests, buckets)
    return keyed.groupBy("bucket").applyInArrow(build, "bucket long, seed long, segment long, slots binary")


def screen(digests: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """``digest`` and ``known``: false where the snapshot cannot hold the digest."""
    ship_package(digests.sparkSession)

    def look(incoming: pa.Table, built: pa.Table) -> pa.Table:
        known = np.zeros(incoming.num_rows, bool)
        if built.num_rows and incoming.num_rows:
            keys = incoming.column("key").to_numpy().astype(np.int64).view(np.uint64)
            row = built.to_pylist()[0]
            known = may_contain(keys, row["seed"], row["segment"], row["slots"])
        return pa.table({"digest": incoming.column("digest"), "known": known})

    pairs = _keyed(digests, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket"))
    return pairs.applyInArrow(look, "digest binary, known boolean")


def _groups(digests: DataFrame) -> DataFrame:
    """Per digest the number of rows and the one that stays: the longest, then the smallest id."""
    best = F.max(F.struct("length", (-F.col("doc_id")).alias("order"))).alias("best")
    return digests.groupBy("digest").agg(F.count(F.lit(1)).alias("size"), best)


def copy_groups(snapshot: DataFrame, batch: DataFrame, buckets: int) -> DataFrame:
    """Groups of equal texts over both inputs (``text_digests`` rows): ``digest``,
    ``size`` and ``best``."""
    old, new = _groups(snapshot), _groups(batch)
    screened = new.join(screen(new.select("digest"), snapshot_filters(old, buckets), buckets), "digest")
    screened = stored(screened, "screened-digests")
    known = screened.where("known").select("digest", F.col("size").alias("more"), F.col("best").alias("other"))
    checked = old.join(known, "digest", "full").select(
        "digest",
        (F.coalesce("size", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("size"),
        F.greatest("best", "other").alias("best"),
    )
    return checked.unionByName(screened.where("not known").drop("known"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Mark all but one document of every group of equal texts.

    Texts are equal when they are identical without white space (``BLANKS``);
    null counts as empty. The document with most code points stays, of those
    the smallest ``doc_id``. Half of the documents, picked by a hash of the id,
    are taken as the snapshot and the others as the batch. Returns one row per
    input row: ``doc_id, keep_id, group_size, kept, text_sha256``. Other columns
    of the input are ignored; an empty table gives no rows. A row without an id
    stays only if no other has its text.
    """
    digests = stored(text_digests(docs), "text-digests")
    archived = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    buckets = max(MIN_FILTERS, digests.count() // FILTER_DIGESTS)
    groups = copy_groups(digests.where(archived), digests.where(~archived), buckets)
    keep = -F.col("best.order")
    return digests.join(groups, "digest").select(
        "doc_id",
        keep.alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts of the ``documents`` table and which of each stays."""
    return mark_copies(read_table(spark, tables_dir, "documents"))
