"""Document fingerprints from content-defined chunks.

A gear hash over the last bytes decides where a text is cut, so that an edit
only changes the chunks around it. Cuts are normalised: unlikely before the
usual chunk size and likely after it. The fingerprint is the set of chunk
digests with their lengths; the share of length that two sets have in common
measures how much of one text the other contains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.llm.frames import map_slices
from tubetally.sources.tables import read_table

#: Chunk sizes in bytes.
SMALLEST, USUAL, LARGEST = 16, 48, 192
#: Hash bits that must be zero for a cut: before the usual size, and after it.
STRICT, LOOSE = np.uint32(0x7F << 25), np.uint32(0x0F << 25)
GEAR = np.frombuffer(b"".join(hashlib.blake2b(bytes([i]), digest_size=4).digest() for i in range(256)), "<u4")


def cuts(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):  # sums over the last 2, 4, 8 and 16 bytes
        rolled = np.concatenate([rolled[:step], rolled[step:] + (rolled[:-step] << np.uint32(step))])
    places = np.flatnonzero((rolled & LOOSE) == 0)
    strict = ((rolled[places] & STRICT) == 0).tolist()
    ends, start = [], 0
    for end, unlikely in zip((places + 1).tolist(), strict, strict=True):
        while end - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if end - start >= USUAL or (unlikely and end - start >= SMALLEST):
            ends.append(end)
            start = end
    ends += range(start + LARGEST, len(data), LARGEST)
    if data and (not ends or ends[-1] < len(data)):
        ends.append(len(data))
    return ends


def fingerprint(text: str) -> dict[str, int]:
    """Digest and length in bytes of every distinct chunk; empty for an empty text."""
    data, start, chunks = text.encode("utf-8", "replace"), 0, {}
    for end in cuts(data):
        chunks[hashlib.blake2b(data[start:end], digest_size=5).hexdigest()] = end - start
        start = end
    return chunks


def written(chunks: dict[str, int]) -> str:
    return " ".join([f"{digest}:{size}" for digest, size in chunks.items()])


def containment(one: dict[str, int], other: dict[str, int]) -> float:
    """Share of the smaller fingerprint's length that the other one holds too."""
    if not one or not other:
        return float(one == other)
    common = sum(one[digest] for digest in one.keys() & other.keys())
    return common / min(sum(one.values()), sum(other.values()))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents in runs by falling id, each run closed by the row that follows it.

    Ids are cut at quantiles into runs of about equal size. The first row of the
    next run is lent to the run before it, and the very first row to the last
    run, so every document finds its successor in its own partition without one
    task seeing all rows. ``lent`` marks the copies. Rows without an id come last.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"), key.cast("double").alias("at"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = 8 * partitions
    points = sorted(set(docs.approxQuantile("at", [i / runs for i in range(1, runs)], 0.1 / runs)))
    splits = [-float("inf"), *(points or [0.0]), float("inf")]
    docs = Bucketizer(splits=splits, inputCol="at", outputCol="run").transform(docs).drop("at")
    # One row per run: their number follows the partitions, not the documents.
    firsts = [tuple(row) for row in docs.groupBy("run").agg(F.max("key")).orderBy("run").collect()]
    follows = [(first, after) for (_, first), (after, _) in zip(firsts, firsts[1:] + firsts[:1], strict=True)]
    lent = docs.sparkSession.createDataFrame(follows, "key long, run double")
    lent = docs.drop("run").join(F.broadcast(lent), "key").withColumn("lent", F.lit(True))
    both = docs.withColumn("lent", F.lit(False)).unionByName(lent)
    return both.repartition(partitions, "run").sortWithinPartitions("run", "lent", F.desc("key"))


def likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and the next one.

    The edited copy has the last half of its characters replaced by the start of
    the next document by falling id. Null texts count as empty; two empty texts
    are fully alike. One row per input row; other columns are ignored.
    """

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        last = None  # run, doc_id, text, fingerprint
        for part in slices:
            found = []
            for run, doc_id, text, lent in zip(part["run"], part["doc_id"], part["text"], part["lent"], strict=True):
                chunks = fingerprint(text)
                if last and last[0] == run:
                    half = len(last[2]) // 2
                    edited = last[2][: len(last[2]) - half] + text[:half]
                    other = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                    near = containment(last[3], other), containment(last[3], chunks)
                    found.append((last[1], len(last[2]), digest, written(last[3]), written(other), *near))
                last = None if lent else (run, doc_id, text, chunks)
            if found:
                yield dict(zip(NAMES, zip(*found, strict=True), strict=True))

    return map_slices(with_next(docs).select("run", "doc_id", "text", "lent"), SCHEMA, rows)


SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
NAMES = [field.split()[0] for field in SCHEMA.split(", ")]


def fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table and how they react to edits."""
    return likeness(read_table(spark, tables_dir, "documents"))
