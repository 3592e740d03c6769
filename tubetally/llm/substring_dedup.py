"""Removing word passages that an earlier document already holds.

A passage of ``DEPTH`` words repeats if suffixes of several documents start with
it. No suffix tree is built: suffixes are split by their prefixes into groups that
fit a task, and a hash table finds the passages that a group holds twice. Three
things keep the groups and what is moved small:

* Suffixes are sampled. Of the short word runs in a passage the one with the
  smallest hash is its anchor; equal passages have equal anchors, so the anchor
  is the prefix that brings them together, and anchors of one document only are
  not looked at again.
* Prefixes vary in length. Where an anchor is crowded, the group's prefix grows
  to the passage itself.
* Of a crowded passage each task sends on only what no smaller document in the
  same task settles, so that it reaches its group about once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.llm.frames import map_slices, stored
from tubetally.llm.words import REMEMBERED, WordHashes, sequence_hashes, split_words
from tubetally.sources.tables import read_table

#: Words in a passage, and in its anchor.
DEPTH, ANCHOR = 13, 4
#: Bits of an anchor's hash. Two anchors that fall together cost a look, not a wrong result.
ANCHOR_BITS = 48
#: An anchor in more documents than this gets the longer prefix.
CROWDED = 1000


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes of a document, and the first and last passage that each stands for."""
    if len(words) < DEPTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = sequence_hashes(words, ANCHOR) >> np.uint64(64 - ANCHOR_BITS)
    view = np.lib.stride_tricks.sliding_window_view(runs, DEPTH - ANCHOR + 1)
    at = np.arange(len(view)) + view.argmin(axis=1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return runs[at[first]], first, np.append(first[1:], len(at)) - 1


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, words_sha256, anchors``: the last has every anchor hash once."""

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        hashes = WordHashes()
        for part in slices:
            words = [split_words(text) for text in part["text"]]
            yield {
                "doc_id": part["doc_id"],
                "n_words": list(map(len, words)),
                "words_sha256": [hashlib.sha256(b" ".join(w)).digest() for w in words],
                "anchors": [np.unique(anchors(hashes.of(w))[0]).view(np.int64) for w in words],
            }

    return map_slices(docs.select("doc_id", "text"), "doc_id long, n_words long, words_sha256 binary, anchors array<long>", rows)


def shared_anchors(counted: DataFrame) -> DataFrame:
    """``doc_id`` with the anchors that other documents have too, crowded ones apart."""
    listed = counted.select("doc_id", F.explode("anchors").alias("anchor"))
    shared = listed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = shared.select("anchor", (F.col("n") > CROWDED).alias("crowded"))
    one = F.collect_list(F.when(~F.col("crowded"), F.col("anchor")))
    return listed.join(shared, "anchor").groupBy("doc_id").agg(
        one.alias("usual"), F.collect_list(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded")
    )


def prefix_groups(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Suffixes by prefix: ``prefix, doc_id, at, words``, where ``words`` runs from
    the first passage under the anchor to the end of the last one.

    A null ``words`` marks a passage that is already known to repeat.
    """

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        hashes = WordHashes()
        smallest: dict[bytes, int] = {}
        for part in slices:
            found = []
            for doc_id, text, usual, crowded in zip(*(part[n] for n in ("doc_id", "text", "usual", "crowded")), strict=True):
                words = split_words(text)
                keys, first, last = anchors(hashes.of(words))
                keys = keys.view(np.int64)
                for i in np.flatnonzero(np.isin(keys, usual)).tolist():
                    start = int(first[i])
                    found.append((int(keys[i]), doc_id, start, b" ".join(words[start : last[i] + DEPTH])))
                for i in np.flatnonzero(np.isin(keys, crowded)).tolist():
                    for start in range(first[i], last[i] + 1):
                        passage = b" ".join(words[start : start + DEPTH])
                        node = hashlib.blake2b(passage, digest_size=16).digest()
                        if len(smallest) > REMEMBERED:
                            smallest.clear()
                        known = smallest.setdefault(node, doc_id) < doc_id
                        smallest[node] = min(smallest[node], doc_id)
                        prefix = doc_id if known else int.from_bytes(node[:8], "little", signed=True)
                        found.append((prefix, doc_id, start, None if known else passage))
            if found:
                yield dict(zip(("prefix", "doc_id", "at", "words"), zip(*found, strict=True), strict=True))

    joined = docs.select("doc_id", "text").join(shared, "doc_id")
    return map_slices(joined, "prefix long, doc_id long, at int, words binary", rows)


def repeated_spans(groups: DataFrame) -> DataFrame:
    """``doc_id, start, end``: words under a passage that a smaller document has.

    Each task reads its groups one after another, suffixes of smaller documents
    first, and holds one subtree's nodes at passage depth with the document that
    reached them first.
    """

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        nodes: dict[bytes, int] = {}
        prefix = None
        for part in slices:
            found = []
            for group, doc_id, at, words in zip(*(part[n] for n in ("prefix", "doc_id", "at", "words")), strict=True):
                if words is None:
                    found.append((doc_id, at, at + DEPTH))
                    continue
                if group != prefix:
                    nodes, prefix = {}, group
                suffix = words.split(b" ")
                start = end = -1
                for i in range(len(suffix) - DEPTH + 1):
                    if nodes.setdefault(b" ".join(suffix[i : i + DEPTH]), doc_id) < doc_id:
                        if start >= 0 and i + at > end:
                            found.append((doc_id, start, end))
                            start = -1
                        start, end = (at + i if start < 0 else start), at + i + DEPTH
                if start >= 0:
                    found.append((doc_id, start, end))
            if found:
                yield dict(zip(("doc_id", "start", "end"), zip(*found, strict=True), strict=True))

    dealt = groups.repartition("prefix").sortWithinPartitions("prefix", "doc_id")
    return map_slices(dealt, "doc_id long, start int, end int", rows)


def cut(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, kept_text, n_removed`` of the documents that have spans, without those words."""

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in slices:
            texts, removed = [], []
            for text, of_doc in zip(part["text"], part["spans"], strict=True):
                words = split_words(text)
                kept = np.ones(len(words), bool)
                for span in of_doc:
                    kept[span["start"] : span["end"]] = False
                texts.append(b" ".join([words[i] for i in np.flatnonzero(kept).tolist()]).decode())
                removed.append(len(words) - int(kept.sum()))
            yield {"doc_id": part["doc_id"], "kept_text": texts, "n_removed": removed}

    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.select("doc_id", "text").join(by_doc, "doc_id")
    return map_slices(joined, "doc_id long, kept_text string, n_removed long", rows)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out every word under a passage that also starts in a smaller ``doc_id``.

    Passages are judged on the texts as given. A document whose words all equal
    a smaller document's loses them at once, if it is as long as a passage.
    Returns one row per input row: ``doc_id, n_words, n_removed, kept_sha256``
    (of the kept words joined by one space). A null text has no words, a row
    without an id keeps its words, and other columns are ignored.
    """
    counted = stored(word_counts(docs), "word-counts")
    firsts = counted.groupBy("words_sha256").agg(F.min("doc_id").alias("first"))
    originals = counted.where(f"doc_id is not null and n_words >= {DEPTH}").join(firsts, "words_sha256")
    shared = shared_anchors(originals.where("doc_id = first"))
    kept = cut(docs, repeated_spans(prefix_groups(docs, shared)))
    kept = kept.select("doc_id", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("cut_sha256"))
    twin = F.coalesce((F.col("doc_id") > F.col("first")) & (F.col("n_words") >= DEPTH), F.lit(False))
    return counted.drop("anchors").join(firsts, "words_sha256").join(kept, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(twin, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(twin, F.sha2(F.lit(b""), 256))
        .otherwise(F.coalesce("cut_sha256", F.lower(F.hex("words_sha256"))))
        .alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the ``documents`` table that repeat across documents, taken out."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
