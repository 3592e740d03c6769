"""Aligning the tokens that two vocabularies cut the same texts into.

Offsets where a token of both vocabularies ends are shared cuts. They are found by
divide and conquer: from the middle of a stretch of text the nearest shared cut is
looked up by bisection in both lists of token ends, and both halves are searched in
the same way. A stretch without a shared cut inside is one group of tokens that
stand for the same bytes. All stretches of a slice of documents are halved at once.

Two tokens that end together are linked. How often a pair of vocabulary entries is
linked in the whole corpus tells which entry of one vocabulary stands for one of
the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubetally.llm.frames import map_slices, stored
from tubetally.llm.packing import RANKS_FILE, word_cache
from tubetally.llm.piece_encoding import SPACE
from tubetally.sources.tables import read_table

#: The second vocabulary, in the folder that TOKENIZER_DIR names.
PIECES_FILE = "piece_bpe_32k.model"


def nearest_cuts(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each stretch a shared end strictly inside, near its middle, or ``low`` if there is none.

    Both lists hold every ``low`` and ``high``. The search leaps from an end of
    one list to the next end of the other until both agree, first to the right.
    """
    middle = np.maximum((low + high) // 2, low + 1)
    cuts = low.copy()
    open_, at = np.arange(len(low)), middle
    while len(open_):
        a = ends_a[np.searchsorted(ends_a, at)]
        b = ends_b[np.searchsorted(ends_b, a)]
        inside = b < high[open_]
        found = inside & (a == b)
        cuts[open_[found]] = a[found]
        onward = inside & ~found
        open_, at = open_[onward], b[onward]
    open_ = np.flatnonzero(cuts == low)
    at = middle[open_] - 1
    while len(open_):
        a = ends_a[np.searchsorted(ends_a, at, "right") - 1]
        b = ends_b[np.searchsorted(ends_b, a, "right") - 1]
        found = a == b
        cuts[open_[found]] = a[found]
        open_, at = open_[~found], b[~found]
    return cuts


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All offsets after the first bound where both lists have an end, rising.

    ``bounds`` are rising offsets that both lists hold, such as the ends of documents.
    """
    low, high = bounds[:-1], bounds[1:]
    found = [high]
    while len(low):
        cuts = nearest_cuts(ends_a, ends_b, low, high)
        halved = cuts > low
        low, high, cuts = low[halved], high[halved], cuts[halved]
        found.append(cuts)
        # Stretches stay in text order, in which bisection reads memory in order too.
        low, high = np.column_stack([low, cuts]).ravel(), np.column_stack([cuts, high]).ravel()
    return np.sort(np.concatenate(found))


class Aligner:
    """Encodes texts with both vocabularies and groups the tokens between shared cuts."""

    def __init__(self, ranks_file: str, pieces_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.words = word_cache(ranks_file)
        self.pieces = SentencePieceProcessor(model_file=pieces_file)
        n_pieces = self.pieces.get_piece_size()
        raw = (
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(n_pieces)))
        )
        self.piece_bytes = list(raw)
        self.piece_sizes = np.array(list(map(len, self.piece_bytes)))
        # What is written for a token inside its group and for the last one there.
        a, b = [range(len(self.words.sizes)), range(n_pieces)]
        self.written = [f"{i}{mark}".encode() for ids, marks in ((a, ",|"), (b, ",;")) for mark in marks for i in ids]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text in both vocabularies; none if the tokens don't give back a space and the text."""
        given = [text or "" for text in texts]
        of_a = [np.frombuffer(ids, "<u4") for ids in self.words.encode_plain([" " + text for text in given])]
        of_b = self.pieces.encode(given, num_threads=1)
        none = np.zeros(0, np.int64)
        for i, text in enumerate(given):
            told = (" " + text).encode()
            whole = text and b"".join([self.piece_bytes[piece] for piece in of_b[i]]) == told
            if not whole or self.words.encoding.decode_bytes(of_a[i].tolist()) != told:
                of_a[i], of_b[i] = none, none
        return of_a, of_b

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """Counts, digest and links of each text."""
        of_a, of_b = self.encode(texts)
        n_a, n_b = (np.array(list(map(len, ids)), np.int64) for ids in (of_a, of_b))
        a, b = (np.concatenate([[0], *ids]).astype(np.int64)[1:] for ids in (of_a, of_b))
        # Ends of all tokens of all texts, which lie one behind the other; a start of 0 comes first.
        ends_a, ends_b = (np.append(0, np.cumsum(sizes)) for sizes in (self.words.sizes[a], self.piece_sizes[b]))
        text_ends = ends_a[np.cumsum(n_a)]
        cuts = shared_cuts(ends_a, ends_b, np.append(0, text_ends[n_a > 0]))
        last_a, last_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        written = self.write_groups(a, b, last_a, last_b)
        first = np.append(0, np.searchsorted(cuts, text_ends, "right"))
        pairs = (a[last_a - 1] << 32) | b[last_b - 1]
        found: dict[str, list] = {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(first), "groups_sha256": [], "pair": [], "times": []}
        start = 0
        for n, lo, hi in zip((n_a + n_b).tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
            groups = b"".join(written[start : start + n])
            found["groups_sha256"].append(hashlib.sha256(groups[:-1]).hexdigest() if n else "")
            pair, times = np.unique(pairs[lo:hi], return_counts=True)
            found["pair"].append(pair)
            found["times"].append(times)
            start += n
        return found

    def write_groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[bytes]:
        """Every token of both sides with the mark behind it, group by group.

        ``last_a`` and ``last_b`` count the tokens up to the end of each group.
        """
        codes = np.empty(len(a) + len(b), np.int64)
        closing_a, closing_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closing_a[last_a - 1] = closing_b[last_b - 1] = True
        # A token stands behind the other side's tokens of earlier groups, and those of B behind A's of their own group.
        sizes_a, sizes_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        codes[np.arange(len(a)) + np.repeat(last_b - sizes_b, sizes_a)] = a + closing_a * len(self.words.sizes)
        codes[np.arange(len(b)) + np.repeat(last_a, sizes_b)] = (
            b + closing_b * len(self.piece_sizes) + 2 * len(self.words.sizes)
        )
        return [self.written[code] for code in codes.tolist()]


@lru_cache(maxsize=1)
def aligner(ranks_file: str, pieces_file: str) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(ranks_file, pieces_file)


def aligned_tokens(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """Per text its token and group counts, the digest of its groups, and how often it links each pair.

    ``pair`` holds the first vocabulary's id in the upper and the second one's in
    the lower 32 bits; ``times`` counts the pair's links.
    """

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        both = aligner(ranks_file, pieces_file)
        for part in slices:
            yield {"doc_id": part["doc_id"], **both.align(part["text"])}

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pair array<long>, times array<long>"
    return map_slices(docs.select("doc_id", "text"), schema, rows)


def link_counts(links: DataFrame) -> DataFrame:
    """``pair, count, best``: links of each pair in all texts, and whether no pair with its second id has more."""
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    same_piece = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_piece))


def align_documents(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """Align every whole text; one row per input row.

    The first vocabulary encodes a space and the text, the second the text, to
    which it adds the space itself. Null and empty texts, and those whose tokens
    don't give back the same bytes, have no tokens: zeros and an empty digest.
    ``n_best`` counts links whose pair is the most frequent one of its second
    id, ties included; ``count_sum`` adds up the corpus-wide counts of all
    links. Special tokens in a text are plain text. Repeated rows and rows
    without an id count like others; other columns are ignored. Both files must
    be readable on every executor.
    """
    numbered = aligned_tokens(docs, ranks_file, pieces_file).withColumn("row", F.monotonically_increasing_id())
    aligned = stored(numbered, "aligned-tokens")
    links = aligned.select("row", F.inline(F.arrays_zip("pair", "times")))
    # Of two tokens that end together the shorter one is a suffix of the longer, so there
    # are never more pairs than bytes in both vocabularies: some hundred thousand.
    weighed = links.join(F.broadcast(link_counts(links)), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    return aligned.drop("pair", "times").join(weighed, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table aligned between the byte-level and the piece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(
        read_table(spark, tables_dir, "documents"), os.path.join(folder, RANKS_FILE), os.path.join(folder, PIECES_FILE)
    )
