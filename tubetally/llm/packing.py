"""Packing tokenised documents into as few full training sequences as possible.

Documents longer than a sequence are cut; the pieces left over are packed by a
grouping genetic algorithm. Pieces are dealt into blocks of bounded size, and
each block is solved on several islands. Crossover takes whole well-filled
sequences from one solution into another, drops what is now there twice and
best-fits the displaced pieces. Between epochs each island sends its best
solution to the next one, and the best of all islands is kept.
"""

from __future__ import annotations

import base64
import json
import os
import random
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import TYPE_CHECKING

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.llm.frames import map_slices, stored
from tubetally.sources.tables import read_table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
#: The vocabulary, in the folder that TOKENIZER_DIR names; its tokenizer lies beside it as a JSON file.
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Token that ends every document.
END_ID = 0
#: Pieces solved together, islands per block, epochs, and offspring per epoch.
BLOCK_PIECES, ISLANDS, EPOCHS, OFFSPRING = 4000, 3, 2, 12
#: Encoded words that a task remembers; it starts afresh beyond that.
REMEMBERED = 250_000

#: How the vocabulary's tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space over which words cannot be encoded one by one.
_WIDE_SPACE = regex.compile(r"\s (?:\s|$)")


class WordCache:
    """Token ids of whole texts from a byte-level BPE tokenizer, word by word.

    Its split pattern never joins a space to the character before it, so words
    with the space in front of them encode alike in every text. New words of a
    slice are encoded in one call and told apart by their length in bytes. Texts
    that hold one of the tokenizer's added tokens go to the tokenizer itself.
    """

    def __init__(self, ranks_file: str) -> None:
        from tiktoken import Encoding

        with open(ranks_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.sizes[i] = len(token)
        self.known: dict[str, bytes] = {}
        self.tokenizer_file = os.path.splitext(ranks_file)[0] + ".json"
        with open(self.tokenizer_file, encoding="utf-8") as file:
            self.added = [token["content"] for token in json.load(file)["added_tokens"]]

    @cached_property
    def tokenizer(self) -> Tokenizer:
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.tokenizer_file)

    def ids(self, text: str) -> np.ndarray:
        """Ids of a text without added tokens."""
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        special = {i for i, text in enumerate(texts) if any(token in text for token in self.added)}
        plain = iter(self.encode_plain([text for i, text in enumerate(texts) if i not in special]))
        return [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if i in special else next(plain)
            for i, text in enumerate(texts)
        ]

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """The same for texts without added tokens."""
        words = [None if _WIDE_SPACE.search(text) else text.split(" ") for text in texts]
        words = [w and [w[0], *[" " + word for word in w[1:]]] for w in words]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({word for w in words if w for word in w if word not in self.known})
        # Words that end or start in white space could join their neighbours.
        plain = [word for word in new if word[:1] == " " and not word[1:2].isspace() and not word[-1].isspace()]
        for word in set(new).difference(plain):
            self.known[word] = self.ids(word).tobytes()
        if plain:
            ids = self.ids("".join(plain))
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(word.encode()) for word in plain])) + 1
            data, start = ids.tobytes(), 0
            for word, end in zip(plain, (4 * ends).tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end
        known = self.known
        return [
            b"".join([known[word] for word in w]) if w else self.ids(text).tobytes()
            for w, text in zip(words, texts, strict=True)
        ]


@lru_cache(maxsize=2)
def word_cache(ranks_file: str) -> WordCache:
    return WordCache(ranks_file)


def tokenised_pieces(docs: DataFrame, ranks_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``size`` tokens; only the first one of a longer document may be shorter."""

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        words = word_cache(ranks_file)
        for part in slices:
            found = []
            for doc_id, ids in zip(part["doc_id"], words.encode([text or "" for text in part["text"]]), strict=True):
                ids += END_ID.to_bytes(4, "little")
                total, start = len(ids) // 4, 0
                for piece, end in enumerate(range((total - 1) % size + 1, total + 1, size)):
                    found.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start = end
            yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*found, strict=True), strict=True))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_slices(docs.select("doc_id", "text"), schema, rows)


Bins = list[list[int]]


def best_fit(lengths: list[int], items: list[int], bins: Bins, size: int) -> Bins:
    """Put each item where it leaves the least room, or into a new bin."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has room for r tokens
    for i, items_there in enumerate(bins):
        room = size - sum([lengths[item] for item in items_there])
        by_room.setdefault(room, []).append(i)
        rooms |= 1 << room
    for item in items:
        length = lengths[item]
        if fitting := rooms >> length:
            room = (fitting & -fitting).bit_length() - 1 + length
            i = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[i].append(item)
        else:
            i, room = len(bins), size
            bins.append([item])
        by_room.setdefault(room - length, []).append(i)
        rooms |= 1 << (room - length)
    return bins


def fitness(lengths: list[int], bins: Bins, size: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones (the others are emptier and easier to dissolve)."""
    return -len(bins), sum((sum([lengths[item] for item in items]) / size) ** 2 for items in bins)


def crossover(lengths: list[int], one: Bins, other: Bins, size: int, rng: random.Random) -> Bins:
    """``one`` with well-filled bins of ``other`` put in whole."""
    full = sorted(other, key=lambda items: -sum([lengths[item] for item in items]))
    injected = [items for items in full[: len(full) // 2] if rng.random() < 0.5]
    there = {item for items in injected for item in items}
    kept, displaced = [list(items) for items in injected], []
    for items in one:
        if there.isdisjoint(items):
            kept.append(list(items))
        else:
            displaced += [item for item in items if item not in there]
    # The emptiest bins are dissolved too, so that their pieces can fill gaps.
    kept.sort(key=lambda items: sum([lengths[item] for item in items]))
    few = max(1, len(kept) // 50)
    displaced += [item for items in kept[:few] for item in items]
    return best_fit(lengths, sorted(displaced, key=lambda item: -lengths[item]), kept[few:], size)


def evolve(lengths: list[int], arrived: list[Bins], size: int, seed: int, offspring: int = OFFSPRING) -> Bins:
    """One epoch of an island: the best solution from those that arrived and its own."""
    rng = random.Random(seed)
    falling = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    people = [*arrived, best_fit(lengths, falling, [], size)]
    while len(people) < 4:
        order = sorted(falling, key=lambda item: -lengths[item] * rng.uniform(0.8, 1))
        people.append(best_fit(lengths, order, [], size))
    ranked = sorted(((fitness(lengths, bins, size), i, bins) for i, bins in enumerate(people)), reverse=True)
    for born in range(offspring):
        one, other = rng.sample(ranked, 2)
        child = crossover(lengths, one[2], other[2], size, rng)
        ranked = sorted([*ranked, (fitness(lengths, child, size), len(people) + born, child)], reverse=True)[:4]
    return ranked[0][2]


def _islands(blocks: DataFrame, size: int, epoch: int) -> DataFrame:
    """Evolve every island of every block for one epoch."""

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in slices:
            for block, island, lengths, arrived in zip(*(part[n] for n in ("block", "island", "lengths", "arrived")), strict=True):
                best = evolve(lengths, arrived, size, hash((block, island, epoch)))
                yield {"block": [block], "island": [island], "bins": [best], "score": [fitness(lengths, best, size)[1] - 1e6 * len(best)]}

    return map_slices(blocks, "block long, island int, bins array<array<int>>, score double", rows)


def _places(solved: DataFrame) -> DataFrame:
    """Sequence and offset of every item of a solved block."""

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in slices:
            for block, lengths, bins in zip(*(part[n] for n in ("block", "lengths", "bins")), strict=True):
                items, sequences, offsets = [], [], []
                for i, members in enumerate(bins):
                    at = 0
                    for item in members:
                        items.append(item)
                        sequences.append(2 * ((block << 31) + i))
                        offsets.append(at)
                        at += lengths[item]
                yield {"block": [block] * len(items), "item": items, "sequence_id": sequences, "offset": offsets}

    return map_slices(solved, "block long, item int, sequence_id long, offset long", rows)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Full pieces have a sequence for themselves. The others are dealt into blocks
    of about ``BLOCK_PIECES`` whatever their ids, so repeated rows stay apart.
    """
    row = F.monotonically_increasing_id()
    full = pieces.where(F.col("length") == size).withColumns({"sequence_id": 2 * row + 1, "offset": F.lit(0).cast("long")})
    rest = pieces.where(F.col("length") < size)
    blocks = rest.count() // BLOCK_PIECES + 1
    dealt = rest.withColumn("block", F.pmod(F.xxhash64(row), F.lit(blocks)))
    item = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    grouped = stored(dealt.groupBy("block").agg(F.sort_array(F.collect_list(item)).alias("items")), "packing-blocks")
    lengths = grouped.select("block", F.col("items.length").alias("lengths"))
    islands = lengths.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    none = F.array().cast("array<array<array<int>>>")
    state = islands.withColumn("arrived", none)
    # Little data but much work: a fixed number of partitions is not merged into a few tasks.
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for epoch in range(EPOCHS):
        if epoch:
            onward = F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island")
            elites = solved.select("block", "island", "bins").unionByName(solved.select("block", onward, "bins"))
            arrived = elites.groupBy("block", "island").agg(F.collect_list("bins").alias("arrived"))
            state = islands.join(arrived, ["block", "island"])
        solved = stored(_islands(state.repartition(tasks, "block", "island"), size, epoch), "packing-islands")
    best = solved.groupBy("block").agg(F.max_by("bins", F.struct("score", "island")).alias("bins"))
    # Pieces meet their places one by one, so that no row carries a whole block.
    pieces_there = grouped.select("block", F.posexplode("items").alias("item", "one"))
    placed = pieces_there.join(_places(lengths.join(best, "block")), ["block", "item"]).select("one.*", "sequence_id", "offset")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return full.select(columns).unionByName(placed.select(columns))


def pack_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenise and pack every whole text; one row per piece.

    A null text counts as empty and has the end token only. ``ranks_file``
    and the JSON file beside it must be readable on every executor. Other columns are ignored.
    """
    return pack(stored(tokenised_pieces(docs, ranks_file), "pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table as packed training sequences."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack_documents(read_table(spark, tables_dir, "documents"), ranks_file)
