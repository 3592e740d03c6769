"""Encoding and decoding texts with a byte-pair vocabulary that marks word ends.

A merge can only join two bytes that some vocabulary token holds side by side.
Wherever a text has a pair that no token holds, the tokens on both sides are
certain to end and start there. Words are cut at all such places, the fragments
are merged independently and their tokens are put together again. Fragments stay
short even where a text has no white space, and they repeat, so each task
remembers those it has merged.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import add
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame, SparkSession

from tubetally.llm.frames import map_slices
from tubetally.llm.words import split_words
from tubetally.sources.tables import read_table

#: The vocabulary, in the folder that TOKENIZER_DIR names.
VOCABULARY_FILE = "word_bpe_49k.json"
#: Words and fragments that a task remembers, of at most so many characters; it starts afresh beyond that.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 64
#: Fragments of up to this many symbols are merged on a plain list.
SHORT = 60
_NEVER = 1 << 60
#: Printable ASCII and the letters of Latin-1, which change by letter case only.
_LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: its own if it is
    printable in Latin-1, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(byte) for byte in printable} | {byte: chr(0x100 + i) for i, byte in enumerate(others)}


class Encoded(NamedTuple):
    """Tokens of a word, as text that can be joined: both start with a space unless there are none."""

    n: int
    ids: str
    decoded: str


class Remembered(dict):
    """What ``function`` returns for each key, worked out when it is first asked for."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class WordCodec:
    """Encodes and decodes as the tokenizers library does for a BPE file without
    a decoder, special tokens in the text included."""

    def __init__(self, vocabulary_file: str) -> None:
        from tokenizers import Tokenizer

        with open(vocabulary_file, encoding="utf-8") as file:
            described = json.load(file)
        library = Tokenizer.from_file(vocabulary_file)
        self.normalize = library.normalizer.normalize_str
        self.pre_tokenize = library.pre_tokenizer.pre_tokenize_str
        split = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split_latin = regex.compile(split).findall
        self.letters = byte_letters()
        model = described["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = end = model["end_of_word_suffix"] or ""
        self.tokens = {i: token for token, i in self.ids.items()}
        self.added = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.tokens.update({i: token for token, i in self.added.items()})
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")").split if self.added else None
        # A merge is known by the ids of its two sides; earlier merges come first.
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for left, right in model["merges"]:
            self.ranks[self.ids[left], self.ids[right]] = len(self.merged)
            self.merged.append(self.ids[left + right])
        bare = (token.removesuffix(end) if end else token for token in self.ids)
        inside = {token[i : i + 2] for token in bare for i in range(len(token) - 1)}
        letters = sorted({letter for token in self.ids if len(token) == 1 for letter in token})
        #: Pairs of bytes that no token holds: certain token boundaries.
        self.boundaries = {a + b for a in letters for b in letters}.difference(inside)
        self.words = Remembered(self.encode_word)
        self.fragments = Remembered(self.fragment_ids)

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols, earliest merge first, leftmost first among equals."""
        if len(symbols) > SHORT:
            return self.merge_long(symbols)
        ranks = self.ranks
        agenda = [ranks.get(pair, _NEVER) for pair in zip(symbols, symbols[1:], strict=False)]
        while agenda and (best := min(agenda)) < _NEVER:
            i = agenda.index(best)
            symbols[i : i + 2] = [self.merged[best]]
            del agenda[i]
            if i:
                agenda[i - 1] = ranks.get((symbols[i - 1], symbols[i]), _NEVER)
            if i < len(agenda):
                agenda[i] = ranks.get((symbols[i], symbols[i + 1]), _NEVER)
        return symbols

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same with a heap, so that time stays near linear in the length."""
        ranks, size = self.ranks, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
        heapq.heapify(agenda)
        while agenda:
            rank, left = heapq.heappop(agenda)
            right = after[left]
            # An entry is out of date once one of its symbols has been merged.
            if symbols[left] < 0 or right >= size or ranks.get((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = self.merged[rank], -1
            after[left] = end = after[right]
            if end < size:
                before[end] = left
                if (new := ranks.get((symbols[left], symbols[end]))) is not None:
                    heapq.heappush(agenda, (new, left))
            if (start := before[left]) >= 0 and (new := ranks.get((symbols[start], symbols[left]))) is not None:
                heapq.heappush(agenda, (new, start))
        return [symbol for symbol in symbols if symbol >= 0]

    def fragment_ids(self, fragment: str) -> list[int]:
        """Ids of one fragment. The last one of a word ends in a space and takes the word end."""
        symbols = [self.ids[letter] for letter in fragment.rstrip(" ")]
        if fragment[-1] == " ":
            symbols[-1] = self.ids[fragment[-2] + self.end]
        return self.merge(symbols)

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word in the vocabulary's byte letters."""
        if self.boundaries.isdisjoint(map(add, word, word[1:])):
            return self.fragments[word + " "]
        cuts = [i for i, pair in enumerate(map(add, word, word[1:]), 1) if pair in self.boundaries]
        found: list[int] = []
        for start, end in zip([0, *cuts], cuts, strict=False):
            found += self.fragments[word[start:end]]
        return found + self.fragments[word[cuts[-1] :] + " "]

    def split(self, text: str) -> list[str]:
        """Normalised words of a text without added tokens, in the vocabulary's byte letters."""
        if _LATIN.fullmatch(text):
            return [word.encode().decode("latin-1").translate(self.letters) for word in self.split_latin(text.lower())]
        return [word for word, _ in self.pre_tokenize(self.normalize(text))]

    def encode(self, text: str) -> list[int]:
        """Ids of a text. An added token in it is kept whole; the rest is normalised and split into words."""
        found: list[int] = []
        for part in self.split_added(text) if self.split_added else [text]:
            if part in self.added:
                found.append(self.added[part])
            elif part:
                for word in self.split(part):
                    found += self.word_ids(word)
        return found

    def decode(self, ids: list[int]) -> str:
        """The tokens with a space between them, which is all that a file without a decoder asks for."""
        return " ".join([self.tokens[i] for i in ids])

    def encode_word(self, word: bytes) -> Encoded:
        ids = self.encode(word.decode())
        return Encoded(len(ids), "".join([f" {i}" for i in ids]), f" {self.decode(ids)}" if ids else "")

    def encode_words(self, text: str | None) -> list[Encoded]:
        """The text between white space, part by part.

        White space ends every token and is dropped, and no character composes
        with a space, so the parts encode alike in every text.
        """
        return list(map(self.words.__getitem__, split_words(text)))


@lru_cache(maxsize=1)
def codec(vocabulary_file: str) -> WordCodec:
    """One codec per Python worker, with what it remembers."""
    return WordCodec(vocabulary_file)


def round_trip(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode every whole text and decode it again: counts and digests.

    ``ids_sha256`` covers the decimal ids with a space between them. A null or
    empty text, or one of white space only, has no tokens. ``vocabulary_file``
    must be readable on every executor. One row per input row, repeated rows
    and rows without an id included; other columns are ignored.
    """

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        words = codec(vocabulary_file)
        for part in slices:
            encoded = [words.encode_words(text) for text in part["text"]]
            yield {
                "doc_id": part["doc_id"],
                "n_tokens": [sum([word.n for word in found]) for found in encoded],
                "ids_sha256": [_digest([word.ids for word in found]) for found in encoded],
                "decoded_sha256": [_digest([word.decoded for word in found]) for found in encoded],
            }

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_slices(docs.select("doc_id", "text"), schema, rows)


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts)[1:].encode()).hexdigest()


def word_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the ``documents`` table through the 49,000-token word vocabulary."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return round_trip(read_table(spark, tables_dir, "documents"), vocabulary_file)
