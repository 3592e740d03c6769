"""Encoding and decoding texts with a merge-type SentencePiece vocabulary.

A text is cut where a space mark follows another character, since no piece of
such a vocabulary crosses that place. Within a part, an agenda holds the
adjacent symbol pairs that form a piece, ordered by score and position; the best
one is merged until none is left. Parts repeat a lot, so each task remembers
those it has encoded.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tubetally.llm.frames import map_slices
from tubetally.sources.tables import read_table

#: Stands for a space inside pieces.
SPACE = "▁"
#: Encoded parts that a task remembers; it starts afresh beyond that.
REMEMBERED = 500_000
#: Parts of up to this many characters are merged on a plain list.
SHORT = 100


class PieceCodec:
    """Encodes as the sentencepiece library does for a BPE model with byte fallback
    and no text normalisation, and decodes its ids."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.bos, self.eos, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        self.ids: dict[str, int] = {}
        self.costs: dict[str, float] = {}
        self.raw: list[bytes] = []
        self.byte_ids = [self.unknown] * 256
        self.keeps_space = bytearray(model.get_piece_size())
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.keeps_space[i] = 1
                self.raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                self.raw.append(b"")
            elif model.is_unknown(i):
                self.raw.append(" ⁇ ".encode())
                self.keeps_space[i] = 1
            else:
                self.ids[piece] = i
                self.costs[piece] = -model.get_score(i)
                self.raw.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece of this vocabulary holds a space after another character")
        self.seen: dict[str, bytes] = {}

    def merge_short(self, symbols: list[str]) -> list[str]:
        """Merge with the agenda as a plain list, one entry per adjacent pair: quick for words."""
        costs, never = self.costs, math.inf
        agenda = [costs.get(left + right, never) for left, right in zip(symbols, symbols[1:], strict=False)]
        while agenda and (best := min(agenda)) < never:
            i = agenda.index(best)
            symbols[i : i + 2] = [merged := symbols[i] + symbols[i + 1]]
            del agenda[i]
            if i:
                agenda[i - 1] = costs.get(symbols[i - 1] + merged, never)
            if i < len(agenda):
                agenda[i] = costs.get(merged + symbols[i + 1], never)
        return symbols

    def merge_long(self, symbols: list[str]) -> list[str]:
        """Merge with the agenda as a heap, so that time stays near linear in the length."""
        costs = self.costs
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in costs]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            # A pair is out of date once one of its symbols has been merged.
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = end = after[right]
            if end < len(symbols):
                before[end] = left
                if (longer := pair + symbols[end]) in costs:
                    heapq.heappush(agenda, (costs[longer], left, longer))
            start = before[left]
            if start >= 0 and (longer := symbols[start] + pair) in costs:
                heapq.heappush(agenda, (costs[longer], start, longer))
        return [symbol for symbol in symbols if symbol]

    def encode_part(self, part: str) -> bytes:
        """Merge adjacent symbols of one part, best score first, leftmost first among equals.

        The ids come as little-endian 32-bit integers, which take little room when remembered.
        """
        merged = (self.merge_short if len(part) <= SHORT else self.merge_long)(list(part))
        found: list[int] = []
        for symbol in merged:
            if (known := self.ids.get(symbol)) is not None:
                found.append(known)
            else:
                found += [self.byte_ids[byte] for byte in symbol.encode()]
        return np.array(found, "<u4").tobytes()

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text between the begin and end ids."""
        encoded: list[bytes] = []
        seen = self.seen
        if text:
            for part in split_parts(text):
                if (known := seen.get(part)) is None:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    known = self.encode_part(part)
                    if len(part) <= 64:
                        seen[part] = known
                encoded.append(known)
        return [self.bos, *np.frombuffer(b"".join(encoded), "<u4").tolist(), self.eos]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front.

        Every byte of a run of byte pieces that is not part of valid UTF-8
        becomes one replacement character.
        """
        raw = self.raw
        text = b"".join([raw[i] for i in ids])
        try:
            decoded = text.decode()
        except UnicodeDecodeError:
            decoded = "".join(
                character if character < "\udc80" or character > "\udcff" else "�"
                for character in text.decode(errors="surrogateescape")
            )
        first = next((i for i in ids if raw[i]), None)
        return decoded[1:] if first is not None and not self.keeps_space[first] and decoded[:1] == " " else decoded


_PART = re.compile(f"{SPACE}+[^{SPACE}]*|^[^{SPACE}]+")


def split_parts(text: str) -> list[str]:
    """Cut the text, with a space put in front, before every run of spaces."""
    if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
        return _PART.findall(SPACE + text.replace(" ", SPACE))
    return [SPACE + word for word in text.split(" ")]


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """One codec per Python worker, with what it remembers."""
    return PieceCodec(model_file)


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text and decode it again: counts and digests.

    ``model_file`` must be readable on every executor. A null text counts as
    empty and has the begin and end ids only. One row per input row; other
    columns are ignored.
    """

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        pieces = codec(model_file)
        for part in slices:
            encoded = [pieces.encode(text or "") for text in part["text"]]
            yield {
                "doc_id": part["doc_id"],
                "n_tokens": list(map(len, encoded)),
                "ids_sha256": [hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() for ids in encoded],
                "decoded_sha256": [hashlib.sha256(pieces.decode(ids).encode()).hexdigest() for ids in encoded],
            }

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_slices(docs.select("doc_id", "text"), schema, rows)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the ``documents`` table through the 32,000-piece vocabulary."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trip(read_table(spark, tables_dir, "documents"), model_file)
