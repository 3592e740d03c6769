"""Word encoding and token alignment against the tokenizers and sentencepiece libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from tubetally.llm import token_alignment, word_encoding

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, row int, pair string"
#: Put together at random: parts that meet in odd ways, special tokens and their like among them.
PARTS = [
    "a", "e", "in", "th", "The ", " ", "  ", "\n", "\t", "\r\n", "\x00", "\x1c", "\x85", " ", "​", "'s", "'S", "!", "..", "==",
    "1", "٣", "Ⅷ", "é", "é", "̈", "Σ", "İ", "ǅ", "ß", "日本", "가", "ก็", "😀", "▁", "<0x41>", "<s>", "</s>", "<unk>", "</w>",
    "<|endoftext|>", "<|startoftext|>", "<|",
]


def odd_texts(n):
    rng = random.Random(n)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 15))) for _ in range(n)]
    return [*texts, None, "", " ", "ab" * 4000 + "é!" * 3000, "a" * 3001, *texts[:3]]


@pytest.fixture(scope="module")
def texts(spark):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text").collect()
    return [*odd_texts(2000), *(row.text for row in table)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, 1, "clash") for i, text in enumerate(texts)], SCHEMA).repartition(4)


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_word_encoding_equals_the_library(docs, texts):
    path = os.path.join(FOLDER, word_encoding.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    found = {row.doc_id: tuple(row)[1:] for row in word_encoding.round_trip(docs, path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i] == (len(ids), sha(" ".join(map(str, ids))), sha(decoded)), text


def test_word_codec_gives_ids_and_text(texts):
    path = os.path.join(FOLDER, word_encoding.VOCABULARY_FILE)
    library, codec = Tokenizer.from_file(path), word_encoding.WordCodec(path)
    for text in filter(None, texts[:300]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


class PlainAlignment:
    """Groups between the common ends of both libraries' tokens, one text at a time."""

    def __init__(self):
        from sentencepiece import SentencePieceProcessor

        self.bytes_a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
        self.bytes_a.encode_special_tokens = True
        letters = {letter: byte for byte, letter in word_encoding.byte_letters().items()}
        self.raw_a = {i: token for token, i in self.bytes_a.get_vocab().items()}
        self.raw_a = {i: bytes(letters.get(c, 0) for c in token) for i, token in self.raw_a.items()}
        self.pieces = SentencePieceProcessor(model_file=os.path.join(FOLDER, token_alignment.PIECES_FILE))

    def raw_b(self, i):
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(self, text):
        told = (" " + (text or "")).encode()
        a, b = self.bytes_a.encode(told.decode(), add_special_tokens=False).ids, self.pieces.encode(text or "")
        raw_a, raw_b = [self.raw_a[i] for i in a], [self.raw_b(i) for i in b]
        if not text or b"".join(raw_a) != told or b"".join(raw_b) != told:
            return []
        ends_a, ends_b = (np.cumsum(list(map(len, raw))).tolist() for raw in (raw_a, raw_b))
        found, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            next_i, next_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            found.append((a[i:next_i], b[j:next_j]))
            i, j = next_i, next_j
        return found


def test_alignment_equals_plain_one(docs, texts):
    plain = PlainAlignment()
    groups = [plain.groups(text) for text in texts]
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    best = Counter()
    for (_, piece), n in counts.items():
        best[piece] = max(best[piece], n)
    ranks, pieces = (os.path.join(FOLDER, name) for name in (token_alignment.RANKS_FILE, token_alignment.PIECES_FILE))
    found = {row.doc_id: row for row in token_alignment.align_documents(docs, ranks, pieces).collect()}
    assert len(found) == len(texts)
    for i, aligned in enumerate(groups):
        links = [counts[a[-1], b[-1]] for a, b in aligned]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in aligned)
        assert found[i].asDict() == {
            "doc_id": i,
            "n_a": sum(len(a) for a, _ in aligned),
            "n_b": sum(len(b) for _, b in aligned),
            "n_groups": len(aligned),
            "n_links": len(aligned),
            "n_best": sum(n == best[b[-1]] for n, (_, b) in zip(links, aligned, strict=True)),
            "count_sum": sum(links),
            "groups_sha256": sha(text) if aligned else "",
        }, texts[i]


def test_shared_cuts_equal_the_intersection():
    rng = np.random.default_rng(1)
    for _ in range(300):
        size = int(rng.integers(1, 60))
        one, other = (np.union1d([0, size], rng.integers(0, size, rng.integers(0, size + 1))) for _ in range(2))
        found = token_alignment.shared_cuts(one, other, np.array([0, size]))
        assert found.tolist() == np.intersect1d(one, other)[1:].tolist()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    ranks, pieces = (os.path.join(FOLDER, name) for name in (token_alignment.RANKS_FILE, token_alignment.PIECES_FILE))
    assert word_encoding.round_trip(none, os.path.join(FOLDER, word_encoding.VOCABULARY_FILE)).count() == 0
    assert token_alignment.align_documents(none, ranks, pieces).count() == 0
