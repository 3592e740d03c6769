"""Language identification by error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit learns
from byte n-grams which side of the bit a text is on; the language whose
codeword costs the least loss wins, and a close second flags the text as
ambiguous. The classifiers are log-odds of n-gram counts, so that training is
one aggregation over all labelled texts and the model stays a small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.llm.frames import map_slices
from tubetally.sources.tables import read_table

#: Hash buckets for n-grams of 1 to 4 bytes.
FEATURES = 8192
#: Longest text piece hashed at once; texts are counted whole, piece by piece.
PIECE_BYTES = 1 << 20
#: What a text gets that is null or has no letter.
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: A second-best language with more than this share of the best one's likelihood is close.
AMBIGUOUS = 0.5


def ngram_counts(text: str) -> np.ndarray:
    """How often each n-gram bucket occurs in the lower-cased text."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, max(len(data), 1), PIECE_BYTES):
        piece = data[max(0, start - 3) : start + PIECE_BYTES]
        gram = np.zeros(len(piece), np.uint32)
        for n in range(1, 5):
            if len(piece) < n:
                break
            gram = gram[: len(piece) - n + 1] * np.uint32(257) + piece[n - 1 :] + np.uint32(1)
            fresh = gram[max(0, min(start, 3) - n + 1) :]
            bucket = (fresh * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(19)
            counts += np.bincount(bucket, minlength=FEATURES)
    return counts


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; every column tells some languages apart.

    Up to five languages get all different splits. More get seeded random
    splits, ten times as many as bits are needed to number the languages.
    """
    if languages <= 5:
        splits = np.arange(1, max(1, 2 ** (languages - 1)))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(languages)]).reshape(languages, len(splits))
    rng = np.random.default_rng(7)
    while True:
        code = rng.choice([-1, 1], size=(languages, 10 * int(np.ceil(np.log2(languages)))))
        if (abs(code.sum(axis=0)) < languages).all() and len(np.unique(code, axis=0)) == languages:
            return code


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Likelihood of each language, summing to 1, by loss-weighted decoding.

        A bit's margin is its mean log-odds per n-gram; the logistic loss of a
        codeword is weighed with how much evidence the text holds.
        """
        if len(self.languages) == 1:
            return np.ones(1)
        total = counts.sum()
        margins = self.weights @ counts / total
        loss = np.logaddexp(0, -8 * self.code * margins).sum(axis=1)
        cost = loss * min(total, 200) / 20
        likelihood = np.exp(cost.min() - cost)
        return likelihood / likelihood.sum()


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` that has a text and a ``lang``."""

    def count(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        totals: dict[str, np.ndarray] = {}
        for rows in slices:
            for text, lang in zip(rows["text"], rows["lang"], strict=True):
                totals[lang] = totals.get(lang, 0) + ngram_counts(text)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield {"lang": [lang] * len(seen), "feature": seen, "n": counts[seen]}

    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    counted = map_slices(labelled, "lang string, feature int, n long", count)
    rows = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).collect()
    languages = sorted({row.lang for row in rows})
    counts = np.full((len(languages), FEATURES), 0.5)
    for row in rows:
        counts[languages.index(row.lang), row.feature] += row.n
    shares = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    sides = [[np.log(shares[code[:, bit] == side].mean(axis=0)) for side in (1, -1)] for bit in range(code.shape[1])]
    return LanguageModel(languages, code, np.array([one - other for one, other in sides]).reshape(-1, FEATURES))


def classify(text: str | None, model: LanguageModel) -> tuple[str, float, bool]:
    """Language, its score from 0 to 1, and whether another one is close."""
    if not model.languages or text is None or not LETTER.search(text):
        return UNKNOWN, 0.0, False
    scores = model.scores(ngram_counts(text))
    best = int(scores.argmax())
    rest = np.delete(scores, best)
    return model.languages[best], float(scores[best]), bool(len(rest) and rest.max() > AMBIGUOUS * scores[best])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs``.

    Reads the whole text and nothing else. A text that is null or has no letter
    gets ``und`` with score 0, as does every text when the model knows no
    language. Ties go to the language first in the alphabet.
    """

    def predict(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for rows in slices:
            lang, score, ambiguous = zip(*[classify(text, model) for text in rows["text"]], strict=True)
            yield {"doc_id": rows["doc_id"], "lang_pred": lang, "score": score, "ambiguous": ambiguous}

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return map_slices(docs.select("doc_id", "text"), schema, predict)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts that are null or have no letter; a missing ``lang`` is filled in.

    It becomes ``und`` when the model knows no language.
    """

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in slices:
            found = [classify(text, model)[0] for text in part["text"]]
            part["lang"] = [lang or other for lang, other in zip(part["lang"], found, strict=True)]
            kept = [text is not None and bool(LETTER.search(text)) for text in part["text"]]
            yield {name: list(compress(values, kept)) for name, values in part.items()}

    return map_slices(docs, docs.schema, rows)


def held_out() -> Column:
    """A fifth of the documents, by the checksum of the id, that training leaves alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with the held-out fifth marked."""
    docs = read_table(spark, tables_dir, "documents")
    predicted = identify(docs, train(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
