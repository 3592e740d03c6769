"""Finding secrets in texts: known shapes, and values that are hard to guess.

Three patterns find assignments, access key ids and hex strings. Other values
that stand in a credential context are weighed by how many guesses a password
cracker would need: the cheapest way to cut the value into common words, dates,
repeats, keyboard walks and spans tried by brute force. The common words are those
of the texts themselves, ranked by how many of them hold each word.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.llm.frames import map_slices
from tubetally.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Where a credential may stand, besides the assignments above.
CONTEXT = re.compile(
    r"""(?:passw(?:or)?d|passphrase|pwd|secret|token|api_?key|credentials?)["']?\s*(?::|=|\bis\b)\s*["']?"""
    r"""([^\s"'<>,;]{6,})""",
    re.IGNORECASE | re.ASCII,
)
#: A text without any of these has no assignment and no credential context.
KEYWORDS = ("passw", "passphrase", "pwd", "secret", "token", "apikey", "api_key", "credential")
#: The order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "guess")
#: Values that take more than 10 to this power guesses are reported.
MIN_GUESSES = 10.0

#: Words that crackers try first, the most common first.
WORDS = (
    "password pass admin welcome login letmein master dragon monkey shadow sunshine princess football baseball "
    "qwerty secret hello freedom whatever trustno superman batman michael jordan hunter soccer killer george "
    "charlie andrew summer winter spring autumn test guest user root changeme default love star magic ninja access "
    "flower cheese computer internet server system token example sample dummy your here none null true false"
).split()
RANK = {word: i + 1 for i, word in enumerate(WORDS)}
#: Keys that lie side by side on a US keyboard, with the alphabet as a further walk.
ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in ROWS for a, b in zip(row, row[1:], strict=False) for pair in (a + b, b + a)}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")
#: Words of texts that are ranked: their length, how many at most, and how many a task counts before it passes them on.
LONGEST_WORD, RANKED, COUNTED = 24, 100_000, 200_000
#: Letters that no digit or sign of a longer value touches.
PROSE_WORD = re.compile(r"(?<![^\s\"'(\[«“„‘])[^\W\d_]{3,%d}(?=[.,;:!?)\]\"'»”“’]*(?:\s|$))" % LONGEST_WORD)
#: Letters often swapped for look-alikes.
PLAIN = str.maketrans("@4310$57!", "aaeiosstI".lower())


def prose_words(text: str) -> set[str]:
    """Lower-case words of ``text``, leaving out values that stand where a credential may."""
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        lower = CONTEXT.sub(" ", ASSIGN.sub(" ", lower))
    return set(PROSE_WORD.findall(lower))


def ranked_words(docs: DataFrame) -> dict[str, int]:
    """Rank of the ``RANKED`` words that most texts hold, after the words that crackers try first.

    A word that only one text holds may be a secret itself and has no rank.
    """

    def count(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        counts: Counter[str] = Counter()
        for part in slices:
            for text in part["text"]:
                counts.update(prose_words(text))
            if len(counts) > COUNTED:
                yield {"word": list(counts), "n": list(counts.values())}
                counts.clear()
        yield {"word": list(counts), "n": list(counts.values())}

    counted = map_slices(docs.where("text is not null").select("text"), "word string, n long", count)
    common = counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "word").limit(RANKED)
    words = dict.fromkeys([*WORDS, *(row.word for row in common.collect())])
    return {word: i + 1 for i, word in enumerate(words)}


def guess_cost(value: str, ranks: Mapping[str, int] = RANK) -> float:
    """Log10 of the guesses for the cheapest segmentation of ``value``.

    ``best[i]`` is the least cost of the first ``i`` characters. A repeat or a
    keyboard walk costs its first character and its length.
    """
    lower = value.lower()
    plain = lower.translate(PLAIN)
    per_char = math.log10(sum(
        size
        for size, there in (
            (26, re.search("[a-z]", value)), (26, re.search("[A-Z]", value)),
            (10, re.search("[0-9]", value)), (33, re.search("[^A-Za-z0-9]", value)),
        )
        if there
    ) or 1)
    best = [0.0] + [math.inf] * len(value)
    same = walk = 0
    for end in range(1, len(value) + 1):
        options = [best[end - 1] + per_char]
        pair = lower[end - 2 : end] if end > 1 else ""
        same = same + 1 if pair and pair[0] == pair[1] else 1
        walk = walk + 1 if pair in STEPS else 1
        options += [best[end - run] + per_char + math.log10(2 * run) for run in (same, walk) if run >= 3]
        for size in range(3, min(LONGEST_WORD, end) + 1):
            if rank := ranks.get(plain[end - size : end]) or ranks.get(lower[end - size : end]):
                changed = value[end - size : end] != plain[end - size : end]
                options.append(best[end - size] + math.log10(rank + 1) + (1 if changed else 0))
        for size in (4, 6, 7, 8, 10):
            if size <= end and DATE.fullmatch(value, end - size, end):
                options.append(best[end - size] + math.log10(200 if size == 4 else 75_000))
        best[end] = min(options)
    return best[-1]


def find_secrets(text: str, ranks: Mapping[str, int] = RANK) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, ends exclusive, by start and kind."""
    spans = [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        taken = list(spans)
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            if all(end <= s or e <= start for s, e, _ in taken) and guess_cost(m[1], ranks) >= MIN_GUESSES:
                spans.append((start, end, "guess"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: counts per kind, all spans and a digest.

    ``base_sha256`` covers the three fixed patterns only. A null or empty text
    has no spans. One row per input row; other columns are ignored.
    """
    ranks = ranked_words(docs)

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in slices:
            found = [find_secrets(text or "", ranks) for text in part["text"]]
            base = [[span for span in spans if span[2] != "guess"] for spans in found]
            counts = {f"n_{kind}": [sum(s[2] == kind for s in spans) for spans in found] for kind in KINDS}
            digests = [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base]
            yield {"doc_id": part["doc_id"], **counts, "base_sha256": digests, "spans": [listed(s) for s in found]}

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_guess long"
    return map_slices(docs.select("doc_id", "text"), schema, rows)


def redact(text: str, mark: str = "[secret]", ranks: Mapping[str, int] = RANK) -> str:
    """The text with every found span replaced by ``mark``; overlapping spans become one."""
    kept, at = [], 0
    for start, end, _ in find_secrets(text, ranks):
        if end > at:
            if start >= at:
                kept += [text[at:start], mark]
            at = end
    return "".join([*kept, text[at:]])


def redact_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced in ``text``, and ``n_chars`` to match."""
    ranks = ranked_words(docs)

    def rows(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in slices:
            part["text"] = [text and redact(text, ranks=ranks) for text in part["text"]]
            part["n_chars"] = [n if text is None else len(text) for text, n in zip(part["text"], part["n_chars"], strict=True)]
            yield part

    return map_slices(docs, docs.schema, rows)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the texts of the ``documents`` table."""
    return scan(read_table(spark, tables_dir, "documents"))
