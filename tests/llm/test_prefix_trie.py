"""The prefix trie against a plain one, on made-up conversations with odd ones among them."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from conftest import data_dir
from tubetally.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string"


def plain_trie(rows):
    """Every prefix of every conversation in a dictionary."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {conv: [turn[2:] for turn in sorted(found)] for conv, found in turns.items()}
    members = defaultdict(list)
    for conv, own in sequences.items():
        n = zlib.crc32(str(conv).encode()) % 9
        opened = sequences.get(conv - conv % 5, [])[:n] + own[n:]
        for depth in range(len(opened) + 1):
            members[tuple(opened[:depth])].append((conv, len(opened)))
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[child] for child in children[prefix]) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[child] for child in children[prefix])
        ends = ",".join(str(conv) for conv, length in sorted(members[prefix]) if length == len(prefix))
        rows.append((
            min(members[prefix])[0], len(prefix), min(members[prefix[:-1]])[0] if prefix else None, len(members[prefix]),
            len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def made_up_conversations():
    """Few different turns, so that much is shared; a large group of copies; long, empty and repeated turns."""
    rng = random.Random(5)
    rows = []
    for conv in range(300):
        for turn in range(rng.choice([1, 2, 3, 5, 9, 20])):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["é", "b b", "", None])))
    rows += [(conv, turn, "user", f"copied {turn}") for conv in range(400, 600) for turn in range(3)]
    rows += [(conv, turn, "user", "on and on") for conv in (700, 705, 710) for turn in range(40 + conv % 4)]
    rows += [(3, None, None, "no number"), (3, 0, "user", "é"), (3, 0, "user", "é"), (None, 1, "user", "no conversation")]
    return rows


def found_trie(spark, rows):
    turns = spark.createDataFrame([(*row, 1, "clash") for row in rows], SCHEMA).repartition(3)
    return prefix_trie.prefix_trie(prefix_trie.share_openings(prefix_trie.turn_sequences(turns)))


@pytest.mark.parametrize("shard", [prefix_trie.SHARD, 20])
def test_trie_equals_plain_one(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    rows = made_up_conversations()
    assert sorted(map(tuple, found_trie(spark, rows).collect()), key=repr) == plain_trie(rows)


def test_no_conversations(spark):
    assert found_trie(spark, []).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trie_of_the_conversations_table(spark, scale):
    columns = ["conv_id", "turn", "role", "text"]
    rows = spark.read.parquet(f"{data_dir(scale)}/conversations.parquet").select(columns).collect()
    found = prefix_trie.conversation_trie(spark, data_dir(scale)).collect()
    assert sorted(map(tuple, found), key=repr) == plain_trie(map(tuple, rows))
