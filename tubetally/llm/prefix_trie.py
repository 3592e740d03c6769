"""The prefix trie of a set of conversations: what they share from their first turn on.

Conversations are sorted by their turns and dealt into shards of neighbours, so
that nearly every node of the trie lies in one shard. There the turns form a padded
matrix of turn ids. numpy sorts its rows, marks where a column differs from the row
before and accumulates the marks over the columns: a mark in a column is the start of
a node at that depth, and one reduction per depth sums up all its nodes. Only nodes on the
path of a shard's first or last conversation can go on in the next shard. Their
parts are added up afterwards, less what both sides of a shard's edge counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from tubetally.llm.frames import map_slices, stored
from tubetally.session import ship_package
from tubetally.sources.tables import read_table

#: Conversations sorted in one task, and turns of each that are in the matrix at a time.
SHARD, WIDTH = 100_000, 16
#: Stands for a missing turn in the matrix and comes before all turn ids.
_PAD = np.iinfo(np.int64).min
#: Characters that put turns with one number in order before their hashes do.
HEAD = 64
_NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Nodes that may go on in another shard have a key and the ids that end there; a shard's own row has its outermost turns.
PART = NODE + (
    ", key binary, parent_key binary, ends string, shard int"
    ", first_ids array<long>, last_ids array<long>, last_sizes array<long>"
)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as two 64-bit hashes and the bytes of its text.

    Turns come by number, those without one first, then by role, the first
    characters of the text and hash. Only these are shuffled, never whole texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = [F.greatest(F.xxhash64(*columns), F.lit(_PAD + 1)) for columns in ((role, text), (text, F.lit(1), role))]
    size = F.octet_length(text).cast("long")
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(HEAD)).alias("head"), *(
        column.alias(name) for name, column in zip(("one", "two", "size"), (*hashes, size), strict=True)
    ))
    listed = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["one"], t["two"], t["size"])).alias("turns"))


def share_openings(sequences: DataFrame, block: int = 5, most: int = 8) -> DataFrame:
    """Conversations in which those of a block open alike.

    The first turns of each are replaced by as many of the first conversation of
    its block of ``block`` ids, none if that is absent. How many, up to ``most``,
    follows from a checksum of the id.
    """
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(block))
    n = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(most + 1)).cast("int")
    openings = sequences.where(F.pmod("conv_id", F.lit(block)) == 0).select(
        F.col("conv_id").alias("first"), F.slice("turns", 1, most).alias("opening")
    )
    opened = sequences.withColumn("first", first).join(openings, "first", "left")
    opening = F.coalesce(F.slice("opening", F.lit(1), n), F.slice("turns", 1, 0))
    return opened.select("conv_id", F.concat(opening, F.slice("turns", n + 1, F.size("turns"))).alias("turns"))


class Shard:
    """Neighbouring conversations, sorted, with the number of turns each shares with the one before."""

    def __init__(self, conv: np.ndarray, lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """``ids`` has two columns; it and ``sizes`` hold the turns of all conversations one behind the other."""
        self.ids = ids if len(ids) else np.zeros((1, 2), np.int64)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(conv, kind="stable")
        group, at = np.zeros(len(conv), np.int64), np.arange(len(conv))
        for first in range(0, int(lengths.max(initial=0)), WIDTH):
            # Of each group of rows that are equal so far, either all go on or none.
            at = at[lengths[order[at]] >= first]
            rows = order[at]
            matrix = self.matrix(starts[rows], lengths[rows], first)
            by = np.lexsort((conv[rows], *matrix.T[::-1], group[at]))
            order[at], matrix, old = rows[by], matrix[by], group[at]
            group[at] = np.cumsum(np.append(True, (matrix[1:] != matrix[:-1]).any(axis=1) | (old[1:] != old[:-1])))
        self.conv, self.lengths, self.starts = conv[order], lengths[order], starts[order]
        self.shared = self.shared_turns()
        self.bytes = np.append(0, np.cumsum(sizes))

    def matrix(self, starts: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
        """``WIDTH`` turns of each conversation from turn ``first`` on, two columns a turn, padded."""
        turns = first + np.arange(WIDTH)
        there = turns < lengths[:, None]
        ids = self.ids[np.where(there, starts[:, None] + turns, 0)]
        return np.where(there[..., None], ids, _PAD).reshape(len(starts), 2 * WIDTH)

    def shared_turns(self) -> np.ndarray:
        """Turns that each row shares with the row before; -1 for the first row, which starts the root too.

        Accumulating the changes over the columns marks where nodes start; the
        unmarked columns in front are what the two rows share.
        """
        shared = np.zeros(len(self.conv), np.int64)
        at = np.arange(1, len(self.conv))
        for first in range(0, int(self.lengths.max(initial=0)), WIDTH):
            here, before = (self.matrix(self.starts[i], self.lengths[i], first) for i in (at, at - 1))
            changed = (here != before).reshape(len(at), WIDTH, 2).any(axis=2)
            marks = np.logical_or.accumulate(changed, axis=1)
            shared[at] += WIDTH - marks.sum(axis=1)
            at = at[~marks[:, -1] & (self.lengths[at] > first + WIDTH)]
        shared = np.minimum(shared, self.lengths)
        shared[:1] = -1
        return shared

    def turns(self, row: int) -> slice:
        return slice(self.starts[row], self.starts[row] + self.lengths[row])

    def path(self, row: int) -> list[bytes]:
        return path_keys(self.ids[self.turns(row)])

    def nodes(self) -> Iterator[dict[str, list | np.ndarray]]:
        """All nodes, one depth at a time, with keys for those that other shards may have too."""
        n, lengths, shared = len(self.conv), self.lengths, self.shared
        total = self.bytes[self.starts + lengths]
        # A row ends in a leaf unless the next one goes on from it or repeats it.
        leaf = np.append(shared[1:] < lengths[:-1], True).astype(np.int64)
        new = total - self.bytes[self.starts + np.maximum(shared, 0)]
        paths = [self.path(0), self.path(n - 1)]
        at = np.arange(n)
        parent, side = np.zeros(n, np.int64), np.full(n, -1)
        for depth in range(int(lengths.max()) + 1):
            at = at[lengths[at] >= depth]
            starts = np.flatnonzero(shared[at] < depth)
            counts = np.diff(starts, append=len(at))
            first = at[starts]
            smallest = np.minimum.reduceat(self.conv[at], starts)
            rest = total[at] - self.bytes[self.starts[at] + max(depth - 1, 0)]
            # Texts from here on, over all members, less each distinct one once.
            saved = np.add.reduceat(rest - new[at], starts) + new[first] - rest[starts]
            n_ends = np.add.reduceat((lengths[at] == depth).astype(np.int64), starts)
            ends = [
                ",".join(map(str, self.conv[at[start : start + k]].tolist())) if k else ""
                for start, k in zip(starts.tolist(), n_ends.tolist(), strict=True)
            ]
            open_side = np.full(len(starts), -1)
            if at[-1] == n - 1:
                open_side[-1] = 1
            if at[0] == 0:
                open_side[0] = 0
            keys = [paths[s][depth] if s >= 0 else None for s in open_side.tolist()]
            above = side[first].tolist() if depth else [-1] * len(first)
            yield {
                "conv_id": smallest,
                "depth": np.full(len(starts), depth),
                "parent_conv_id": [None if s >= 0 or not depth else p for p, s in zip(parent[first].tolist(), above, strict=True)],
                "n_convs": counts,
                "n_children": np.add.reduceat(((lengths[at] > depth) & (shared[at] <= depth)).astype(np.int64), starts),
                "n_leaves": np.add.reduceat(leaf[at], starts),
                "saved_tokens": saved,
                "ends_sha256": [None if key else _digest(text) for key, text in zip(keys, ends, strict=True)],
                "key": keys,
                "parent_key": [paths[s][depth - 1] if s >= 0 else None for s in above],
                "ends": [text if key else None for key, text in zip(keys, ends, strict=True)],
            }
            parent[at], side[at] = np.repeat(smallest, counts), np.repeat(open_side, counts)


def _digest(ends: str) -> str:
    return hashlib.sha256(ends.encode()).hexdigest() if ends else _NO_ENDS


def path_keys(ids: np.ndarray) -> list[bytes]:
    """A key for every node on the path of a conversation, the root first; equal paths have equal keys."""
    keys = [b"root"]
    for turn in ids:
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def shard_parts(sharded: DataFrame) -> DataFrame:
    """The nodes of each partition, and one row with the turns of its first and last conversation."""
    ship_package(sharded.sparkSession)
    struct = _parse_datatype_string(PART)
    schema = to_arrow_schema(struct)

    def batch(columns: dict[str, list | np.ndarray], n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part for part in batches if part.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        lengths = table["n"].to_numpy()
        ids, sizes = (table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("ids", "sizes"))
        shard = Shard(table["conv_id"].to_numpy(), lengths.astype(np.int64), ids.reshape(-1, 2), sizes)
        number = TaskContext.get().partitionId()
        for nodes in shard.nodes():
            n = len(nodes["depth"])
            for start in range(0, n, 10_000):
                some = {name: values[start : start + 10_000] for name, values in nodes.items()}
                some_n = len(some["depth"])
                yield batch({**some, "shard": np.full(some_n, number)}, some_n)
        first, last = shard.turns(0), shard.turns(-1)
        edge = {"first_ids": [shard.ids[first].ravel()], "last_ids": [shard.ids[last].ravel()], "last_sizes": [sizes[last]]}
        yield batch({**edge, "shard": [number]}, 1)

    return sharded.mapInArrow(run, struct)


def edge_corrections(parts: DataFrame) -> DataFrame:
    """What neighbouring shards both counted, as parts of the nodes on both sides of their common edge."""
    edges = parts.where("last_ids is not null")
    # One number per partition: which shard comes next, empty ones left out.
    numbers = sorted(row.shard for row in edges.select("shard").collect())
    following = parts.sparkSession.createDataFrame(list(zip(numbers, numbers[1:], strict=False)), "shard int, next int")
    after = edges.select(F.col("shard").alias("next"), F.col("first_ids").alias("next_ids"))
    pairs = edges.select("shard", "last_ids", "last_sizes").join(following, "shard").join(after, "next")

    def correct(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for part in slices:
            for shard, last, sizes, following in zip(*(part[n] for n in ("shard", "last_ids", "last_sizes", "next_ids")), strict=True):
                one, other = (np.array(ids, np.int64).reshape(-1, 2) for ids in (last, following))
                n = min(len(one), len(other))
                shared = int(np.logical_and.accumulate((one[:n] == other[:n]).all(axis=1)).sum())
                # Texts shared from each depth on; the root has none of its own.
                twice = np.append(np.cumsum(sizes[:shared][::-1])[::-1], 0).astype(np.int64)
                yield {
                    "key": path_keys(one[:shared]),
                    "n_children": [-1] * shared + [0],
                    "n_leaves": [-int(shared == len(one))] * (shared + 1),
                    "saved_tokens": np.append(twice[0], twice[:shared]),
                    "shard": [shard] * (shared + 1),
                }

    return map_slices(pairs, "key binary, n_children long, n_leaves long, saved_tokens long, shard int", correct)


def joined_nodes(parts: DataFrame) -> DataFrame:
    """Nodes that may lie in several shards, put together from their parts in shard order.

    A node has at most two parts a shard. The ids that end at it pass through one
    part after the other, so that a group of any size is digested in bounded memory.
    """
    columns = ["key", "depth", "conv_id", "parent_key", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "shard"]
    counts = columns[4:8]
    opened = parts.where("key is not null").select(columns)
    both = opened.unionByName(edge_corrections(parts), allowMissingColumns=True)

    def join(slices: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        key, node, digest, started = None, {}, None, False

        def whole() -> dict[str, list]:
            return {"key": [key], "ends_sha256": [digest.hexdigest()], **{name: [value] for name, value in node.items()}}

        for part in slices:
            for row in zip(*(part[name] for name in columns), strict=True):
                values = dict(zip(columns, row, strict=True))
                if values["key"] != key:
                    if key is not None:
                        yield whole()
                    key, digest, started = values["key"], hashlib.sha256(), False
                    node = {"depth": None, "conv_id": None, "parent_key": None, **dict.fromkeys(counts, 0)}
                for name in counts:
                    node[name] += values[name] or 0
                if values["conv_id"] is not None:
                    smallest = values["conv_id"] if node["conv_id"] is None else min(node["conv_id"], values["conv_id"])
                    node.update(conv_id=smallest, depth=values["depth"], parent_key=values["parent_key"])
                if values["ends"]:
                    digest.update(("," * started + values["ends"]).encode())
                    started = True
        if key is not None:
            yield whole()

    schema = "key binary, depth long, conv_id long, parent_key binary, " + ", ".join(f"{n} long" for n in counts) + ", ends_sha256 string"
    return map_slices(both.repartition("key").sortWithinPartitions("key", "shard"), schema, join)


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    ``sequences`` has ``conv_id`` and ``turns`` as from :func:`turn_sequences`. A
    node is named by its smallest member ``conv_id`` and its ``depth``.
    ``n_leaves`` and ``saved_tokens`` cover its whole subtree; ``saved_tokens`` are
    the UTF-8 bytes of texts that need not be stored or computed again.
    ``ends_sha256`` covers the ids of members that end there, rising, with commas
    between. No conversations give no nodes.
    """
    ids = F.flatten(F.transform("turns", lambda turn: F.array(turn["one"], turn["two"])))
    rows = stored(
        sequences.select("conv_id", F.size("turns").alias("n"), ids.alias("ids"), F.col("turns.size").alias("sizes")),
        "turn-sequences",
    )
    shards = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // SHARD + 1)
    parts = stored(shard_parts(rows.repartitionByRange(shards, "ids", "conv_id")), "trie-parts")
    joined = stored(joined_nodes(parts), "joined-nodes")
    names = [field.name for field in _parse_datatype_string(NODE)]
    nodes = parts.where("key is null and depth is not null").select(*names, "parent_key").unionByName(
        joined.select("parent_key", F.lit(None).cast("long").alias("parent_conv_id"), *(n for n in names if n != "parent_conv_id"))
    )
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("joined_parent"))
    found = nodes.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "joined_parent"))
    return found.select(names)


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of the ``conversations`` table, whose blocks of five share their openings."""
    return prefix_trie(share_openings(turn_sequences(read_table(spark, tables_dir, "conversations"))))
