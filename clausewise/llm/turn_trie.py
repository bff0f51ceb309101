"""The trie of conversations that start with the same turns.

Equal conversations are one sequence of turns. The sequences are sorted and cut into shards of a bounded number of
turns, so that a shard holds neighbouring prefixes, however many conversations share them. Each shard is a double-array
trie: from the slot of a node, ``BASE`` plus the number of a turn leads to the slot of the child, and ``CHECK`` names its
parent. Only the nodes on a shard's first and last sequence can go on in other shards; their
sums are merged across all shards in one pass that holds a single path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausewise.sources.tables import materialize

#: Bytes of a turn: 12 of the digest of its role and text, 4 of the text's length.
TURN = 16
NOBODY = hashlib.sha256().hexdigest()
NODE = {
    "conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
    "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string", "parent_key": "string", "key": "string",
}
PATH = {
    "sequence": "binary", "members": "array<long>", "least": "array<long>", "children": "array<long>",
    "leaves": "array<long>", "saved": "array<long>", "ends": "array<string>",
}


def _schema(*columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for part in columns for name, kind in part.items())


def pack(parents: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``BASE`` and ``CHECK`` of a trie whose root is in slot 0.

    Node ``i + 1`` is the child of ``parents[i]`` by turn ``turns[i]``; siblings stand together. Nodes with several children are
    placed first, each where the slots of all its children are free; the others fill what is left.
    """
    count = len(parents)
    size = 2 * (count + 1) + int(turns.max(initial=0))
    taken = np.zeros(size, dtype=bool)
    taken[0] = True
    slots = np.zeros(count + 1, np.int64)
    starts = np.flatnonzero(np.diff(parents, prepend=-1))
    numbers = np.diff(np.append(starts, count))
    lowest, end = 1, 1
    for first, number in zip(starts[numbers > 1].tolist(), numbers[numbers > 1].tolist(), strict=True):
        places = turns[first : first + number] - turns[first]
        while taken[lowest]:
            lowest += 1
        tries = lowest + np.flatnonzero(~taken[lowest : lowest + 64])
        fitting = next((t for t in tries.tolist() if t + places[-1] < len(taken) and not taken[t + places].any()), end)
        if fitting + places[-1] >= len(taken):
            taken = np.append(taken, np.zeros(len(taken) + int(places[-1]), dtype=bool))
        taken[fitting + places] = True
        slots[first + 1 : first + 1 + number] = fitting + places
        end = max(end, fitting + int(places[-1]) + 1)
    alone = starts[numbers == 1]
    taken = np.append(taken, np.zeros(len(alone), dtype=bool))
    slots[alone + 1] = np.flatnonzero(~taken)[: len(alone)]
    base, check = np.zeros(int(slots.max()) + 1, np.int64), np.full(int(slots.max()) + 1, -1)
    base[slots[parents]] = slots[1:] - turns
    check[slots[1:]] = slots[parents]
    return base, check


def _prefixes(lengths: np.ndarray, starts: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parent and the last turn of every distinct prefix of the sorted sequences, shorter prefixes first."""
    parents, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    node, active, number = np.zeros(len(lengths), np.int64), np.arange(len(lengths)), 1
    depth = 0
    while len(active := active[lengths[active] > depth]):
        turn, above = turns[starts[active] + depth], node[active]
        new = (np.diff(above, prepend=-1) != 0) | (np.diff(turn, prepend=-1) != 0)
        parents.append(above[new])
        labels.append(turn[new])
        node[active] = number + np.cumsum(new) - 1
        number += int(new.sum())
        depth += 1
    return np.concatenate(parents), np.concatenate(labels)


def traverse(base: np.ndarray, check: np.ndarray, lengths: np.ndarray, starts: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The slot that every turn of every sequence leads to."""
    slots, state, active, depth = np.zeros(len(turns), np.int64), np.zeros(len(lengths), np.int64), np.arange(len(lengths)), 0
    while len(active := active[lengths[active] > depth]):
        at = starts[active] + depth
        reached = base[state[active]] + turns[at]
        if (check[reached] != state[active]).any():
            raise AssertionError("a sequence left its trie")
        state[active] = slots[at] = reached
        depth += 1
    return slots


def _shard(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Finished nodes of one shard, and the sums along its first and last sequence."""
    sequences = rows["sequence"].tolist()
    lengths = np.array([len(s) // TURN for s in sequences], np.int64)
    starts = np.cumsum(lengths) - lengths
    spoken, turns = np.unique(np.frombuffer(b"".join(sequences), f"S{TURN}"), return_inverse=True)
    turns = turns + 1
    letters = np.append(0, np.frombuffer(b"".join(s.ljust(TURN, b"\0") for s in spoken.tolist()), ">u4")[3::4])
    base, check = pack(*_prefixes(lengths, starts, turns))
    slots = traverse(base, check, lengths, starts, turns)

    owner = np.repeat(np.arange(len(rows)), lengths)
    depth, text = np.zeros(len(base), np.int64), np.zeros(len(base), np.int64)
    depth[slots], text[slots] = np.arange(len(slots)) - starts[owner] + 1, letters[turns]
    members, least = np.zeros(len(base), np.int64), np.full(len(base), np.iinfo(np.int64).max)
    number, first = rows["n"].to_numpy(), rows["least"].to_numpy()
    np.add.at(members, slots, number[owner])
    np.minimum.at(least, slots, first[owner])
    members[0], least[0] = number.sum(), first.min()
    last = np.where(lengths > 0, slots[np.minimum(starts + lengths, len(slots)) - 1] if len(slots) else 0, 0)
    ends = np.full(len(base), None, dtype=object)
    ends[last] = rows["ends"].to_numpy()

    paths = [np.append(0, slots[starts[i] : starts[i] + lengths[i]]) for i in sorted({0, len(rows) - 1})]
    shared = np.zeros(len(base), dtype=bool)
    shared[np.concatenate(paths)] = True
    children, leaves, saved = np.zeros((3, len(base)), np.int64)
    nodes = np.flatnonzero(check >= 0)
    nodes = nodes[np.argsort(-depth[nodes], kind="stable")]
    for level in np.split(nodes, np.flatnonzero(np.diff(depth[nodes])) + 1):
        own = level[~shared[level]]
        leaves[own] += children[own] == 0
        saved[own] += (members[own] - 1) * text[own]
        for sums, values in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(sums, check[own], values)

    keys = {int(s): k for i, path in zip(sorted({0, len(rows) - 1}), paths, strict=True) for s, k in zip(path, path_keys(sequences[i]), strict=True)}
    own = nodes[~shared[nodes]]
    above = check[own]
    done = pd.DataFrame({
        "conv_id": least[own], "depth": depth[own],
        "parent_conv_id": pd.array(np.where(shared[above], 0, least[above]), dtype="Int64"),
        "n_convs": members[own], "n_children": children[own], "n_leaves": leaves[own], "saved_tokens": saved[own],
        "ends_sha256": [e or NOBODY for e in ends[own]],
        "parent_key": [keys.get(s) for s in above.tolist()],
    })
    done.loc[shared[above], "parent_conv_id"] = pd.NA
    edges = []
    for i, path in zip(sorted({0, len(rows) - 1}), paths, strict=True):
        parts = [x[path].tolist() for x in (members, least, children, leaves, saved, ends)]
        edges.append((sequences[i], *parts))
        # what both paths share counts in the first only
        members[path] = children[path] = leaves[path] = saved[path] = 0
        ends[path] = None
    if len(done):
        yield done.assign(key=None, **dict.fromkeys(PATH))
    yield pd.DataFrame(edges, columns=list(PATH)).assign(**dict.fromkeys(NODE))


def path_keys(sequence: bytes) -> Iterator[str]:
    """A digest of every prefix of ``sequence``, from the empty one on."""
    digest = hashlib.md5(usedforsecurity=False)
    yield digest.hexdigest()
    for i in range(0, len(sequence), TURN):
        digest.update(sequence[i : i + TURN])
        yield digest.hexdigest()


def _shards(most: int):
    def traversed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, turns = [], 0
        for batch in batches:
            before = (batch["sequence"].str.len() // TURN).cumsum()
            for _, rows in batch.groupby(before // most):
                if turns > most:
                    yield from _shard(pd.concat(held))
                    held, turns = [], 0
                held.append(rows)
                turns += int(rows["sequence"].str.len().sum()) // TURN
        if held:
            yield from _shard(pd.concat(held))

    return traversed


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Finished nodes from the sums of sorted paths; only the nodes of the latest path are held."""
    open_nodes: list[dict] = []
    before = b""

    def close(depth: int) -> Iterator[dict]:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("letters")
            node["ends_sha256"] = node["ends_sha256"] or NOBODY
            if open_nodes:
                above = open_nodes[-1]
                above["n_children"] += 1
                above["n_leaves"] += node["n_leaves"]
                above["saved_tokens"] += node["saved_tokens"]
            yield node

    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            sequence = row.sequence
            common = 0
            while common < min(len(sequence), len(before)) and sequence[common : common + TURN] == before[common : common + TURN]:
                common += TURN
            done += close(common // TURN + 1)
            keys = list(path_keys(sequence))
            for depth in range(len(open_nodes), len(keys)):
                letters = int.from_bytes(sequence[depth * TURN - 4 : depth * TURN], "big") if depth else 0
                above = keys[depth - 1] if depth else None
                open_nodes.append({
                    "conv_id": row.least[depth], "depth": depth, "n_convs": 0, "n_children": 0, "n_leaves": 0,
                    "saved_tokens": 0, "ends_sha256": None, "parent_key": above, "key": keys[depth], "letters": letters,
                })
            for node, n, least, children, leaves, saved, ends in zip(open_nodes, *row[1:], strict=True):
                node["conv_id"] = min(node["conv_id"], least)
                node["n_convs"] += n
                node["n_children"] += children
                node["n_leaves"] += leaves
                node["saved_tokens"] += saved
                node["ends_sha256"] = node["ends_sha256"] or ends
            before = sequence
        if done:
            yield pd.DataFrame(done, columns=list(NODE))
    if open_nodes:
        yield pd.DataFrame(list(close(0)), columns=list(NODE))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of the sorted ids of each sequence, however many there are."""
    latest, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for sequence, ids in batch.groupby("digest", sort=False)["conv_id"]:
            if sequence != latest:
                if latest is not None:
                    done.append((latest, digest.hexdigest()))
                latest, digest = sequence, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
        if done:
            yield pd.DataFrame(done, columns=["digest", "ends"])
    if latest is not None:
        yield pd.DataFrame([(latest, digest.hexdigest())], columns=["digest", "ends"])


def _turn(role: Column, text: Column) -> Column:
    """``TURN`` bytes in hexadecimal that tell a turn from any other."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(F.substring(digest, 1, 2 * TURN - 8), F.lpad(F.hex(F.length(text)), 8, "0"))


def prefix_trie(turns: DataFrame, shard_turns: int = 1 << 18) -> DataFrame:
    """One row per distinct sequence of turns that a conversation starts with, from the empty one on.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``; null roles and texts are empty. A row whose position is null
    is no turn and only says that the conversation exists; rows without ``conv_id`` are left out. Turns with one position
    are ordered by what they say. Per node: ``conv_id``, the least conversation that starts so; ``depth``, the number of turns;
    ``parent_conv_id``; ``n_convs``, ``n_children`` and ``n_leaves`` below it or itself; ``saved_tokens``, the
    characters in its subtree that conversations repeat; ``ends_sha256``, a digest of the ids, in order and joined by commas, of
    the conversations that end here. A table without conversations has no nodes. A shard has about ``shard_turns`` turns, or
    one longer conversation; tasks hold digests of turns, never their texts.
    """
    spoken = F.when(F.col("position").isNotNull(), F.struct("position", _turn(F.col("role"), F.col("text")).alias("turn")))
    held = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list(spoken)).alias("turns"))
    sequence = F.unhex(F.array_join(F.col("turns.turn"), ""))
    held = materialize(held.select("conv_id", sequence.alias("sequence"), F.md5(sequence).alias("digest")), "conversations")
    ends = held.select("digest", "conv_id").repartition("digest").sortWithinPartitions("digest", "conv_id")
    ends = ends.mapInPandas(_digests, "digest string, ends string")
    distinct = held.groupBy("sequence", "digest").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
    distinct = materialize(distinct.join(ends, "digest").drop("digest"), "sequences")
    shards = distinct.repartitionByRange("sequence").sortWithinPartitions("sequence")
    found = materialize(shards.mapInPandas(_shards(shard_turns), _schema(NODE, PATH)), "shards")

    paths = found.filter(F.col("sequence").isNotNull()).select(*PATH).coalesce(1).sortWithinPartitions("sequence")
    upper = materialize(paths.mapInPandas(_merged, _schema(NODE)), "upper-nodes")
    nodes = found.filter(F.col("sequence").isNull()).select(*NODE)
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = nodes.filter(F.col("parent_key").isNotNull()).unionByName(upper).join(parents, "parent_key", "left")
    below = below.withColumn("parent_conv_id", F.col("above"))
    columns = [c for c in NODE if c not in ("parent_key", "key")]
    return nodes.filter(F.col("parent_key").isNull()).select(*columns).unionByName(below.select(*columns))
