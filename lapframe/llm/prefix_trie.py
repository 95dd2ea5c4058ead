"""A trie of conversations by their shared openings, built by union-find over sorted neighbours.

Every prefix of a conversation has a name, and a conversation is the list of its prefixes' names. In sorted order,
conversations with a common opening stand together, and the trie follows from how many names neighbours share.
Those edges are taken in descending depth. Each joins two components, and the joined component is the node at that
depth; between two unions a component is a chain of nodes that are all its own.

Sorted conversations are processed in chunks, each a forest of its own. A node whose members go on in the next
chunk is open: it appears once in every chunk, and the parts are merged by name. Long conversations are cut into
stretches, each a list of names that begins with the last one of the stretch before. So no task
holds more than a chunk of short lists, however long a conversation is or how many are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapframe.llm.common import broadcast_if_small
from lapframe.warehouse.storage import freeze

#: Turns in a stretch, and bytes of a prefix's name. The empty prefix is named by zeros.
STRETCH, NAME = 64, 16


def turn_hashes(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, two hashes of the role and text (``a``, ``b``) and ``chars`` of every turn; NULL is read as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.length(role), role, text).alias("a"),
        F.xxhash64(text, role, F.lit(1)).alias("b"),
        F.length(text).alias("chars"),
    )


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``depth``: 1 for a conversation's first one in order of ``turn`` (NULL first), and so on.

    Turns are sorted across tasks. One row per task tells how many turns of its first conversation stand in earlier tasks.
    """
    in_order = freeze(turns.orderBy("conv_id", F.asc_nulls_first("turn"), "a", "b"))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        n = 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            if len(ids):
                first = int(ids[0]) if first is None else first
                n = int((ids == ids[-1]).sum()) + (n if ids[-1] == last else 0)
                last = int(ids[-1])
        if first is not None:
            columns = ([TaskContext.get().partitionId()], [first], [last], [n])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "first", "last", "n"])

    before, held = {}, (None, 0)
    for part in sorted(in_order.select("conv_id").mapInArrow(ends, "part long, first long, last long, n long").collect()):
        before[part["part"]] = held[1] if part["first"] == held[0] else 0
        held = (part["last"], part["n"] + (held[1] if part["first"] == part["last"] == held[0] else 0))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n = None, before.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            ids = batch.column("conv_id").to_numpy()
            if len(ids):
                starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
                depth = np.arange(1, len(ids) + 1) - np.repeat(starts, np.diff(starts, append=len(ids)))
                if last is None or last == ids[0]:
                    depth[: starts[1] if len(starts) > 1 else None] += n
                last, n = ids[-1], int(depth[-1])
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "a", "b", "chars")), pa.array(depth)], names=["conv_id", "a", "b", "chars", "depth"])

    return in_order.mapInArrow(number, "conv_id long, a long, b long, chars int, depth long")


def _stretches(turns: DataFrame, conversations: DataFrame, stretch: int) -> DataFrame:
    """Per conversation and stretch: the names of its prefixes, the turns' lengths, and whether the conversation goes on."""
    number = F.floor((F.col("depth") - 1) / stretch)
    turn = F.struct("depth", F.xxhash64("depth", "a").alias("a"), F.xxhash64("b", "depth").alias("b"), "chars")
    own = turns.select("conv_id", number.alias("stretch"), turn.alias("turn"))
    # The first turn of a stretch also tells the one before that it goes on.
    tells = own.filter((F.col("stretch") > 0) & (F.col("turn.depth") % stretch == 1 % stretch)).select("conv_id", F.col("stretch") - 1, F.lit(None))
    empty = conversations.select("conv_id", F.lit(0), F.lit(None))
    gathered = freeze(
        own.withColumn("more", F.lit(False)).union(tells.withColumn("more", F.lit(True))).union(empty.withColumn("more", F.lit(False)))
        .groupBy("conv_id", "stretch")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.bit_xor("turn.a").alias("a"), F.bit_xor("turn.b").alias("b"), F.max("more").alias("more"))
    )
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    long = broadcast_if_small(gathered.filter("stretch > 0").select("conv_id").distinct())
    before = gathered.select("conv_id", "stretch", "a", "b").join(long, "conv_id").select(
        "conv_id", "stretch", F.bit_xor("a").over(earlier).alias("before_a"), F.bit_xor("b").over(earlier).alias("before_b")
    )
    joined = gathered.select("conv_id", "stretch", "turns", "more").join(broadcast_if_small(before.filter("stretch > 0")), ["conv_id", "stretch"], "left")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, chars = [], []
            for turns, *before in zip(*(batch.column(c) for c in ("turns", "before_a", "before_b"))):
                halves = [np.append(x.as_py() or 0, turns.values.field(c).to_numpy()) for x, c in zip(before, "ab")]
                names.append(np.stack([np.bitwise_xor.accumulate(h) for h in halves], axis=1).astype("<i8").tobytes())
                chars.append(np.append(0, turns.values.field("chars").to_numpy()))
            columns = [batch.column("conv_id"), batch.column("stretch"), pa.array(names, pa.binary()), pa.array(chars, pa.list_(pa.int64())), batch.column("more")]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "stretch", "names", "chars", "more"])

    return joined.mapInArrow(name, "conv_id long, stretch long, names binary, chars array<long>, more boolean")


def names_shared(one: bytes | None, other: bytes | None) -> int:
    """How many names two lists have in common from the start."""
    if one is None or other is None:
        return 0
    n, size = 0, min(len(one), len(other))
    while n < size and one[n : n + NAME] == other[n : n + NAME]:
        n += NAME
    return n // NAME


NODE = (
    "name binary, conv_id long, depth long, parent binary, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, open boolean"
)


def forest(rows: list[tuple], before: bytes | None, after: bytes | None, stretch: int) -> Iterator[tuple]:
    """Nodes of a chunk of sorted, different lists, as ``NODE`` has them.

    A row has the names, lengths, stretch number, whether its conversations go on, their number and the smallest of them.
    ``before`` and ``after`` are the neighbouring lists of other chunks. What a node counts
    once, such as its being a child, is counted in the chunk where the node begins.
    """
    names = [r[0] for r in rows]
    size = len(rows)
    shared = [names_shared(a, b) for a, b in zip([before, *names], [*names, after])]
    root, first, last = list(range(size)), list(range(size)), list(range(size))
    depth = [len(x) // NAME for x in names]
    n, owner = [r[4] for r in rows], [r[5] for r in rows]
    children = [0] * size
    leaves = [int(shared[i + 1] < depth[i] and not rows[i][3]) for i in range(size)]
    saved = [0] * size
    found, owners = [], {}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def climb(i: int, top: int) -> None:
        """Emit a component's nodes down to those of the first ``top`` names."""
        _, chars, number, more, *_ = rows[i]
        for at in range(depth[i] - 1, top - 1, -1):
            begun = first[i] == 0 and at < shared[0]
            is_open = begun or (last[i] == size - 1 and at < shared[-1]) or (number > 0 and at == 0) or (at == stretch)
            name = names[i][NAME * at : NAME * (at + 1)]
            if number and not at:  # the node itself belongs to the stretch before, which only lacks its children and what they sum up to
                found.append((name, None, number * stretch, None, 0, children[i], leaves[i], saved[i], True))
                continue
            saved[i] += int(chars[at]) * (n[i] - (not begun))
            parent = names[i][NAME * (at - 1) : NAME * at] if at else None
            found.append((name, owner[i], number * stretch + at, parent, n[i], children[i], leaves[i], saved[i], is_open))
            if not is_open:
                owners[name] = owner[i]
            children[i] = int(not begun)
        depth[i] = top

    for edge in sorted(range(1, size), key=lambda e: -shared[e]):
        one, other = find(edge - 1), find(edge)
        climb(one, shared[edge])
        climb(other, shared[edge])
        root[other], last[one] = one, last[other]
        n[one] += n[other]
        owner[one] = min(owner[one], owner[other])
        for total in (children, leaves, saved):
            total[one] += total[other]
    if size:
        climb(find(0), 0)
    for name, conv, deep, parent, *counts in found:
        known = owners.get(parent)
        yield name, conv, deep, None if known is not None else parent, known, *counts


def _nodes(lists: DataFrame, stretch: int) -> DataFrame:
    """Nodes of all chunks; open ones come in parts."""
    distinct = lists.groupBy("names", "chars", "stretch").agg(F.max("more").alias("more"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    in_order = freeze(distinct.orderBy("names"))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch.column(0)[0] if first is None else first
                last = batch.column(0)[-1]
        if first is not None:
            columns = [[TaskContext.get().partitionId()], [first.as_py()], [last.as_py()]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "first", "last"])

    parts = sorted(in_order.select("names").mapInArrow(ends, "part long, first binary, last binary").collect())
    before = {b["part"]: bytes(a["last"]) for a, b in zip(parts, parts[1:])}
    after = {a["part"]: bytes(b["first"]) for a, b in zip(parts, parts[1:])}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        previous, held = before.get(part), None

        def packed(found: list[tuple]) -> pa.RecordBatch:
            kinds = {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
            schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in NODE.split(", "))])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], names=schema.names)

        for batch in batches:
            found = []
            # Each tree is a chunk; it ends where the next one's first list is known.
            for tree in _trees(list(zip(*(batch.column(c).to_pylist() for c in ("names", "chars", "stretch", "more", "n", "conv_id"))))):
                if held:
                    found += forest(held, previous, tree[0][0], stretch)
                    previous = held[-1][0]
                held = tree
            if found:
                yield packed(found)
        if held:
            yield packed(list(forest(held, previous, after.get(part), stretch)))

    return in_order.mapInArrow(build, NODE)


def _trees(chunk: list[tuple]) -> Iterator[list[tuple]]:
    """Runs of lists that begin with the same name."""
    start = 0
    for end in range(1, len(chunk) + 1):
        if end == len(chunk) or chunk[end][0][:NAME] != chunk[start][0][:NAME]:
            yield chunk[start:end]
            start = end


def _ends(lists: DataFrame) -> DataFrame:
    """Per prefix that is a whole conversation, the SHA-256 of those conversations' ids; they are streamed, not held."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        def row(name: bytes, state) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([state.hexdigest()])], names=["name", "ends_sha256"])

        current, state = None, None
        for batch in batches:
            for name, conv in zip(batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()):
                if name == current:
                    state.update(f",{conv}".encode())
                    continue
                if current is not None:
                    yield row(current, state)
                current, state = name, sha256(str(conv).encode())
        if current is not None:
            yield row(current, state)

    last = lists.filter("not more").select(F.substring("names", -NAME, NAME).alias("name"), "conv_id")
    return last.repartition("name").sortWithinPartitions("name", "conv_id").mapInArrow(digest, "name binary, ends_sha256 string")


def _deeper_sums(lists: DataFrame, tops: DataFrame, stretch: int) -> DataFrame:
    """What stretches add to the ``n_leaves`` and ``saved_tokens`` of nodes in the stretches before them.

    ``tops`` has the sums of every tree that hangs below a stretch, and the smallest conversation through it. That
    conversation's earlier prefixes are just the nodes that lack the sums.
    """
    owned = lists.join(broadcast_if_small(tops.select("conv_id").distinct()), "conv_id").select("conv_id", "stretch", "names")
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    below = owned.join(tops, ["conv_id", "stretch"], "left").select(
        "stretch", "names", *(F.sum(F.coalesce(c, F.lit(0))).over(later).alias(c) for c in ("n_leaves", "saved_tokens"))
    )
    # Except in the first stretch, the first name belongs to the stretch before.
    at = F.explode(F.sequence(F.when(F.col("stretch") > 0, 1).otherwise(0), F.floor(F.length("names") / NAME).cast("int") - 1))
    each = below.filter((F.col("stretch") == 0) | (F.length("names") > NAME)).select("names", at.alias("at"), "n_leaves", "saved_tokens")
    name = F.substr("names", F.col("at") * NAME + 1, F.lit(NAME)).alias("name")
    return each.select(name, "n_leaves", "saved_tokens").groupBy("name").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per node: a different sequence of the first turns of a conversation.

    ``turns`` is as ``numbered_turns`` returns it; ``conversations`` has every ``conv_id``, also of conversations without turns. Columns:
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``, NULL for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (characters that members after
    the first repeat, in the subtree) and ``ends_sha256`` (digest of the comma-joined ids of conversations that end here).
    """
    lists = freeze(_stretches(turns, conversations.select("conv_id").distinct(), stretch))
    nodes = freeze(_nodes(lists, stretch))
    parts = nodes.filter("open").groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children")),
        *(F.sum(F.when(F.col("n_convs") > 0, F.col(c))).alias(c) for c in ("n_leaves", "saved_tokens")),
        *(F.sum(F.when(F.col("n_convs") == 0, F.col(c))).alias(f"below_{c}") for c in ("n_leaves", "saved_tokens")),
    )
    merged = freeze(parts)
    tops = merged.filter("below_n_leaves is not null").select(
        "conv_id", (F.col("depth") / stretch - 1).cast("long").alias("stretch"), F.col("below_n_leaves").alias("n_leaves"), F.col("below_saved_tokens").alias("saved_tokens")
    )
    columns = ["name", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = nodes.filter("not open").select(*columns).unionByName(merged.select(*columns))
    parents = broadcast_if_small(merged.select(F.col("name").alias("parent"), F.col("conv_id").alias("owner")))
    sums, none = _deeper_sums(lists, tops, stretch), F.lit(0)
    return (
        whole.join(parents, "parent", "left").join(_ends(lists), "name", "left").join(sums, "name", "left").select(
            "conv_id", "depth", F.coalesce("parent_conv_id", "owner").alias("parent_conv_id"), "n_convs", "n_children",
            (F.col("n_leaves") + F.coalesce("more_leaves", none)).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", none)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def conversation_trie(conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``prefix_trie`` of a table with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by number, NULL first, and turns of one number by their content. A repeated row is a turn of its own.
    NULL roles and texts are empty, and rows with a NULL ``conv_id`` are left out. An empty table gives an empty result.
    """
    turns = turn_hashes(conversations)
    return prefix_trie(numbered_turns(turns), turns.select("conv_id"), stretch)
