"""Link near-duplicate vectors of one label by descent on a neighbour graph.

1. Vectors so close together that all of them are surely linked become one node, which keeps their mean
   direction and how far they reach from it. A node is formed within a slice of sorted vectors, so it is never larger
   than that, however many copies a vector has.
2. Every node keeps a list of neighbours by the Hamming distance of sign codes. The first lists come from slices
   of the nodes in a random order of codes. A list is enlarged while all of it is near enough to be a link.
3. Descent: the neighbours of a node are compared with each other, which improves their lists.
4. The lists are audited: of a sample of nodes, all links are found by brute force. While too many are
   missing, another order and another descent follow.
5. Nodes on each other's lists are linked by the exact cosine. Where the reach of both proves that
   all or no members are linked, no member is looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapframe.llm.components import connected_components
from lapframe.llm.neighbours import usable
from lapframe.warehouse.storage import freeze

#: Neighbours in a list, unless more are near enough to be links.
LIST = 8
#: Vectors or nodes compared at once.
SLICE = 4_096
#: Bits of a node's sign code.
BITS = 256
#: Nodes whose links are found by brute force to measure recall, and the recall that ends the search.
AUDITED, RECALL = 1_000, 0.99
#: Angles that differ by less count as equal.
SLACK = 1e-6

NODE = "kind string, node long, ids array<long>, vectors array<double>, centre array<double>, reach double, code binary"


def close_groups(unit: np.ndarray, widest: float) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Groups of unit vectors within the angle ``widest`` of a centre: places, centre and reach."""
    left = np.arange(len(unit))
    while left.size:
        near = unit[left] @ unit[left[0]] >= math.cos(widest)
        near[0] = True
        members, left = left[near], left[~near]
        leader = unit[members[0]]
        if len(members) == 1:
            yield members, leader, 0.0
            continue
        mean = unit[members].mean(axis=0)
        mean /= np.linalg.norm(mean)
        reach = [float(np.arccos(np.clip(unit[members] @ c, -1, 1).min())) for c in (mean, leader)]
        yield members, *((mean, reach[0]) if reach[0] <= widest else (leader, min(reach[1], widest)))


def sign_codes(unit: np.ndarray) -> np.ndarray:
    """On which side of random planes each vector lies, packed in bytes."""
    planes = np.random.default_rng(11).normal(size=(unit.shape[1], BITS))
    return np.packbits(unit @ planes >= 0, axis=1)


def most_bits_apart(angle: np.ndarray) -> np.ndarray:
    """Bits in which codes of vectors within an angle may differ, with five standard deviations to spare."""
    share = np.clip(angle / np.pi, 0, 0.5)
    return BITS * share + 5 * np.sqrt(BITS * share * (1 - share)) + 1


def _runs(values: pa.Array) -> Iterator[slice]:
    """Slices of equal values of a sorted column, none longer than ``SLICE``."""
    codes = values.dictionary_encode().indices.to_numpy()
    ends = np.flatnonzero(np.append(codes[1:] != codes[:-1], True))[: len(codes)] + 1
    start = 0
    for end in ends.tolist():
        for at in range(start, end, SLICE):
            yield slice(at, min(at + SLICE, end))
        start = end


def _sliced(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Rows sorted across tasks; equal keys may be cut anywhere, for the last one is spread evenly."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _nodes(vectors: DataFrame, angle: float) -> DataFrame:
    """Vectors gathered in nodes whose members are all linked."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for run in _runs(batch.column("kind")):
                ids = batch.column("id").to_numpy()[run]
                held = batch.column("vector").slice(run.start, run.stop - run.start).flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
                held = held / np.abs(held).max(axis=1, keepdims=True)
                unit = held / np.linalg.norm(held, axis=1, keepdims=True)
                found = list(close_groups(unit, angle / 2 - SLACK))
                for (places, centre, reach), code in zip(found, sign_codes(np.stack([c for _, c, _ in found]))):
                    inside = unit[places].ravel() if len(places) > 1 else np.empty(0)
                    rows.append((batch.column("kind")[run.start].as_py(), int(ids[places].min()), ids[places], inside, centre, reach, code.tobytes()))
            names = ["kind", "node", "ids", "vectors", "centre", "reach", "code"]
            lists = pa.list_(pa.float64())
            types = [pa.string(), pa.int64(), pa.list_(pa.int64()), lists, lists, pa.float64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    coarse = F.transform(F.slice("vector", 1, 16), lambda x: x >= 0)
    return _sliced(vectors, "kind", coarse, F.xxhash64("id")).mapInArrow(gather, NODE)


def _compared(codes: np.ndarray, reach: np.ndarray, angle: float, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of rows: places of list entries (row, column), bits apart, and whether the two may be linked."""
    words = codes.view(np.uint64)
    for start in range(0, len(words), 256):
        block = words[start : start + 256]
        apart = np.zeros((len(block), len(words)), dtype=np.int16)
        for word in range(words.shape[1]):
            apart += np.bitwise_count(block[:, word, None] ^ words[None, :, word])
        apart[np.arange(len(block)), np.arange(start, start + len(block))] = BITS + 1
        near = apart <= most_bits_apart(angle + reach[start : start + 256, None] + reach[None, :])
        near &= apart <= BITS
        listed = near.copy()
        if len(words) > 1:
            best = np.argpartition(apart, min(size, len(words) - 1) - 1, axis=1)[:, :size]
            np.put_along_axis(listed, best, True, axis=1)
            listed &= apart <= BITS
        row, column = np.nonzero(listed)
        yield row + start, column, apart[row, column], near[row, column]


EDGE = "node long, other long, apart int, near boolean"


def _edges(rows: Iterator[tuple], ids: np.ndarray) -> pa.RecordBatch:
    a, b, apart, near = (np.concatenate(x) for x in zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(apart.astype(np.int32)), pa.array(near)], names=["node", "other", "apart", "near"])


def _in_order(nodes: DataFrame, angle: float, number: int) -> DataFrame:
    """Neighbours within slices of the ``number``-th random order of codes."""
    picked = np.random.default_rng(number).permutation(BITS // 8)[:4] + 1
    key = F.concat(*(F.substring("code", int(i), 1) for i in picked))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, BITS // 8)
            ids, reach = batch.column("node").to_numpy(), batch.column("reach").to_numpy()
            for run in _runs(batch.column("kind")):
                yield _edges(_compared(codes[run], reach[run], angle, LIST), ids[run])

    sketches = nodes.select("kind", "node", "code", "reach")
    return _sliced(sketches, "kind", key, F.xxhash64("node")).select("kind", "node", "code", "reach").mapInArrow(compare, EDGE)


def _descended(nodes: DataFrame, lists: DataFrame, angle: float) -> DataFrame:
    """Neighbours found by comparing the neighbours of every node with each other, both those it lists and those that list it."""
    ways = lists.select("node", "other", "apart").unionByName(lists.select(F.col("other").alias("node"), F.col("node").alias("other"), "apart"))
    nearest = Window.partitionBy("node").orderBy("apart", F.xxhash64("other"))
    met = ways.distinct().withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= 2 * LIST)
    sketches = nodes.select(F.col("node").alias("other"), "code", "reach")
    groups = met.join(sketches, "other").groupBy("node").agg(F.collect_list(F.struct("other", "code", "reach")).alias("met"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, sizes = batch.column("met"), batch.column("met").value_lengths().to_numpy()
            flat = held.flatten()
            ids, reach = flat.field("other").to_numpy(), flat.field("reach").to_numpy()
            codes = np.frombuffer(b"".join(flat.field("code").to_pylist()), np.uint8).reshape(-1, BITS // 8)
            ends = np.cumsum(sizes)
            found = []
            for start, end in zip(ends - sizes, ends):
                if end - start > 1:
                    found += [(a + start, b + start, *x) for a, b, *x in _compared(codes[start:end], reach[start:end], angle, LIST // 4)]
            if found:
                yield _edges(iter(found), ids)

    return groups.mapInArrow(compare, EDGE)


def _best(edges: DataFrame) -> DataFrame:
    """Each node's list: its nearest neighbours, and all that may be linked."""
    each = edges.groupBy("node", "other").agg(F.min("apart").alias("apart"), F.max("near").alias("near"))
    nearest = Window.partitionBy("node").orderBy("apart", "other")
    return each.withColumn("rank", F.row_number().over(nearest)).filter((F.col("rank") <= LIST) | F.col("near")).drop("rank")


def _missed(nodes: DataFrame, lists: DataFrame, angle: float) -> tuple[float, DataFrame]:
    """Share of a sample's links that the lists have, and those links."""
    sample = nodes.select("kind", "node", "centre", "reach").orderBy(F.xxhash64("node"), "node").limit(AUDITED).toPandas()
    by_kind = {k: (g["node"].to_numpy(), np.stack(g["centre"].to_numpy()), g["reach"].to_numpy()) for k, g in sample.groupby("kind")}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _runs(batch.column("kind")):
                asked, directions, wide = by_kind.get(batch.column("kind")[run.start].as_py(), (None,) * 3)
                if asked is None:
                    continue
                ids, reach = batch.column("node").to_numpy()[run], batch.column("reach").to_numpy()[run]
                centres = batch.column("centre").slice(run.start, len(ids)).flatten().to_numpy().reshape(len(ids), -1)
                apart = np.arccos(np.clip(directions @ centres.T, -1, 1))
                a, b = np.nonzero((apart <= angle + wide[:, None] + reach) & (asked[:, None] != ids))
                yield pa.RecordBatch.from_arrays([pa.array(asked[a]), pa.array(ids[b])], names=["node", "other"])

    links = freeze(nodes.select("kind", "node", "centre", "reach").mapInArrow(compare, "node long, other long"))
    found = lists.filter("near").select(F.explode(F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))))
    total = links.count()
    held = links.join(found.select("col.*").distinct(), ["node", "other"], "left_semi").count()
    return (held / total if total else 1.0), links


def neighbour_lists(nodes: DataFrame, angle: float, recall: float = RECALL) -> DataFrame:
    """``node`` and ``other`` for all pairs of nodes that may be linked, but for a share of at most 1 - ``recall`` in a sample."""
    lists, number = None, 0
    while True:
        fresh = _in_order(nodes, angle, number)
        lists = freeze(_best(fresh if lists is None else lists.unionByName(fresh)))
        lists = freeze(_best(lists.unionByName(_descended(nodes, lists, angle))))
        held, links = _missed(nodes, lists, angle)
        if held >= recall:
            pairs = lists.filter("near").select("node", "other").unionByName(links)
            return pairs.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()
        number += 1


def _member_links(pairs: DataFrame, least: float) -> DataFrame:
    """For pairs of nodes with both nodes' members: the numbers of links of each member that has any."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, other, ids, mine, other_ids, theirs in zip(*(batch.column(c) for c in ("node", "other", "ids", "mine", "other_ids", "theirs"))):
                a, b = ids.values.to_numpy(), other_ids.values.to_numpy()
                x, y = mine.values.to_numpy().reshape(len(a), -1), theirs.values.to_numpy().reshape(len(b), -1)
                of_a, of_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                for start in range(0, len(a), 512):
                    linked = x[start : start + 512] @ y.T >= least
                    of_a[start : start + 512] = linked.sum(axis=1)
                    of_b += linked.sum(axis=0)
                if of_a.any():
                    rows.append((node.as_py(), other.as_py(), np.append(a, b), np.append(of_a, of_b)))
            long = pa.list_(pa.int64())
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), long, long))], names=["node", "other", "ids", "counts"])

    return pairs.mapInArrow(compare, "node long, other long, ids array<long>, counts array<long>")


def link_vectors(
    vectors: DataFrame, least: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """The id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id that links lead to) and ``kept``.

    Two vectors are linked if their labels are equal and their cosine is at least ``least`` (above 0). NULL labels
    and vectors without a direction (NULL, zero, or holding NULL or non-finite components) link with nothing, nor do
    vectors of different lengths. Of rows that repeat an id one counts; rows with a NULL id are left out.
    An empty table gives an empty result. ``kept`` marks one vector of each group.
    """
    angle = math.acos(least)
    narrow = vectors.schema[vector_column].dataType.simpleString() == "array<float>"  # shuffled as they are, and widened where they are compared
    kind = F.concat_ws(":", F.size(vector_column), F.col(label_column).cast("string"))
    rows = vectors.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.when(F.col(label_column).isNotNull() & usable(F.col(vector_column)), kind).alias("kind"),
        (F.col(vector_column) if narrow else F.col(vector_column).cast("array<double>")).alias("vector"),
    ).dropDuplicates(["id"])
    rows = freeze(rows)
    nodes = freeze(_nodes(rows.filter("kind is not null"), angle))

    side = [F.col("centre"), F.col("reach"), F.size("ids").alias("size")]
    mine = nodes.select("node", F.struct(*side).alias("a"))
    theirs = nodes.select(F.col("node").alias("other"), F.struct(*side).alias("b"))
    pairs = neighbour_lists(nodes, angle).join(mine, "node").join(theirs, "other")
    dot = F.aggregate(F.zip_with("a.centre", "b.centre", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart, reach = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), dot))), F.col("a.reach") + F.col("b.reach")
    judged = freeze(
        pairs.select("node", "other", F.col("a.size").alias("size"), F.col("b.size").alias("other_size"), apart.alias("apart"), reach.alias("reach"))
        .filter(F.col("apart") - F.col("reach") <= angle + SLACK)
        .withColumn("all", F.col("apart") + F.col("reach") <= angle - SLACK)
    )
    inside = F.when(F.size("ids") > 1, F.col("vectors")).otherwise(F.col("centre"))
    open_pairs = judged.filter("not all").select("node", "other")
    looked_at = open_pairs.join(nodes.select("node", "ids", inside.alias("mine")), "node").join(
        nodes.select(F.col("node").alias("other"), F.col("ids").alias("other_ids"), inside.alias("theirs")), "other"
    )
    found = freeze(_member_links(looked_at, least))

    proven = judged.filter("all")
    roots = connected_components(reduce(DataFrame.unionByName, [x.select(F.col("node").alias("a"), F.col("other").alias("b")) for x in (proven, found)]))
    more = proven.select("node", F.col("other_size").alias("n")).unionByName(proven.select(F.col("other").alias("node"), F.col("size").alias("n")))
    known = nodes.select("node", "ids").join(more.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(roots, "node", "left")
    in_nodes = known.select(
        F.explode("ids").alias("id"), (F.size("ids") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("root", "node").alias("root")
    )
    single = found.select(F.explode(F.arrays_zip("ids", "counts")).alias("x")).select("x.ids", "x.counts", F.lit(None).cast("long"))
    alone = rows.filter("kind is null").select("id", F.lit(0), "id")
    per_vector = in_nodes.union(single).union(alone).groupBy("id").agg(F.sum("n").alias("n_links"), F.min("root").alias("component_id"))
    return per_vector.select(F.col("id").alias(id_column), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
