"""Link near-duplicate documents whose SimHash fingerprints differ in few bits.

A fingerprint has a bit set if more than half of the hashes of the text's word shingles have
it. All pairs of different fingerprints are compared exactly, in tiles: arrays of
fingerprints with the same population count. Two fingerprints whose population counts differ
by more than the radius cannot be within it, so such pairs of tiles are never formed. Within a
pair of tiles numpy compares by exclusive-or and bit counts.

A pair of tiles returns links that connect what it found connected, at most one per fingerprint,
and not all pairs. Documents with equal fingerprints are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.llm.common import text_of
from lapframe.llm.components import connected_components
from lapframe.warehouse.storage import freeze

#: Fingerprints in a tile.
TILE = 16_384
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
_SPACES = {c: " " for c in range(9, 14)}


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a text from the XXH64 of its word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = [w for w in text.translate(_LOWER | _SPACES).split(" ") if w]
    if not words:
        return 0
    joined = " ".join(words).encode("utf-8", "surrogatepass")
    if len(words) <= shingle:
        return xxh64_intdigest(joined, seed)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][shingle - 1 :]
    counts, n = np.zeros(64, dtype=np.int64), len(ends)
    for i in range(0, n, 65_536):  # bounded memory for very long texts
        hashes = [xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[i : i + 65_536], ends[i : i + 65_536])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(
    documents: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id and ``fingerprint`` (a signed 64-bit integer with the same bits) of every row."""
    id_type = documents.schema[id_column].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    read = documents.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    return read.mapInArrow(measure, f"id {id_type}, fingerprint bigint").withColumnRenamed("id", id_column)


def _tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles that connect everything within the radius, or within one tile if they are the same.

    Each fingerprint keeps a representative; a row of comparisons joins the representatives of all that it is near.
    """
    same = a is b
    both = a if same else np.concatenate([a, b])
    root = np.arange(len(both))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for start in range(0, len(a), 64):
        rows = a[start : start + 64, None]
        near_row, near = np.nonzero(np.bitwise_count(rows ^ b[None, :]) <= radius)
        for i, j in zip((near_row + start).tolist(), near.tolist()):
            if not same or i < j:
                x, y = find(i), find(j if same else j + len(a))
                if x != y:
                    root[max(x, y)] = min(x, y)
                    links.append((i, j if same else j + len(a)))
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return both[pairs[:, 0]], both[pairs[:, 1]]


def near_fingerprints(distinct: DataFrame, radius: int = 4, tile: int = TILE) -> DataFrame:
    """Links (``a``, ``b``) that connect all different fingerprints within ``radius`` bits, directly or in steps.

    ``distinct`` has one row per ``fingerprint``. Tiles are cut by population count and then by a hash, so
    their number per count, at most 65 numbers, is all that reaches the driver.
    """
    weighed = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    held = {r["ones"]: -(-r["n"] // tile) for r in weighed.groupBy("ones").agg(F.count("*").alias("n")).collect()}
    if not held:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    parts = F.create_map(*(F.lit(x) for item in held.items() for x in item))
    tiles = freeze(
        weighed.withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts[F.col("ones")]))
        .groupBy("ones", "part")
        .agg(F.collect_list("fingerprint").alias("held"))
    )
    # A pair of tiles is named by its lower and its upper tile; each tile goes to all pairs that it is part of.
    numbers = F.sequence(F.greatest(F.col("ones") - radius, F.lit(0)), F.least(F.col("ones") + radius, F.lit(64)))
    partners = F.flatten(
        F.transform(
            F.filter(numbers, lambda n: parts[n].isNotNull()),
            lambda n: F.transform(F.sequence(F.lit(0), parts[n] - 1), lambda p: F.struct(n.alias("ones"), p.cast("long").alias("part"))),
        )
    )
    me = F.struct("ones", F.col("part").cast("long").alias("part"))
    sent = tiles.select("held", me.alias("me"), F.explode(partners).alias("other")).select(
        F.least("me", "other").alias("low"), F.greatest("me", "other").alias("high"), (F.col("me") <= F.col("other")).alias("first"), "held"
    )
    lows = sent.filter("first").select("low", "high", F.col("held").alias("a"))
    highs = sent.filter(~F.col("first") | (F.col("low") == F.col("high"))).select("low", "high", F.col("held").alias("b"))
    pairs = lows.join(highs, ["low", "high"]).select((F.col("low") == F.col("high")).alias("same"), "a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, a, b in zip(*batch.columns):
                a = a.values.to_numpy().view(np.uint64)
                b = a if same.as_py() else b.values.to_numpy().view(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in _tile_links(a, b, radius)], names=["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame, shingle: int = 4, radius: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id, ``fingerprint`` and ``component_id`` (smallest id that links lead to) of every row.

    Texts without words, NULL ones included, have fingerprint 0 and link like any other. Repeated rows and rows
    with a NULL id take part; a component with NULL ids alone has a NULL id. An empty table gives an empty result.
    """
    marked = freeze(fingerprints(documents, shingle, id_column, text_column))
    nodes = freeze(marked.groupBy("fingerprint").agg(F.min(id_column).alias("least_id")))
    roots = connected_components(near_fingerprints(nodes, radius))
    grouped = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    known = grouped.join(ids, "root").select("fingerprint", "component_id")
    return marked.join(known, "fingerprint").select(id_column, "fingerprint", "component_id")


def keep_one_of_each(
    documents: DataFrame, shingle: int = 4, radius: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    A NULL id counts as larger than any other. Of rows that repeat an id, and of rows without one, the text's hash
    decides; of rows with the same id and text one stays.
    """
    key = F.struct(F.col(id_column).isNull().alias("unknown"), F.col(id_column).alias("id"), F.xxhash64(text_of(text_column)).alias("hash"))
    keyed = documents.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_column).alias("text"))
    groups = near_duplicates(keyed, shingle, radius, "key", "text").groupBy("key").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    groups = freeze(groups.filter((F.col("key") != F.col("first")) | (F.col("n") > 1)))
    kept = keyed.join(groups.select("key"), "key", "left_anti").select("row")
    repeated = groups.filter(F.col("key") == F.col("first")).select("key")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row")).select("row"))
    return kept.select("row.*")
