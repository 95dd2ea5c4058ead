"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are turned by a learned rotation so that the signs of their components lose as little as
possible, and the signs are their codes. A code is cut into substrings, and each substring has an index
of the vectors by its value. If two codes differ in at most ``r`` of their bits, then in one
of ``m`` substrings they differ in at most ``r / m`` bits: probing every value that close, in every index,
finds all codes within the radius. Those are ranked by the exact cosine.

The radius is learned too: the distance that holds nearly all true neighbours of a sample. Vectors are
searched in tiles. A tile is sent to one task, which indexes it once; the queries, which are fewer, follow in groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapframe.warehouse.storage import freeze

#: Vectors that the rotation and the radius are learned from.
MAX_SAMPLE = 10_000
#: Vectors and queries in a tile.
TILE, QUERY_TILE = 16_384, 1_024
#: Bits of a substring.
PIECE = 8


class BinaryCodes:
    """A learned centre, rotation and search radius."""

    def __init__(self, sample: np.ndarray, k: int, covered: float = 0.98, rounds: int = 30):
        """``covered`` is the share of true neighbours in the sample that the radius holds."""
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.centre = unit.mean(axis=0)
        centred, width = unit - self.centre, unit.shape[1]
        _, axes = np.linalg.eigh(centred.T @ centred)
        turn = np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))[0]
        spread = centred @ axes
        for _ in range(rounds):  # alternate between the best codes and the best rotation towards them
            left, _, right = np.linalg.svd(np.where(spread @ turn >= 0, 1.0, -1.0).T @ spread)
            turn = (left @ right).T
        self.rotation = axes @ turn
        codes = self.encode(unit)
        asked = np.arange(min(len(unit), 500))
        cosine = unit[asked] @ unit.T
        cosine[asked, asked] = -2
        nearest = np.argsort(-cosine, axis=1)[:, : min(k, len(unit) - 1)]
        apart = np.bitwise_count(codes[nearest] ^ codes[asked, None]).sum(axis=2)
        self.radius = int(np.quantile(apart, covered)) if apart.size else codes.shape[1] * PIECE

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """Codes of vectors of length 1, a byte per substring."""
        return np.packbits((unit - self.centre) @ self.rotation >= 0, axis=1)


class CodeIndex:
    """The vectors of a tile, indexed by each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        values = np.arange(2**PIECE + 1)
        self.starts = np.stack([np.searchsorted(c[o], values) for c, o in zip(codes.T, self.order.T)])
        apart = np.bitwise_count(np.arange(2**PIECE)[:, None] ^ np.arange(2**PIECE)).astype(int)
        self.near = [np.argsort(row, kind="stable") for row in apart]
        self.within = np.cumsum(np.bincount(apart[0]))

    def within_radius(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits."""
        pieces = len(code)
        found = np.zeros(len(self.codes), dtype=bool)
        each, more = divmod(radius, pieces)
        for piece, value in enumerate(code):
            # Were all of the first pieces over `each` bits apart and the others over `each - 1`, the sum would pass the radius.
            reach = min(each - (piece > more), PIECE)
            if reach >= 0:
                for near in self.near[value][: self.within[reach]]:
                    found[self.order[self.starts[piece, near] : self.starts[piece, near + 1], piece]] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self.codes[places] ^ code).sum(axis=1) <= radius]


def cosine(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query. Every row is summed alike, so equal vectors tie."""
    dots = (vectors * query).sum(axis=1)
    return dots / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


class Tile:
    """Some of the vectors, indexed."""

    def __init__(self, model: BinaryCodes, ids: np.ndarray, vectors: np.ndarray):
        self.model, self.ids, self.vectors = model, ids, vectors
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.index = CodeIndex(model.encode(self.unit))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """(query, neighbour, cosine) of the ``k`` best of each query, itself left out.

        Where fewer than ``k`` codes lie within the radius, it grows until there are enough.
        """
        asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        for query_id, query, direction, code in zip(query_ids, queries, asked, self.model.encode(asked)):
            radius, others = self.model.radius, len(self.ids) - int((self.ids == query_id).sum())
            while True:
                places = self.index.within_radius(code, radius)
                places = places[self.ids[places] != query_id]
                if len(places) >= min(k, others):
                    break
                radius += 4
            if len(places) > k:  # rounding apart, only these can be among the best
                rough = self.unit[places] @ direction
                places = places[rough >= np.partition(rough, -k)[-k] - 1e-9]
            score = cosine(self.vectors[places], query)
            for i in np.lexsort((self.ids[places], -score))[:k]:
                yield int(query_id), int(self.ids[places[i]]), float(score[i])


def _tiles(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows gathered in tiles of about ``size`` (the tile's number and arrays of ids and vectors), and how many there are."""
    parts = max(1, -(-vectors.count() // size))
    part = F.pmod(F.xxhash64("id", F.lit(name)), F.lit(parts)).cast("int").alias(name)
    gathered = vectors.groupBy(part).agg(F.collect_list(F.struct("id", "vector")).alias("held"))
    return gathered.select(name, F.col("held.id").alias("ids"), F.flatten("held.vector").alias("vectors")), parts


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's id and ``score`` (cosine), ``k`` rows per query.

    ``is_query`` selects the queries by id; every other row is a candidate. Ties go to the smaller id.
    Vectors without a direction, and those whose length is not the most common one, take no part,
    nor do rows with a NULL id. Rows that repeat an id count once.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, id long, score double"
    if width is None:
        found = vectors.sparkSession.createDataFrame([], schema)
    else:
        rows = freeze(rows.filter(F.size("vector") == width["width"]).dropDuplicates(["id"]))
        drawn = rows.orderBy(F.xxhash64("id"), "id").limit(MAX_SAMPLE).select("vector").toPandas()
        model = BinaryCodes(np.stack(drawn["vector"].to_numpy()), k)
        tiles, parts = _tiles(rows.select("id", "vector"), TILE, "tile")
        queries, _ = _tiles(rows.filter("asks").select("id", "vector"), QUERY_TILE, "asked")
        everywhere = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("tile"), "ids", "vectors", F.lit(True).alias("asks"))
        sent = tiles.withColumn("asks", F.lit(False)).unionByName(everywhere).repartitionByRange(parts, "tile").sortWithinPartitions("tile", "asks")

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexed, tile = None, None
            for batch in batches:
                for number, ids, vectors, asks in zip(*(batch.column(c) for c in ("tile", "ids", "vectors", "asks"))):
                    ids, vectors = ids.values.to_numpy(), vectors.values.to_numpy().reshape(len(ids.values), -1)
                    if not asks.as_py():
                        indexed, tile = number, Tile(model, ids, vectors)
                    if asks.as_py() is False or number != indexed:  # a tile may be empty
                        continue
                    best = list(zip(*tile.search(ids, vectors, k))) or [()] * 3
                    arrays = [pa.array(c, t) for c, t in zip(best, (pa.int64(), pa.int64(), pa.float64()))]
                    yield pa.RecordBatch.from_arrays(arrays, names=["query_id", "id", "score"])

        found = sent.mapInArrow(search, schema)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
