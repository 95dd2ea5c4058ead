"""Ranked lexical search over bit-sliced Bloom signatures.

Documents of like size are gathered in blocks. A block's signature is a bit matrix with a column per document;
a term sets a few rows of its documents' columns, so the rows of a term, taken together, show every document that
has it and a few that don't. Terms also set rows for occurring at least 2, 3 and 5 times.

For a query, the weighted sum of such rows gives every document an upper bound of its score at once. The
documents with the highest bounds are scored exactly; the k-th best of them is a score that any
result must reach. All documents whose bound reaches it are then scored exactly too, so
nothing is left out, and no other text is looked at.

A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``, with N documents that have terms and df that have this one.
It counts ``10^9 tf div (1000 tf + 8 m)`` times, with tf occurrences in a document and ``m = 25 + 75 n N div L``, where the
document has n terms and all have L. Apart from the logarithm these are whole numbers, so equal scores are equal everywhere.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapframe.llm.common import broadcast_if_small, text_of
from lapframe.warehouse.storage import freeze

#: Occurrences that set rows of their own, and the most occurrences below the next of them.
LEVELS, MOST = np.array([1, 2, 3, 5]), np.array([1, 2, 4, 1 << 40])
#: Rows that a term sets, and rows of a block per term of its largest document.
SET, ROWS_PER_TERM = 3, 6
#: Bits of a block's matrix, documents in a block, and queries that are bounded at once.
BLOCK_BITS, BLOCK, QUERIES = 1 << 24, 1_024, 1_024
#: Hashes of terms that a task remembers.
REMEMBERED = 1 << 20
#: Digits and ASCII letters, the latter in lower case, and all bytes of other characters; the rest are spaces.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """Terms of a text in order: runs of digits, letters and other characters outside ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_TERMS).split()


class _Hashes(dict):
    """XXH64 of terms, remembered."""

    def __missing__(self, term: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > REMEMBERED:
            self.clear()
        self[term] = value = xxh64_intdigest(term)
        return value


def rows_set(hashes: np.ndarray, level: np.ndarray | int, rows: int) -> np.ndarray:
    """The ``SET`` rows of each term at a level."""
    spread = (hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    high, low = spread >> np.uint64(32), spread & np.uint64(0xFFFFFFFF)
    steps = np.arange(SET, dtype=np.uint64)
    return ((high[..., None] + steps * (low[..., None] | np.uint64(1))) % np.uint64(rows)).astype(np.int64)


def signature(found: list[tuple[np.ndarray, np.ndarray]], rows: int) -> np.ndarray:
    """Bit matrix of documents given as hashes and counts of their terms; eight documents to a byte."""
    bits = np.zeros((rows, -(-len(found) // 8) * 8), dtype=np.uint8)
    column = np.repeat(np.arange(len(found)), [len(h) for h, _ in found])
    hashes, counts = (np.concatenate(x) for x in zip(*found))
    for level, least in enumerate(LEVELS):
        often = counts >= least
        bits[rows_set(hashes[often], level, rows), column[often, None]] = 1
    return np.packbits(bits, axis=1)


INDEX = "ids array<long>, sizes array<long>, n_rows int, slices binary, counts array<long>"


def index_documents(documents: DataFrame, counted: list[bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Blocks with the ``ids`` and ``sizes`` (numbers of terms) of documents and their signature.

    One more row per task has ``counts``: how many of its documents have each of the terms ``counted``.
    Documents without terms are left out.
    """
    place = {term: i for i, term in enumerate(counted)}

    def block(held: list[tuple]) -> tuple:
        ids, sizes, found, entries = zip(*held)
        rows = max(64, ROWS_PER_TERM * max(entries))
        return ids, sizes, rows, signature(list(found), rows).tobytes(), None

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long = pa.list_(pa.int64())

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, (long, long, pa.int32(), pa.binary(), long))]
            return pa.RecordBatch.from_arrays(arrays, names=["ids", "sizes", "n_rows", "slices", "counts"])

        hashes, having = _Hashes(), np.zeros(len(place), dtype=np.int64)
        for batch in batches:
            held = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = Counter(terms_of(text.as_py()))
                if terms:
                    counts = np.fromiter(terms.values(), np.int64, len(terms))
                    found = np.fromiter(map(hashes.__getitem__, terms), np.uint64, len(terms))
                    held.append((doc, int(counts.sum()), (found, counts), int((counts[:, None] >= LEVELS).sum())))
                    having[[place[t] for t in terms.keys() & place.keys()]] += 1
            held.sort(key=lambda x: x[3])
            start = 0
            for end in range(1, len(held) + 1):
                size = end - start
                if end == len(held) or size == BLOCK or (size + 1) * ROWS_PER_TERM * held[end][3] > BLOCK_BITS:
                    yield packed([block(held[start:end])])
                    start = end
        yield packed([(None, None, None, None, having)])

    read = documents.filter(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    return read.mapInArrow(build, INDEX)


def occurrence_score(tf: np.ndarray | int, weight_of_length: np.ndarray | int) -> np.ndarray | int:
    """How often a term's weight counts, for whole numbers or arrays of them."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * weight_of_length)


class Scorer:
    """Statistics of the documents, and the queries as terms with weights."""

    def __init__(self, n_documents: int, n_terms: int, having: dict[bytes, int], queries: dict[int, list[bytes]]):
        self.n, self.length = n_documents, max(n_terms, 1)
        self.weight = {t: math.floor(1000 * math.log((2 * self.n + 2) / (2 * df + 1))) for t, df in having.items()}
        self.queries = {q: Counter(terms) for q, terms in queries.items()}

    def length_weight(self, size: int) -> int:
        return 25 + 75 * size * self.n // self.length

    def score(self, query: int, terms: Counter, size: int) -> int:
        """Exact score of a document with ``size`` terms."""
        m = self.length_weight(size)
        return sum(n * self.weight[t] * occurrence_score(terms[t], m) for t, n in self.queries[query].items() if t in terms)

    def bounds(self, queries: list[int], sizes: list[int], n_rows: int, slices: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, upper bounds of the scores of a block's documents."""
        matrix = np.frombuffer(slices, np.uint8).reshape(n_rows, -1)
        terms = sorted(set().union(*(self.queries[q] for q in queries)))
        if not terms:
            return
        place = {t: i for i, t in enumerate(terms)}
        known = _Hashes()
        hashes = np.array([known[t] for t in terms], dtype=np.uint64)
        m = np.array([self.length_weight(n) for n in sizes], dtype=np.int64)
        shown, steps, before = [], [], 0
        for level, most in enumerate(MOST):
            bits = np.bitwise_and.reduce(matrix[rows_set(hashes, level, n_rows)], axis=1)
            # A term that occurs five times also occurs twice: rows of all lower levels must agree.
            bits = bits & shown[-1] if shown else bits
            shown.append(bits)
            reached = np.minimum(occurrence_score(min(int(most), 1_000_000), m), 1_000_000) + (level == len(MOST) - 1)
            steps.append(reached - before)
            before = reached
        shown = [np.unpackbits(bits, axis=1, count=len(sizes)) for bits in shown]
        for query in queries:
            at = [place[t] for t in self.queries[query]]
            weights = np.array([n * self.weight[t] for t, n in self.queries[query].items()], dtype=np.float64)
            yield query, sum((weights @ bits[at]) * step for bits, step in zip(shown, steps))


def _highest_bounds(index: DataFrame, scorer: Scorer, queries: list[int], k: int, least: dict[int, int] | None = None) -> DataFrame:
    """``query``, ``id`` and ``bound`` of each block's ``k`` documents with the highest bounds, or of all that reach ``least``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, n_rows, slices in zip(*(batch.column(c) for c in ("ids", "sizes", "n_rows", "slices"))):
                ids, found = ids.values.to_numpy(), []
                for query, bound in scorer.bounds(queries, sizes.as_py(), n_rows.as_py(), slices.as_py()):
                    if least is None:
                        places = np.argpartition(-bound, min(k, len(bound)) - 1)[:k]
                    else:
                        places = np.flatnonzero(bound >= least[query])
                    places = places[bound[places] > 0]
                    found.append((np.full(len(places), query), ids[places], bound[places]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query", "id", "bound"])

    return index.filter("ids is not null").select("ids", "sizes", "n_rows", "slices").mapInArrow(search, "query long, id long, bound double")


def _scored(texts: DataFrame, wanted: DataFrame, scorer: Scorer) -> DataFrame:
    """Exact scores above 0 of the pairs ``query`` and ``id``; only texts of these documents are read."""
    asked = broadcast_if_small(wanted.groupBy("id").agg(F.collect_set("query").alias("queries")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, queries in zip(*(batch.column(c) for c in ("id", "text", "queries"))):
                terms = Counter(terms_of(text.as_py()))
                size = terms.total()
                rows += [(q, doc.as_py(), scorer.score(q, terms, size)) for q in queries.as_py()]
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "id", "score"])

    return texts.join(asked, "id").select("id", "text", "queries").mapInArrow(score, "query long, id long, score long").filter("score > 0")


def search(
    documents: DataFrame, queries: DataFrame, k: int = 10,
    id_column: str = "doc_id", text_column: str = "text", query_column: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The query's id, ``rank`` (from 1), the document's id and ``score`` of the ``k`` best documents with a score above 0.

    Equal scores go to the smaller id. Texts without terms, NULL ones included, are neither found nor counted; rows
    with a NULL id take no part, and rows that repeat an id are documents of their own. Queries are whole texts, and
    a repeated term counts as often as it stands there; of rows that repeat a query's id, the greatest text counts. The
    queries' texts pass through the driver and are bounded in groups of ``QUERIES``; documents never do.
    """
    spark = documents.sparkSession
    asked = queries.filter(F.col(query_column).isNotNull()).groupBy(F.col(query_column).cast("long").alias("query"))
    asked = {r["query"]: terms_of(r["text"]) for r in asked.agg(F.max(text_of(query_text)).alias("text")).collect()}
    words = sorted(set().union(*asked.values()))
    index = freeze(index_documents(documents, words, id_column, text_column))
    n, length = index.filter("ids is not null").agg(F.sum(F.size("ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda s, x: s + x))).first()
    having = dict.fromkeys(words, 0)
    for r in index.select(F.posexplode("counts").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect():
        having[words[r["at"]]] = r["n"]
    scorer = Scorer(n or 0, length or 0, having, asked)

    texts = documents.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = spark.createDataFrame([], "query long, id long, score long, rank int")
    numbers = sorted(asked)
    for start in range(0, len(numbers), QUERIES):
        group = numbers[start : start + QUERIES]
        highest = Window.partitionBy("query").orderBy(F.desc("bound"), "id")
        first = _highest_bounds(index, scorer, group, 2 * k).withColumn("rank", F.row_number().over(highest)).filter(F.col("rank") <= 2 * k)
        ranked = _scored(texts, first, scorer).withColumn("rank", F.row_number().over(best))
        least = dict.fromkeys(group, 1) | {r["query"]: r["score"] for r in ranked.filter(F.col("rank") == k).collect()}
        possible = _highest_bounds(index, scorer, group, k, least)
        ranked = _scored(texts, possible, scorer).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        found = found.unionByName(ranked)
    return found.select(F.col("query").alias(query_column), "rank", F.col("id").alias(id_column), "score")
