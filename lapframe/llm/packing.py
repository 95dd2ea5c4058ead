"""Pack tokenised documents into as few sequences of a fixed length as possible.

Packing looks only at lengths, and there are at most ``capacity`` different ones. So the
instance is solved on the counts per length, however many documents there are:

1. Dominance reduction: for the longest length left, a set of one or two pieces that no
   other choice can beat is fixed as often as the counts allow (it fills the sequence
   exactly, or it is the best that can still go with that piece).
2. What is left is packed best-fit: longest first, each into the fullest sequence
   that has room.

The answer is a list of runs ("pieces 40 to 90 of length 700 start sequences 1000 to
1050"). Each piece finds its sequence from its rank among the pieces of its
length, which Spark counts without gathering a length in one task.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapframe.llm.common import broadcast_if_small, text_of, with_columns_last
from lapframe.warehouse.storage import freeze

#: How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder's time grows with the square of an unbroken run's length.
_LONG_RUNS = re.compile(r"\S{2000}"), re.compile(r"\s{2000}")


class TextIds:
    """Token ids of texts by a byte-level BPE file of the ``tokenizers`` library.

    Texts are encoded by ``tiktoken`` with the vocabulary of that file, which gives the same ids about
    eight times as fast. Texts with very long unbroken runs go to ``tokenizers`` itself.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(tokenizer_file)
        special = {t.content: i for i, t in self.exact.get_added_tokens_decoder().items()}
        # Vocabularies spell bytes as characters: printable ones as themselves, the others from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in self.exact.get_vocab(False).items() if t not in special}
        self.fast = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        if len(text) >= 2000 and any(run.search(text) for run in _LONG_RUNS):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self.fast.encode_to_numpy(text, allowed_special="all")


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: bool = False,
) -> DataFrame:
    """Token ids of each document, ended by ``end_id`` and cut into pieces of at most ``capacity``.

    Only a longer document is cut, and only its first piece may be shorter. Columns: the id,
    ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` (array of int), or with
    ``digest`` the CRC-32 of the ids as little-endian 32-bit integers in ``ids_crc32``. A NULL or
    empty text is one piece with the end id alone.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    last, last_type = ("ids_crc32", pa.int64()) if digest else ("ids", pa.list_(pa.int32()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids = TextIds(tokenizer_file)
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [])
            waiting = 0
            for i, text in enumerate(batch.column(1)):
                ids = np.append(text_ids(text.as_py()), np.uint32(end_id))
                n = len(ids)
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    body = zlib.crc32(ids[a:b]) if digest else ids[a:b].view("<i4")
                    for column, value in zip(out, (i, piece, a, b - a, body), strict=True):
                        column.append(value)
                waiting += n
                if waiting > 4_000_000:  # a batch of very long documents leaves in parts
                    yield as_batch(batch, out)
                    out, waiting = ([], [], [], [], []), 0
            yield as_batch(batch, out)

    def as_batch(batch: pa.RecordBatch, out: tuple[list, ...]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int64(), pa.int32(), last_type]
        arrays = [pa.array(c, t) for c, t in zip(out[1:], types, strict=True)]
        ids = batch.column(0).take(pa.array(out[0], pa.int64()))
        return pa.RecordBatch.from_arrays([ids, *arrays], names=["id", "piece", "start", "length", last])

    read = documents.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    kind = "bigint" if digest else "array<int>"
    schema = f"id {id_type}, piece int, start bigint, length int, {last} {kind}"
    return read.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


class PackingPlan:
    """Runs of equal pieces and the sequences that take them, from the counts per length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n > 0}
        self.used: dict[int, int] = defaultdict(int)
        self.sequences = 0
        #: length: [(first rank, first sequence, offset)]
        self.runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self._reduce()
        self._best_fit()

    def _fix(self, lengths: tuple[int, ...], times: int) -> None:
        """Fill ``times`` new sequences with pieces of these lengths."""
        for length, offset in zip(lengths, accumulate(lengths, initial=0)):
            self.runs[length].append((self.used[length], self.sequences, offset))
            self.used[length] += times
        self.sequences += times

    def _reduce(self) -> None:
        """Fix the sets that dominate every other set with the same longest piece."""
        lengths = sorted(self.left)
        for longest in sorted(lengths, reverse=True):
            while self.left.get(longest):
                self.left[longest] -= 1  # the piece itself; the others are its possible company
                chosen = self._dominating(longest, [x for x in lengths if self.left[x]])
                self.left[longest] += 1
                if chosen is None:
                    break
                n = self.left[longest]
                if chosen:
                    n = n // 2 if chosen == longest else min(n, self.left[chosen])
                    self.left[chosen] -= n
                self.left[longest] -= n
                self._fix((longest, chosen) if chosen else (longest,), n)
        self.left = {length: n for length, n in self.left.items() if n}

    def _dominating(self, longest: int, lengths: list[int]) -> int | None:
        """The partner that dominates, 0 if the piece stays alone, None if neither is proven."""
        room = self.capacity - longest
        fitting = lengths[: bisect_right(lengths, room)]
        if not fitting:
            return 0
        best = fitting[-1]
        if best == room:
            return best
        smallest = [x for x in fitting[:3] for _ in range(min(3, self.left[x]))][:3]
        if sum(smallest[:2]) > room or len(smallest) < 2:
            return best  # at most one more piece fits, so the longest is best
        if len(smallest) == 3 and sum(smallest) <= room:
            return None
        pair, low, high = 0, 0, len(fitting) - 1
        while low <= high:  # the fullest pair; the partner dominates it if it is no shorter
            both = fitting[low] + fitting[high]
            if both > room:
                high -= 1
            elif low == high and self.left[fitting[low]] < 2:
                break
            else:
                pair, low = max(pair, both), low + 1
        return best if best >= pair else None

    def _best_fit(self) -> None:
        """Pack the rest, longest first, into the fullest open sequences with room.

        Sequences filled alike are one group (their first number, how many), kept by
        the room that they have left.
        """
        rooms: list[int] = []
        groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

        def leave(room: int, first: int, n: int) -> None:
            if room:
                if not groups[room]:
                    insort(rooms, room)
                groups[room].append((first, n))

        for length in sorted(self.left, reverse=True):
            n = self.left[length]
            while n:
                if (at := bisect_left(rooms, length)) == len(rooms):
                    each = min(self.capacity // length, n)
                    times = n // each
                    first = self.sequences
                    self._fix((length,) * each, times)
                    leave(self.capacity - each * length, first, times)
                    n -= each * times
                    continue
                room = rooms[at]
                first, held = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
                take = min(n, held)
                self.runs[length].append((self.used[length], first, self.capacity - room))
                self.used[length] += take
                n -= take
                leave(room - length, first, take)
                if held > take:
                    leave(room, first + take, held - take)

    def place(self) -> Column:
        """A column expression from ``length`` and ``rank`` to (sequence_id, offset)."""
        runs = {length: np.array(r, dtype=np.int64) for length, r in self.runs.items()}

        @F.pandas_udf("sequence_id long, offset long")
        def placed(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
            out = np.zeros((len(lengths), 2), dtype=np.int64)
            rank = ranks.to_numpy()
            for length, rows in lengths.groupby(lengths.to_numpy()).indices.items():
                run = runs[length]
                at = run[np.searchsorted(run[:, 0], rank[rows], side="right") - 1]
                out[rows, 0], out[rows, 1] = at[:, 1] + rank[rows] - at[:, 0], at[:, 2]
            return pd.DataFrame(out, columns=["sequence_id", "offset"])

        return placed("length", "rank")


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    The pieces are stored once in the checkpoint folder, so that their order, and with it each
    piece's rank, is the same in every later read. Repeated rows are pieces of their own. An
    empty table gives an empty result; a length outside the range raises ValueError.
    """
    row = F.struct("*").alias("row")
    stored = freeze(pieces.select(row, F.col("length").cast("long").alias("length"))).withColumns(
        {"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}
    )
    by_part = freeze(stored.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # <= capacity rows
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("at")
    ranked = (
        stored.withColumn("own", F.row_number().over(own) - 1)
        .join(broadcast_if_small(starts), ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("own"))
    )
    placed = ranked.select("row", PackingPlan(counts, capacity).place().alias("to"))
    return with_columns_last(placed, "row", sequence_id=F.col("to.sequence_id"), offset=F.col("to.offset"))
