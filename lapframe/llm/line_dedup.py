"""Delete passages that a document shares with an earlier one, by aligning the two line by line.

1. Lines are hashed, and so are runs of neighbouring lines that just have enough words to be
   deleted. A run, however many documents share it, or a line that few share pairs each later
   document with the first that has it. That is one pair per document and run, not one per
   two documents. Runs are taken from each line onwards and from each line backwards, so
   every line of a shared passage lies in a run of that passage.
2. Each pair is aligned by patience diff: lines that occur once in both are anchors if their order
   agrees, and the alignment grows between and around them.
3. Passages that the later document repeats, or has in another order, have no place in one alignment. Where it leaves
   out lines that both documents have, these are aligned by runs of equal lines.
4. Aligned blocks with enough words are deleted from the later document. The first
   document with a line has no earlier one to be aligned with, so every passage stays once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapframe.llm.common import count_words, with_columns_last
from lapframe.warehouse.storage import freeze

#: A line in at most so many documents is rare.
RARE = 100
#: A run of lines with so many words pairs documents however common it is; a shorter aligned block is kept.
LONG = 20
#: A run's hash sums its lines' hashes times powers of this odd number; the inverse shifts the run to the start.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def longest_increasing(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence."""
    tails: list[int] = []
    at: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        k = bisect_left(tails, value)
        before[i] = at[k - 1] if k else -1
        tails[k : k + 1] = [value]
        at[k : k + 1] = [i]
    found, i = [], at[-1] if at else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned places of equal lines in ``a`` and ``b``, in order."""
    matches = []
    open_ranges = [(0, len(a), 0, len(b))]
    while open_ranges:
        a0, a1, b0, b1 = open_ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place_b = {line: j for j, line in enumerate(b[b0:b1], b0) if once_b[line] == 1}
        anchors = [(i, place_b[a[i]]) for i in range(a0, a1) if once_a[a[i]] == 1 and a[i] in place_b]
        anchors = [anchors[k] for k in longest_increasing([j for _, j in anchors])]
        if anchors:
            # Each gap is searched from the anchor that ends it, which matches at once.
            for (i, j), (p, q) in zip([(a0, b0), *anchors], [*anchors, (a1, b1)]):
                open_ranges.append((i, p, j, q))
    return sorted(matches)


def shortest_runs(lines: list[int], words: list[int], least_words: int) -> Iterator[tuple[int, int]]:
    """Starts and ends of the shortest runs with at least ``least_words`` words, from each line onwards and backwards."""
    total, end = [0, *accumulate(words)], 0
    for start in range(len(lines)):
        while end < len(lines) and total[end] - total[start] < least_words:
            end += 1
        if total[end] - total[start] < least_words:
            break
        yield start, end
    start = 0
    for end in range(1, len(lines) + 1):
        while total[end] - total[start + 1] >= least_words:
            start += 1
        if total[end] - total[start] >= least_words:
            yield start, end


def shared_runs(later: list[int], earlier: list[int], words: list[int], least_words: int) -> set[int]:
    """Places in ``later`` of lines in a run with at least ``least_words`` words that ``earlier`` has too."""
    counted = dict(zip(later, words))
    # A line of the earlier document that the later one lacks ends every run.
    runs, held = set(), []
    for line in [*earlier, None]:
        if line in counted:
            held.append(line)
        elif held:
            runs.update(tuple(held[a:b]) for a, b in shortest_runs(held, [counted[x] for x in held], least_words))
            held = []
    found: set[int] = set()
    for start, end in shortest_runs(later, words, least_words):
        if tuple(later[start:end]) in runs:
            found.update(range(start, end))
    return found


def shared_lines(later: list[int], earlier: list[int], words: list[int], least_words: int) -> list[int]:
    """Places in ``later`` of common blocks that have at least ``least_words`` words."""
    found: list[int] = []
    block: list[int] = []
    last = (-2, -2)
    for match in [*patience_matches(later, earlier), (-9, -9)]:
        if match != (last[0] + 1, last[1] + 1):
            if sum(words[i] for i in block) >= least_words:
                found += block
            block = []
        block.append(match[0])
        last = match
    aligned, held = set(found), set(earlier)
    if any(line in held and i not in aligned for i, line in enumerate(later)):
        return sorted(aligned | shared_runs(later, earlier, words, least_words))
    return found


def clues_of(lines: np.ndarray, words: np.ndarray, sizes: np.ndarray, least_words: int) -> pd.DataFrame:
    """What may pair documents: ``document`` (number), ``clue`` (hash) and ``run``, each once.

    ``lines`` has the hashes of all documents' lines and ``sizes`` the documents' numbers of lines. Runs are the
    shortest with ``least_words`` words from each line onwards and backwards; shorter lines are also clues by themselves.
    """
    document = np.repeat(np.arange(len(sizes)), sizes)
    bounds = np.append(0, np.cumsum(sizes))
    total = np.append(0, np.cumsum(words, dtype=np.int64))
    here = np.arange(len(lines))
    starts = np.append(here, np.searchsorted(total, total[1:] - least_words, side="right") - 1)
    ends = np.append(np.searchsorted(total, total[:-1] + least_words), here + 1)
    owner = np.append(document, document)
    inside = (starts >= bounds[owner]) & (ends <= bounds[owner + 1])
    starts, ends, owner = starts[inside], ends[inside], owner[inside]
    powers, inverses = (np.cumprod(np.full(len(lines), x, dtype=np.uint64)) for x in (FACTOR, INVERSE))
    summed = np.append(np.uint64(0), np.cumsum(lines.view(np.uint64) * powers))
    runs = ((summed[ends] - summed[starts]) * inverses[starts]).view(np.int64)
    short = words < least_words
    return pd.DataFrame(
        {
            "document": np.append(owner, document[short]),
            "clue": np.append(runs, lines[short]),
            "run": np.repeat([True, False], [len(runs), short.sum()]),
        }
    ).drop_duplicates()


def _clues(documents: DataFrame, least_words: int) -> DataFrame:
    """``key``, ``clue`` and ``run`` of the documents' ``lines`` and ``words``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, words = (batch.column(c).flatten().to_numpy() for c in ("lines", "words"))
            sizes = batch.column("lines").value_lengths().to_numpy()
            found = clues_of(lines, words, sizes, least_words)
            key = batch.column("key").take(pa.array(found["document"]))
            yield pa.RecordBatch.from_arrays([key, pa.array(found["clue"]), pa.array(found["run"])], names=["key", "clue", "run"])

    key = documents.schema["key"].dataType.simpleString()
    return documents.select("key", "lines", "words").mapInArrow(find, f"key {key}, clue bigint, run boolean")


def _aligned(pairs: DataFrame, least_words: int) -> DataFrame:
    """``key`` and the places of its ``shared`` lines, for pairs with both documents' lines."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c) for c in ("lines", "words", "earlier_lines")))
            shared = [shared_lines(a.as_py(), b.as_py(), w.as_py(), least_words) for a, w, b in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(shared, pa.list_(pa.int32()))], names=["key", "shared"]
            )

    key = pairs.schema["key"].dataType.simpleString()
    return pairs.select("key", "lines", "words", "earlier_lines").mapInArrow(align, f"key {key}, shared array<int>")


@F.pandas_udf(T.BinaryType())
def _marks(places: pd.Series) -> pd.Series:
    """One byte per line, 1 at the given places."""

    def mark(found: np.ndarray) -> bytes:
        marks = np.zeros(found.max(initial=-1) + 1, dtype=np.uint8)
        marks[found] = 1
        return marks.tobytes()

    return places.map(mark)


def shared_line_marks(keyed: DataFrame, rare: int = RARE, long: int = LONG) -> DataFrame:
    """Per document that repeats an earlier one: ``key`` and ``marks``, a byte per line that is 1 where it goes.

    ``keyed`` has ``key`` (ordered: earlier documents first) and ``text``.
    """
    split = F.split("text", "\n", -1)
    documents = freeze(
        keyed.select(
            "key",
            F.transform(split, lambda line: F.xxhash64(line)).alias("lines"),
            F.transform(split, count_words).alias("words"),
        ).dropDuplicates(["key"])
    )
    clues = _clues(documents, long)
    first = (
        clues.groupBy("clue", "run")
        .agg(F.min("key").alias("earlier"), F.count("*").alias("n"))
        .filter((F.col("n") > 1) & (F.col("run") | (F.col("n") <= rare)))
        .select("clue", "earlier")
    )
    # Joined on the hash alone, the aggregate is shuffled again, which lets Spark split the rows of a very common run.
    pairs = clues.join(first, "clue").filter(F.col("key") > F.col("earlier")).select("key", "earlier").distinct()
    earlier = documents.select(F.col("key").alias("earlier"), F.col("lines").alias("earlier_lines"))
    shared = _aligned(pairs.join(documents, "key").join(earlier, "earlier"), long).filter(F.size("shared") > 0)
    return shared.groupBy("key").agg(F.flatten(F.collect_list("shared")).alias("places")).select("key", _marks("places").alias("marks"))


def delete_shared_lines(
    documents: DataFrame, rare: int = RARE, long: int = LONG, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All rows and columns, with shared lines gone from the text, and their number in ``deleted_lines``.

    Earlier means a smaller id. Rows that repeat an id and text count as one document and change alike; of
    rows with one id and different texts, one counts as earlier. A row with a NULL id or text is unchanged.
    A document that only repeats others is left with an empty text.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"))
    rows = documents.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_column).alias("text"))
    present = rows.filter("key.id is not null and text is not null").select("key", "text")
    marked = rows.join(shared_line_marks(present, rare, long), "key", "left")
    gone = F.lit(bytearray(b"\x01"))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line, i: F.substr(F.col("marks"), i + 1, F.lit(1)) != gone)
    changed = marked.select("row", "text", F.when(F.col("marks").isNotNull(), kept).alias("kept"))
    deleted = F.when(F.col("kept").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size("kept"))
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    own = next(f for f in documents.columns if f.lower() == text_column.lower())
    result = with_columns_last(changed, "row", **{own: text, "deleted_lines": deleted.cast("long")})
    return result.select(*[c for c in documents.columns if c.lower() != "deleted_lines"], "deleted_lines")
