"""Keeping one current version of each keyed row.

The feeds are append-only: a later ``fetched_at`` for the same key is a
correction, and exact repeats happen. ``latest_rows`` keeps one row per key, the
greatest by ``fetched_at`` and then by the remaining columns. So a task that runs
again after the loss of an executor keeps the same row, even among different
rows that were fetched at the same instant. Repeats collapse before the shuffle;
Spark compares whole rows in a sort-based aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task should sort at once: some tens of MB of car samples.
ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame) -> int:
    """Number of partitions that keeps each near ``ROWS_PER_TASK`` rows, so a task's memory does not grow with the table.

    Counts the rows. Aggregates and windows on the keys that ``df`` is then repartitioned by need no other shuffle.
    """
    return max(1, ceil(df.count() / ROWS_PER_TASK))


def _pick(df: DataFrame, keys: Sequence[str], order: str, pick: Callable[[Column], Column]) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    row = pick(F.struct(order, *(c for c in rest if c != order))).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, "_row.*").select(*df.columns)


def latest_rows(df: DataFrame, keys: Sequence[str], order: str = "fetched_at") -> DataFrame:
    """One row per key: the one with the greatest ``order`` value."""
    return _pick(df, keys, order, F.max)


def earliest_rows(df: DataFrame, keys: Sequence[str], order: str = "fetched_at") -> DataFrame:
    """One row per key: the one with the smallest ``order`` value."""
    return _pick(df, keys, order, F.min)


def distinct_ignoring(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Rows that are equal except for the ignored columns count once."""
    return df.drop(*ignore).distinct()
