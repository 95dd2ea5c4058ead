"""Mix sources to target weights by repeating or thinning their documents.

The word counts of all documents are summed per source, the sums and the
weights give each source a target, and the target divided by the source's words
is the rate at which its documents are repeated. A document is emitted
``floor(rate)`` times, plus once more with the probability of the fraction,
decided by a seeded hash of the document, so a rerun makes the same choice.

A few very long documents can pull such a draw far from its target. Each source
therefore draws with the seed, out of ``SEEDS``, whose words come nearest; all
seeds are summed in one aggregate over the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapframe.llm.common import broadcast_if_small, count_words, text_of, with_columns_last

SEEDS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Target words of each source, from one row per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, take the weights in turn, repeating,
    and share the words of all sources. No target exceeds ``most`` times its
    source's words; what is above is shared again by weight among the others.
    That is ``min(most * size, level * weight)`` for one common level, which is the
    largest of the levels found by capping the sources in order of size by weight.
    The windows run over one row per source, not over documents.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_room = everything.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.select(
        "source",
        "source_size",
        (F.col("source_size") * F.lit(float(most))).alias("room"),
        F.get(cycle, (F.row_number().over(in_order) - 1) % len(weights)).alias("weight"),
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / weight_left)
    level = F.max("level").over(everything)
    return levels.select(
        "source", "source_size", F.least(F.col("room"), level * F.col("weight")).cast("double").alias("target")
    )


def _draw(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the document and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) * F.lit(2.0**-53)


def mixing_plan(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Per source: its words, its target, the rate of repetition and the seed of its draw.

    ``documents`` has ``key`` (a hash of the document), ``source`` and ``size`` (words).
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = broadcast_if_small(source_targets(sizes, weights, most).withColumn("rate", rate))
    fraction = F.col("rate") - F.floor("rate")
    drawn = [
        F.sum(F.when(_draw(F.col("key"), F.lit(s)) < fraction, F.col("size")).otherwise(0)).alias(f"s{s}")
        for s in range(SEEDS)
    ]
    joined = documents.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    totals = joined.groupBy("source", "source_size", "target", "rate").agg(*drawn)
    misses = [
        F.struct(F.abs(F.col(f"s{s}") - fraction * F.col("source_size")).alias("miss"), F.lit(s).alias("seed"))
        for s in range(SEEDS)
    ]
    return broadcast_if_small(totals.select("source", "source_size", "target", "rate", F.least(*misses)["seed"].alias("seed")))


def keyed_sizes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document's id, source, size in words and hash key; nothing else is carried."""
    return documents.select(
        F.col(id_column).alias("id"),
        "source",
        count_words(text_of(text_column)).alias("size"),
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("key"),
    )


def with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, the times that the mix takes each document."""
    joined = keyed.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    extra = (_draw(F.col("key"), F.col("seed")) < F.col("rate") - F.floor("rate")).cast("long")
    return joined.withColumn("copies", F.floor("rate").cast("long") + extra)


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The mixed corpus: every row of ``documents`` as often as the mix takes it, with its own columns.

    A NULL text has no words; a NULL source is a source of its own. A source without
    words has no target and is left out. Rows that repeat an id and text are
    decided alike. An empty table gives an empty result.
    """
    plan = mixing_plan(keyed_sizes(documents, id_column, text_column), weights, most)
    rows = documents.select(
        F.struct("*").alias("row"), "source", F.xxhash64(F.col(id_column), F.col(text_column)).alias("key")
    )
    taken = with_copies(rows, plan).filter("copies > 0")
    return with_columns_last(taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), "row")
