"""Stored sketches of lap times, which merge into quantiles over any set of races.

One small sketch per race and tyre compound is kept in a table partitioned by race. Quantiles over a season so far, a circuit
or all of a championship come from merging the sketches; the laps are not read again. A race whose
laps are corrected gets its sketches anew, and no other race is touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapframe.functions.columns import race_key
from lapframe.operators.laps import clean_laps
from lapframe.warehouse import storage

#: Size of a sketch: with this one, ranks are off by well under 1 %. A sketch of fewer values is exact.
SKETCH_SIZE = 800
SKETCHES = "series string, raceId string, compound string, n_laps bigint, sketch binary"


def update_sketches(spark: SparkSession, table: str, raw_laps: DataFrame) -> DataFrame:
    """Replace the sketches of the races in ``raw_laps`` and return the whole table.

    Laps count as in ``clean_laps``; those of an unknown compound have sketches of their own. A race without
    clean laps keeps none.
    """
    schema = spark.createDataFrame([], SKETCHES).schema
    storage.create_table(spark, table, schema, storage.RACE_PARTITION)
    per_race = clean_laps(raw_laps).groupBy(*storage.RACE_PARTITION, "compound").agg(
        F.count(F.lit(1)).alias("n_laps"), F.kll_sketch_agg_double("lap_time", SKETCH_SIZE).alias("sketch")
    )
    new = storage.freeze(per_race.select(*schema.fieldNames()))
    storage.replace_partitions(new, table)
    races = raw_laps.select("series", race_key().alias("raceId")).distinct()
    had = storage.rows_of(storage.read_table(spark, table, schema), races, storage.RACE_PARTITION).select(*storage.RACE_PARTITION).distinct()
    gone = had.join(new, storage.RACE_PARTITION, "left_anti").collect()
    storage.empty_partitions(spark, table, schema, [tuple(r) for r in gone])
    return storage.read_table(spark, table, schema)


def merged_quantiles(sketches: DataFrame, by: Sequence[str], probabilities: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """``n_laps`` and a column per probability (``p50`` for 0.5) over all sketches with the same ``by``."""
    merged = sketches.groupBy(*by).agg(F.sum("n_laps").alias("n_laps"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias(f"p{round(100 * p)}") for p in probabilities]
    return merged.select(*by, "n_laps", *quantiles)


def season_so_far(sketches: DataFrame) -> DataFrame:
    """Quantiles per championship, season and compound after every round, over all rounds up to it."""
    number = F.split_part("raceId", F.lit("_"), F.lit(2)).cast("int")
    season = F.split_part("raceId", F.lit("_"), F.lit(1)).cast("int").alias("season")
    held = sketches.select("series", season, number.alias("held"), "compound", "n_laps", "sketch")
    rounds = held.select("series", "season", F.col("held").alias("round")).distinct()
    to_date = held.join(rounds, ["series", "season"]).where("held <= round")  # a season has a few dozen rounds
    return merged_quantiles(to_date, ["series", "season", "round", "compound"])
