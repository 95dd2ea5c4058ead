"""Every version of a session's classification, with the time for which it was valid.

The feed sends a classification again after penalties and corrections. A stored log keeps what each fetch said of each
entrant, and the history is derived from it race by race. So a fetch that arrives late finds its
place, and fetches that repeat what is known add no version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import as_int, nan_to_null, race_key
from lapframe.warehouse import storage

ENTRANT = ["series", "raceId", "session", "driver_number"]
VALUES = ["position", "classified", "points", "status"]


def fetched_values(raw_session_results: DataFrame) -> DataFrame:
    """What each fetch says of an entrant. Of different rows of one fetch the greatest counts."""
    rows = raw_session_results.select(
        "series",
        race_key().alias("raceId"),
        F.lower(F.trim("SessionType")).alias("session"),
        F.col("DriverNumber").alias("driver_number"),
        "fetched_at",
        F.struct(
            as_int("Position").alias("position"), F.col("ClassifiedPosition").alias("classified"), nan_to_null("Points").alias("points"), F.col("Status").alias("status")
        ).alias("said"),
    )
    return rows.groupBy(*ENTRANT, "fetched_at").agg(F.max("said").alias("said")).select(*ENTRANT, "fetched_at", "said.*")


def versions(fetches: DataFrame) -> DataFrame:
    """Versions of each entrant's classification, numbered from 1; ``valid_to`` is NULL for the current one."""
    entrant = Window.partitionBy(*ENTRANT).orderBy("fetched_at")
    said = F.struct(*VALUES)
    changes = fetches.withColumn("before", F.lag(said).over(entrant)).where(F.col("before").isNull() | ~said.eqNullSafe(F.col("before")))
    return changes.select(
        *ENTRANT, F.row_number().over(entrant).alias("version"), *VALUES, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(entrant).alias("valid_to")
    )


def update_history(spark: SparkSession, root: str, raw_session_results: DataFrame) -> DataFrame:
    """Add fetches to the history tables under ``root`` and return the history. Applying a fetch twice changes nothing."""
    log, history = f"{root}/fetches", f"{root}/history"
    new = fetched_values(raw_session_results)
    storage.create_table(spark, log, new.schema, storage.RACE_PARTITION)
    storage.create_table(spark, history, versions(new.limit(0)).schema, storage.RACE_PARTITION)
    known = storage.rows_of(storage.read_table(spark, log, new.schema), new, storage.RACE_PARTITION)
    both = known.unionByName(new).groupBy(*ENTRANT, "fetched_at").agg(F.max(F.struct(*VALUES)).alias("said"))
    fetches = storage.freeze(both.select(*ENTRANT, "fetched_at", "said.*"))
    # The log goes first: if the run stops here, the next one derives the history of these races again.
    storage.replace_partitions(fetches, log)
    storage.replace_partitions(versions(fetches), history)
    return storage.read_table(spark, history, versions(new.limit(0)).schema)


def known_at(history: DataFrame, moment) -> DataFrame:
    """The classification as it was known at a moment."""
    return history.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
