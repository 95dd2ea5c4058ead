"""Quarantine of raw lap rows that are repeats, superseded or malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import LAP_KEYS, clean_compound

# Tyre compounds a lap row may name (after trimming and upper-casing).
VALID_COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")

QUARANTINE_COLUMNS = ["series", "season", "round", "driver_number", "lap_number", "fetched_at", "reason"]


def _bad_number(c: str) -> F.Column:
    return F.col(c).isNull() | F.isnan(c)


def check_raw_laps(raw_laps: DataFrame) -> DataFrame:
    """Every raw lap row with ``reason``: the first failed check, or NULL when it passes.

    Exact copies collapse in a partial aggregate (one copy goes on to the
    other checks, the others are repeats); supersession is a window over the
    lap key.
    """
    cols = raw_laps.columns
    groups = raw_laps.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    lap = Window.partitionBy(*LAP_KEYS)
    first = groups.withColumn("_newest", F.max("fetched_at").over(lap))
    lapno = F.col("LapNumber")
    reason = (
        F.when(F.col("fetched_at") < F.col("_newest"), "superseded")
        .when(_bad_number("LapNumber") | (lapno < 1) | (lapno != F.floor(lapno)), "bad_lap_number")
        .when(~F.coalesce(clean_compound("Compound").isin(*VALID_COMPOUNDS), F.lit(False)), "bad_compound")
        .when(_bad_number("Position"), "bad_position")
        .when(_bad_number("Stint"), "bad_stint")
    )
    checked = first.withColumn("reason", reason)
    repeats = checked.where(F.col("_copies") > 1).select(
        *cols, F.explode(F.array_repeat(F.lit("repeat"), (F.col("_copies") - 1).cast("int"))).alias("reason")
    )
    return checked.select(*cols, "reason").unionByName(repeats)


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Failing rows in the quarantine table's columns."""
    return checked.where(F.col("reason").isNotNull()).select(
        "series",
        "season",
        F.col("RoundNumber").alias("round"),
        F.col("DriverNumber").alias("driver_number"),
        F.col("LapNumber").alias("lap_number"),
        "fetched_at",
        "reason",
    )


def passing_rows(checked: DataFrame) -> DataFrame:
    """Rows that pass every check, in the raw feed's columns."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def validate_raw_laps(raw_laps: DataFrame) -> DataFrame:
    """One row per failing raw lap row with its reason."""
    return quarantine_rows(check_raw_laps(raw_laps))
