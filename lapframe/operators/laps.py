"""Lap-level building blocks: current lap rows, the laps table, clean and fastest laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import LAP_KEYS, RACE_KEYS, as_int, clean_compound, ms_to_seconds, race_key
from lapframe.operators.dedupe import latest_rows
from lapframe.operators.schedule import ELIGIBLE_CTE


def latest_laps(raw_laps: DataFrame) -> DataFrame:
    """The latest fetch of each car's lap (exact repeats once)."""
    return latest_rows(raw_laps, LAP_KEYS)


def lap_columns() -> list:
    """Projection of a current raw lap row into the laps table's columns."""
    return [
        F.col("series"),
        race_key().alias("raceId"),
        F.col("Driver").alias("driverId"),
        as_int("LapNumber").alias("lap"),
        ms_to_seconds("LapTime").alias("lap_time"),
        clean_compound("Compound").alias("compound"),
        as_int("Stint").alias("stint"),
        as_int("Position").alias("position"),
    ]


def build_laps(raw_laps: DataFrame) -> DataFrame:
    """Every lap with its time in seconds, tyre, stint and position; untimed and deleted laps stay."""
    return latest_laps(raw_laps).select(*lap_columns())


def valid_timed(laps: DataFrame) -> DataFrame:
    """Current lap rows with a time that was not struck out."""
    return laps.where(F.col("LapTime").isNotNull() & ~F.coalesce(F.col("Deleted"), F.lit(False)))


def clean_lap_rows(raw_laps: DataFrame) -> DataFrame:
    """Current raw rows of representative racing laps.

    Timed, not deleted, not the first lap, neither an in-lap nor an out-lap,
    and run entirely under green flag (track status exactly ``1``).
    """
    return valid_timed(latest_laps(raw_laps)).where(
        (F.col("LapNumber") > 1)
        & F.col("PitInTime").isNull()
        & F.col("PitOutTime").isNull()
        & (F.col("TrackStatus") == "1")
    )


def clean_lap_columns() -> list:
    """Projection of a raw lap row into the clean laps' columns."""
    return [
        F.col("series"),
        race_key().alias("raceId"),
        F.col("Driver").alias("driverId"),
        as_int("LapNumber").alias("lap"),
        ms_to_seconds("LapTime").alias("lap_time"),
        clean_compound("Compound").alias("compound"),
        as_int("Stint").alias("stint"),
        as_int("TyreLife").alias("tyre_life"),
    ]


def clean_laps(raw_laps: DataFrame) -> DataFrame:
    """Representative racing laps with their time, tyre and stint."""
    return clean_lap_rows(raw_laps).select(*clean_lap_columns())


def pick_fastest_lap(current_laps: DataFrame) -> DataFrame:
    """Each car's fastest valid lap per race, from current lap rows.

    Lowest time among timed, non-deleted laps; ties go to the lower lap. A
    partial aggregate of ``min(struct(time, lap, ...))`` per car
    collapses every car's lap list before the shuffle.
    """
    best = F.min(
        F.struct(
            F.col("LapTime"), F.col("LapNumber"), F.col("Driver"), F.col("Compound"), F.col("fetched_at")
        )
    ).alias("_b")
    keys = RACE_KEYS + ["DriverNumber"]
    return (
        valid_timed(current_laps)
        .groupBy(*keys)
        .agg(best)
        .select(
            *keys,
            F.col("_b.LapNumber").alias("LapNumber"),
            F.col("_b.LapTime").alias("LapTime"),
            F.col("_b.Driver").alias("Driver"),
            F.col("_b.Compound").alias("Compound"),
        )
    )


def fastest_laps(raw_laps: DataFrame, k: int | None = None) -> DataFrame:
    """Each driver's fastest valid lap per race, ranked within the race.

    ``gap_to_best`` is the lap time minus the race's lowest; ``lap_rank`` is a
    rank (ties share, the next skips). With ``k`` only ranks up to ``k`` stay:
    that limit is the feature (a top-k report), not a cap on the work.
    """
    best = pick_fastest_lap(latest_laps(raw_laps)).select(
        "series",
        race_key().alias("raceId"),
        F.col("Driver").alias("driverId"),
        as_int("LapNumber").alias("lap"),
        ms_to_seconds("LapTime").alias("lap_time"),
        clean_compound("Compound").alias("compound"),
    )
    race = Window.partitionBy("series", "raceId")
    out = best.select(
        "*",
        (F.col("lap_time") - F.min("lap_time").over(race)).alias("gap_to_best"),
        F.rank().over(race.orderBy("lap_time")).cast("int").alias("lap_rank"),
    )
    if k is not None:
        out = out.where(F.col("lap_rank") <= k)
    return out


def pit_stops_from_laps(current_laps: DataFrame) -> DataFrame:
    """Stops on the in-lap, from current lap rows.

    A stop is on lap n when laps n and n + 1 both exist with stints and the
    stint of n + 1 is greater. Its duration is the out-lap's pit exit time
    minus the in-lap's pit entry time, in seconds (NULL if either is missing).
    """
    keys = RACE_KEYS + ["DriverNumber"]
    w = Window.partitionBy(*keys).orderBy("LapNumber")
    nxt = current_laps.select(
        *keys,
        "Driver",
        "LapNumber",
        as_int("Stint").alias("_stint"),
        "PitInTime",
        F.lead("LapNumber").over(w).alias("_next_lap"),
        as_int(F.lead("Stint").over(w)).alias("_next_stint"),
        F.lead("PitOutTime").over(w).alias("_next_out"),
    )
    stops = nxt.where(
        (F.col("_next_lap") == F.col("LapNumber") + 1)
        & F.col("_stint").isNotNull()
        & F.col("_next_stint").isNotNull()
        & (F.col("_next_stint") > F.col("_stint"))
    )
    return stops.select(
        "series",
        race_key().alias("raceId"),
        F.col("Driver").alias("driverId"),
        as_int("LapNumber").alias("lap"),
        ((F.col("_next_out") - F.col("PitInTime")).cast("double") / F.lit(1000.0)).alias("duration"),
    )


def build_pit_stops(raw_laps: DataFrame) -> DataFrame:
    """The pit stops table: one row per stop, on the in-lap."""
    return pit_stops_from_laps(latest_laps(raw_laps))


# Reference SQL (DuckDB dialect) over the raw feeds registered as tables under
# their own names. The test suite runs these next to the Spark jobs above.

LATEST_LAPS_CTE = """
latest_laps AS (
    SELECT DISTINCT * FROM raw_laps
    QUALIFY fetched_at IS NOT DISTINCT FROM
        max(fetched_at) OVER (PARTITION BY series, season, RoundNumber, DriverNumber, LapNumber)
),
laps AS (
    SELECT series,
           CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
           Driver AS driverId,
           TRY_CAST(trunc(LapNumber) AS INTEGER) AS lap,
           LapTime / 1000.0 AS lap_time,
           upper(trim(Compound)) AS compound,
           TRY_CAST(trunc(Stint) AS INTEGER) AS stint,
           TRY_CAST(trunc(Position) AS INTEGER) AS position,
           TRY_CAST(trunc(TyreLife) AS INTEGER) AS tyre_life,
           Deleted, PitInTime, PitOutTime, TrackStatus, LapNumber, LapTime
    FROM latest_laps
)"""

CLEAN_LAPS_SQL = f"""
WITH {LATEST_LAPS_CTE}
SELECT series, raceId, driverId, lap, lap_time, compound, stint, tyre_life
FROM laps
WHERE LapTime IS NOT NULL AND Deleted IS NOT TRUE AND LapNumber > 1
  AND PitInTime IS NULL AND PitOutTime IS NULL AND TrackStatus = '1'
"""

FASTEST_LAPS_SQL = f"""
WITH {LATEST_LAPS_CTE},
best AS (
    SELECT series, raceId, driverId, lap, lap_time, compound
    FROM laps
    WHERE lap_time IS NOT NULL AND Deleted IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY series, raceId, driverId ORDER BY lap_time, lap) = 1
)
SELECT series, raceId, driverId, lap, lap_time, compound,
       lap_time - min(lap_time) OVER (PARTITION BY series, raceId) AS gap_to_best,
       CAST(rank() OVER (PARTITION BY series, raceId ORDER BY lap_time) AS INTEGER) AS lap_rank
FROM best
"""

BUILD_LAPS_SQL = f"""
WITH {ELIGIBLE_CTE}, {LATEST_LAPS_CTE}
SELECT series, raceId, driverId, lap, lap_time, compound, stint, position
FROM laps l
WHERE EXISTS (SELECT 1 FROM races r WHERE r.series = l.series AND r.raceId = l.raceId)
"""

PIT_STOPS_CTE = """
stops AS (
    SELECT l.series, CAST(l.season AS VARCHAR) || '_' || CAST(l.RoundNumber AS VARCHAR) AS raceId,
           l.Driver AS driverId, TRY_CAST(trunc(l.LapNumber) AS INTEGER) AS lap,
           (nx.PitOutTime - l.PitInTime) / 1000.0 AS duration
    FROM latest_laps l
    JOIN latest_laps nx
      ON nx.series = l.series AND nx.season = l.season AND nx.RoundNumber = l.RoundNumber
     AND nx.DriverNumber = l.DriverNumber AND nx.LapNumber = l.LapNumber + 1
    WHERE TRY_CAST(trunc(l.Stint) AS INTEGER) IS NOT NULL AND TRY_CAST(trunc(nx.Stint) AS INTEGER) IS NOT NULL
      AND TRY_CAST(trunc(nx.Stint) AS INTEGER) > TRY_CAST(trunc(l.Stint) AS INTEGER)
)"""

BUILD_PIT_STOPS_SQL = f"""
WITH {ELIGIBLE_CTE}, {LATEST_LAPS_CTE}, {PIT_STOPS_CTE}
SELECT series, raceId, driverId, lap, duration
FROM stops s
WHERE EXISTS (SELECT 1 FROM races r WHERE r.series = s.series AND r.raceId = s.raceId)
"""
