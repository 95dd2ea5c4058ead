"""Builders of the dimension and fact tables other than laps and telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.functions.columns import (
    CAR_KEYS,
    RACE_KEYS,
    as_int,
    is_unparseable_clock,
    lap_clock_seconds,
    race_key,
    text_as_int,
)
from lapframe.operators.dedupe import latest_rows
from lapframe.operators.schedule import ELIGIBLE_CTE


def latest_results(raw_results: DataFrame) -> DataFrame:
    """The latest classification row of each entrant (a penalty re-issue replaces the first)."""
    return latest_rows(raw_results, CAR_KEYS)


def results_frame(raw_results: DataFrame) -> DataFrame:
    """Current results with race key, driver id, integer positions and trimmed team.

    Spark resolves column names without regard to case, so derived columns
    replace their raw namesakes in one projection.
    """
    return latest_results(raw_results).select(
        *CAR_KEYS,
        race_key().alias("raceId"),
        F.col("Abbreviation").alias("driverId"),
        F.col("FullName").alias("full_name"),
        F.trim("TeamName").alias("team"),
        as_int("Position").alias("position"),
        F.col("ClassifiedPosition").alias("classified"),
        as_int("GridPosition").alias("grid"),
        F.col("Points").alias("points"),
        F.col("Status").alias("status"),
        "fetched_at",
    )


def build_results(raw_results: DataFrame) -> DataFrame:
    """Finishing position and points of every entrant, non-starters included."""
    return results_frame(raw_results).select("series", "raceId", "driverId", "position", "points")


def sprint_results(session_results: DataFrame) -> DataFrame:
    """Grid, position and points of every sprint entrant, non-starters included.

    The session's name counts whatever its case and surrounding blanks; races and sprint qualifying are left out.
    """
    sprints = session_results.where(F.lower(F.trim("SessionType")) == "sprint").drop("SessionType")
    return results_frame(sprints).select(
        "series",
        "raceId",
        F.col("DriverNumber").alias("driver_number"),
        "driverId",
        "grid",
        "position",
        "points",
        "status",
    )


SPRINT_RESULTS_SQL = """
SELECT DISTINCT series, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
       DriverNumber AS driver_number, Abbreviation AS driverId,
       TRY_CAST(GridPosition AS INTEGER) AS grid,
       TRY_CAST(Position AS INTEGER) AS position,
       Points AS points, Status AS status
FROM raw_session_results
WHERE lower(trim(SessionType)) = 'sprint'
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY series, season, RoundNumber, DriverNumber)
"""


def build_drivers(raw_results: DataFrame) -> DataFrame:
    """One row per championship and abbreviation, with the first full name loaded.

    The name comes from the earliest race (season, round) that lists the
    abbreviation, using that race's latest result row; later spellings never
    replace it.
    """
    # Within that race the smallest name wins; a missing name loses to any name.
    first = F.min(F.struct("season", "RoundNumber", F.col("FullName").isNull().alias("_no_name"), "FullName")).alias("_f")
    return (
        latest_results(raw_results)
        .where(F.col("Abbreviation").isNotNull())
        .groupBy("series", F.col("Abbreviation").alias("driverId"))
        .agg(first)
        .select("series", "driverId", F.col("_f.FullName").alias("driver"))
    )


def new_drivers(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Drivers not stored yet; stored names are never changed."""
    return incoming.where(F.col("driverId").isNotNull()).join(
        stored.select("series", "driverId"), ["series", "driverId"], "left_anti"
    )


def build_driver_races(raw_laps: DataFrame) -> DataFrame:
    """Who drove which car for which team in each race, from the lap rows.

    The team is the trimmed ``Team`` value found on most of the driver's lap
    rows in the race (case matters; ties go to the smallest value).
    """
    keys = ["series", "raceId", "driverId"]
    rows = raw_laps.select(
        "series",
        race_key().alias("raceId"),
        F.col("Driver").alias("driverId"),
        text_as_int("DriverNumber").alias("_num"),
        F.trim("Team").alias("_team"),
    )
    numbers = rows.groupBy(*keys).agg(F.min("_num").alias("driver_number"))
    votes = rows.where(F.col("_team").isNotNull()).groupBy(*keys, "_team").agg(F.count(F.lit(1)).alias("_n"))
    # Most rows first, then the smallest text: min over (-count, team).
    team = votes.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("_m"), F.col("_team"))).alias("_t"))
    team = team.select(*keys, F.col("_t._team").alias("team"))
    return numbers.join(team, keys, "left").select(*keys, "driver_number", "team")


def build_sectors(raw_circuits: DataFrame) -> DataFrame:
    """Three sector starts per race: 0, ``sector_1`` and ``sector_2``.

    Only races whose latest circuit row has both boundaries get rows.
    """
    cur = latest_rows(raw_circuits, RACE_KEYS).where(
        F.col("sector_1").isNotNull() & F.col("sector_2").isNotNull()
    )
    starts = F.array(
        F.struct(F.lit(1).alias("sector"), F.lit(0.0).alias("start_distance")),
        F.struct(F.lit(2).alias("sector"), F.col("sector_1").alias("start_distance")),
        F.struct(F.lit(3).alias("sector"), F.col("sector_2").alias("start_distance")),
    )
    return cur.select("series", race_key().alias("raceId"), F.inline(starts))


def latest_qualifying(raw_qualifying: DataFrame) -> DataFrame:
    """The latest qualifying row of each entrant."""
    return latest_rows(raw_qualifying, CAR_KEYS)


def build_qualifying(raw_qualifying: DataFrame) -> DataFrame:
    """Q1, Q2 and Q3 in seconds and the qualifying position per driver."""
    return latest_qualifying(raw_qualifying).select(
        "series",
        race_key().alias("raceId"),
        F.col("Abbreviation").alias("driverId"),
        lap_clock_seconds("Q1").alias("q1"),
        lap_clock_seconds("Q2").alias("q2"),
        lap_clock_seconds("Q3").alias("q3"),
        as_int("Position").alias("position"),
    )


def qualifying_time_rejects(raw_qualifying: DataFrame) -> DataFrame:
    """Qualifying time texts that cannot be read (such as ``DNF``), with race, driver and part."""
    cur = latest_qualifying(raw_qualifying)
    parts = F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).alias("text")) for p in ("Q1", "Q2", "Q3")])
    return (
        cur.select("series", race_key().alias("raceId"), F.col("Abbreviation").alias("driverId"), F.inline(parts))
        .where(is_unparseable_clock("text"))
    )


# Reference SQL (DuckDB dialect) over the raw feeds registered as tables under
# their own names, for the default seasons and cut-off.

BUILD_DRIVER_RACES_SQL = f"""
WITH {ELIGIBLE_CTE},
lap_rows AS (
    SELECT l.series, CAST(l.season AS VARCHAR) || '_' || CAST(l.RoundNumber AS VARCHAR) AS raceId,
           l.Driver AS driverId,
           CASE WHEN regexp_full_match(trim(l.DriverNumber), '[0-9]+') THEN CAST(trim(l.DriverNumber) AS INTEGER) END AS num,
           trim(l.Team) AS team
    FROM raw_laps l
    WHERE EXISTS (SELECT 1 FROM races r
                  WHERE r.series = l.series AND r.season = l.season AND r.RoundNumber = l.RoundNumber)
),
numbers AS (SELECT series, raceId, driverId, min(num) AS driver_number FROM lap_rows GROUP BY ALL),
votes AS (
    SELECT series, raceId, driverId, team, count(*) AS n FROM lap_rows WHERE team IS NOT NULL GROUP BY ALL
),
teams AS (
    SELECT series, raceId, driverId, team FROM votes
    QUALIFY row_number() OVER (PARTITION BY series, raceId, driverId ORDER BY n DESC, team) = 1
)
SELECT n.series, n.raceId, n.driverId, n.driver_number, t.team
FROM numbers n LEFT JOIN teams t USING (series, raceId, driverId)
"""

BUILD_SECTORS_SQL = f"""
WITH {ELIGIBLE_CTE},
latest_circuits AS (
    SELECT DISTINCT series, season, RoundNumber, sector_1, sector_2, fetched_at FROM raw_circuits
    QUALIFY fetched_at IS NOT DISTINCT FROM max(fetched_at) OVER (PARTITION BY series, season, RoundNumber)
),
bounds AS (
    SELECT c.series, r.raceId, c.sector_1, c.sector_2
    FROM latest_circuits c
    JOIN races r ON r.series = c.series AND r.season = c.season AND r.RoundNumber = c.RoundNumber
    WHERE c.sector_1 IS NOT NULL AND c.sector_2 IS NOT NULL
)
SELECT series, raceId, 1 AS sector, 0.0 AS start_distance FROM bounds
UNION ALL SELECT series, raceId, 2, sector_1 FROM bounds
UNION ALL SELECT series, raceId, 3, sector_2 FROM bounds
"""

BUILD_DRIVERS_SQL = f"""
WITH {ELIGIBLE_CTE},
latest_results AS (
    SELECT DISTINCT * FROM raw_results
    QUALIFY fetched_at IS NOT DISTINCT FROM
        max(fetched_at) OVER (PARTITION BY series, season, RoundNumber, DriverNumber)
),
named AS (
    SELECT x.* FROM latest_results x
    WHERE x.Abbreviation IS NOT NULL
      AND EXISTS (SELECT 1 FROM races r
                  WHERE r.series = x.series AND r.season = x.season AND r.RoundNumber = x.RoundNumber)
)
SELECT series, Abbreviation AS driverId, FullName AS driver FROM named
QUALIFY row_number() OVER (PARTITION BY series, Abbreviation ORDER BY season, RoundNumber, FullName NULLS LAST) = 1
"""
