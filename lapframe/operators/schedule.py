"""The schedule gate: which events count as held races.

A race is one ``series, season, RoundNumber``. Its current schedule row is the
latest fetch. It is eligible when that row is in one of the load's seasons, is
a numbered round (round 0 is pre-season testing), has a date, and that date,
read as UTC, is not after the load's cut-off instant. The loader additionally
needs laps for it.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.functions.columns import DEFAULT_SEASONS, RACE_KEYS, as_of_ntz, race_key
from lapframe.operators.dedupe import latest_rows


def current_events(schedule: DataFrame) -> DataFrame:
    """The latest fetch of each scheduled event."""
    return latest_rows(schedule, RACE_KEYS)


def filter_seasons(df: DataFrame, seasons: Iterable[int] = DEFAULT_SEASONS, col: str = "season") -> DataFrame:
    """Keep rows of the given seasons."""
    return df.where(F.col(col).isin(list(seasons)))


def filter_numbered_rounds(schedule: DataFrame) -> DataFrame:
    """Drop round 0, the pre-season test."""
    return schedule.where(F.col("RoundNumber") != 0)


def filter_dated_events(schedule: DataFrame) -> DataFrame:
    """Drop events without a date (cancelled or not yet fixed)."""
    return schedule.where(F.col("EventDate").isNotNull())


def filter_past_events(schedule: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Drop events later than the cut-off; an event exactly at the cut-off stays."""
    return schedule.where(F.col("EventDate") <= as_of_ntz(as_of))


def eligible_schedule(
    schedule: DataFrame, seasons: Iterable[int] = DEFAULT_SEASONS, as_of: str | datetime | None = None
) -> DataFrame:
    """Current schedule rows of held, numbered, dated events in the seasons."""
    current = current_events(schedule)
    return filter_past_events(filter_dated_events(filter_numbered_rounds(filter_seasons(current, seasons))), as_of)


def eligible_events(
    schedule: DataFrame, seasons: Iterable[int] = DEFAULT_SEASONS, as_of: str | datetime | None = None
) -> DataFrame:
    """The gated schedule with its race key, name and date."""
    return eligible_schedule(schedule, seasons, as_of).select(
        "series",
        race_key().alias("raceId"),
        "season",
        F.col("RoundNumber").alias("round"),
        F.col("EventName").alias("event_name"),
        F.col("EventDate").alias("event_date"),
    )


def race_keys_of(df: DataFrame) -> DataFrame:
    """Distinct race keys present in a raw feed (aggregated before any join)."""
    return df.select(*RACE_KEYS).distinct()


def races_with_laps(schedule: DataFrame, laps: DataFrame) -> DataFrame:
    """Keep schedule rows whose race has at least one lap row."""
    return schedule.join(race_keys_of(laps), RACE_KEYS, "left_semi")


def eligible_races(
    schedule: DataFrame,
    laps: DataFrame,
    seasons: Iterable[int] = DEFAULT_SEASONS,
    as_of: str | datetime | None = None,
) -> DataFrame:
    """Current schedule rows of every race a load may take: gated and with laps."""
    return races_with_laps(eligible_schedule(schedule, seasons, as_of), laps)


def pending_races(
    schedule: DataFrame,
    laps: DataFrame,
    loaded: DataFrame | None = None,
    seasons: Iterable[int] = DEFAULT_SEASONS,
    as_of: str | datetime | None = None,
) -> DataFrame:
    """Eligible races with laps that are not yet in ``loaded`` (``series, raceId``)."""
    events = eligible_events(races_with_laps(schedule, laps), seasons, as_of)
    if loaded is not None:
        events = events.join(loaded.select("series", "raceId").distinct(), ["series", "raceId"], "left_anti")
    return events.select("series", "raceId", "season", "round")


def build_races(races: DataFrame) -> DataFrame:
    """The races dimension from eligible schedule rows."""
    return races.select(
        "series",
        race_key().alias("raceId"),
        "season",
        F.col("RoundNumber").alias("round"),
        F.col("EventName").alias("gp_name"),
        F.col("Location").alias("location"),
        F.col("Country").alias("country"),
        F.to_date("EventDate").alias("event_date"),
    )


# Reference SQL (DuckDB dialect) over the raw feeds registered as tables under
# their own names, for the default seasons and cut-off. The test suite runs
# these next to the Spark builders.

ELIGIBLE_CTE = """
latest_schedule AS (
    SELECT DISTINCT * FROM raw_schedule
    QUALIFY fetched_at IS NOT DISTINCT FROM max(fetched_at) OVER (PARTITION BY series, season, RoundNumber)
),
eligible AS (
    SELECT *, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId
    FROM latest_schedule
    WHERE season IN (2025, 2026) AND RoundNumber <> 0 AND EventDate IS NOT NULL
      AND EventDate <= TIMESTAMP '2026-09-17 00:00:00'
),
races AS (
    SELECT * FROM eligible e
    WHERE EXISTS (SELECT 1 FROM raw_laps l
                  WHERE l.series = e.series AND l.season = e.season AND l.RoundNumber = e.RoundNumber)
)"""

ELIGIBLE_EVENTS_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT series, raceId, season, RoundNumber AS round, EventName AS event_name, EventDate AS event_date
FROM eligible
"""

BUILD_RACES_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT series, raceId, season, RoundNumber AS round, EventName AS gp_name, Location AS location,
       Country AS country, CAST(EventDate AS DATE) AS event_date
FROM races
"""
