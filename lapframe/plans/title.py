"""Chances of winning a championship, by playing out the rounds to come from the form so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.functions.columns import CAR_KEYS, RACE_KEYS
from lapframe.operators.dedupe import latest_rows

#: Seasons that are played out; the chances' standard error is then at most 0.0025.
PLAYED = 40_000
ODDS = "series string, season int, round int, driverId string, points double, title_chance double"


def round_scores(raw_session_results: DataFrame) -> DataFrame:
    """Points of every driver in every round held, over all its sessions."""
    rows = raw_session_results.withColumn("SessionType", F.lower(F.trim("SessionType")))
    current = latest_rows(rows, [*CAR_KEYS, "SessionType"])
    return current.groupBy(*RACE_KEYS, F.col("Abbreviation").alias("driverId")).agg(F.sum(F.coalesce(F.nanvl("Points", F.lit(0.0)), F.lit(0.0))).alias("score"))


def chances(scores: np.ndarray, to_come: int, draw: np.random.Generator, played: int = PLAYED) -> np.ndarray:
    """Each driver's chance of the highest total, from ``scores`` (a row per round held); drivers level at the top share it."""
    held = len(scores)
    if held == 1 or to_come == 0:
        played = 1  # there is only one way to go on
    times = draw.multinomial(to_come, np.full(held, 1 / held), size=played)
    totals = scores.sum(axis=0) + times @ scores
    top = totals == totals.max(axis=1, keepdims=True)
    return (top / top.sum(axis=1, keepdims=True)).mean(axis=0)


def title_odds(raw_session_results: DataFrame, raw_schedule: DataFrame, played: int = PLAYED) -> DataFrame:
    """``points`` and ``title_chance`` of every driver after every round held.

    A round to come repeats the scores of one of the rounds held so far, drawn at random. A season of one
    championship is a group: a few rounds by a few drivers.
    """
    planned = latest_rows(raw_schedule, RACE_KEYS).where(F.col("EventDate").isNotNull()).select(*RACE_KEYS)

    def play(rows: pd.DataFrame, rounds: pd.DataFrame) -> pd.DataFrame:
        found = []
        for number in sorted(rows["RoundNumber"].unique()) if len(rows) else ():
            scores = rows[rows["RoundNumber"] <= number].pivot(index="RoundNumber", columns="driverId", values="score").fillna(0.0)
            season = int(rows["season"].iat[0])
            chance = chances(scores.to_numpy(), int((rounds["RoundNumber"] > number).sum()), np.random.default_rng([season, int(number)]), played)
            after = {"series": rows["series"].iat[0], "season": season, "round": number, "driverId": scores.columns, "points": scores.sum().to_numpy()}
            found.append(pd.DataFrame(after | {"title_chance": chance}))
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in ODDS.split(", ")])

    season = ["series", "season"]
    return round_scores(raw_session_results).groupBy(*season).cogroup(planned.groupBy(*season)).applyInPandas(play, ODDS)
