"""Passes and battles between cars, from the time at which each car was at fixed points of the track.

The sample feed shrinks to one time per car, lap and point (every 100 m) in column arithmetic. What is left of a race
is a table of points by cars, small however often the feed repeats itself. Each race is then compared car by car in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.functions.columns import LAP_KEYS, race_key
from lapframe.operators.laps import latest_laps
from lapframe.operators.resample import clean_axis, latest_per_sample

RACE = ["series", "raceId"]
#: Metres between two points of the track.
STEP = 100.0
#: Cars within this many milliseconds of each other are in a battle.
CLOSE = 1000.0


def times_at_points(raw_samples: DataFrame, step: float = STEP) -> DataFrame:
    """``time`` (session ms) of each car and lap at the multiples of ``step`` within the lap's sampled distances.

    Every sample owns the points after the sample before it, up to and including its own place.
    """
    samples = raw_samples.where(F.col("LapNumber").isNotNull() & ~F.isnan("LapNumber"))
    current = latest_per_sample(samples.select(*LAP_KEYS, "SessionTime", "Distance", "fetched_at"), LAP_KEYS)
    kept, trace = clean_axis(current, LAP_KEYS, "Distance", ["SessionTime"])
    here, now = F.col("Distance"), F.col("SessionTime").cast("double")
    before, then = F.lag("Distance").over(trace), F.lag("SessionTime").over(trace).cast("double")
    owned = kept.select(
        *LAP_KEYS, here.alias("d1"), now.alias("t1"), before.alias("d0"), then.alias("t0"),
        F.greatest(F.coalesce(F.floor(before / step) + 1, F.ceil(here / step)), F.lit(1)).alias("first"), F.floor(here / step).alias("last"),
    ).where("first <= last")
    points = owned.withColumn("point", F.explode(F.sequence("first", "last")))
    at = F.col("point") * step
    time = F.when(at == F.col("d1"), F.col("t1")).otherwise(F.col("t0") + (F.col("t1") - F.col("t0")) * (at - F.col("d0")) / (F.col("d1") - F.col("d0")))
    return points.select("series", race_key().alias("raceId"), F.col("DriverNumber").alias("car"), F.col("LapNumber").cast("int").alias("lap"), "point", time.alias("time"))


def pit_laps(raw_laps: DataFrame) -> DataFrame:
    """Laps on which a car entered or left the pits."""
    return latest_laps(raw_laps).where(F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull()).select(
        "series", race_key().alias("raceId"), F.col("DriverNumber").alias("car"), F.col("LapNumber").cast("int").alias("lap")
    )


class Pair:
    """Two cars at the points that both passed on equal laps, in order."""

    def __init__(self, race: pd.DataFrame, one: str, other: str):
        both = race[[one, other]].dropna()
        self.laps, self.points = both.index.get_level_values(0).to_numpy(), both.index.get_level_values(1).to_numpy()
        self.times = both.to_numpy()
        lead = np.sign(self.times[:, 1] - self.times[:, 0])  # 1 where the first car is ahead
        last = np.maximum.accumulate(np.where(lead != 0, np.arange(len(lead)), -1))
        self.lead = np.where(last >= 0, lead[last], 0)  # level cars keep their order
        self.passes = np.flatnonzero((self.lead[1:] * self.lead[:-1]) < 0) + 1


def pairs_of(times: pd.DataFrame) -> Iterator[tuple[str, str, Pair]]:
    """Every two cars of a race, smaller number first."""
    race = times.pivot(index=["lap", "point"], columns="car", values="time").sort_index()
    for one, other in combinations(sorted(race.columns), 2):
        yield one, other, Pair(race, one, other)


PASSES = "series string, raceId string, lap int, distance double, passing_car string, passed_car string, session_time double, in_pits boolean"


def overtakes_on_track(raw_samples: DataFrame, raw_laps: DataFrame, step: float = STEP) -> DataFrame:
    """Every pass: on which lap and where, who passed whom and when, and whether either car was in the pits then.

    Cars are compared on equal laps, so lapping a car is no pass. ``in_pits`` looks at the laps of the
    point where the order changed and of the one before.
    """

    def find(times: pd.DataFrame, pits: pd.DataFrame) -> pd.DataFrame:
        rows, stops = [], set(zip(pits["car"], pits["lap"]))
        for one, other, pair in pairs_of(times) if len(times) else ():
            for i in pair.passes:
                ahead = int(pair.lead[i] < 0)
                laps = {pair.laps[i], pair.laps[i - 1]}
                cars = (one, other)
                in_pits = any((car, lap) in stops for car in cars for lap in laps)
                rows.append((times["series"].iat[0], times["raceId"].iat[0], pair.laps[i], pair.points[i] * step, cars[ahead], cars[1 - ahead], pair.times[i, ahead], in_pits))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PASSES.split(", ")])

    times = times_at_points(raw_samples, step)
    return times.groupBy(*RACE).cogroup(pit_laps(raw_laps).groupBy(*RACE)).applyInPandas(find, PASSES)


BATTLES = (
    "series string, raceId string, car_a string, car_b string, first_lap int, first_distance double, last_lap int, last_distance double, "
    "start_time double, end_time double, n_points bigint, min_gap double, n_passes bigint"
)


def car_battles(raw_samples: DataFrame, step: float = STEP, close: float = CLOSE) -> DataFrame:
    """Every unbroken run of points at which two cars were within ``close`` milliseconds, and how often they swapped places in it."""

    def find(times: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for one, other, pair in pairs_of(times):
            gap = np.abs(pair.times[:, 1] - pair.times[:, 0])
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gap <= close, [False]])))
            for start, end in zip(edges[::2], edges[1::2]):
                last, passes = end - 1, np.count_nonzero((pair.passes >= start) & (pair.passes < end))
                rows.append((
                    times["series"].iat[0], times["raceId"].iat[0], one, other,
                    pair.laps[start], pair.points[start] * step, pair.laps[last], pair.points[last] * step,
                    pair.times[start].min(), pair.times[last].min(), end - start, gap[start:end].min() / 1000, passes,
                ))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in BATTLES.split(", ")])

    return times_at_points(raw_samples, step).groupBy(*RACE).applyInPandas(find, BATTLES)
