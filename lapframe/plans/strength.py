"""How much of a result is the driver and how much the car, from all races of a championship together.

Two entrants of a race form a contest, which the better classified one wins. An entrant is as strong as its driver
times its team, and beats another with a probability of its share of both strengths. Spark counts the contests between
each two pairs of driver and team; what is left is fitted by Newton's method, one championship at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.functions.columns import CAR_KEYS, RACE_KEYS
from lapframe.operators.dedupe import latest_rows

STRENGTHS = "series string, kind string, name string, strength double"


def classified_entrants(raw_results: DataFrame) -> DataFrame:
    """Driver, team and place of every classified entrant whose team is known."""
    place = F.when(F.col("ClassifiedPosition").rlike("^[0-9]+$"), F.col("ClassifiedPosition").cast("int"))
    entrants = latest_rows(raw_results, CAR_KEYS).select(*RACE_KEYS, F.col("Abbreviation").alias("driver"), F.trim("TeamName").alias("team"), place.alias("place"))
    return entrants.where("place is not null and team <> ''")


def fit_strengths(design: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Logarithms of the strengths that maximise the likelihood less half the sum of their squares.

    A row of ``design`` is a kind of contest: 1 for the winner's driver and team, -1 for the loser's. ``wins`` counts it.
    """
    found = np.zeros(design.shape[1])

    def value(at: np.ndarray) -> float:
        return -(wins * np.logaddexp(0, -design @ at)).sum() - at @ at / 2

    while True:
        lost = 1 / (1 + np.exp(design @ found))
        slope = design.T @ (wins * lost) - found
        step = np.linalg.solve((design.T * (wins * lost * (1 - lost))) @ design + np.eye(len(found)), slope)
        size = 1.0
        while value(found + size * step) < value(found) and size > 1e-9:
            size /= 2
        found = found + size * step
        if np.abs(size * step).max() < 1e-10:
            return found


def driver_team_strength(raw_results: DataFrame) -> DataFrame:
    """``strength`` of every driver and team of a championship, over all seasons, and in how many ``races`` they had a contest.

    Strengths are positive and centred on 1. Entrants with equal places form no contest.
    """
    entrants = classified_entrants(raw_results)
    side = F.struct("driver", "team")
    winners = entrants.select(*RACE_KEYS, side.alias("winner"), F.col("place").alias("won"))
    losers = entrants.select(*RACE_KEYS, side.alias("loser"), F.col("place").alias("lost"))
    contests = winners.join(losers, RACE_KEYS).where("won < lost").groupBy("series", "winner", "loser").agg(F.count("*").alias("n"))
    contests = contests.select("series", *(F.col(s)[k].alias(f"{s}_{k}") for s in ("winner", "loser") for k in ("driver", "team")), "n")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        names = sorted({(kind, name) for s in ("winner", "loser") for kind in ("driver", "team") for name in rows[f"{s}_{kind}"]})
        place = {name: i for i, name in enumerate(names)}
        design = np.zeros((len(rows), len(names)))
        for s, sign in (("winner", 1), ("loser", -1)):
            for kind in ("driver", "team"):
                np.add.at(design, (np.arange(len(rows)), [place[kind, n] for n in rows[f"{s}_{kind}"]]), sign)
        strength = np.exp(fit_strengths(design, rows["n"].to_numpy(float)))
        return pd.DataFrame({"series": rows["series"].iat[0], "kind": [k for k, _ in names], "name": [n for _, n in names], "strength": strength})

    # Where a race has two different places, every entrant has a contest.
    decided = entrants.groupBy(*RACE_KEYS).agg(F.min("place").alias("best"), F.max("place").alias("worst")).where("best < worst")
    named = entrants.join(decided, RACE_KEYS, "left_semi").select(
        *RACE_KEYS, F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in ("driver", "team")))).alias("of")
    )
    races = named.distinct().groupBy("series", "of.kind", "of.name").agg(F.count("*").alias("races"))
    return contests.groupBy("series").applyInPandas(fit, STRENGTHS).join(races, ["series", "kind", "name"]).select("series", "kind", "name", "strength", "races")
