"""Pit strategy: the fastest way to run a race with each number of stops, and where a car would rejoin after one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import CAR_KEYS, as_int, race_key
from lapframe.operators.laps import latest_laps

RACE = ["series", "raceId"]
COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET"]
SCHEMA = "series string, raceId string, stops int, total_time double, compounds array<string>, stint_laps array<int>"


def optimal_pit_strategy(clean: DataFrame, raw_laps: DataFrame, losses: DataFrame, most_stops: int = 3) -> DataFrame:
    """Per race and number of stops: the least total time, and compounds and stint lengths that reach it.

    Lap time is fitted by least squares as a driver's level, a compound's level and wear per lap of tyre age, and
    a trend over the race. Races whose laps leave that open give no row. Every stint starts on a new
    set and lasts no longer than the compound was seen to last. A stop costs the race's median loss; without
    one, only strategies without a stop are timed.

    A race is one group: its laps are a few thousand at most, however many races there are. The fit and
    the search are defined inside this function, so they travel to the workers with the plan.
    """

    def fit(laps: pd.DataFrame) -> tuple[list[str], np.ndarray, float] | None:
        """Compounds, their cost by stint length (row 0: no lap) and the time that all strategies share."""
        used = [c for c in COMPOUNDS if (laps["compound"] == c).any()]
        age, lap = laps["tyre_life"].to_numpy(float), laps["lap"].to_numpy(float)
        worn = np.stack([laps["compound"].to_numpy() == c for c in used], axis=1).astype(float)
        given = pd.DataFrame(np.column_stack([worn, worn * age[:, None], lap, laps["lap_time"]]))
        driver = laps["driverId"].to_numpy()
        apart = (given - given.groupby(driver).transform("mean")).to_numpy()
        factors, times = apart[:, :-1], apart[:, -1]
        size = np.sqrt((given.to_numpy()[:, :-1] ** 2).sum(axis=0))
        size[size == 0] = 1.0
        # The compounds' levels may shift together against the drivers'; anything else must be determined.
        if np.linalg.matrix_rank(factors / size, tol=1e-9) < factors.shape[1] - 1:
            return None
        found = np.linalg.lstsq(factors / size, times, rcond=1e-9)[0] / size
        level = (given.iloc[:, -1] - given.iloc[:, :-1].to_numpy() @ found).groupby(driver).mean().mean()
        n = int(laps["race_laps"].iloc[0])
        length = np.arange(n + 1)[:, None]
        kinds = len(used)
        cost = found[:kinds] * length + found[kinds:-1] * length * (length + 1) / 2
        longest = np.array([age[worn[:, i] > 0].max() for i in range(kinds)])
        cost = np.where((length > 0) & (length <= longest), cost, np.inf)
        return used, cost, n * level + found[-1] * n * (n + 1) / 2

    def search(laps: pd.DataFrame) -> pd.DataFrame:
        """Extend the best splits of the first laps by one stint at a time."""
        rows: list[tuple] = []
        fitted = fit(laps)
        if fitted:
            used, cost, shared = fitted
            tyre, stint = cost.argmin(axis=1), cost.min(axis=1)
            loss, n = laps["stop_loss"].iloc[0], len(cost) - 1
            best, before = stint, []
            for stops in range(1 if pd.isna(loss) else most_stops + 1):
                if stops:
                    options = np.full((n + 1, n + 1), np.inf)  # laps so far, laps of the new stint
                    for last in range(1, n + 1):
                        options[last:, last] = best[: n + 1 - last] + stint[last]
                    before.append(options.argmin(axis=1))
                    best = options.min(axis=1)
                if np.isfinite(best[n]):
                    lengths, at = [], n
                    for choice in before[::-1]:
                        lengths.append(int(choice[at]))
                        at -= lengths[-1]
                    lengths = [at, *lengths[::-1]]
                    total = best[n] + shared + (stops * loss if stops else 0.0)
                    rows.append((laps["series"].iloc[0], laps["raceId"].iloc[0], stops, total, [used[tyre[x]] for x in lengths], lengths))
        return pd.DataFrame(rows, columns=["series", "raceId", "stops", "total_time", "compounds", "stint_laps"])

    fit_on = clean.where(F.col("tyre_life").isNotNull() & F.col("compound").isin(COMPOUNDS))
    race_laps = raw_laps.groupBy("series", race_key().alias("raceId")).agg(F.max(as_int("LapNumber")).alias("race_laps"))
    loss = losses.groupBy(*RACE).agg(F.percentile("loss", F.lit(0.5)).alias("stop_loss"))
    return (
        fit_on.select(*RACE, "driverId", "lap", "lap_time", "compound", "tyre_life")
        .join(race_laps, RACE)
        .join(loss, RACE, "left")
        .groupBy(*RACE)
        .applyInPandas(search, SCHEMA)
    )


def pit_rejoin(raw_laps: DataFrame, losses: DataFrame) -> DataFrame:
    """Per car and lap: its position, and where and between which cars it would rejoin if it pitted then.

    A stop costs the race's median loss. A lap ends when its time is up or, without a time, when the car's next lap starts; laps
    with neither are left out. Times are compared in whole and half milliseconds, so exactly. The cars
    on one lap travel as an array: there are no more of them than cars in the race.
    """
    car = Window.partitionBy(*CAR_KEYS).orderBy("LapNumber")
    follows = F.lead("LapNumber").over(car) == F.col("LapNumber") + 1
    end = F.coalesce(F.col("LapStartTime") + F.col("LapTime"), F.when(follows, F.lead("LapStartTime").over(car)))
    ends = latest_laps(raw_laps).select("series", race_key().alias("raceId"), F.col("Driver").alias("driverId"), as_int("LapNumber").alias("lap"), end.cast("double").alias("end"))
    cost = losses.groupBy(*RACE).agg(F.percentile(F.round(F.col("loss") * 1000), F.lit(0.5)).alias("cost"))
    together = Window.partitionBy(*RACE, "lap")
    laps = ends.where("end is not null").withColumn("cars", F.collect_list(F.struct("end", "driverId")).over(together)).join(cost, RACE, "left")
    back = F.col("end") + F.col("cost")
    others = F.filter("cars", lambda c: c["driverId"] != F.col("driverId"))
    ahead, behind = F.filter(others, lambda c: c["end"] < back), F.filter(others, lambda c: c["end"] >= back)
    # The nearest car ahead ended last; of several, the smaller id counts.
    last = F.array_max(F.transform(ahead, lambda c: c["end"]))
    before = F.array_min(F.filter(ahead, lambda c: c["end"] == last))
    after = F.array_min(behind)
    return laps.select(
        *RACE, "driverId", "lap",
        (F.size(F.filter("cars", lambda c: c["end"] < F.col("end"))) + 1).alias("position"),
        F.when(F.col("cost").isNotNull(), F.size(ahead) + 1).alias("rejoin_position"),
        before["driverId"].alias("car_ahead"), ((back - before["end"]) / 1000).alias("gap_ahead"),
        after["driverId"].alias("car_behind"), ((after["end"] - back) / 1000).alias("gap_behind"),
    )
