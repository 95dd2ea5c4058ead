"""Lap time predictions against the laps that they were not fitted on, and tyre offsets on a small stint."""

from __future__ import annotations

import datetime
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapframe import jobs
from lapframe.operators.dedupe import latest_rows
from lapframe.plans.lap_analysis import stint_tyre_offsets
from lapframe.plans.strategy import optimal_pit_strategy
from lapframe.plans.weather import weather_pace_correction
from lapframe.sources.schemas import RAW_LAPS

CAR = ["series", "raceId", "driverId"]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_lap_times_beat_the_mean_of_the_training_laps(spark, data_root, folder):
    path = str(data_root / folder)
    clean = jobs.clean_laps(spark, path)
    means = clean.where("lap % 2 = 1").groupBy(*CAR).agg(F.avg("lap_time").alias("mean"))
    predicted = jobs.lap_time_model(spark, path)
    joined = clean.where("lap % 2 = 0").join(predicted, [*CAR, "lap"], "left").join(means, CAR, "left")
    error = F.abs(F.col("lap_time") - F.col("predicted"))
    row = joined.agg(
        F.count_if(F.col("predicted").isNull()).alias("missing"),
        F.avg(error).alias("error"),
        F.avg(F.when(F.col("mean").isNotNull(), error)).alias("comparable"),
        F.avg(F.abs(F.col("lap_time") - F.col("mean"))).alias("of_mean"),
    ).first()
    assert row["missing"] == 0
    assert row["error"] <= 0.6
    assert row["comparable"] < row["of_mean"]


def _laps(spark, rows):
    """Made-up laps: number, time in ms, tyre age, stint, and hours until they were fetched."""
    start = datetime.datetime(2025, 5, 1)
    blank = dict.fromkeys(RAW_LAPS.fieldNames())
    key = {"series": "X", "season": 2025, "RoundNumber": 1, "Driver": "AAA", "DriverNumber": "7"}
    return spark.createDataFrame(
        [
            blank | key | {"LapNumber": float(n), "LapTime": t, "TyreLife": a, "Stint": s, "fetched_at": start + datetime.timedelta(hours=h)}
            for n, t, a, s, h in rows
        ],
        RAW_LAPS,
    )


def test_used_tyres_fitted_at_a_stop(spark):
    laps = _laps(
        spark,
        [
            (1, None, 1.0, 1.0, 0), (2, 90_000, 2.0, 1.0, 0),
            (3, 91_000, float("nan"), 2.0, 0), (4, 91_500, 6.0, 2.0, 0), (5, 99_000, 7.0, 2.0, 0), (5, 92_000, 7.0, 2.0, 5),
            (6, 90_000, None, float("nan"), 0),
        ],
    )
    rows = {r["stint"]: r for r in stint_tyre_offsets(laps).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["tyre_age"], rows[1]["laps_before"], rows[1]["slope"]) == (1, 0, None)
    assert (rows[2]["first_lap"], rows[2]["tyre_age"], rows[2]["laps_before"]) == (3, 5, 4)
    assert rows[2]["slope"] == pytest.approx(0.5) and rows[2]["new_tyre_time"] == pytest.approx(91.0 - 4 * 0.5)


def test_latest_row_is_taken_whole(spark):
    rows = [(1, None, 5.0, 2), (1, 3.0, None, 1), (2, 1.0, 9.0, 1), (2, 2.0, 1.0, 1)]
    latest = latest_rows(spark.createDataFrame(rows, "k int, a double, b double, fetched_at int"), ["k"])
    assert sorted(map(tuple, latest.collect())) == [(1, None, 5.0, 2), (2, 2.0, 1.0, 1)]


def test_weather_effects_equal_a_full_least_squares_fit(spark):
    draw = np.random.default_rng(3)
    rows = []
    for race, wet in (("1", True), ("2", False)):
        for driver, lap in itertools.product("ABC", range(2, 14)):
            rain = wet and lap in (5, 6, 7, 11)
            temp = 30.0 + 4 * float(draw.random())
            time = 90 + ord(driver) / 50 - 0.05 * lap + 0.2 * temp + 6 * rain + float(draw.normal()) / 10
            rows.append(("X", race, driver, lap, time, temp, rain))
    rows += [("X", "1", "A", 20, 95.0, None, None), ("X", "3", "A", 2, 95.0, 30.0, True), ("X", "4", "A", 2, 95.0, None, None)]
    schema = "series string, raceId string, driverId string, lap int, lap_time double, track_temp double, rainfall boolean"
    found = {(r["raceId"], r["driverId"], r["lap"]): r for r in weather_pace_correction(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == len(rows)
    for race in "12":
        laps = [r for r in rows if r[1] == race and r[5] is not None]
        design = np.array([[d == r[2] for d in "ABC"] + [r[3], r[5], r[6]] for r in laps], dtype=float)
        temp, rain = np.linalg.lstsq(design, np.array([r[4] for r in laps]), rcond=None)[0][-2:]
        row = found[race, "A", 5]
        assert row["temp_effect"] == pytest.approx(temp)
        assert row["rain_effect"] == (pytest.approx(rain) if race == "1" else None)
        mean = np.mean([r[5] for r in laps])
        expected = row["lap_time"] - temp * (row["track_temp"] - mean) - (rain if row["rainfall"] else 0)
        assert row["corrected_time"] == pytest.approx(expected)
    assert found["1", "A", 20]["corrected_time"] is None and found["1", "A", 20]["temp_effect"] is not None
    assert (found["3", "A", 2]["temp_effect"], found["3", "A", 2]["corrected_time"]) == (None, 95.0)
    assert (found["4", "A", 2]["temp_effect"], found["4", "A", 2]["corrected_time"]) == (None, None)


def test_best_strategy_equals_a_search_of_all(spark):
    level, wear, trend, drivers = {"SOFT": 0.0, "HARD": 1.2}, {"SOFT": 0.9, "HARD": 0.2}, -0.1, {"A": 90.0, "B": 92.0}

    def lap_time(driver: float, compound: str, age: int, lap: int) -> float:
        return driver + level[compound] + wear[compound] * age + trend * lap

    laps = [
        ("X", "2025_1", d, lap, lap_time(base, c, age, lap), c, age)
        for d, base in drivers.items()
        for c, start, first_age in (("SOFT", 2, 2 if d == "A" else 1), ("HARD", 6, 1 if d == "A" else 3))
        for lap, age in zip(range(start, start + 4), range(first_age, first_age + 4))
    ]
    clean = spark.createDataFrame(
        [*laps, ("X", "2025_2", "A", 2, 90.0, "SOFT", 1)],
        "series string, raceId string, driverId string, lap int, lap_time double, compound string, tyre_life int",
    )
    raw_laps = spark.createDataFrame([("X", 2025, 1, 9.0), ("X", 2025, 2, 9.0)], "series string, season int, RoundNumber int, LapNumber double")
    losses = spark.createDataFrame([("X", "2025_1", 1.0), ("X", "2025_1", 2.0), ("X", "2025_1", None)], "series string, raceId string, loss double")
    found = {r["stops"]: r for r in optimal_pit_strategy(clean, raw_laps, losses).collect()}

    longest = {c: max(r[6] for r in laps if r[5] == c) for c in level}
    best: dict[int, float] = {}
    for stops in range(4):
        for lengths in itertools.product(range(1, 10), repeat=stops + 1):
            if sum(lengths) != 9:
                continue
            for tyres in itertools.product(level, repeat=stops + 1):
                if all(n <= longest[c] for n, c in zip(lengths, tyres)):
                    ages = [(c, age) for n, c in zip(lengths, tyres) for age in range(1, n + 1)]
                    total = stops * 1.5 + sum(lap_time(91.0, c, age, lap) for lap, (c, age) in enumerate(ages, 1))
                    best[stops] = min(total, best.get(stops, np.inf))
    assert {s: pytest.approx(r["total_time"]) for s, r in found.items()} == best
    assert all(r["raceId"] == "2025_1" and sum(r["stint_laps"]) == 9 and len(r["compounds"]) == s + 1 for s, r in found.items())
