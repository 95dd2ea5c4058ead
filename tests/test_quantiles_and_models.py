"""Percentiles against sorted values, ratings and resampled laps against plain Python, and models on made-up races."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from compare import duckdb_over
from helpers import FETCHED, feed
from lapframe import jobs
from lapframe.operators.laps import CLEAN_LAPS_SQL
from lapframe.plans import models as MD
from lapframe.plans import results_analysis as RA
from lapframe.plans import sample_analysis as SA
from lapframe.plans import telemetry_analysis as TA
from lapframe.sources import raw
from lapframe.warehouse import sketches as SK

LAPS = "series string, raceId string, driverId string, lap int, lap_time double, compound string, stint int"
RACE = ("X", "2026_1")


def assert_percentiles(row, values, **expected):
    """Each value given lies within 1 % of the ranks of its share."""
    values = np.sort(values)
    for name, share in expected.items():
        low, high = np.searchsorted(values, row[name], "left"), np.searchsorted(values, row[name], "right")
        assert low < high and low - 0.01 * len(values) - 1 <= share * len(values) <= high + 0.01 * len(values) + 1, (name, row)


def test_lap_time_percentiles(spark, small):
    clean = duckdb_over(small, CLEAN_LAPS_SQL)
    clean["season"] = clean["raceId"].str[:4].astype(int)
    groups = {key: g["lap_time"].to_numpy() for key, g in clean.dropna(subset="compound").groupby(["series", "season", "compound"])}
    found = {(r["series"], r["season"], r["compound"]): r for r in jobs.approx_lap_time_quantiles(spark, small).collect()}
    assert found.keys() == groups.keys()
    for key, row in found.items():
        assert row["n_laps"] == len(groups[key])
        assert_percentiles(row, groups[key], p10=0.1, p50=0.5, p90=0.9)


def test_speed_percentiles(spark, tiny):
    speeds = f"WITH {SA.CAR_SAMPLES_CTE} SELECT series, raceId, 50 * floor(Distance / 50) AS d, Speed FROM car_samples WHERE NOT isnan(Distance)"
    groups = {key: g["Speed"].to_numpy() for key, g in duckdb_over(tiny, speeds).groupby(["series", "raceId", "d"])}
    found = {(r["series"], r["raceId"], r["distance"]): r for r in jobs.approx_speed_percentiles(spark, tiny).collect()}
    assert found.keys() == groups.keys()
    for key, row in found.items():
        assert row["n_samples"] == len(groups[key])
        assert_percentiles(row, groups[key], p50=0.5, p95=0.95)


def test_sketches_merge_without_reading_laps_again(spark, small):
    table = f"{tempfile.mkdtemp(prefix='sketches-', dir='/tmp')}/sketches"
    laps = raw.scan_laps(spark, small)
    for part in ("RoundNumber % 2 = 0", "RoundNumber % 2 = 1", "RoundNumber % 2 = 0"):  # a race that comes again is replaced
        stored = SK.update_sketches(spark, table, laps.where(part))
    clean = duckdb_over(small, CLEAN_LAPS_SQL)
    clean["season"], clean["round"] = clean["raceId"].str[:4].astype(int), clean["raceId"].str[5:].astype(int)
    clean["compound"] = clean["compound"].fillna("none")
    found = SK.season_so_far(stored).collect()
    assert len(found) == len({(r["series"], r["season"], r["round"], r["compound"]) for r in found}) > 0
    assert sum(r["n_laps"] for r in SK.merged_quantiles(stored, ["series"]).collect()) == len(clean)
    for r in found:
        upto = clean.query("series == @r.series and season == @r.season and round <= @r.round and compound == @r.compound" if r["compound"] else
                           "series == @r.series and season == @r.season and round <= @r.round and compound == 'none'")
        assert r["n_laps"] == len(upto)
        assert_percentiles(r, upto["lap_time"].to_numpy(), p10=0.1, p50=0.5, p90=0.9)


def test_sketches_of_many_laps_and_of_a_race_without_any(spark):
    table = f"{tempfile.mkdtemp(prefix='sketches-', dir='/tmp')}/sketches"
    lap = {"series": "X", "season": 2026, "RoundNumber": 1, "Driver": "A", "TrackStatus": "1"}
    times = np.random.default_rng(5).permutation(20_000) + 60_000
    many = feed(spark, "raw_laps", [lap | {"DriverNumber": str(i % 40), "LapNumber": 2.0 + i // 40, "LapTime": int(t)} for i, t in enumerate(times)])
    row = SK.merged_quantiles(SK.update_sketches(spark, table, many), ["series"]).first()
    assert row["n_laps"] == 20_000
    assert_percentiles(row, times / 1000, p10=0.1, p50=0.5, p90=0.9)
    corrected = feed(spark, "raw_laps", [lap | {"DriverNumber": "1", "LapNumber": 2.0, "LapTime": None}])
    assert SK.update_sketches(spark, table, corrected).count() == 0


def test_ratings_follow_the_finishing_order(spark):
    entry = lambda n, driver, classified: {"series": "X", "season": 2026, "RoundNumber": n, "DriverNumber": driver, "Abbreviation": driver, "ClassifiedPosition": classified}
    rows = [entry(1, "A", "1"), entry(1, "B", "2"), entry(1, "C", "R"), entry(2, "B", "1"), entry(2, "A", "2"), entry(2, "C", "3"), entry(3, "C", "1"), entry(3, "A", "W")]
    folder = tempfile.mkdtemp(prefix="results-", dir="/tmp")
    feed(spark, "raw_results", rows).write.parquet(f"{folder}/raw_results.parquet")
    expected = lambda a, b: 1 / (1 + 10 ** ((b - a) / 400))
    a, b, c = 1516, 1484, 1500  # after the first race, between equals
    due = {
        "A": (a + 16 * (1 - expected(a, b) - expected(a, c)), 2),
        "B": (b + 16 * (2 - expected(b, a) - expected(b, c)), 2),
        "C": (c + 16 * (0 - expected(c, a) - expected(c, b)), 1),
    }
    found = {r["driverId"]: (r["rating"], r["races"]) for r in jobs.driver_elo_ratings(spark, folder).collect()}
    assert found.keys() == due.keys() and all(found[d] == pytest.approx(due[d]) for d in due)


def test_ideal_lap_adds_the_best_sectors(spark):
    lap = {"series": "X", "season": 2026, "RoundNumber": 1}
    timed = [("A", 1, 90_000, None), ("A", 2, 91_000, None), ("A", 3, 80_000, True), ("B", 1, 95_000, None)]
    laps = feed(spark, "raw_laps", [lap | {"Driver": d, "DriverNumber": d, "LapNumber": float(n), "LapTime": t, "Deleted": x} for d, n, t, x in timed])
    rows = [(*RACE, "A", 1, 30.0, 31.0, 29.0), (*RACE, "A", 2, 29.0, None, 33.0), (*RACE, "A", 3, 20.0, 30.0, 30.0), (*RACE, "B", 1, 30.0, 35.0, None)]
    sectors = spark.createDataFrame(rows, "series string, raceId string, driverId string, lap int, s1 double, s2 double, s3 double")
    fastest = spark.createDataFrame([(*RACE, "A", 90.0), (*RACE, "B", 95.0)], "series string, raceId string, driverId string, lap_time double")
    found = {tuple(r)[2:] for r in TA.ideal_lap(sectors, laps, fastest).collect()}
    assert found == {("A", 29.0, 31.0, 29.0, 89.0, 90.0, 1.0), ("B", 30.0, 35.0, None, None, 95.0, None)}


def test_all_laps_resampled_as_numpy_does(spark, tiny):
    samples = duckdb_over(tiny, f"WITH {SA.CAR_SAMPLES_CTE} SELECT * FROM car_samples WHERE NOT isnan(Distance) ORDER BY Distance, Time, SessionTime")
    found = jobs.resample_all_laps(spark, tiny).toPandas().groupby(["series", "raceId", "driver_number", "lap"])
    found = {key: g.sort_values("distance") for key, g in found}
    traces = 0
    for key, trace in samples.groupby(["series", "raceId", "DriverNumber", "LapNumber"]):
        trace = trace.drop_duplicates("Distance")
        d = trace["Distance"].to_numpy()
        grid = d[0] + 5.0 * np.arange(np.ceil((d[-1] - d[0]) / 5)) if len(d) >= 10 else np.empty(0)
        if not len(grid):
            assert key not in found
            continue
        got, traces = found[(*key[:3], int(key[3]))], traces + 1
        assert np.allclose(got["distance"], grid)
        for column, values in (("time", trace["Time"] / 1000), ("speed", trace["Speed"]), ("x", trace["X"]), ("brake", trace["Brake"].astype(float))):
            assert np.allclose(got[column].astype(float), np.interp(grid, d, values.astype(float)), equal_nan=True), (key, column)
    assert traces == len(found) > 0


def test_stops_are_forecast_by_tyre_age(spark):
    laps = [(*RACE, d, lap, 90.0, "SOFT", 1 + (lap - 1) // 10) for d in "ABCDEF" for lap in range(1, 41)]
    stops = [(*RACE, d, lap) for d in "ABCDEF" for lap in (10, 20, 30)]
    found = MD.pit_stop_forecast(spark.createDataFrame(laps, LAPS), spark.createDataFrame(stops, "series string, raceId string, driverId string, lap int")).toPandas()
    assert len(found) == 240 and found["pitted"].sum() == 18 and found["pit_probability"].between(0, 1).all()
    early = found[found["lap"] <= 30].groupby("age")["pit_probability"].mean()
    assert early.is_monotonic_increasing and early[10] > 3 * early[1]


def test_cliffs_are_lasting_losses(spark):
    times = {"A": [90, 90.2, 90.1, 90.3, 92, 92.5, 93], "B": [90, 90, 90, 95, 90, 90, 90], "C": [90, 90, 92, 93]}
    rows = [(*RACE, d, lap, float(t), "SOFT", 1, lap) for d, held in times.items() for lap, t in enumerate(held, 2)]
    found = MD.tyre_cliff_detection(spark.createDataFrame(rows, f"{LAPS}, tyre_life int")).collect()
    assert [(r["driverId"], r["cliff_lap"], r["reference_time"]) for r in found] == [("A", 6, 90.2)]
    assert found[0]["time_loss"] == pytest.approx(1.8)


def test_drivers_of_one_style_share_a_group(spark):
    # A and B brake hard, C and D coast; E's throttle was never reported.
    def points(driver, braking, coasting):
        for k in range(100):
            brake, throttle = float(k % 10 < braking), 0.0 if k % 10 < braking + coasting else 100.0
            yield (*RACE, driver, 5.0 * k, 200.0 - 10 * (k % 10), None if driver == "E" else throttle, brake)

    rows = [p for d, b, c in (("A", 4, 0), ("B", 4, 0), ("C", 1, 5), ("D", 1, 5), ("E", 1, 5)) for p in points(d, b, c)]
    telemetry = spark.createDataFrame(rows, "series string, raceId string, driverId string, distance double, speed double, throttle double, brake double")
    found = {r["driverId"]: r for r in MD.driving_style_clusters(telemetry, k=2).collect()}
    assert found["A"]["cluster"] == found["B"]["cluster"] != found["C"]["cluster"] == found["D"]["cluster"]
    unknown = found["E"]  # takes the others' mean
    assert [unknown["avg_throttle"], unknown["full_throttle_share"], unknown["coasting_share"], unknown["braking_share"]] == pytest.approx([50, 0.5, 0.25, 0.1])


def test_planted_sensor_faults_are_found(spark):
    def sample(i, **change):
        base = {"series": "X", "season": 2026, "RoundNumber": 1, "DriverNumber": "1", "LapNumber": 1.0, "Time": 300 * i, "SessionTime": 300 * i, "Date": FETCHED}
        return base | {"Distance": 20.0 * i, "Speed": 200.0 + i % 5, "Throttle": 50.0, "nGear": 5} | change

    faults = {10: {"Throttle": 104.0}, 20: {"nGear": 9}, 30: {"Speed": 320.0}} | {i: {"Speed": 210.0} for i in range(40, 48)}
    found = MD.telemetry_anomalies(feed(spark, "raw_samples", [sample(i, **faults.get(i, {})) for i in range(60)] + [sample(10, **faults[10])])).collect()
    assert {(r["session_time"] // 300, r["anomaly"]) for r in found} == {(10, "throttle_range"), (20, "gear_range"), (30, "speed_spike"), (47, "stuck_speed")}
    assert len(found) == 4
