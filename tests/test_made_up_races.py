"""Loads, the track-map view and telemetry analyses on made-up races whose results follow by hand."""

from __future__ import annotations

import math
import tempfile
from datetime import datetime, timedelta

import pytest

from helpers import FETCHED, feed
from lapframe import jobs
from lapframe.plans import results_analysis as RA
from lapframe.plans import telemetry_analysis as TA
from lapframe.plans.validation import validate_raw_laps

TELEMETRY = "series string, raceId string, driverId string, time double, distance double, x double, y double, speed double, throttle double, brake double"


def race(number, **more):
    return {"series": "X", "season": 2026, "RoundNumber": number} | more


def event(number, date):
    return race(number, EventDate=date, EventName="E", Location="L", EventFormat="conventional")


@pytest.fixture(scope="module")
def landed(spark):
    """Rounds 1, 2 and 10 have all feeds, each car with one lap of 100 m and more; the others lack something."""
    folder = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    day = datetime(2026, 3, 1)
    schedule = [event(0, day), event(1, day), event(2, day), event(3, day), event(4, None), event(5, datetime(2026, 12, 1)), event(6, day), event(10, day)]
    lap = {"LapNumber": 1.0, "LapTime": 90_000}
    laps = [race(n, Driver=d, DriverNumber=d, **lap) for n in (1, 2, 5, 10) for d in "BA"]
    # In round 6, B has no valid time, C too few samples and D no lap at all.
    laps += [race(6, Driver=d, DriverNumber=d, **lap | change) for d, change in (("A", {}), ("B", {"LapTime": None}), ("C", {}))]
    samples = [
        race(n, DriverNumber=d, LapNumber=1.0, Time=1000 * i, SessionTime=1000 * i, Date=FETCHED, Distance=10.0 * i, X=20.0 * i, Y=-10.0 * i, Speed=100.0 + i,
             Throttle=50.0, Brake=i >= 5, RPM=1000.0 * i, nGear=3, DRS=0)
        for n in (1, 2, 5, 6, 10) for d in "ABC" for i in range(12 if d != "C" else 9)
    ]
    results = [race(n, DriverNumber=d, Abbreviation=d) for n in (1, 2, 10) for d in "AB"] + [race(6, DriverNumber=d, Abbreviation=d) for d in "ABCD"]
    circuits = [race(n, sector_1=30.0, sector_2=None if n == 6 else 60.0) for n in (1, 2, 6, 10)]
    qualifying = [race(n, DriverNumber="A", Abbreviation="A") for n in (1, 2, 10)]
    held = {"schedule": schedule, "laps": laps, "samples": samples, "results": results, "circuits": circuits, "qualifying": qualifying}
    for name, rows in held.items():
        feed(spark, f"raw_{name}", rows).write.parquet(f"{folder}/raw_{name}.parquet")
    return folder


def test_map_view_has_rows_in_order_and_is_published(spark, landed):
    jobs.telemetry_map_view(spark, landed, view="map_of_tests")
    rows = spark.table("map_of_tests").collect()
    # Round 5 lies after the cut-off; as text, 2026_10 comes before 2026_2.
    expected = [(r, d, 5.0 * k) for r, drivers in (("2026_1", "AB"), ("2026_10", "AB"), ("2026_2", "AB"), ("2026_6", "A")) for d in drivers for k in range(22)]
    assert [(r["raceId"], r["driverId"], r["distance"]) for r in rows] == expected
    assert "time" not in rows[0].asDict()
    for r in rows[:22]:
        g = r["distance"]
        assert [r["x"], r["y"], r["speed"], r["rpm"]] == pytest.approx([2 * g, -g, 100 + g / 10, 100 * g])
        assert r["brake"] == pytest.approx(min(1, max(0, g / 10 - 4))) and (r["gear"], r["drs"]) == (3, 0)


def test_telemetry_reads_samples_once_and_only_of_its_season(spark, landed, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6000")
    try:
        jobs.build_telemetry(spark, landed).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    tree, details = plan.split("\n\n", 1)
    scan = next(part for part in details.split("\n\n") if "raw_samples.parquet" in part)
    assert plan.count("raw_samples.parquet") == 1 and "EqualTo(season,2026)" in scan
    # Between the scan of samples and the join with the chosen laps nothing is shuffled.
    upwards = tree.splitlines()[::-1]
    number = scan.split(")")[0].strip("\n(")
    above = upwards[next(i for i, line in enumerate(upwards) if line.endswith(f"({number})")) :]
    assert next(line for line in above if "Join" in line or "Exchange" in line).strip(" :+-").startswith("BroadcastHashJoin")


def test_pending_races_have_laps_and_are_new(spark, landed):
    loaded = spark.createDataFrame([("X", "2026_2"), ("Y", "2026_1")], "series string, raceId string")
    assert {tuple(r) for r in jobs.pending_races(spark, landed, loaded).collect()} == {("X", f"2026_{n}", 2026, n) for n in (1, 6, 10)}


def test_load_report_gives_every_reason(spark, landed):
    warehouse = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    jobs.reload_races(spark, landed, warehouse=warehouse, races=[("X", "2026_2")])
    found = {tuple(r)[1:] for r in jobs.load_report(spark, landed, warehouse=warehouse).collect()}
    status = {0: "round_zero", 1: "loaded", 2: "already_loaded", 3: "no_laps", 4: "undated", 5: "future", 6: "loaded", 10: "loaded"}
    expected = {(f"2026_{n}", "race", None, s) for n, s in status.items()}
    expected |= {("2026_6", stage, None, "missing") for stage in ("sectors", "qualifying")}
    expected |= {("2026_6", "telemetry", d, s) for d, s in (("B", "no_timed_lap"), ("C", "short_trace"), ("D", "no_laps"))}
    assert found == expected


@pytest.fixture(scope="module")
def telemetry(spark):
    """Two drivers every 5 m: A brakes from 10 to 15 m and at 25 m, B never and drives 10 km/h faster from 15 m on."""
    rows = [("X", "2026_1", "A", k * 1.0, 5.0 * k, 10.0 * k, 0.0, 100.0 - k, 100.0 if k < 2 else 0.0, float(k in (2, 3, 5))) for k in range(6)]
    rows += [("X", "2026_1", "B", k * 0.9, 5.0 * k, 10.0 * k, 2.0, 100.0 - k + (10 if k > 2 else -1), 99.0, 0.0) for k in range(5)]
    return spark.createDataFrame(rows, TELEMETRY)


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_speed_by_sector(spark, telemetry):
    sectors = spark.createDataFrame([("X", "2026_1", 2, 5.0), ("X", "2026_1", 3, 20.0)], "series string, raceId string, sector int, start_distance double")
    found = rows_of(TA.speed_analysis(telemetry, sectors).where("driverId = 'A'"), "sector", "min_speed", "avg_speed", "max_speed", "n_points")
    assert found == [(2, 97.0, 98.0, 99.0, 3), (3, 95.0, 95.5, 96.0, 2), (None, 100.0, 100.0, 100.0, 1)]


def test_speed_map_joins_all_drivers(telemetry):
    found = rows_of(TA.track_speed_map(telemetry, 10.0), "distance", "x", "y", "avg_speed", "n_drivers")
    assert found == [(0.0, 5.0, 1.0, 99.0, 2), (10.0, 25.0, 1.0, (98 + 97 + 97 + 107) / 4, 2), (20.0, 130 / 3, 2 / 3, (96 + 95 + 106) / 3, 2)]


def test_comparisons_at_equal_distances(spark, telemetry):
    found = rows_of(TA.speed_comparison(telemetry), "driver_a", "driver_b", "distance", "speed_delta", "time_delta")
    assert found == sorted((("B", "A", 5.0 * k, 10.0 if k > 2 else -1.0, k * 0.9 - k) for k in range(5)), key=str)
    pairs = spark.createDataFrame([("X", "2026_1", "A", "B")], "series string, raceId string, driver_a string, driver_b string")
    assert rows_of(TA.speed_comparison(telemetry, pairs), "driver_a", "speed_delta") == sorted((("A", -10.0 if k > 2 else 1.0) for k in range(5)), key=str)
    fastest = spark.createDataFrame([("X", "2026_1", "A", 80.0), ("X", "2026_1", "B", 79.0)], "series string, raceId string, driverId string, lap_time double")
    found = rows_of(TA.delta_to_fastest_lap(telemetry, fastest), "driverId", "reference", "distance", "delta")
    assert found == sorted((("A", "B", 5.0 * k, k - k * 0.9) for k in range(5)), key=str)


def test_pedals_and_braking_zones(telemetry):
    found = {r["driverId"]: r for r in TA.pedal_usage(telemetry).collect()}
    a, b = found["A"], found["B"]
    assert [a["n_points"], a["avg_throttle"], a["full_throttle_share"], a["braking_share"], a["coasting_share"]] == pytest.approx([6, 200 / 6, 2 / 6, 3 / 6, 1 / 6])
    assert [b["full_throttle_share"], b["braking_share"], b["coasting_share"]] == [1, 0, 0]
    zones = rows_of(TA.braking_zones(telemetry), "driverId", "zone_no", "start_distance", "end_distance", "entry_speed", "min_speed")
    assert zones == [("A", 1, 10.0, 15.0, 98.0, 97.0), ("A", 2, 25.0, 25.0, 95.0, 95.0)]


def test_corners_and_minisectors(spark, telemetry):
    corners = spark.createDataFrame([("X", "2026_1", "1", 5.0), ("X", "2026_1", "2a", 30.0), ("X", "2026_1", "3", 90.0)], "series string, raceId string, corner string, corner_distance double")
    found = rows_of(TA.corner_speeds(telemetry, corners, 10.0), "driverId", "corner", "min_speed", "n_points")
    assert found == [("A", "1", 97.0, 4), ("A", "2a", 95.0, 2), ("B", "1", 97.0, 4), ("B", "2a", 106.0, 1)]
    found = rows_of(TA.minisector_dominance(telemetry, 5), "minisector", "driverId", "avg_speed", "n_drivers")
    assert found == [(0, "A", 100.0, 2), (1, "A", 99.0, 2), (2, "A", 98.0, 2), (3, "B", 107.0, 2), (4, "B", 106.0, 2)]


def test_sector_times_between_samples(spark):
    laps = feed(spark, "raw_laps", [race(1, Driver="A", DriverNumber="1", LapNumber=float(n), LapTime=t) for n, t in ((1, 90_000), (2, None), (3, 80_000))])
    samples = [race(1, DriverNumber="1", LapNumber=1.0, Time=t, SessionTime=t, Distance=d) for t, d in ((0, 0.0), (10_000, 100.0), (11_000, 100.0), (30_000, 200.0), (5, math.nan))]
    samples += [race(1, DriverNumber="1", LapNumber=3.0, Time=0, SessionTime=100_000, Distance=0.0)]
    circuits = feed(spark, "raw_circuits", [race(1, sector_1=50.0, sector_2=150.0), race(1, sector_1=1.0, sector_2=2.0, fetched_at=FETCHED - timedelta(1))])
    found = rows_of(TA.sector_times(laps, feed(spark, "raw_samples", samples), circuits), "lap", "s1", "s2", "s3")
    assert found == [(1, 5.0, 15.0, 70.0), (3, None, None, None)]


def test_driver_comparison_by_hand(spark):
    results = spark.createDataFrame(
        [("X", "2026_1", "A", 2026, 1, 25.0), ("X", "2026_2", "A", 2026, None, 0.0), ("X", "2026_1", "B", 2026, 2, 18.0), ("X", "2026_2", "B", 2026, 3, 7.0)],
        "series string, raceId string, driverId string, season int, position int, points double",
    )
    qualifying = spark.createDataFrame([("X", "2026_1", "A", 4), ("X", "2026_2", "A", 1), ("X", "2026_2", "B", 2)], "series string, raceId string, driverId string, position int")
    pace = spark.createDataFrame([("X", "2026_1", "B", 0.5), ("X", "2026_2", "B", 1.5)], "series string, raceId string, driverId string, gap_to_best double")
    columns = ["driverId", "n_races", "points", "avg_finish", "avg_places_gained", "avg_pace_gap", "season_rank"]
    assert rows_of(RA.driver_comparison(results, qualifying, pace), *columns) == [("A", 2, 25.0, 1.0, 3.0, None, 1), ("B", 2, 25.0, 2.5, -1.0, 1.0, 1)]


def test_failing_laps_have_the_first_reason(spark):
    good = race(1, Driver="A", DriverNumber="1", LapNumber=1.0, Compound=" soft", Position=1.0, Stint=1.0)
    changes = [{}, {}, {"LapNumber": 2.5}, {"LapNumber": 3.0, "Compound": "UNKNOWN", "Position": None}, {"LapNumber": 4.0, "Position": math.nan}, {"LapNumber": 5.0, "Stint": None}]
    rows = [good | c for c in changes] + [good | {"LapNumber": 6.0, "Compound": None}, good | {"LapNumber": 7.0}, good | {"LapNumber": 7.0, "fetched_at": FETCHED + timedelta(1)}]
    found = rows_of(validate_raw_laps(feed(spark, "raw_laps", rows)), "lap_number", "reason")
    assert found == [(1.0, "repeat"), (2.5, "bad_lap_number"), (3.0, "bad_compound"), (4.0, "bad_position"), (5.0, "bad_stint"), (6.0, "bad_compound"), (7.0, "superseded")]
