"""Passes, battles, places on the track line and silent cars against plain Python over the same feeds."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapframe import jobs
from lapframe.plans.centreline import TrackLine
from lapframe.sources import raw
from lapframe.streaming.silence import silent_car_alerts


def known(x):
    return x is not None and not math.isnan(x)


def current_samples(spark, folder, keys):
    """Latest fetch per key; of rows fetched at once the greatest counts, with NULL as the least value and NaN as the greatest."""
    values = ["fetched_at", "LapNumber", "Time", "Date", "Distance", "X", "Y"]
    rows = raw.scan_samples(spark, folder).select(*dict.fromkeys([*keys, *values])).collect()
    rank = lambda r: [(0, 0) if r[v] is None else (1, r[v]) if r[v] == r[v] else (2, 0) for v in values]
    latest = {}
    for r in rows:
        if known(r["LapNumber"]):
            key = tuple(r[k] for k in keys)
            if key not in latest or rank(r) > rank(latest[key]):
                latest[key] = r
    return list(latest.values())


RACE = ["series", "season", "RoundNumber"]


def times_by_car(spark, folder):
    """race -> car -> (lap, distance) -> session time at every 100 m."""
    traces = defaultdict(dict)
    for r in current_samples(spark, folder, [*RACE, "DriverNumber", "LapNumber", "SessionTime"]):
        if known(r["Distance"]):
            trace = traces[(r["series"], f"{r['season']}_{r['RoundNumber']}"), r["DriverNumber"], int(r["LapNumber"])]
            trace[r["Distance"]] = min(r["SessionTime"], trace.get(r["Distance"], math.inf))
    found = defaultdict(lambda: defaultdict(dict))
    for (race, car, lap), trace in traces.items():
        at = sorted(trace)
        for point in range(100, int(at[-1]) + 1, 100):
            if point >= at[0]:
                found[race][car][lap, point] = float(np.interp(point, at, [trace[d] for d in at]))
    return found


@pytest.fixture(scope="module")
def duels(spark, odd):
    """Passes and battles of every two cars, point by point."""
    stops = {
        (r["series"], f"{r['season']}_{r['RoundNumber']}", r["DriverNumber"], int(r["LapNumber"]))
        for r in jobs.L.latest_laps(raw.scan_laps(spark, odd)).collect() if r["PitInTime"] is not None or r["PitOutTime"] is not None
    }
    passes, battles = {}, {}
    for race, cars in times_by_car(spark, odd).items():
        for a, b in combinations(sorted(cars), 2):
            order, before, battle = 0, None, None
            for point in sorted(cars[a].keys() & cars[b].keys()):
                times = {a: cars[a][point], b: cars[b][point]}
                now = (times[b] > times[a]) - (times[b] < times[a]) or order
                passed = order and now != order
                if passed:
                    first, second = (a, b) if now > 0 else (b, a)
                    pits = any((*race, car, lap) in stops for car in (a, b) for lap in (point[0], before[0]))
                    passes[(*race, *point, first, second)] = (times[first], pits)
                gap = abs(times[a] - times[b]) / 1000
                if gap <= 1:
                    battle = battle or battles.setdefault((*race, a, b, *point), [0, 0, math.inf, min(times.values()), 0, 0])
                    battle[0], battle[1], battle[2] = battle[0] + 1, battle[1] + bool(passed), min(battle[2], gap)
                    battle[4], battle[5] = min(times.values()), point
                else:
                    battle = None
                order, before = now, point
    return passes, battles


def test_passes_equal_plain_python(spark, odd, duels):
    found = {
        (r["series"], r["raceId"], r["lap"], r["distance"], r["passing_car"], r["passed_car"]): (r["session_time"], r["in_pits"])
        for r in jobs.overtakes_on_track(spark, odd).collect()
    }
    expected, _ = duels
    assert found.keys() == expected.keys() and len(found) > 50
    assert all(found[k][0] == pytest.approx(expected[k][0], abs=1e-3) and found[k][1] == expected[k][1] for k in found)


def test_battles_equal_plain_python(spark, odd, duels):
    found = {(r["series"], r["raceId"], r["car_a"], r["car_b"], r["first_lap"], r["first_distance"]): r for r in jobs.car_battles(spark, odd).collect()}
    _, expected = duels
    assert found.keys() == expected.keys() and len(found) > 100
    for key, (points, passes, gap, start, end, last) in expected.items():
        r = found[key]
        assert (r["n_points"], r["n_passes"], (r["last_lap"], r["last_distance"])) == (points, passes, last)
        assert [r["min_gap"], r["start_time"], r["end_time"]] == pytest.approx([gap, start, end], abs=1e-3)


def nearest_place(points, x, y):
    """Length along the closed line to the place nearest (x, y), and the signed distance: every segment is tried."""
    best, length = (math.inf, 0, 0), 0.0
    for (ax, ay), (bx, by) in zip(points, [*points[1:], points[0]]):
        dx, dy = bx - ax, by - ay
        size = math.hypot(dx, dy)
        share = min(1.0, max(0.0, ((x - ax) * dx + (y - ay) * dy) / size**2)) if size else 0.0
        apart = math.hypot(x - ax - share * dx, y - ay - share * dy)
        if apart < best[0] - 1e-9:
            best = apart, length + share * size, -1 if dx * (y - ay) - dy * (x - ax) < 0 else 1
        length += size
    return best[1], best[0] * best[2]


def test_places_on_a_line_equal_a_full_search():
    draw = np.random.default_rng(12)
    turn = np.linspace(0, 2 * np.pi, 90, endpoint=False)
    line = np.column_stack([3000 * np.cos(turn) + 900 * np.cos(3 * turn), 2000 * np.sin(turn)])
    line = np.insert(line, 40, line[40], axis=0)  # a point that stands twice
    points = np.concatenate([line[[0, 7]], line[::3] + draw.normal(size=(31, 2)) * 80, draw.uniform(-5000, 5000, (200, 2))])
    along, offset = TrackLine(line).locate(points)
    expected = np.array([nearest_place(line.tolist(), x, y) for x, y in points])
    assert along == pytest.approx(expected[:, 0], abs=1e-6) and np.abs(offset) == pytest.approx(np.abs(expected[:, 1]), abs=1e-6)
    aside = np.abs(offset) > 1e-6
    assert (np.sign(offset[aside]) == np.sign(expected[aside, 1])).all() and along[0] == 0


def test_samples_lie_on_the_fastest_lap_of_their_race(spark, odd):
    found = {(r["series"], r["raceId"], r["driver_number"], r["session_time"]): r for r in jobs.track_centreline(spark, odd).collect()}
    lines, traces = {}, defaultdict(list)
    for r in jobs.all_telemetry(spark, odd).select("series", "raceId", "driverId", "distance", "x", "y").collect():
        traces[r["series"], r["raceId"], r["driverId"]].append((r["distance"], r["x"], r["y"]))
    for r in jobs.fastest_laps(spark, odd).collect():
        race, driver = (r["series"], r["raceId"]), r["driverId"]
        if (*race, driver) in traces:
            lines[race] = min(lines.get(race, (math.inf, "")), (r["lap_time"], driver))
    lines = {race: [(x, y) for _, x, y in sorted(traces[(*race, driver)]) if known(x) and known(y)] for race, (_, driver) in lines.items()}
    samples = current_samples(spark, odd, [*RACE, "DriverNumber", "SessionTime"])
    placed = [(r, (r["series"], f"{r['season']}_{r['RoundNumber']}")) for r in samples if known(r["X"]) and known(r["Y"])]
    placed = [(r, race) for r, race in placed if len(lines.get(race, ())) > 1]
    assert len(placed) == len(found)
    for r, race in placed[:: len(placed) // 150]:
        got = found[(*race, r["DriverNumber"], r["SessionTime"])]
        along, offset = nearest_place(lines[race], r["X"], r["Y"])
        assert [got["track_distance"], got["offset"]] == pytest.approx([along / 10, offset / 10], abs=1e-6)


def expected_silences(rows, limit):
    """From (race, car, lap, time)."""
    heard, begun = defaultdict(list), defaultdict(dict)
    for race, car, lap, time in rows:
        heard[race, car].append((time, lap))
        begun[race, car][lap] = min(time, begun[race, car].get(lap, math.inf))
    for (race, car), sent in heard.items():
        sent.sort()
        for (time, _), (after, _) in zip(sent, sent[1:]):
            if after - time > limit:
                yield race, car, time, after, max(lap for t, lap in sent if t <= time)
        end, most = sent[-1][0], max(lap for _, lap in sent)
        if any(r == race and lap > most and t > end + limit for (r, _), laps in begun.items() for lap, t in laps.items()):
            yield race, car, end, None, most


def test_silences_are_raised_while_they_last_and_closed_later(spark):
    # Made-up samples of three cars: B falls silent twice, C stops for good, and A finishes first.
    at = {"A": range(0, 100_000, 1000), "B": [*range(0, 30_000, 1000), *range(50_000, 58_000, 1000), *range(66_000, 95_000, 1000)], "C": range(0, 20_000, 1000)}
    rows = [(("X", "2025_1"), car, 1 + t // 25_000, t) for car, times in at.items() for t in times]
    schema = raw.RAW["raw_samples"]

    def land(part):
        filled = {"series": "X", "season": 2025, "RoundNumber": 1}
        values = [filled | {"DriverNumber": car, "LapNumber": float(lap), "SessionTime": t} for _, car, lap, t in part]
        table = spark.createDataFrame([tuple(v.get(f) for f in schema.fieldNames()) for v in values], schema)
        table.withColumns({"fetched_at": F.lit("2025-03-01").cast("timestamp")}).coalesce(1).write.mode("append").parquet(f"{folder}/raw_samples.parquet")

    folder, root = (tempfile.mkdtemp(prefix="silence-", dir="/tmp") for _ in range(2))
    found = lambda: {((r["series"], r["raceId"]), r["driver_number"], r["silent_from"], r["silent_until"], r["lap"]) for r in silent_car_alerts(spark, folder, root).collect()}
    early = [r for r in rows if r[3] < 60_000 and not (r[1] == "B" and r[3] >= 50_000)]
    land(early)
    assert found() == set(expected_silences(early, 5000)) == {(("X", "2025_1"), "B", 29_000, None, 2), (("X", "2025_1"), "C", 19_000, None, 1)}
    # Later samples come out of order, some of them again.
    land([*rows[::-2], *rows[:20]])
    land(rows[::-1])
    assert found() == set(expected_silences(rows, 5000))
    assert {(car, start, end) for _, car, start, end, _ in found()} == {("B", 29_000, 50_000), ("B", 57_000, 66_000), ("C", 19_000, None)}
    # A car that was heard all along has no alert left.
    land([(("X", "2025_1"), c, 1 + t // 25_000, t) for c in "BC" for t in range(0, 95_000, 1000)])
    assert found() == set()


def test_silences_of_the_feed_equal_plain_python(spark, odd):
    rows = raw.scan_samples(spark, odd).where("LapNumber is not null and not isnan(LapNumber)")
    rows = [((r[0], f"{r[1]}_{r[2]}"), r[3], int(r[4]), r[5]) for r in rows.select(*RACE, "DriverNumber", "LapNumber", "SessionTime").distinct().collect()]
    found = {((r["series"], r["raceId"]), r["driver_number"], r["silent_from"], r["silent_until"], r["lap"]) for r in jobs.silent_car_alerts(spark, odd).collect()}
    assert found == set(expected_silences(rows, 5000))
