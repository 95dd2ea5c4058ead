"""Strengths, title chances, result versions and pit strategy against plain Python on made-up seasons."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from statistics import median

import numpy as np
import pytest

from lapframe import jobs
from lapframe.plans.strategy import pit_rejoin
from lapframe.plans.strength import driver_team_strength
from lapframe.plans.title import title_odds
from lapframe.sources import raw
from lapframe.warehouse.history import known_at, update_history
from helpers import FETCHED as START
from helpers import feed

def test_strengths_are_the_best_there_are(spark):
    pick = random.Random(13)
    drivers, rows = {f"D{i}": f" T{i // 2} " for i in range(8)}, []
    for number in range(1, 13):
        order = sorted(drivers, key=lambda d: int(d[1]) + pick.gauss(0, 3))
        for place, driver in enumerate(order, 1):
            team = " T9" if number > 8 and driver == "D0" else drivers[driver]
            rows.append({"series": "X", "season": 2025, "RoundNumber": number, "DriverNumber": driver[1], "Abbreviation": driver, "TeamName": team,
                         "ClassifiedPosition": "R" if place == 8 else str(place)})
    rows += [r | {"fetched_at": START - timedelta(1), "ClassifiedPosition": "1"} for r in rows[:5]] + [rows[0]]
    rows += [{"series": "Y", "season": 2025, "RoundNumber": 1, "DriverNumber": "1", "Abbreviation": "D1", "TeamName": "T", "ClassifiedPosition": "1"}]
    found = {(r["kind"], r["name"]): r for r in driver_team_strength(feed(spark, "raw_results", rows)).collect()}
    assert {r["series"] for r in found.values()} == {"X"} and found["driver", "D0"]["races"] == sum(r["Abbreviation"] == "D0" and r["ClassifiedPosition"] != "R" for r in rows[:96])

    races = defaultdict(list)
    for r in rows[:96]:
        if r["ClassifiedPosition"] != "R":
            races[r["RoundNumber"]].append((int(r["ClassifiedPosition"]), r["Abbreviation"], r["TeamName"].strip()))

    def worth(logs):
        total = -sum(x * x for x in logs.values()) / 2
        for held in races.values():
            for a, b in product(held, held):
                if a[0] < b[0]:
                    one, other = (np.exp(logs["driver", x[1]] + logs["team", x[2]]) for x in (a, b))
                    total += np.log(one / (one + other))
        return total

    logs = {k: np.log(r["strength"]) for k, r in found.items()}
    best = worth(logs)
    # The sum has one peak, so no small step from it may lead up.
    assert all(worth(logs | {k: logs[k] + step}) < best for k in logs for step in (-1e-3, 1e-3))


def test_title_chances_equal_all_ways_to_go_on(spark):
    points = [(1, "A", 25.0), (1, "B", 18.0), (1, "C", 18.0), (2, "A", 0.0), (2, "B", 25.0), (2, "C", float("nan")), (3, "B", 1.0), (3, "C", 26.0), (3, "D", 2.0)]
    session = {"series": "X", "season": 2025, "SessionType": "Race"}
    rows = [session | {"RoundNumber": n, "DriverNumber": d, "Abbreviation": d, "Points": p} for n, d, p in points]
    rows += [rows[0] | {"SessionType": " RACE", "Points": 3.0, "fetched_at": START - timedelta(1)}, rows[0] | {"SessionType": "Sprint", "Points": 8.0}]
    planned = [{"series": "X", "season": 2025, "RoundNumber": n, "EventDate": None if n == 5 else START, "EventName": "", "Location": "", "EventFormat": ""} for n in range(1, 7)]
    found = {(r["round"], r["driverId"]): (r["points"], r["title_chance"]) for r in title_odds(feed(spark, "raw_session_results", rows), feed(spark, "raw_schedule", planned)).collect()}
    scores = defaultdict(Counter)
    for n, d, p in [*points, (1, "A", 8.0)]:
        scores[n][d] += 0 if p != p else p
    for held in (1, 2, 3):
        drivers = sorted({d for n in range(1, held + 1) for d in scores[n]})
        chance, ways = Counter(), list(product(range(1, held + 1), repeat=sum(n > held for n in (2, 3, 4, 6))))
        for way in ways:
            totals = {d: sum(scores[n][d] for n in (*range(1, held + 1), *way)) for d in drivers}
            top = [d for d in drivers if totals[d] == max(totals.values())]
            chance.update(dict.fromkeys(top, 1 / len(top) / len(ways)))
        for d in drivers:
            assert found[held, d] == (sum(scores[n][d] for n in range(1, held + 1)), pytest.approx(chance[d], abs=0.01))
    assert len(found) == 3 + 3 + 4


def test_versions_do_not_depend_on_the_order_of_arrival(spark):
    pick = random.Random(14)
    rows = [
        {"series": "X", "season": 2025, "RoundNumber": n % 2 + 1, "SessionType": pick.choice(("Race", " race", "Sprint")), "DriverNumber": str(n % 3), "Abbreviation": "A",
         "Position": pick.choice((1.0, 2.0, None, float("nan"))), "ClassifiedPosition": pick.choice(("1", "R")), "Points": 5.0, "fetched_at": START + timedelta(hours=n)}
        for n in range(60)
    ]
    expected, said = {}, defaultdict(list)
    for r in rows:
        entrant = f"2025_{r['RoundNumber']}", r["SessionType"].strip().lower(), r["DriverNumber"]
        place = r["Position"]
        said[entrant].append((r["fetched_at"], (None if place is None or place != place else int(place), r["ClassifiedPosition"], 5.0, None)))
    for entrant, fetches in said.items():
        kept = [f for i, f in enumerate(fetches) if not i or fetches[i - 1][1] != f[1]]
        for i, (start, values) in enumerate(kept):
            expected[(*entrant, i + 1)] = (*values, start, kept[i + 1][0] if i + 1 < len(kept) else None)
    root = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    pick.shuffle(rows)
    for part in (rows[:20], rows[15:45], rows[40:], rows[:5]):
        history = update_history(spark, root, feed(spark, "raw_session_results", part))
    found = {(r["raceId"], r["session"], r["driver_number"], r["version"]): tuple(r)[5:] for r in history.select(
        "series", "raceId", "session", "driver_number", "version", "position", "classified", "points", "status", "valid_from", "valid_to").collect()}
    assert found == expected
    moment = START + timedelta(hours=30.5)
    at = {(r["raceId"], r["session"], r["driver_number"]): (r["position"], r["classified"]) for r in known_at(history, moment).collect()}
    assert at == {entrant: max(f for f in fetches if f[0] <= moment)[1][:2] for entrant, fetches in said.items() if fetches[0][0] <= moment}


def test_rejoin_places_equal_plain_python(spark, odd):
    losses = defaultdict(list)
    for r in jobs.pit_loss(spark, odd).where("loss is not null").collect():
        losses[r["series"], r["raceId"]].append(round(r["loss"] * 1000))
    laps = {(r["series"], f"{r['season']}_{r['RoundNumber']}", r["Driver"], int(r["LapNumber"])): r for r in jobs.L.latest_laps(raw.scan_laps(spark, odd)).collect()}
    ends = defaultdict(dict)
    for (series, race, driver, lap), r in laps.items():
        following = laps.get((series, race, driver, lap + 1))
        end = r["LapStartTime"] + r["LapTime"] if r["LapStartTime"] is not None and r["LapTime"] is not None else following and following["LapStartTime"]
        if end is not None:
            ends[series, race, lap][driver] = end
    found = {(r["series"], r["raceId"], r["lap"], r["driverId"]): tuple(r)[4:] for r in jobs.pit_rejoin(spark, odd).collect()}
    assert len(found) == sum(map(len, ends.values()))
    for (series, race, lap), cars in ends.items():
        for driver, end in cars.items():
            got = found[series, race, lap, driver]
            assert got[0] == 1 + sum(e < end for e in cars.values())
            if not losses[series, race]:
                assert got[1:] == (None,) * 5
                continue
            back = end + median(losses[series, race])
            ahead = sorted((back - e, d) for d, e in cars.items() if d != driver and e < back)
            behind = sorted((e - back, d) for d, e in cars.items() if d != driver and e >= back)
            names = [side[0][1] if side else None for side in (ahead, behind)]
            gaps = [side[0][0] / 1000 if side else None for side in (ahead, behind)]
            assert got[1] == 1 + len(ahead) and [got[2], got[4]] == names and [got[3], got[5]] == pytest.approx(gaps)


def test_rejoin_without_a_stop_has_no_place(spark):
    rows = [{"series": "X", "season": 2025, "RoundNumber": 1, "Driver": d, "DriverNumber": d, "LapNumber": 1.0, "LapStartTime": 0, "LapTime": t} for d, t in (("A", 5), ("B", None))]
    nothing = spark.createDataFrame([], "series string, raceId string, loss double")
    assert [tuple(r) for r in pit_rejoin(feed(spark, "raw_laps", rows), nothing).collect()] == [("X", "2025_1", "A", 1, 1, None, None, None, None, None)]
