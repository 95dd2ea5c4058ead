"""The warehouse load: restartable, rerun-safe, and equal to the table builders."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapframe import jobs
from lapframe.sources import raw
from lapframe.warehouse import dashboard as DB
from lapframe.warehouse import load as WL
from lapframe.warehouse import storage


def _counts(spark, warehouse):
    return {r["table_name"]: r["row_count"] for r in WL.table_counts(WL.Warehouse(spark, warehouse)).collect()}


def test_rerun_loads_nothing_and_keeps_counts(spark, tiny):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    first = jobs.incremental_load(spark, tiny, warehouse=wh).count()
    before = _counts(spark, wh)
    assert first > 0 and len(before) == 9
    assert jobs.incremental_load(spark, tiny, warehouse=wh).count() == 0
    assert _counts(spark, wh) == before


def test_loaded_tables_equal_the_builders(spark, tiny):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    jobs.incremental_load(spark, tiny, warehouse=wh)
    counts = _counts(spark, wh)
    assert counts["laps"] == jobs.build_laps(spark, tiny).count()
    assert counts["results"] == jobs.build_results(spark, tiny).count()
    assert counts["races"] == jobs.build_races(spark, tiny).count()
    assert counts["telemetry"] == jobs.build_telemetry(spark, tiny).count()
    stored = WL.Warehouse(spark, wh).table("laps")
    assert stored.exceptAll(jobs.build_laps(spark, tiny).select(*stored.columns)).count() == 0


def test_reload_replaces_rows_without_duplicates(spark, odd):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    jobs.incremental_load(spark, odd, warehouse=wh)
    before = _counts(spark, wh)
    races = [(r["series"], r["raceId"]) for r in WL.Warehouse(spark, wh).loaded_races().collect()]
    jobs.reload_races(spark, odd, warehouse=wh, races=races[:1])
    jobs.reload_races(spark, odd, warehouse=wh, races=races[:1])
    assert _counts(spark, wh) == before


def test_two_batches_equal_one(spark, tiny):
    races = jobs.build_races(spark, tiny).orderBy("event_date").collect()
    cut = races[len(races) // 2]["event_date"]
    split = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    jobs.incremental_load(spark, tiny, warehouse=split, as_of=str(cut))
    jobs.incremental_load(spark, tiny, warehouse=split)
    whole = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    jobs.incremental_load(spark, tiny, warehouse=whole)
    assert _counts(spark, split) == _counts(spark, whole)


def test_corrections_reload_only_what_differs(spark, odd):
    """A made-up correction: one entrant gains a point a day later, and one race loses its qualifying."""
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    feeds = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    jobs.incremental_load(spark, odd, warehouse=wh)
    stored = WL.Warehouse(spark, wh)
    qualified = {r["raceId"]: r["count"] for r in stored.table("qualifying").groupBy("raceId").count().collect()}
    race = min(qualified)
    season, number = map(int, race.split("_"))
    of_race = (F.col("season") == season) & (F.col("RoundNumber") == number)
    for name in ("raw_laps", "raw_samples", "raw_circuits"):
        shutil.copy(Path(odd) / f"{name}.parquet", feeds)
    results = raw.scan_results(spark, odd)
    one = results.where(of_race & F.col("Points").isNotNull()).orderBy(F.desc("fetched_at"), "DriverNumber").limit(1)
    later = one.withColumns({"Points": F.col("Points") + 1, "fetched_at": F.col("fetched_at") + F.expr("INTERVAL 1 DAY")})
    results.unionByName(later).write.parquet(f"{feeds}/raw_results.parquet")
    raw.scan_qualifying(spark, odd).where(~of_race).write.parquet(f"{feeds}/raw_qualifying.parquet")
    # Another race is moved to a date that lies ahead.
    moved = max(r["raceId"] for r in stored.loaded_races().collect())
    schedule = raw.scan_schedule(spark, odd)
    row = schedule.where((F.col("season") == int(moved[:4])) & (F.col("RoundNumber") == int(moved[5:]))).orderBy(F.desc("fetched_at")).limit(1)
    ahead = {"EventDate": F.lit("2026-12-20").cast("timestamp_ntz"), "fetched_at": F.col("fetched_at") + F.expr("INTERVAL 1 DAY")}
    schedule.unionByName(row.withColumns(ahead)).write.parquet(f"{feeds}/raw_schedule.parquet")
    held = {t: stored.table(t).where(F.col("raceId") == moved).count() for t in WL.ALL_TABLES if t != "drivers"}

    changes = {(r["raceId"], r["table_name"]): (r["added"], r["removed"], r["changed"]) for r in jobs.apply_corrections(spark, feeds, wh).collect()}
    assert moved != race and held["races"] == 1
    gone = {(moved, table): (0, n, 0) for table, n in held.items() if n}
    assert changes == {(race, "results"): (0, 0, 1), (race, "qualifying"): (0, qualified[race], 0)} | gone
    assert jobs.apply_corrections(spark, feeds, wh).count() == 0
    whole = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    jobs.incremental_load(spark, feeds, warehouse=whole)
    for table in WL.ALL_TABLES[1:]:  # drivers only ever gain rows
        ours, theirs = stored.table(table), WL.Warehouse(spark, whole).table(table)
        assert ours.exceptAll(theirs).count() == theirs.exceptAll(ours).count() == 0, table


def test_a_stopped_load_is_completed_by_the_next(spark, tiny, monkeypatch):
    stopped, whole = (tempfile.mkdtemp(prefix="wh-", dir="/tmp") for _ in range(2))
    write, written = storage.replace_partitions, []

    def stop_after_three(rows, path, *args):
        if len(written) == 3:
            raise RuntimeError("stopped")
        written.append(path)
        write(rows, path, *args)

    monkeypatch.setattr(storage, "replace_partitions", stop_after_three)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.incremental_load(spark, tiny, warehouse=stopped)
    monkeypatch.undo()
    counts = _counts(spark, stopped)
    assert counts["laps"] > 0 and counts["telemetry"] == counts["races"] == 0
    assert jobs.incremental_load(spark, tiny, warehouse=stopped).count() == jobs.incremental_load(spark, tiny, warehouse=whole).count()
    for table in WL.ALL_TABLES:
        ours, theirs = (WL.Warehouse(spark, w).table(table) for w in (stopped, whole))
        assert ours.exceptAll(theirs).count() == theirs.exceptAll(ours).count() == 0, table


@pytest.mark.parametrize("most", [500, 1])
def test_only_wanted_partitions_are_read(spark, capsys, most):
    table = f"{tempfile.mkdtemp(prefix='table-', dir='/tmp')}/rows"
    rows = spark.createDataFrame([(s, r, i) for s in "XY" for r in ("2025_1", "2025_2", "2026_1") for i in range(3)], "series string, raceId string, n int")
    storage.replace_partitions(rows, table)
    wanted = rows.where("(series = 'X' and raceId = '2025_2') or (series = 'Y' and raceId = '2026_1')")
    stored = storage.read_table(spark, table, rows.schema)
    found = storage.rows_of(stored, wanted, storage.RACE_PARTITION, most)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert ("Join" in plan) == (most == 1) and ("2025_2" in plan.split("PartitionFilters")[1].split("]")[0] or most == 1)
    assert storage.rows_of(stored, wanted.limit(0), storage.RACE_PARTITION).count() == 0


def test_reload_takes_no_race_that_is_not_named(spark, odd):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    race = jobs.build_races(spark, odd).select("series", "raceId").orderBy("raceId").first()
    rows = jobs.reload_races(spark, odd, warehouse=wh, races=[tuple(race)]).collect()
    assert {r["raceId"] for r in rows} == {race["raceId"]} and len(rows) == 8
    assert [tuple(r) for r in WL.Warehouse(spark, wh).loaded_races().collect()] == [tuple(race)]


def test_dashboard_tables_hold_the_latest_run_only(spark):
    target = tempfile.mkdtemp(prefix="dashboard-", dir="/tmp")
    races = spark.createDataFrame([("X", "2025_1"), ("X", "2025_2")], "series string, raceId string")
    names = [name for page in DB.PAGES.values() for name in page]
    for held in ([("X", "2025_1", 1), ("X", "2025_1", 2)], [("X", "2025_2", 3)]):
        rows = spark.createDataFrame(held, "series string, raceId string, value int")
        counts = DB.publish(dict.fromkeys(names, rows), races, target).collect()
        assert len(counts) == 18
        assert all(r["n_rows"] == sum(h[1] == r["raceId"] for h in held) for r in counts)
        for name in names:
            assert sorted(map(tuple, spark.read.parquet(f"{target}/{name}").collect())) == held
