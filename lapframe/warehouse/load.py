"""Incremental, restartable load of the raw feeds into the nine warehouse tables.

Layout: one Parquet folder per table under the warehouse folder. Every table
except ``drivers`` is partitioned by ``series, raceId``, so loading a race
replaces exactly its partitions (dynamic partition overwrite) and a rerun
never duplicates rows. ``drivers`` only ever gains unseen ids.

Order of writes: all fact and dimension tables first, ``races`` last. A race
is marked done only once everything else is stored, so a run that stops part
way is completed by the next run, which finds the race still pending.

The pending race keys are checkpointed before any write, so the plan that
decides what to load does not change while the load rewrites ``races``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapframe.functions.columns import DEFAULT_SEASONS, RACE_KEYS, race_key
from lapframe.operators import schedule as S
from lapframe.operators.tables import new_drivers
from lapframe.plans.gated import GatedFeeds
from lapframe.sources import raw
from lapframe.sources.schemas import WAREHOUSE
from lapframe.warehouse import storage

# Tables in write order; ``races`` is last because it marks a race as done.
FACT_TABLES = ["driver_races", "sectors", "laps", "results", "qualifying", "telemetry", "pit_stops"]
ALL_TABLES = ["drivers", "driver_races", "races", "sectors", "laps", "results", "pit_stops", "telemetry", "qualifying"]


class Warehouse:
    """The nine tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def partitioning(self, table: str) -> list[str] | None:
        return None if table == "drivers" else storage.RACE_PARTITION

    def create_tables(self) -> None:
        """Create the nine tables if absent, keeping existing data."""
        for t in ALL_TABLES:
            storage.create_table(self.spark, self.path(t), WAREHOUSE[t], self.partitioning(t))

    def table(self, name: str) -> DataFrame:
        return storage.read_table(self.spark, self.path(name), WAREHOUSE[name])

    def loaded_races(self) -> DataFrame:
        return self.table("races").select("series", "raceId")


def _reload_frame(spark: SparkSession, reload: Sequence[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(list(reload), "series string, raceId string")


def eligible_schedule(
    spark: SparkSession, folder: str, seasons: Iterable[int] = DEFAULT_SEASONS, as_of: str | datetime | None = None
) -> DataFrame:
    """Schedule rows of the races that may be loaded, with their ``raceId``."""
    eligible = S.eligible_races(raw.scan_schedule(spark, folder), raw.scan_laps(spark, folder), seasons, as_of)
    return eligible.withColumn("raceId", race_key())


def plan_load(
    spark: SparkSession,
    folder: str,
    wh: Warehouse,
    seasons: Iterable[int] = DEFAULT_SEASONS,
    as_of: str | datetime | None = None,
    reload: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Schedule rows of the races this run must load: eligible, and new or named in ``reload``."""
    eligible = eligible_schedule(spark, folder, seasons, as_of)
    new = eligible.join(wh.loaded_races(), ["series", "raceId"], "left_anti")
    if reload:
        again = eligible.join(_reload_frame(spark, reload), ["series", "raceId"], "left_semi")
        new = new.unionByName(again).distinct()
    return new


def write_race_tables(spark: SparkSession, folder: str, wh: Warehouse, pending: DataFrame, replace: Sequence[tuple[str, str]] = ()) -> None:
    """Build and store every table for the pending races; ``races`` last.

    ``replace`` lists races loaded before (a reload): after their new rows are
    written, any table that has no rows for them any more is emptied for them.
    """
    feeds = GatedFeeds(spark, folder, pending)
    feeds.store_latest_laps()
    stored = wh.table("drivers")
    incoming = storage.freeze(new_drivers(feeds.drivers(), stored))
    storage.append_rows(incoming, wh.path("drivers"))
    for t in FACT_TABLES + ["races"]:
        rows = feeds.table(t).select(*WAREHOUSE[t].fieldNames())
        if replace:
            rows = storage.freeze(rows)  # read twice: to write it, and to see which races have rows
        storage.replace_partitions(rows, wh.path(t))
        if replace and t != "races":
            written = {tuple(r) for r in rows.select("series", "raceId").distinct().collect()}
            storage.empty_partitions(spark, wh.path(t), WAREHOUSE[t], sorted(set(replace) - written))


def load_named(
    spark: SparkSession,
    folder: str,
    wh: Warehouse,
    races: Sequence[tuple[str, str]],
    seasons: Iterable[int] = DEFAULT_SEASONS,
    as_of: str | datetime | None = None,
) -> DataFrame:
    """Build the named races that are eligible, and no others, from the current feeds; return them."""
    eligible = eligible_schedule(spark, folder, seasons, as_of)
    named = storage.freeze(eligible.join(_reload_frame(spark, races), ["series", "raceId"], "left_semi"))
    found = [tuple(r) for r in named.select("series", "raceId").collect()]
    if found:
        write_race_tables(spark, folder, wh, named, found)
    return named.select("series", "raceId")


def incremental_load(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    seasons: Iterable[int] = DEFAULT_SEASONS,
    as_of: str | datetime | None = None,
    reload: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Load every eligible race not yet stored (or named in ``reload``); return the races loaded now.

    A rerun on unchanged input loads nothing; a stopped run, rerun, leaves
    what an uninterrupted run leaves; two chronological batches equal one.
    """
    wh = Warehouse(spark, warehouse)
    wh.create_tables()
    pending = storage.freeze(plan_load(spark, folder, wh, seasons, as_of, reload))
    replace = []
    if reload:
        replace = [
            (r["series"], r["raceId"])
            for r in pending.join(wh.loaded_races(), ["series", "raceId"], "left_semi").select("series", "raceId").collect()
        ]
    write_race_tables(spark, folder, wh, pending, replace)
    return pending.select("series", "raceId", "season", F.col("RoundNumber").alias("round"))


def reload_races(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    races: Sequence[tuple[str, str]],
    seasons: Iterable[int] = DEFAULT_SEASONS,
    as_of: str | datetime | None = None,
) -> DataFrame:
    """Rebuild the named races from the current raw files; return their row count per table.

    Other races are untouched; ``drivers`` only gains unseen ids and is not
    counted. Reloading twice equals reloading once.
    """
    wh = Warehouse(spark, warehouse)
    wh.create_tables()
    named = load_named(spark, folder, wh, races, seasons, as_of)
    tables = [t for t in ALL_TABLES if t != "drivers"]
    counts = None
    for t in tables:
        c = wh.table(t).join(named, ["series", "raceId"], "left_semi").groupBy("series", "raceId").agg(
            F.count(F.lit(1)).alias("row_count")
        )
        part = named.join(c, ["series", "raceId"], "left").select(
            "series", "raceId", F.lit(t).alias("table_name"), F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count of each of the nine tables, empty ones included."""
    out = None
    for t in ALL_TABLES:
        part = wh.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def _telemetry_gaps(feeds: GatedFeeds) -> DataFrame:
    """Per entrant of a race without a trace, why: no laps, no timed lap, or a short trace."""
    from lapframe.operators.laps import latest_laps, pick_fastest_lap
    from lapframe.operators.resample import DEFAULT_MIN_SAMPLES, latest_per_sample
    from lapframe.operators.tables import latest_results
    from lapframe.operators.telemetry import TRACE_KEYS, lap_samples, stored_laps

    car = RACE_KEYS + ["DriverNumber"]
    laps = feeds.feed("raw_laps")
    cur = latest_laps(laps)
    chosen = pick_fastest_lap(cur)
    samples = latest_per_sample(lap_samples(raw.scan_samples(feeds.spark, feeds.folder), stored_laps(chosen)), TRACE_KEYS)
    good = samples.where(F.col("Distance").isNotNull() & ~F.isnan("Distance"))
    depth = good.groupBy(*TRACE_KEYS).agg(F.count_distinct("Distance").alias("_nd"))
    entrants = latest_results(feeds.feed("raw_results")).select(*car, "Abbreviation")
    has_laps = cur.select(*car).distinct().withColumn("_laps", F.lit(True))
    timed = chosen.select(*car, "LapNumber").withColumn("_timed", F.lit(True))
    e = entrants.join(has_laps, car, "left").join(timed, car, "left").join(depth, TRACE_KEYS, "left")
    status = (
        F.when(F.col("_laps").isNull(), "no_laps")
        .when(F.col("_timed").isNull(), "no_timed_lap")
        .when(F.coalesce(F.col("_nd"), F.lit(0)) < DEFAULT_MIN_SAMPLES, "short_trace")
    )
    return e.select(
        "series", race_key().alias("raceId"), F.lit("telemetry").alias("stage"), F.col("Abbreviation").alias("driverId"), status.alias("status")
    ).where(F.col("status").isNotNull())


def load_report(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    seasons: Iterable[int] = DEFAULT_SEASONS,
    as_of: str | datetime | None = None,
    reload: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Per scheduled race and stage, whether a load would take it and why not.

    Judged against the warehouse as it is before the run; nothing is written
    except the tables' creation if they are absent.
    """
    from lapframe.functions.columns import as_of_ntz

    wh = Warehouse(spark, warehouse)
    wh.create_tables()
    sched = S.filter_seasons(S.current_events(raw.scan_schedule(spark, folder)), seasons).withColumn("raceId", race_key())
    loaded = wh.loaded_races().withColumn("_loaded", F.lit(True))
    again = _reload_frame(spark, reload).withColumn("_again", F.lit(True)) if reload else None
    with_laps = S.race_keys_of(raw.scan_laps(spark, folder)).withColumn("_laps", F.lit(True))
    s = sched.join(loaded, ["series", "raceId"], "left").join(with_laps, RACE_KEYS, "left")
    s = s.join(again, ["series", "raceId"], "left") if again is not None else s.withColumn("_again", F.lit(None).cast("boolean"))
    status = (
        F.when(F.col("RoundNumber") == 0, "round_zero")
        .when(F.col("EventDate").isNull(), "undated")
        .when(F.col("EventDate") > as_of_ntz(as_of), "future")
        .when(F.col("_loaded").isNotNull() & F.col("_again").isNull(), "already_loaded")
        .when(F.col("_laps").isNull(), "no_laps")
        .otherwise("loaded")
    )
    races = storage.freeze(s.select(*RACE_KEYS, "raceId", status.alias("status")))
    race_rows = races.select("series", "raceId", F.lit("race").alias("stage"), F.lit(None).cast("string").alias("driverId"), "status")
    taken = races.where(F.col("status") == "loaded")
    feeds = GatedFeeds(spark, folder, taken)
    circuits = feeds.feed("raw_circuits").where(F.col("sector_1").isNotNull() & F.col("sector_2").isNotNull())
    no_sectors = taken.join(circuits.select(*RACE_KEYS).distinct(), RACE_KEYS, "left_anti").select(
        "series", "raceId", F.lit("sectors").alias("stage"), F.lit(None).cast("string").alias("driverId"), F.lit("missing").alias("status")
    )
    no_quali = taken.join(feeds.feed("raw_qualifying").select(*RACE_KEYS).distinct(), RACE_KEYS, "left_anti").select(
        "series", "raceId", F.lit("qualifying").alias("stage"), F.lit(None).cast("string").alias("driverId"), F.lit("missing").alias("status")
    )
    return race_rows.unionByName(no_sectors).unionByName(no_quali).unionByName(_telemetry_gaps(feeds))
