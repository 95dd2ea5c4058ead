"""Find the stored races that late corrections have outdated, and load only those again."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapframe.functions.columns import DEFAULT_SEASONS
from lapframe.plans.gated import GatedFeeds
from lapframe.sources.schemas import WAREHOUSE
from lapframe.warehouse import storage
from lapframe.warehouse.load import FACT_TABLES, Warehouse, eligible_schedule, load_named

RACE = ["series", "raceId"]
#: What tells rows of one race apart, per table.
ROW_KEYS = {
    "races": [],
    "driver_races": ["driverId"],
    "sectors": ["sector"],
    "laps": ["driverId", "lap"],
    "results": ["driverId"],
    "qualifying": ["driverId"],
    "pit_stops": ["driverId", "lap"],
    "telemetry": ["driverId", "distance"],
}


def row_changes(stored: DataFrame, current: DataFrame, row_keys: list[str]) -> DataFrame:
    """Per race that differs, the numbers of rows ``added``, ``removed`` and ``changed``; NULL equals NULL.

    Both sides meet in one aggregate on the row's key, without a join.
    """
    keys = [*RACE, *row_keys]
    values = F.struct(*(c for c in stored.columns if c not in keys))
    sides = [df.select(*keys, values.alias(side)) for side, df in (("old", stored), ("new", current))]
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old"), F.col("new")
    counts = rows.groupBy(*RACE).agg(
        F.count_if(old.isNull()).alias("added"),
        F.count_if(new.isNull()).alias("removed"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed"),
    )
    return counts.where("added + removed + changed > 0")


def apply_corrections(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    seasons: Iterable[int] = DEFAULT_SEASONS,
    as_of: str | datetime | None = None,
) -> DataFrame:
    """Load the stored races again whose rows differ from what the feeds give now; what changed per race and table.

    A stored race that may not be loaded any more, such as one moved to a later date, is removed. Other races stay as they are. A run that stops part way leaves the rest different, so the next run
    completes it; a run after that finds nothing.
    """
    wh = Warehouse(spark, warehouse)
    seasons = list(seasons)
    held = storage.freeze(wh.loaded_races().where(F.split_part("raceId", F.lit("_"), F.lit(1)).cast("int").isin(seasons)))
    eligible = storage.freeze(eligible_schedule(spark, folder, seasons, as_of).join(held, RACE, "left_semi"))
    feeds = GatedFeeds(spark, folder, eligible)
    feeds.store_latest_laps()
    found = []
    for table, row_keys in ROW_KEYS.items():
        columns = WAREHOUSE[table].fieldNames()
        stored = wh.table(table).join(held, RACE, "left_semi").select(*columns)
        changes = row_changes(stored, feeds.table(table).select(*columns), row_keys)
        found.append(changes.select(*RACE, F.lit(table).alias("table_name"), "added", "removed", "changed"))
    report = storage.freeze(reduce(DataFrame.unionByName, found))
    outdated = [tuple(r) for r in report.select(*RACE).distinct().collect()]
    if outdated:
        load_named(spark, folder, wh, outdated, seasons, as_of)
    gone = [tuple(r) for r in held.join(eligible, RACE, "left_anti").collect()]
    for table in [*FACT_TABLES, "races"]:  # as in a load, a race counts as stored until everything else is done
        storage.empty_partitions(spark, wh.path(table), WAREHOUSE[table], gone)
    return report
