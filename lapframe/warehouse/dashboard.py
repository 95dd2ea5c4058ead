"""The stored data sets behind the dashboard's pages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Page: its data sets.
PAGES = {
    "race_overview": ["position_by_lap", "pit_strategy", "fastest_laps"],
    "driver_performance": ["lap_time_distribution", "tire_degradation", "race_pace"],
    "telemetry_analysis": ["telemetry_map_view", "speed_comparison", "pedal_usage"],
}


def publish(data_sets: Mapping[str, DataFrame], races: DataFrame, target: str) -> DataFrame:
    """Write every data set as a table of ``target``, replacing what it held, and count its rows per race.

    ``races`` has one row per ``series`` and ``raceId``; a race without rows in a data set counts 0.
    """
    spark = races.sparkSession
    counts = []
    for page, names in PAGES.items():
        for name in names:
            table = f"{target.rstrip('/')}/{name}"
            data_sets[name].write.mode("overwrite").parquet(table)
            written = spark.read.parquet(table).groupBy("series", "raceId").agg(F.count("*").alias("n"))
            counts.append(
                races.join(written, ["series", "raceId"], "left").select(
                    F.lit(page).alias("page"),
                    F.lit(name).alias("data_set"),
                    "series",
                    "raceId",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"),
                )
            )
    return reduce(DataFrame.unionByName, counts)
