"""Fastest-lap telemetry: pick each car's best lap, fetch its samples, resample.

Plan shape: the lap feed is reduced to one chosen lap per car and race, and these are stored
before any sample is touched. Spark then knows their real size: it sends them to the sample scan
wherever the broadcast threshold allows, and samples are not shuffled to find the few that are wanted.
Their seasons and championships filter the scan itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.functions.columns import RACE_KEYS, as_of_date, race_key
from lapframe.operators.laps import pick_fastest_lap
from lapframe.operators.resample import (
    DEFAULT_MIN_SAMPLES,
    DEFAULT_STEP,
    car_channels,
    latest_per_sample,
    resample,
)
from lapframe.warehouse.storage import store

TRACE_KEYS = RACE_KEYS + ["DriverNumber", "LapNumber"]


TELEMETRY_COLUMNS = [
    "series", "raceId", "driverId", "time", "distance", "x", "y",
    "speed", "throttle", "brake", "rpm", "gear", "drs",
]


def stored_laps(chosen: DataFrame) -> DataFrame:
    """The chosen laps, as a small stored table."""
    return store(chosen.select(*TRACE_KEYS, "Driver"), "chosen-laps")


def within_races(feed: DataFrame, races: DataFrame) -> DataFrame:
    """Rows of the seasons and the span of championships of ``races``, as plain filters that reach the scan."""
    held = races.agg(F.collect_set("season"), F.min("series"), F.max("series")).first()
    return feed.where(F.col("season").isin(sorted(held[0])) & F.col("series").between(held[1], held[2]))


def lap_samples(samples: DataFrame, chosen: DataFrame) -> DataFrame:
    """Samples of the chosen laps only, with the chosen lap's driver abbreviation."""
    cars = within_races(samples, chosen).where(F.col("LapNumber").isNotNull())
    return cars.join(chosen.select(*TRACE_KEYS, "Driver"), TRACE_KEYS)


def resample_traces(
    samples: DataFrame,
    keys: list[str],
    step: float = DEFAULT_STEP,
    origin: float | None = None,
    min_samples: int = DEFAULT_MIN_SAMPLES,
) -> DataFrame:
    """Latest fetch per sample, then the distance-grid resampler over car channels."""
    return resample(
        latest_per_sample(samples, keys),
        keys,
        car_channels(),
        step=step,
        origin=origin,
        min_samples=min_samples,
    )


def build_telemetry(
    current_laps: DataFrame,
    raw_samples: DataFrame,
    step: float = DEFAULT_STEP,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    origin: float | None = None,
) -> DataFrame:
    """Each car's fastest lap of each race resampled onto a distance grid.

    One row per race, driver and grid point; each trace appears once.
    """
    chosen = stored_laps(pick_fastest_lap(current_laps))
    samples = lap_samples(raw_samples, chosen)
    keys = TRACE_KEYS + ["Driver"]
    grid = resample_traces(samples, keys, step, origin, min_samples)
    return grid.select(
        "series",
        race_key().alias("raceId"),
        F.col("Driver").alias("driverId"),
        *TELEMETRY_COLUMNS[3:],
    )


def telemetry_map_view(
    telemetry: DataFrame,
    races: DataFrame,
    season: int = 2026,
    as_of=None,
) -> DataFrame:
    """The track-map dataset: one season's finished races, every column but time, sorted.

    ``races`` is the races dimension (with ``event_date``). The sort is by
    series, then race key as text, driver and distance, as a dashboard expects.
    """
    done = races.where((F.col("season") == season) & (F.col("event_date") <= as_of_date(as_of)))
    out = telemetry.join(done.select("series", "raceId"), ["series", "raceId"], "left_semi")
    cols = [c for c in TELEMETRY_COLUMNS if c != "time"]
    return out.select(*cols).orderBy("series", "raceId", "driverId", "distance")
