"""Warehouse table builders behind the schedule gate.

Each builder reads the raw feeds of one landing folder, keeps the races that
are eligible (current schedule row gated by season, round, date and cut-off,
and with laps) and builds one warehouse table for them. The loader uses the
same functions on the pending races only.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapframe.functions.columns import DEFAULT_SEASONS, RACE_KEYS
from lapframe.operators import laps as L
from lapframe.operators import schedule as S
from lapframe.operators import tables as T
from lapframe.operators import telemetry as TM
from lapframe.sources import raw
from lapframe.warehouse.storage import freeze


class GatedFeeds:
    """The raw feeds of a landing folder, restricted to a set of races."""

    def __init__(self, spark: SparkSession, folder: str, races: DataFrame):
        self.spark = spark
        self.folder = folder
        self.races = races
        self.race_keys = races.select(*RACE_KEYS).distinct()
        self._latest_laps: DataFrame | None = None

    @classmethod
    def eligible(
        cls,
        spark: SparkSession,
        folder: str,
        seasons: Iterable[int] = DEFAULT_SEASONS,
        as_of: str | datetime | None = None,
    ) -> "GatedFeeds":
        races = S.eligible_races(raw.scan_schedule(spark, folder), raw.scan_laps(spark, folder), seasons, as_of)
        return cls(spark, folder, races)

    def feed(self, name: str) -> DataFrame:
        scan = {
            "raw_laps": raw.scan_laps,
            "raw_results": raw.scan_results,
            "raw_samples": raw.scan_samples,
            "raw_circuits": raw.scan_circuits,
            "raw_qualifying": raw.scan_qualifying,
        }[name]
        return scan(self.spark, self.folder).join(self.race_keys, RACE_KEYS, "left_semi")

    def latest_laps(self) -> DataFrame:
        """Current lap rows of the races."""
        return self._latest_laps if self._latest_laps is not None else L.latest_laps(self.feed("raw_laps"))

    def store_latest_laps(self) -> None:
        """Keep the current lap rows in the checkpoint folder, for the several tables that are built from them."""
        self._latest_laps = freeze(self.latest_laps())

    def races_table(self) -> DataFrame:
        return S.build_races(self.races)

    def drivers(self) -> DataFrame:
        return T.build_drivers(self.feed("raw_results"))

    def driver_races(self) -> DataFrame:
        return T.build_driver_races(self.feed("raw_laps"))

    def sectors(self) -> DataFrame:
        return T.build_sectors(self.feed("raw_circuits"))

    def laps(self) -> DataFrame:
        return self.latest_laps().select(*L.lap_columns())

    def results(self) -> DataFrame:
        return T.build_results(self.feed("raw_results"))

    def qualifying(self) -> DataFrame:
        return T.build_qualifying(self.feed("raw_qualifying"))

    def qualifying_rejects(self) -> DataFrame:
        return T.qualifying_time_rejects(self.feed("raw_qualifying"))

    def telemetry(self, **kw) -> DataFrame:
        # The chosen laps alone restrict the samples to the races.
        return TM.build_telemetry(self.latest_laps(), raw.scan_samples(self.spark, self.folder), **kw)

    def pit_stops(self) -> DataFrame:
        return L.pit_stops_from_laps(self.latest_laps())

    def table(self, name: str) -> DataFrame:
        """One of the nine warehouse tables, by name."""
        return {
            "drivers": self.drivers,
            "driver_races": self.driver_races,
            "races": self.races_table,
            "sectors": self.sectors,
            "laps": self.laps,
            "results": self.results,
            "pit_stops": self.pit_stops,
            "telemetry": self.telemetry,
            "qualifying": self.qualifying,
        }[name]()
