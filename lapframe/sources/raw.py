"""Typed scans of the landed raw feeds.

Each feed is one Parquet table named ``<feed>.parquet`` (a file or a folder of
files) inside the folder given by the caller. Scans use the declared schema, so
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from lapframe.sources.schemas import RAW


def feed_path(folder: str, name: str) -> str:
    """Location of one raw feed inside a landing folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str, *, optional: bool = False) -> DataFrame:
    """Scan one raw feed with its declared schema.

    With ``optional=True`` a missing feed gives an empty frame of the same
    schema, because circuit and qualifying data may never arrive for a race.
    """
    schema = RAW[name]
    try:
        return spark.read.schema(schema).parquet(feed_path(folder, name))
    except AnalysisException as error:
        if not optional or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetch of every scheduled event."""
    return read_feed(spark, folder, "raw_schedule")


def scan_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched row of the race lap feed."""
    return read_feed(spark, folder, "raw_laps")


def scan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched row of the race classification."""
    return read_feed(spark, folder, "raw_results")


def scan_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Car telemetry samples: the only large input."""
    return read_feed(spark, folder, "raw_samples")


def scan_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Circuit information (sector boundaries and corners); empty if absent."""
    return read_feed(spark, folder, "raw_circuits", optional=True)


def scan_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying classification; empty if absent."""
    return read_feed(spark, folder, "raw_qualifying", optional=True)


def scan_race_control(spark: SparkSession, folder: str) -> DataFrame:
    """Race control messages; empty if absent."""
    return read_feed(spark, folder, "raw_race_control", optional=True)


def scan_session_results(spark: SparkSession, folder: str) -> DataFrame:
    """Classifications of every session of a round, sprints included."""
    return read_feed(spark, folder, "raw_session_results")


def scan_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather readings of every race session."""
    return read_feed(spark, folder, "raw_weather")
