"""Declared schemas of the landed raw feeds and of the warehouse tables.

Raw files are always read with these schemas, never inferred, so a renamed or
retyped column fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_RACE = (("series", StringType()), ("season", IntegerType()), ("RoundNumber", IntegerType()))

RAW_SCHEDULE = _schema(
    *_RACE,
    ("EventDate", TimestampNTZType()),
    ("EventName", StringType()),
    ("Location", StringType()),
    ("Country", StringType()),
    ("EventFormat", StringType()),
    ("fetched_at", TimestampType()),
)

RAW_LAPS = _schema(
    *_RACE,
    ("Driver", StringType()),
    ("DriverNumber", StringType()),
    ("Team", StringType()),
    ("LapNumber", DoubleType()),
    ("LapTime", LongType()),
    ("Compound", StringType()),
    ("TyreLife", DoubleType()),
    ("Stint", DoubleType()),
    ("Position", DoubleType()),
    ("PitInTime", LongType()),
    ("PitOutTime", LongType()),
    ("LapStartTime", LongType()),
    ("TrackStatus", StringType()),
    ("Deleted", BooleanType()),
    ("fetched_at", TimestampType()),
)

RAW_RESULTS = _schema(
    *_RACE,
    ("DriverNumber", StringType()),
    ("Abbreviation", StringType()),
    ("FullName", StringType()),
    ("TeamName", StringType()),
    ("Position", DoubleType()),
    ("ClassifiedPosition", StringType()),
    ("GridPosition", DoubleType()),
    ("Points", DoubleType()),
    ("Status", StringType()),
    ("fetched_at", TimestampType()),
)

RAW_SESSION_RESULTS = _schema(*_RACE, ("SessionType", StringType()), *((f.name, f.dataType) for f in RAW_RESULTS[len(_RACE) :]))

RAW_QUALIFYING = _schema(
    *_RACE,
    ("DriverNumber", StringType()),
    ("Abbreviation", StringType()),
    ("Q1", StringType()),
    ("Q2", StringType()),
    ("Q3", StringType()),
    ("Position", DoubleType()),
    ("fetched_at", TimestampType()),
)

CORNER = StructType(
    [
        StructField("number", IntegerType(), True),
        StructField("letter", StringType(), True),
        StructField("distance", DoubleType(), True),
        StructField("x", DoubleType(), True),
        StructField("y", DoubleType(), True),
        StructField("angle", DoubleType(), True),
    ]
)

RAW_CIRCUITS = _schema(
    *_RACE,
    ("sector_1", DoubleType()),
    ("sector_2", DoubleType()),
    ("rotation", DoubleType()),
    ("corners", ArrayType(CORNER, True)),
    ("fetched_at", TimestampType()),
)

RAW_RACE_CONTROL = _schema(
    *_RACE,
    ("Date", TimestampType()),
    ("Lap", DoubleType()),
    ("Category", StringType()),
    ("Flag", StringType()),
    ("Scope", StringType()),
    ("Sector", DoubleType()),
    ("RacingNumber", StringType()),
    ("Message", StringType()),
    ("fetched_at", TimestampType()),
)

RAW_SAMPLES = _schema(
    *_RACE,
    ("DriverNumber", StringType()),
    ("LapNumber", DoubleType()),
    ("Time", LongType()),
    ("SessionTime", LongType()),
    ("Date", TimestampType()),
    ("Distance", DoubleType()),
    ("X", DoubleType()),
    ("Y", DoubleType()),
    ("Speed", DoubleType()),
    ("Throttle", DoubleType()),
    ("Brake", BooleanType()),
    ("RPM", DoubleType()),
    ("nGear", IntegerType()),
    ("DRS", IntegerType()),
    ("fetched_at", TimestampType()),
)

RAW_WEATHER = _schema(
    *_RACE,
    ("Time", LongType()),
    ("AirTemp", DoubleType()),
    ("TrackTemp", DoubleType()),
    ("Rainfall", BooleanType()),
    ("WindSpeed", DoubleType()),
    ("WindDirection", IntegerType()),
    ("fetched_at", TimestampType()),
)

RAW = {
    "raw_schedule": RAW_SCHEDULE,
    "raw_laps": RAW_LAPS,
    "raw_results": RAW_RESULTS,
    "raw_session_results": RAW_SESSION_RESULTS,
    "raw_qualifying": RAW_QUALIFYING,
    "raw_circuits": RAW_CIRCUITS,
    "raw_race_control": RAW_RACE_CONTROL,
    "raw_samples": RAW_SAMPLES,
    "raw_weather": RAW_WEATHER,
}

# Warehouse tables. Every table carries the championship, because race and
# driver identifiers repeat across championships.
DRIVERS = _schema(("series", StringType()), ("driverId", StringType()), ("driver", StringType()))

DRIVER_RACES = _schema(
    ("series", StringType()),
    ("raceId", StringType()),
    ("driverId", StringType()),
    ("driver_number", IntegerType()),
    ("team", StringType()),
)

RACES = _schema(
    ("series", StringType()),
    ("raceId", StringType()),
    ("season", IntegerType()),
    ("round", IntegerType()),
    ("gp_name", StringType()),
    ("location", StringType()),
    ("country", StringType()),
    ("event_date", DateType()),
)

SECTORS = _schema(
    ("series", StringType()),
    ("raceId", StringType()),
    ("sector", IntegerType()),
    ("start_distance", DoubleType()),
)

LAPS = _schema(
    ("series", StringType()),
    ("raceId", StringType()),
    ("driverId", StringType()),
    ("lap", IntegerType()),
    ("lap_time", DoubleType()),
    ("compound", StringType()),
    ("stint", IntegerType()),
    ("position", IntegerType()),
)

RESULTS = _schema(
    ("series", StringType()),
    ("raceId", StringType()),
    ("driverId", StringType()),
    ("position", IntegerType()),
    ("points", DoubleType()),
)

PIT_STOPS = _schema(
    ("series", StringType()),
    ("raceId", StringType()),
    ("driverId", StringType()),
    ("lap", IntegerType()),
    ("duration", DoubleType()),
)

TELEMETRY = _schema(
    ("series", StringType()),
    ("raceId", StringType()),
    ("driverId", StringType()),
    ("time", DoubleType()),
    ("distance", DoubleType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("speed", DoubleType()),
    ("throttle", DoubleType()),
    ("brake", DoubleType()),
    ("rpm", DoubleType()),
    ("gear", IntegerType()),
    ("drs", IntegerType()),
)

QUALIFYING = _schema(
    ("series", StringType()),
    ("raceId", StringType()),
    ("driverId", StringType()),
    ("q1", DoubleType()),
    ("q2", DoubleType()),
    ("q3", DoubleType()),
    ("position", IntegerType()),
)

WAREHOUSE = {
    "drivers": DRIVERS,
    "driver_races": DRIVER_RACES,
    "races": RACES,
    "sectors": SECTORS,
    "laps": LAPS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "telemetry": TELEMETRY,
    "qualifying": QUALIFYING,
}
