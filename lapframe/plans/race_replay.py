"""Where every car was in each second of a race, and the running order at that moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import RACE_KEYS, race_key
from lapframe.operators.dedupe import latest_rows

CAR_KEYS = [*RACE_KEYS, "DriverNumber"]


def _known(c: str) -> Column:
    """Neither NULL nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(c)


def race_replay(raw_samples: DataFrame) -> DataFrame:
    """One row per race, car and whole second of the session, from the car's first sample to its last.

    Each pair of neighbouring samples owns the whole seconds from the first up to, but
    not including, the second, so seconds are placed by an explode and not by a join. Position and speed
    are interpolated; a second on which a sample falls takes that sample's own values.

    ``track_order`` ranks the cars by lap and distance of their last sample that has a distance,
    and is NULL for a car without one.
    """
    sample_keys = [*CAR_KEYS, "SessionTime"]
    columns = ["LapNumber", "Distance", "X", "Y", "Speed", "fetched_at"]
    current = latest_rows(raw_samples.where(_known("LapNumber")), sample_keys).select(*sample_keys, *columns)
    car = Window.partitionBy(*CAR_KEYS).orderBy("SessionTime")
    progress = F.when(_known("Distance"), F.struct("LapNumber", "Distance"))
    after = {f"{c}_after": F.lead(c).over(car) for c in ("SessionTime", "X", "Y", "Speed")}
    steps = current.where(_known("X") & _known("Y")).withColumns(
        after | {"progress": F.last(progress, ignorenulls=True).over(car)}
    )
    first = F.ceil(F.col("SessionTime") / 1000)
    # The last sample owns a second only if it falls on it.
    last = F.coalesce(F.ceil(F.col("SessionTime_after") / 1000) - 1, F.floor(F.col("SessionTime") / 1000))
    seconds = steps.withColumns({"first": first, "last": last}).where("first <= last").withColumn(
        "second", F.explode(F.sequence("first", "last"))
    )
    passed = F.col("second") * 1000 - F.col("SessionTime")
    share = passed / (F.col("SessionTime_after") - F.col("SessionTime"))

    def at_second(c: str) -> Column:
        value = F.when(passed == 0, F.col(c)).otherwise(F.col(c) + share * (F.col(f"{c}_after") - F.col(c)))
        return F.nanvl(value, F.lit(None))

    together = Window.partitionBy("series", "raceId", "second").orderBy(F.col("progress").desc_nulls_last())
    placed = seconds.select(
        "series",
        race_key().alias("raceId"),
        F.col("second").cast("int").alias("second"),
        F.col("DriverNumber").alias("driver_number"),
        F.col("LapNumber").cast("int").alias("lap"),
        *(at_second(c).alias(c.lower()) for c in ("X", "Y", "Speed")),
        "progress",
    )
    order = F.when(F.col("progress").isNotNull(), F.rank().over(together)).cast("int")
    return placed.withColumn("track_order", order).drop("progress")


RACE_REPLAY_SQL = """
WITH current AS (
    SELECT *, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
           CASE WHEN NOT isnan(Distance) THEN Distance END AS known_distance
    FROM raw_samples WHERE LapNumber IS NOT NULL AND NOT isnan(LapNumber)
    QUALIFY row_number() OVER (
        PARTITION BY series, season, RoundNumber, DriverNumber, SessionTime
        ORDER BY fetched_at DESC, LapNumber DESC, Time DESC NULLS LAST, Date DESC NULLS LAST,
                 Distance DESC NULLS LAST, X DESC NULLS LAST, Y DESC NULLS LAST, Speed DESC NULLS LAST) = 1
),
samples AS (
    SELECT series, raceId, DriverNumber, SessionTime AS t, LapNumber, known_distance, X, Y, Speed
    FROM current WHERE NOT isnan(X) AND NOT isnan(Y)
),
seconds AS (
    SELECT series, raceId, DriverNumber, unnest(range(first, last + 1)) AS second
    FROM (SELECT series, raceId, DriverNumber, CAST(ceil(min(t) / 1000.0) AS BIGINT) AS first,
                 CAST(floor(max(t) / 1000.0) AS BIGINT) AS last
          FROM samples GROUP BY ALL)
),
around AS (
    SELECT s.series, s.raceId, s.DriverNumber, s.second, a.LapNumber,
           a.t AS t0, b.t AS t1, a.X AS x0, b.X AS x1, a.Y AS y0, b.Y AS y1, a.Speed AS v0, b.Speed AS v1,
           p.LapNumber AS order_lap, p.known_distance AS order_distance
    FROM seconds s
    ASOF JOIN samples a ON a.series = s.series AND a.raceId = s.raceId AND a.DriverNumber = s.DriverNumber AND a.t <= s.second * 1000
    ASOF JOIN samples b ON b.series = s.series AND b.raceId = s.raceId AND b.DriverNumber = s.DriverNumber AND b.t >= s.second * 1000
    ASOF LEFT JOIN (SELECT * FROM samples WHERE known_distance IS NOT NULL) p
      ON p.series = s.series AND p.raceId = s.raceId AND p.DriverNumber = s.DriverNumber AND p.t <= s.second * 1000
)
SELECT series, raceId, CAST(second AS INTEGER) AS second, DriverNumber AS driver_number, CAST(LapNumber AS INTEGER) AS lap,
       CASE WHEN t0 = t1 THEN x0 ELSE x0 + (second * 1000 - t0) / (t1 - t0) * (x1 - x0) END AS x,
       CASE WHEN t0 = t1 THEN y0 ELSE y0 + (second * 1000 - t0) / (t1 - t0) * (y1 - y0) END AS y,
       CASE WHEN t0 = t1 THEN v0 ELSE v0 + (second * 1000 - t0) / (t1 - t0) * (v1 - v0) END AS speed,
       CASE WHEN order_distance IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY series, raceId, second ORDER BY order_lap DESC NULLS LAST, order_distance DESC NULLS LAST) AS INTEGER)
       END AS track_order
FROM around
"""
