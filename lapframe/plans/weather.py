"""How track temperature and rain changed lap times, and lap times corrected for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import RACE_KEYS
from lapframe.operators.dedupe import latest_rows
from lapframe.operators.laps import LATEST_LAPS_CTE, clean_lap_columns, clean_lap_rows

RACE = ["series", "raceId"]
CAR = [*RACE, "driverId"]
#: A factor counts as undetermined if what the others leave of it is below this share of its squares.
NEGLIGIBLE = 1e-10


def laps_with_weather(raw_laps: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Clean laps with ``track_temp`` and ``rainfall`` of the last complete reading when the lap began.

    Laps and readings of a race are laid on one time line, on which each lap looks back, so none are paired.
    """
    readings = latest_rows(raw_weather, [*RACE_KEYS, "Time"]).where(
        F.col("TrackTemp").isNotNull() & ~F.isnan("TrackTemp") & F.col("Rainfall").isNotNull()
    )
    laps = clean_lap_rows(raw_laps).select(
        *RACE_KEYS, F.col("LapStartTime").alias("at"), F.struct(*clean_lap_columns()).alias("lap_row")
    )
    read = readings.select(*RACE_KEYS, F.col("Time").alias("at"), F.struct("TrackTemp", "Rainfall").alias("reading"))
    line = laps.unionByName(read, allowMissingColumns=True)
    so_far = Window.partitionBy(*RACE_KEYS).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.when(F.col("at").isNotNull(), F.last("reading", ignorenulls=True).over(so_far))
    return line.withColumn("seen", seen).where(F.col("lap_row").isNotNull()).select(
        "lap_row.*", F.col("seen.TrackTemp").alias("track_temp"), F.col("seen.Rainfall").alias("rainfall")
    )


def _effect(factor: str, others: tuple[str, str]) -> Column:
    """Least-squares coefficient of ``factor`` beside two other factors; NULL if they explain it fully.

    The columns hold sums of products of deviations (``lt`` for lap and temp). What the other
    factors explain is taken out of this one, and the rest is compared with the lap times.
    """

    def s(a: str, b: str) -> Column:
        return F.col("".join(sorted((a, b))))

    def varies(left: Column, name: str) -> Column:
        return left > F.lit(NEGLIGIBLE) * F.col(f"{name}_squares")

    one, two = others
    by_one = F.when(varies(s(one, one), one), 1 / s(one, one)).otherwise(F.lit(0.0))

    def without_one(a: str, b: str) -> Column:
        return s(a, b) - s(a, one) * s(b, one) * by_one

    by_two = F.when(varies(without_one(two, two), two), 1 / without_one(two, two)).otherwise(F.lit(0.0))

    def left(b: str) -> Column:
        return without_one(factor, b) - without_one(factor, two) * without_one(b, two) * by_two

    return F.when(varies(left(factor), factor), left("y") / left(factor))


def weather_pace_correction(laps: DataFrame) -> DataFrame:
    """Effects of track temperature and rain per race, and every lap's time without them.

    ``laps`` comes from :func:`laps_with_weather`. Per race, lap time is fitted by least squares as a level of
    each driver plus a trend over laps, track temperature and rain. Deviations from each driver's own means
    take the levels out, so a handful of sums per race is all that the fit needs. Laps without a reading stay,
    without a corrected time.
    """
    own = Window.partitionBy(*CAR)
    factors = {
        "l": F.col("lap").cast("double"),
        "t": F.col("track_temp"),
        "r": F.col("rainfall").cast("double"),
        "y": F.col("lap_time"),
    }
    fitted = laps.where(F.col("track_temp").isNotNull()).select(*CAR, *(v.alias(f"{k}_given") for k, v in factors.items()))
    apart = fitted.withColumns({k: F.col(f"{k}_given") - F.avg(f"{k}_given").over(own) for k in factors})
    pairs = sorted({"".join(sorted((a, b))) for a in "ltr" for b in "ltry"})
    sums = apart.groupBy(*RACE).agg(
        *(F.sum(F.col(p[0]) * F.col(p[1])).alias(p) for p in pairs),
        *(F.sum(F.col(f"{k}_given") * F.col(f"{k}_given")).alias(f"{k}_squares") for k in "ltr"),
        F.avg("t_given").alias("mean_temp"),
    )
    effects = sums.select(
        *RACE, "mean_temp", _effect("t", ("l", "r")).alias("temp_effect"), _effect("r", ("l", "t")).alias("rain_effect")
    )
    warmer = F.coalesce("temp_effect", F.lit(0.0)) * (F.col("track_temp") - F.col("mean_temp"))
    wetter = F.coalesce("rain_effect", F.lit(0.0)) * F.col("rainfall").cast("double")
    return laps.join(effects, RACE, "left").select(
        *CAR, "lap", "lap_time", "track_temp", "rainfall", "temp_effect", "rain_effect",
        (F.col("lap_time") - warmer - wetter).alias("corrected_time"),
    )


LAPS_WITH_WEATHER_SQL = f"""
WITH {LATEST_LAPS_CTE},
clean AS (
    SELECT l.series, CAST(l.season AS VARCHAR) || '_' || CAST(l.RoundNumber AS VARCHAR) AS raceId, l.Driver AS driverId,
           CAST(l.LapNumber AS INTEGER) AS lap, l.LapTime / 1000.0 AS lap_time, l.LapStartTime, l.season, l.RoundNumber
    FROM latest_laps l
    WHERE l.LapTime IS NOT NULL AND l.Deleted IS NOT TRUE AND l.LapNumber > 1
      AND l.PitInTime IS NULL AND l.PitOutTime IS NULL AND l.TrackStatus = '1'
),
readings AS (
    SELECT * FROM (
        SELECT DISTINCT * FROM raw_weather
        QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY series, season, RoundNumber, Time))
    WHERE NOT isnan(TrackTemp) AND Rainfall IS NOT NULL
)
SELECT c.series, c.raceId, c.driverId, c.lap, c.lap_time, r.TrackTemp AS track_temp, r.Rainfall AS rainfall
FROM clean c
ASOF LEFT JOIN readings r
  ON r.series = c.series AND r.season = c.season AND r.RoundNumber = c.RoundNumber AND r.Time <= c.LapStartTime
"""
