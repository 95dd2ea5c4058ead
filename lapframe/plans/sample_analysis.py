"""Analyses over every car sample of a race (not only fastest laps).

The sample feed is the large input, so every job here reduces it with a
partial aggregate (or a per-trace window) before anything else, and no job
joins the raw samples to another large frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import CAR_KEYS, RACE_KEYS, race_key
from lapframe.operators.dedupe import latest_rows, tasks_for
from lapframe.operators.resample import car_channels, latest_per_sample, resample

SAMPLE_KEYS = CAR_KEYS + ["SessionTime"]
TRACE_KEYS = CAR_KEYS + ["LapNumber"]


def car_samples(raw_samples: DataFrame) -> DataFrame:
    """Samples of racing cars (LapNumber set), latest fetch per car and session time."""
    return latest_rows(raw_samples.where(F.col("LapNumber").isNotNull()), SAMPLE_KEYS)


def _race_car(df: DataFrame) -> list:
    return ["series", race_key().alias("raceId"), F.col("DriverNumber").alias("driver_number")]


def approx_speed_percentiles(raw_samples: DataFrame, bucket: float = 50.0, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile speed per race and stretch of track."""
    s = car_samples(raw_samples).where(F.col("Distance").isNotNull() & ~F.isnan("Distance"))
    b = F.floor(F.col("Distance") / F.lit(bucket))
    q = F.percentile_approx("Speed", [0.5, 0.95], accuracy)
    per = s.groupBy("series", race_key().alias("raceId"), b.alias("_b")).agg(
        F.count(F.lit(1)).alias("n_samples"), q.alias("_q")
    )
    return per.select(
        "series", "raceId", (F.col("_b").cast("double") * F.lit(bucket)).alias("distance"), "n_samples",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
    )


def drs_usage(raw_samples: DataFrame) -> DataFrame:
    """Share of a car's race samples with the flap open (10, 12, 14) or eligible (8)."""
    s = car_samples(raw_samples)
    per = s.groupBy(*_race_car(s)).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum(F.col("DRS").isin(10, 12, 14).cast("long")).alias("_open"),
        F.sum((F.col("DRS") == 8).cast("long")).alias("_elig"),
    )
    return per.select(
        "series", "raceId", "driver_number", "n_samples",
        (F.coalesce("_open", F.lit(0)) / F.col("n_samples")).alias("open_share"),
        (F.coalesce("_elig", F.lit(0)) / F.col("n_samples")).alias("eligible_share"),
    )


def gear_usage(raw_samples: DataFrame) -> DataFrame:
    """Distribution of samples over gears per car and race (NULL gear included)."""
    s = car_samples(raw_samples)
    per = s.groupBy(*_race_car(s), F.col("nGear").alias("gear")).agg(F.count(F.lit(1)).alias("n_samples"))
    car = Window.partitionBy("series", "raceId", "driver_number")
    return per.withColumn("share", F.col("n_samples") / F.sum("n_samples").over(car))


def top_speed_ranking(raw_samples: DataFrame) -> DataFrame:
    """Highest speed per car and race, the first lap it was reached on, and the race ranking."""
    s = car_samples(raw_samples).where(F.col("Speed").isNotNull())
    per = s.groupBy(*_race_car(s)).agg(F.min(F.struct((-F.col("Speed")).alias("_s"), F.col("LapNumber"))).alias("_t"))
    top = per.select("series", "raceId", "driver_number", (-F.col("_t._s")).alias("top_speed"), F.col("_t.LapNumber").cast("int").alias("at_lap"))
    race = Window.partitionBy("series", "raceId").orderBy(F.col("top_speed").desc())
    return top.withColumn("speed_rank", F.rank().over(race).cast("int"))


def trace_quality(raw_samples: DataFrame) -> DataFrame:
    """How usable each car lap's raw telemetry is: repeats, bad distances, gaps and extent.

    One shuffle deals the samples by car, to more tasks the more samples there
    are; every step below runs within it. Copies of a sample collapse first
    (counting them, and keeping the latest fetch's distance), so one row per
    distinct sample reaches the lap's window that measures the gaps.
    """
    cars = raw_samples.where(F.col("LapNumber").isNotNull())
    by_car = cars.repartition(tasks_for(cars), *CAR_KEYS)
    per_sample = by_car.groupBy(*TRACE_KEYS, "SessionTime").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.struct("fetched_at", "Distance"))["Distance"].alias("Distance"),
    )
    order = Window.partitionBy(*TRACE_KEYS).orderBy("SessionTime")
    bad = F.col("Distance").isNull() | F.isnan("Distance")
    staged = per_sample.select(
        *TRACE_KEYS,
        "_copies",
        bad.alias("_bad"),
        F.when(~bad, F.col("Distance")).alias("_d"),
        (F.col("SessionTime") - F.lag("SessionTime").over(order)).alias("_gap"),
    )
    per = staged.groupBy(*TRACE_KEYS).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_samples"),
        F.sum(F.col("_bad").cast("long")).alias("n_bad_distance"),
        F.count_distinct("_d").alias("n_distinct_distance"),
        F.min("_d").alias("min_distance"),
        F.max("_d").alias("max_distance"),
        F.max("_gap").alias("max_gap_ms"),
    )
    return per.select(
        "series",
        "season",
        F.col("RoundNumber").alias("round"),
        F.col("DriverNumber").alias("driver_number"),
        F.col("LapNumber").cast("int").alias("lap"),
        F.col("n_rows").cast("long").alias("n_rows"),
        "n_samples",
        "n_bad_distance",
        "n_distinct_distance",
        "min_distance",
        "max_distance",
        "max_gap_ms",
        (F.col("n_distinct_distance") >= 10).alias("usable"),
    )


def lap_sample_coverage(raw_laps: DataFrame, raw_samples: DataFrame) -> DataFrame:
    """Laps without samples and samples without laps, per race and car."""
    lap_keys = raw_laps.select(*TRACE_KEYS).distinct()
    sample_keys = raw_samples.where(F.col("LapNumber").isNotNull()).select(*TRACE_KEYS, "SessionTime").distinct()
    flagged = sample_keys.join(lap_keys.withColumn("_has_lap", F.lit(True)), TRACE_KEYS, "left").select(
        *CAR_KEYS, "LapNumber", "SessionTime", F.coalesce("_has_lap", F.lit(False)).alias("_has_lap")
    )
    times = flagged.select(*CAR_KEYS, "SessionTime", "_has_lap").distinct().groupBy(*CAR_KEYS).agg(
        F.sum(F.col("_has_lap").cast("long")).alias("n_samples"),
        F.sum((~F.col("_has_lap")).cast("long")).alias("n_orphan_samples"),
    )
    covered = flagged.where("_has_lap").select(*CAR_KEYS, "LapNumber").distinct().groupBy(*CAR_KEYS).agg(
        F.count(F.lit(1)).alias("n_laps_with_samples")
    )
    laps = lap_keys.groupBy(*CAR_KEYS).agg(F.count(F.lit(1)).alias("n_laps"))
    out = laps.join(times, CAR_KEYS, "full").join(covered, CAR_KEYS, "left")
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        "series", "season", F.col("RoundNumber").alias("round"), F.col("DriverNumber").alias("driver_number"),
        z("n_laps"), z("n_laps_with_samples"), z("n_samples"), z("n_orphan_samples"),
    )


def resample_all_laps(raw_samples: DataFrame, step: float = 5.0, min_samples: int = 10) -> DataFrame:
    """Every lap of every car on its own distance grid."""
    cars = raw_samples.where(F.col("LapNumber").isNotNull())
    grid = resample(latest_per_sample(cars, TRACE_KEYS), TRACE_KEYS, car_channels(), step=step, min_samples=min_samples)
    return grid.select(
        "series", race_key().alias("raceId"), F.col("DriverNumber").alias("driver_number"), F.col("LapNumber").cast("int").alias("lap"),
        "distance", "time", "x", "y", "speed", "throttle", "brake", "rpm", "gear", "drs",
    )


def late_rows(df: DataFrame, table_name: str, hours: float = 24.0) -> DataFrame:
    """Rows of one raw feed that arrived more than ``hours`` after the race's first fetch.

    Two-level aggregate: rows collapse to one count per distinct fetch instant
    (a handful per race) before the per-race window, so the feed is scanned
    once and never joined back to itself.
    """
    per_fetch = df.groupBy(*RACE_KEYS, "fetched_at").agg(F.count(F.lit(1)).alias("_n"))
    race = Window.partitionBy(*RACE_KEYS)
    first = F.min("fetched_at").over(race)
    delay = (F.unix_micros("fetched_at") - F.unix_micros(first)).cast("double") / F.lit(3.6e9)
    staged = per_fetch.select(*RACE_KEYS, "_n", delay.alias("_h"))
    per = staged.groupBy(*RACE_KEYS).agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("_h") > hours, F.col("_n")).otherwise(0)).alias("n_late"),
        F.max("_h").alias("max_delay_hours"),
    )
    return per.select(
        F.lit(table_name).alias("table_name"), "series", race_key().alias("raceId"),
        F.col("n_rows").cast("long"), F.col("n_late").cast("long"), "max_delay_hours",
    )


def late_data_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Late corrections per race and raw table."""
    out = None
    for name, df in feeds.items():
        part = late_rows(df, name)
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect) over the raw feeds registered as tables under
# their own names; the test suite compares it with the Spark plans above.
# Copies fetched at the same instant break ties on the remaining columns,
# greatest first, as the Spark aggregate does.

CAR_SAMPLES_CTE = """
car_samples AS (
    SELECT *, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId
    FROM raw_samples WHERE LapNumber IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series, season, RoundNumber, DriverNumber, SessionTime
        ORDER BY fetched_at DESC, LapNumber DESC NULLS LAST, Time DESC NULLS LAST, Date DESC NULLS LAST,
                 Distance DESC NULLS LAST, X DESC NULLS LAST, Y DESC NULLS LAST, Speed DESC NULLS LAST,
                 Throttle DESC NULLS LAST, Brake DESC NULLS LAST, RPM DESC NULLS LAST,
                 nGear DESC NULLS LAST, DRS DESC NULLS LAST) = 1
)"""

TOP_SPEED_RANKING_SQL = f"""
WITH {CAR_SAMPLES_CTE},
top AS (
    SELECT series, raceId, DriverNumber AS driver_number, max(Speed) AS top_speed
    FROM car_samples WHERE Speed IS NOT NULL GROUP BY ALL
),
at_lap AS (
    SELECT t.series, t.raceId, t.driver_number, t.top_speed, CAST(min(s.LapNumber) AS INTEGER) AS at_lap
    FROM top t JOIN car_samples s
      ON s.series = t.series AND s.raceId = t.raceId AND s.DriverNumber = t.driver_number AND s.Speed = t.top_speed
    GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY series, raceId ORDER BY top_speed DESC) AS INTEGER) AS speed_rank
FROM at_lap
"""

DRS_USAGE_SQL = f"""
WITH {CAR_SAMPLES_CTE}
SELECT series, raceId, DriverNumber AS driver_number, count(*) AS n_samples,
       count(*) FILTER (WHERE DRS IN (10, 12, 14)) / count(*) AS open_share,
       count(*) FILTER (WHERE DRS = 8) / count(*) AS eligible_share
FROM car_samples GROUP BY ALL
"""

GEAR_USAGE_SQL = f"""
WITH {CAR_SAMPLES_CTE},
per AS (SELECT series, raceId, DriverNumber AS driver_number, nGear AS gear, count(*) AS n_samples FROM car_samples GROUP BY ALL)
SELECT *, n_samples / sum(n_samples) OVER (PARTITION BY series, raceId, driver_number) AS share FROM per
"""

TRACE_QUALITY_SQL = """
WITH laps AS (SELECT * FROM raw_samples WHERE LapNumber IS NOT NULL),
counts AS (
    SELECT series, season, RoundNumber, DriverNumber, LapNumber, count(*) AS n_rows
    FROM laps GROUP BY ALL
),
latest AS (
    SELECT series, season, RoundNumber, DriverNumber, LapNumber, SessionTime, Distance
    FROM laps
    QUALIFY row_number() OVER (
        PARTITION BY series, season, RoundNumber, DriverNumber, LapNumber, SessionTime
        ORDER BY fetched_at DESC, Distance DESC NULLS LAST) = 1
),
staged AS (
    SELECT *, Distance IS NULL OR isnan(Distance) AS bad,
           CASE WHEN NOT (Distance IS NULL OR isnan(Distance)) THEN Distance END AS d,
           SessionTime - lag(SessionTime) OVER (
               PARTITION BY series, season, RoundNumber, DriverNumber, LapNumber ORDER BY SessionTime) AS gap
    FROM latest
)
SELECT s.series, s.season, s.RoundNumber AS round, s.DriverNumber AS driver_number,
       CAST(s.LapNumber AS INTEGER) AS lap, any_value(c.n_rows) AS n_rows,
       count(*) AS n_samples, count(*) FILTER (WHERE bad) AS n_bad_distance,
       count(DISTINCT d) AS n_distinct_distance, min(d) AS min_distance, max(d) AS max_distance,
       max(gap) AS max_gap_ms, count(DISTINCT d) >= 10 AS usable
FROM staged s JOIN counts c USING (series, season, RoundNumber, DriverNumber, LapNumber)
GROUP BY s.series, s.season, s.RoundNumber, s.DriverNumber, s.LapNumber
"""

LATE_DATA_REPORT_SQL = """
WITH fetches AS (
    SELECT 'raw_laps' AS table_name, series, season, RoundNumber, fetched_at FROM raw_laps
    UNION ALL SELECT 'raw_results', series, season, RoundNumber, fetched_at FROM raw_results
    UNION ALL SELECT 'raw_qualifying', series, season, RoundNumber, fetched_at FROM raw_qualifying
    UNION ALL SELECT 'raw_samples', series, season, RoundNumber, fetched_at FROM raw_samples
),
delays AS (
    SELECT *, (epoch_us(fetched_at) - epoch_us(min(fetched_at) OVER (
                  PARTITION BY table_name, series, season, RoundNumber))) / 3.6e9 AS hours
    FROM fetches
)
SELECT table_name, series, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
       count(*) AS n_rows, count(*) FILTER (WHERE hours > 24.0) AS n_late, max(hours) AS max_delay_hours
FROM delays GROUP BY table_name, series, season, RoundNumber
"""

LAP_SAMPLE_COVERAGE_SQL = """
WITH lap_keys AS (SELECT DISTINCT series, season, RoundNumber, DriverNumber, LapNumber FROM raw_laps),
samples AS (
    SELECT DISTINCT series, season, RoundNumber, DriverNumber, LapNumber, SessionTime
    FROM raw_samples WHERE LapNumber IS NOT NULL
),
cars AS (
    SELECT series, season, RoundNumber, DriverNumber FROM lap_keys
    UNION SELECT series, season, RoundNumber, DriverNumber FROM samples
),
lap_stats AS (
    SELECT series, season, RoundNumber, DriverNumber, count(*) AS n_laps,
           count(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM samples s WHERE s.series = l.series AND s.season = l.season
                 AND s.RoundNumber = l.RoundNumber AND s.DriverNumber = l.DriverNumber
                 AND s.LapNumber = l.LapNumber)) AS n_laps_with_samples
    FROM lap_keys l GROUP BY ALL
),
flagged AS (
    SELECT s.*, EXISTS (
        SELECT 1 FROM lap_keys l WHERE l.series = s.series AND l.season = s.season
          AND l.RoundNumber = s.RoundNumber AND l.DriverNumber = s.DriverNumber
          AND l.LapNumber = s.LapNumber) AS has_lap
    FROM samples s
),
sample_stats AS (
    SELECT series, season, RoundNumber, DriverNumber,
           count(DISTINCT SessionTime) FILTER (WHERE has_lap) AS n_samples,
           count(DISTINCT SessionTime) FILTER (WHERE NOT has_lap) AS n_orphan_samples
    FROM flagged GROUP BY ALL
)
SELECT c.series, c.season, c.RoundNumber AS round, c.DriverNumber AS driver_number,
       coalesce(l.n_laps, 0) AS n_laps, coalesce(l.n_laps_with_samples, 0) AS n_laps_with_samples,
       coalesce(s.n_samples, 0) AS n_samples, coalesce(s.n_orphan_samples, 0) AS n_orphan_samples
FROM cars c
LEFT JOIN lap_stats l USING (series, season, RoundNumber, DriverNumber)
LEFT JOIN sample_stats s USING (series, season, RoundNumber, DriverNumber)
"""
