"""Race analyses over the lap feed: pace, spread, tyres, stints, pit stops, positions.

All of these run over every race of the feed, without the schedule gate.
Groups are one car's laps in one race (tens of rows), so exact percentiles and
small per-car windows are safe; every aggregate is partial on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import race_key
from lapframe.operators import laps as L
from lapframe.operators.laps import LATEST_LAPS_CTE, latest_laps
from lapframe.plans.results_analysis import LATEST_RESULTS_CTE

RACE = ["series", "raceId"]
CAR = RACE + ["driverId"]


def _median(c: str) -> F.Column:
    # Exact median with linear interpolation between the two middle values.
    return F.percentile(F.col(c), F.lit(0.5))


def race_pace(laps: DataFrame) -> DataFrame:
    """Mean timed lap per driver, its gap to the race's best mean, and its rank."""
    timed = laps.where(F.col("lap_time").isNotNull())
    per = timed.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("timed_laps"), F.avg("lap_time").alias("avg_lap_time")
    )
    race = Window.partitionBy(*RACE)
    return per.select(
        *CAR,
        "timed_laps",
        "avg_lap_time",
        (F.col("avg_lap_time") - F.min("avg_lap_time").over(race)).alias("gap_to_best"),
        F.rank().over(race.orderBy("avg_lap_time")).cast("int").alias("pace_rank"),
    )


def lap_time_distribution(laps: DataFrame) -> DataFrame:
    """Extremes, quartiles, median and sample deviation of each driver's timed laps."""
    timed = laps.where(F.col("lap_time").isNotNull())
    q = F.percentile(F.col("lap_time"), F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75)]))
    per = timed.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("timed_laps"),
        F.min("lap_time").alias("min_time"),
        q.alias("_q"),
        F.max("lap_time").alias("max_time"),
        F.stddev_samp("lap_time").alias("stddev"),
    )
    return per.select(
        *CAR,
        "timed_laps",
        "min_time",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("p75"),
        "max_time",
        "stddev",
    )


def tire_stints(laps: DataFrame) -> DataFrame:
    """Each stint's compound (from its lowest lap), first and last lap and length."""
    per = (
        laps.where(F.col("stint").isNotNull())
        .groupBy(*CAR, "stint")
        .agg(
            F.min(F.struct("lap", "compound")).alias("_first"),
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count(F.lit(1)).alias("n_laps"),
        )
    )
    return per.select(*CAR, "stint", F.col("_first.compound").alias("compound"), "first_lap", "last_lap", "n_laps")


def stint_tyre_offsets(raw_laps: DataFrame, min_laps: int = 3) -> DataFrame:
    """Tyre age at the first lap of each stint, and the stint's degradation line moved to a new set.

    If the first lap has no tyre age, the stint's first lap that has one gives it, less the laps in between.
    """
    tyre_life = F.when(~F.isnan("TyreLife"), F.col("TyreLife"))
    laps = latest_laps(raw_laps).select(*L.lap_columns(), tyre_life.alias("tyre_life"))
    aged = F.when(F.col("tyre_life").isNotNull(), F.col("lap"))
    stints = laps.where(F.col("stint").isNotNull()).groupBy(*CAR, "stint").agg(
        F.min("lap").alias("first_lap"), F.min(aged).alias("_lap"), F.min_by("tyre_life", aged).alias("_age")
    )
    age = (F.col("_age") - (F.col("_lap") - F.col("first_lap"))).cast("int")
    fits = tire_degradation(laps.drop("tyre_life"), min_laps).select(*CAR, "stint", "slope", "intercept")
    offsets = stints.withColumn("tyre_age", age).withColumn("laps_before", F.col("tyre_age") - 1)
    return offsets.join(fits, [*CAR, "stint"], "left").select(
        *CAR, "stint", "first_lap", "tyre_age", "laps_before", "slope",
        (F.col("intercept") - F.col("slope") * F.col("laps_before")).alias("new_tyre_time"),
    )


def tire_degradation(laps: DataFrame, min_laps: int = 3) -> DataFrame:
    """Least-squares line of lap time against laps since the stint began.

    ``x`` counts from the stint's lowest lap (timed or not); only timed laps
    enter the fit, and stints with fewer than ``min_laps`` of them give no row.
    """
    stint = Window.partitionBy(*CAR, "stint")
    staged = laps.where(F.col("stint").isNotNull()).select(
        *CAR,
        "stint",
        "lap_time",
        (F.col("lap") - F.min("lap").over(stint)).cast("double").alias("x"),
        F.min(F.struct("lap", "compound")).over(stint)["compound"].alias("_compound"),
    )
    fit = staged.groupBy(*CAR, "stint").agg(
        F.first("_compound").alias("compound"),
        F.count("lap_time").alias("timed_laps"),
        F.regr_slope("lap_time", "x").alias("slope"),
        F.regr_intercept("lap_time", "x").alias("intercept"),
    )
    return fit.where(F.col("timed_laps") >= min_laps).select(
        *CAR, "stint", "compound", "timed_laps", "slope", "intercept"
    )


def position_by_lap(laps: DataFrame) -> DataFrame:
    """Running position per lap and places gained since the driver's previous lap."""
    w = Window.partitionBy(*CAR).orderBy("lap")
    prev_lap, prev_pos = F.lag("lap").over(w), F.lag("position").over(w)
    return laps.select(
        *CAR,
        "lap",
        "position",
        F.when(prev_lap == F.col("lap") - 1, prev_pos - F.col("position")).cast("int").alias("places_gained"),
    )


def pit_strategy(laps: DataFrame, stops: DataFrame, results: DataFrame) -> DataFrame:
    """Stops, their laps, the compound sequence, pit-lane time and finish, per driver and race.

    Drivers without a stop are kept with zero stops and an empty lap list.
    """
    drivers = laps.select(*CAR).distinct()
    per_stop = stops.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list("lap")).alias("_laps"),
        F.sum("duration").alias("pit_time"),
    )
    seq = tire_stints(laps).groupBy(*CAR).agg(
        F.sort_array(F.collect_list(F.struct("stint", "compound"))).alias("_s")
    )
    fin = results.select(*CAR, "position")
    out = drivers.join(per_stop, CAR, "left").join(seq, CAR, "left").join(fin, CAR, "left")
    return out.select(
        *CAR,
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_stops"),
        F.coalesce(F.col("_laps"), F.array().cast("array<int>")).alias("stop_laps"),
        F.coalesce(F.transform("_s", lambda s: s["compound"]), F.array().cast("array<string>")).alias("compounds"),
        "pit_time",
        "position",
    )


def compound_performance(clean: DataFrame) -> DataFrame:
    """Median and best clean lap per race and compound, and the gap to the best compound."""
    per = (
        clean.where(F.col("compound").isNotNull())
        .groupBy(*RACE, "compound")
        .agg(F.count(F.lit(1)).alias("n_laps"), _median("lap_time").alias("median_time"), F.min("lap_time").alias("best_time"))
    )
    race = Window.partitionBy(*RACE)
    return per.select(
        *RACE,
        "compound",
        "n_laps",
        "median_time",
        "best_time",
        (F.col("median_time") - F.min("median_time").over(race)).alias("delta_to_best_compound"),
    )


def stint_pace(clean: DataFrame) -> DataFrame:
    """Count, mean, median and best clean lap per stint."""
    return (
        clean.where(F.col("stint").isNotNull())
        .groupBy(*CAR, "stint")
        .agg(
            F.count(F.lit(1)).alias("n_laps"),
            F.avg("lap_time").alias("avg_time"),
            _median("lap_time").alias("median_time"),
            F.min("lap_time").alias("best_time"),
        )
    )


def track_evolution(clean: DataFrame) -> DataFrame:
    """Median and best clean lap time on each lap of a race."""
    return clean.groupBy(*RACE, "lap").agg(
        F.count(F.lit(1)).alias("n_laps"), _median("lap_time").alias("median_time"), F.min("lap_time").alias("best_time")
    )


def lap_consistency(clean: DataFrame) -> DataFrame:
    """Spread of each driver's clean laps: mean, sample deviation and their ratio."""
    per = clean.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("n_laps"), F.avg("lap_time").alias("mean_time"), F.stddev_samp("lap_time").alias("stddev")
    )
    return per.where(F.col("n_laps") >= 2).select("*", (F.col("stddev") / F.col("mean_time")).alias("cv"))


def gap_to_leader_by_lap(raw_laps: DataFrame) -> DataFrame:
    """Gap of every car to the leader at the end of each lap, in seconds."""
    cur = latest_laps(raw_laps).where(F.col("LapStartTime").isNotNull() & F.col("LapTime").isNotNull())
    ends = cur.select(
        "series",
        race_key().alias("raceId"),
        F.col("LapNumber").cast("int").alias("lap"),
        F.col("Driver").alias("driverId"),
        (F.col("LapStartTime") + F.col("LapTime")).alias("_end"),
    )
    w = Window.partitionBy(*RACE, "lap")
    gap = (F.col("_end") - F.min("_end").over(w)).cast("double") / F.lit(1000.0)
    return ends.select(*RACE, "lap", "driverId", gap.alias("gap")).withColumn("leader", F.col("gap") == 0)


def _pit_laps(raw_laps: DataFrame) -> DataFrame:
    cur = latest_laps(raw_laps).where(F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull())
    return cur.select("series", race_key().alias("raceId"), F.col("Driver").alias("driverId"), F.col("LapNumber").cast("int").alias("lap"))


def overtakes_by_lap(raw_laps: DataFrame) -> DataFrame:
    """On-track position gains per race and lap, leaving out laps in or out of the pits."""
    laps = L.build_laps(raw_laps)
    pit = _pit_laps(raw_laps).distinct().withColumn("_pit", F.lit(True))
    marked = laps.join(pit, CAR + ["lap"], "left").select(
        *CAR, "lap", "position", F.coalesce("_pit", F.lit(False)).alias("_pit")
    )
    prev = marked.select(
        *CAR, (F.col("lap") + 1).alias("lap"), F.col("position").alias("_prev_pos"), F.col("_pit").alias("_prev_pit")
    )
    pairs = marked.join(prev, CAR + ["lap"], "inner").where(
        F.col("position").isNotNull() & F.col("_prev_pos").isNotNull() & ~F.col("_pit") & ~F.col("_prev_pit")
    )
    gains = pairs.select(*RACE, "lap", (F.col("_prev_pos") - F.col("position")).alias("g")).where(F.col("g") > 0)
    per = gains.groupBy(*RACE, "lap").agg(F.count(F.lit(1)).alias("n_gainers"), F.sum("g").cast("long").alias("places"))
    race_laps = laps.where(F.col("lap") >= 2).select(*RACE, "lap").distinct()
    return race_laps.join(per, RACE + ["lap"], "left").select(
        *RACE,
        "lap",
        F.coalesce("n_gainers", F.lit(0)).cast("long").alias("n_gainers"),
        F.coalesce("places", F.lit(0)).cast("long").alias("places"),
    )


def pit_loss(laps: DataFrame, stops: DataFrame, clean: DataFrame) -> DataFrame:
    """Time each stop cost against the driver's median clean lap in that race."""
    lt = laps.select(*CAR, "lap", "lap_time")
    ref = clean.groupBy(*CAR).agg(_median("lap_time").alias("reference"))
    inl = lt.withColumnRenamed("lap_time", "in_lap_time")
    outl = lt.select(*CAR, (F.col("lap") - 1).alias("lap"), F.col("lap_time").alias("out_lap_time"))
    out = stops.select(*CAR, "lap").join(inl, CAR + ["lap"], "left").join(outl, CAR + ["lap"], "left").join(ref, CAR, "left")
    return out.select(
        *CAR,
        "lap",
        "in_lap_time",
        "out_lap_time",
        "reference",
        (F.col("in_lap_time") + F.col("out_lap_time") - F.lit(2.0) * F.col("reference")).alias("loss"),
    )


def pit_position_change(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Position on the in-lap against three laps after the out-lap (lap n + 4)."""
    pos = laps.select(*CAR, "lap", "position")
    before = pos.withColumnRenamed("position", "position_before")
    after = pos.select(*CAR, (F.col("lap") - 4).alias("lap"), F.col("position").alias("position_after"))
    out = stops.select(*CAR, "lap").join(before, CAR + ["lap"], "left").join(after, CAR + ["lap"], "left")
    return out.select(
        *CAR, "lap", "position_before", "position_after", (F.col("position_before") - F.col("position_after")).cast("int").alias("change")
    )


def approx_lap_time_quantiles(raw_laps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile clean lap per championship, season and compound.

    ``percentile_approx`` keeps a bounded sketch per group, so a group of any
    size (a whole championship season) never has to be held in one task.
    """
    clean = L.clean_laps(raw_laps).withColumn("season", F.split("raceId", "_")[0].cast("int"))
    q = F.percentile_approx("lap_time", [0.1, 0.5, 0.9], accuracy)
    per = (
        clean.where(F.col("compound").isNotNull())
        .groupBy("series", "season", "compound")
        .agg(F.count(F.lit(1)).alias("n_laps"), q.alias("_q"))
    )
    return per.select(
        "series", "season", "compound", "n_laps",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def circuit_lap_records(raw_laps: DataFrame, raw_schedule: DataFrame) -> DataFrame:
    """Best race lap ever set at each circuit (schedule ``Location``), with its holder."""
    from lapframe.operators.schedule import current_events

    fast = L.fastest_laps(raw_laps)
    where = current_events(raw_schedule).select("series", race_key().alias("raceId"), "season", F.col("RoundNumber").alias("round"), F.col("Location").alias("location"))
    at = fast.join(where, RACE, "inner").where(F.col("location").isNotNull())
    per = at.groupBy("location").agg(
        F.min(F.struct("lap_time", "season", "round", "series", "driverId", "raceId", "lap")).alias("_r"),
        F.count_distinct("series", "raceId").alias("n_races"),
    )
    return per.select(
        "location",
        F.col("_r.lap_time").alias("record_time"),
        F.col("_r.series").alias("series"),
        F.col("_r.raceId").alias("raceId"),
        F.col("_r.driverId").alias("driverId"),
        F.col("_r.lap").alias("lap"),
        "n_races",
    )


# Reference SQL (DuckDB dialect) over the raw feeds registered under their own
# names; the test suite compares it with the Spark plans above.

RACE_PACE_SQL = f"""
WITH {LATEST_LAPS_CTE},
pace AS (
    SELECT series, raceId, driverId, count(*) AS timed_laps, avg(lap_time) AS avg_lap_time
    FROM laps WHERE lap_time IS NOT NULL
    GROUP BY series, raceId, driverId
)
SELECT series, raceId, driverId, timed_laps, avg_lap_time,
       avg_lap_time - min(avg_lap_time) OVER (PARTITION BY series, raceId) AS gap_to_best,
       CAST(rank() OVER (PARTITION BY series, raceId ORDER BY avg_lap_time) AS INTEGER) AS pace_rank
FROM pace
"""

POSITION_BY_LAP_SQL = f"""
WITH {LATEST_LAPS_CTE}
SELECT l.series, l.raceId, l.driverId, l.lap, l.position,
       p.position - l.position AS places_gained
FROM laps l
LEFT JOIN laps p
  ON p.series = l.series AND p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap - 1
"""

STINT_FIRST_LAPS_CTE = """
stint_laps AS (
    SELECT *, row_number() OVER (PARTITION BY series, raceId, driverId, stint
                                 ORDER BY lap, compound NULLS FIRST) AS _nth,
           lap - min(lap) OVER (PARTITION BY series, raceId, driverId, stint) AS x
    FROM laps WHERE stint IS NOT NULL
)"""

TIRE_STINTS_SQL = f"""
WITH {LATEST_LAPS_CTE}, {STINT_FIRST_LAPS_CTE}
SELECT series, raceId, driverId, stint,
       max(compound) FILTER (WHERE _nth = 1) AS compound,
       min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS n_laps
FROM stint_laps
GROUP BY series, raceId, driverId, stint
"""

TIRE_DEGRADATION_SQL = f"""
WITH {LATEST_LAPS_CTE}, {STINT_FIRST_LAPS_CTE}
SELECT * FROM (
    SELECT series, raceId, driverId, stint,
           max(compound) FILTER (WHERE _nth = 1) AS compound,
           count(lap_time) AS timed_laps,
           regr_slope(lap_time, x) AS slope,
           regr_intercept(lap_time, x) AS intercept
    FROM stint_laps
    GROUP BY series, raceId, driverId, stint
) WHERE timed_laps >= 3
"""

LAP_TIME_DISTRIBUTION_SQL = f"""
WITH {LATEST_LAPS_CTE}
SELECT series, raceId, driverId, count(*) AS timed_laps,
       min(lap_time) AS min_time,
       quantile_cont(lap_time, 0.25) AS p25,
       quantile_cont(lap_time, 0.5) AS median,
       quantile_cont(lap_time, 0.75) AS p75,
       max(lap_time) AS max_time,
       stddev_samp(lap_time) AS stddev
FROM laps WHERE lap_time IS NOT NULL
GROUP BY series, raceId, driverId
"""

CLEAN_LAPS_CTE = f"clean AS ({L.CLEAN_LAPS_SQL})"

COMPOUND_PERFORMANCE_SQL = f"""
WITH {CLEAN_LAPS_CTE},
per AS (
    SELECT series, raceId, compound, count(*) AS n_laps,
           quantile_cont(lap_time, 0.5) AS median_time, min(lap_time) AS best_time
    FROM clean WHERE compound IS NOT NULL
    GROUP BY series, raceId, compound
)
SELECT *, median_time - min(median_time) OVER (PARTITION BY series, raceId) AS delta_to_best_compound
FROM per
"""

STINT_PACE_SQL = f"""
WITH {CLEAN_LAPS_CTE}
SELECT series, raceId, driverId, stint, count(*) AS n_laps, avg(lap_time) AS avg_time,
       quantile_cont(lap_time, 0.5) AS median_time, min(lap_time) AS best_time
FROM clean WHERE stint IS NOT NULL
GROUP BY series, raceId, driverId, stint
"""

TRACK_EVOLUTION_SQL = f"""
WITH {CLEAN_LAPS_CTE}
SELECT series, raceId, lap, count(*) AS n_laps,
       quantile_cont(lap_time, 0.5) AS median_time, min(lap_time) AS best_time
FROM clean
GROUP BY series, raceId, lap
"""

GAP_TO_LEADER_BY_LAP_SQL = f"""
WITH {LATEST_LAPS_CTE},
ends AS (
    SELECT series, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
           TRY_CAST(trunc(LapNumber) AS INTEGER) AS lap, Driver AS driverId, LapStartTime + LapTime AS lap_end
    FROM latest_laps
    WHERE LapStartTime IS NOT NULL AND LapTime IS NOT NULL
)
SELECT series, raceId, lap, driverId,
       (lap_end - min(lap_end) OVER (PARTITION BY series, raceId, lap)) / 1000.0 AS gap,
       lap_end = min(lap_end) OVER (PARTITION BY series, raceId, lap) AS leader
FROM ends
"""

OVERTAKES_BY_LAP_SQL = f"""
WITH {LATEST_LAPS_CTE},
marked AS (
    SELECT series, raceId, driverId, lap, position,
           EXISTS (SELECT 1 FROM laps p
                   WHERE p.series = l.series AND p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap
                     AND (p.PitInTime IS NOT NULL OR p.PitOutTime IS NOT NULL)) AS pit
    FROM laps l
),
gains AS (
    SELECT c.series, c.raceId, c.lap, p.position - c.position AS g
    FROM marked c JOIN marked p
      ON p.series = c.series AND p.raceId = c.raceId AND p.driverId = c.driverId AND p.lap = c.lap - 1
    WHERE c.position IS NOT NULL AND p.position IS NOT NULL AND NOT c.pit AND NOT p.pit
      AND p.position - c.position > 0
),
race_laps AS (SELECT DISTINCT series, raceId, lap FROM laps WHERE lap >= 2)
SELECT r.series, r.raceId, r.lap,
       count(g.g) AS n_gainers, CAST(coalesce(sum(g.g), 0) AS BIGINT) AS places
FROM race_laps r LEFT JOIN gains g ON g.series = r.series AND g.raceId = r.raceId AND g.lap = r.lap
GROUP BY r.series, r.raceId, r.lap
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH fast AS ({L.FASTEST_LAPS_SQL}),
circuits AS (
    SELECT series, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
           season, RoundNumber AS round, arg_max(Location, fetched_at) AS location
    FROM raw_schedule
    GROUP BY series, season, RoundNumber
),
located AS (
    SELECT f.*, c.season, c.round, c.location
    FROM fast f JOIN circuits c ON c.series = f.series AND c.raceId = f.raceId
    WHERE c.location IS NOT NULL
),
records AS (
    SELECT location, lap_time AS record_time, series, raceId, driverId, lap
    FROM located
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY lap_time, season, round, series, driverId) = 1
),
counts AS (
    SELECT location, count(DISTINCT series || '|' || raceId) AS n_races FROM located GROUP BY location
)
SELECT r.*, c.n_races FROM records r JOIN counts c USING (location)
"""

PIT_POSITION_CHANGE_SQL = f"""
WITH {LATEST_LAPS_CTE}, {L.PIT_STOPS_CTE}
SELECT s.series, s.raceId, s.driverId, s.lap, b.position AS position_before, a.position AS position_after,
       b.position - a.position AS change
FROM stops s
LEFT JOIN laps b ON b.series = s.series AND b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap
LEFT JOIN laps a ON a.series = s.series AND a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap + 4
"""

PIT_LOSS_SQL = f"""
WITH {LATEST_LAPS_CTE}, {L.PIT_STOPS_CTE},
clean AS (
    SELECT * FROM laps
    WHERE LapTime IS NOT NULL AND Deleted IS NOT TRUE AND LapNumber > 1
      AND PitInTime IS NULL AND PitOutTime IS NULL AND TrackStatus = '1'
),
ref AS (SELECT series, raceId, driverId, quantile_cont(lap_time, 0.5) AS reference FROM clean GROUP BY ALL)
SELECT s.series, s.raceId, s.driverId, s.lap, i.lap_time AS in_lap_time, o.lap_time AS out_lap_time, r.reference,
       i.lap_time + o.lap_time - 2 * r.reference AS loss
FROM stops s
LEFT JOIN laps i ON i.series = s.series AND i.raceId = s.raceId AND i.driverId = s.driverId AND i.lap = s.lap
LEFT JOIN laps o ON o.series = s.series AND o.raceId = s.raceId AND o.driverId = s.driverId AND o.lap = s.lap + 1
LEFT JOIN ref r ON r.series = s.series AND r.raceId = s.raceId AND r.driverId = s.driverId
"""

LAP_CONSISTENCY_SQL = f"""
WITH {CLEAN_LAPS_CTE}
SELECT * FROM (
    SELECT series, raceId, driverId, count(*) AS n_laps, avg(lap_time) AS mean_time,
           stddev_samp(lap_time) AS stddev, stddev_samp(lap_time) / avg(lap_time) AS cv
    FROM clean GROUP BY series, raceId, driverId
) WHERE n_laps >= 2
"""

PIT_STRATEGY_SQL = f"""
WITH {LATEST_LAPS_CTE}, {L.PIT_STOPS_CTE}, {STINT_FIRST_LAPS_CTE}, {LATEST_RESULTS_CTE},
cars AS (SELECT DISTINCT series, raceId, driverId FROM laps),
per_stop AS (
    SELECT series, raceId, driverId, count(*) AS n_stops, list(lap ORDER BY lap) AS stop_laps,
           sum(duration) AS pit_time
    FROM stops GROUP BY ALL
),
seq AS (
    SELECT series, raceId, driverId, list(compound ORDER BY stint) AS compounds
    FROM stint_laps WHERE _nth = 1 GROUP BY ALL
)
SELECT c.series, c.raceId, c.driverId, CAST(coalesce(p.n_stops, 0) AS INTEGER) AS n_stops,
       coalesce(p.stop_laps, []) AS stop_laps, coalesce(q.compounds, []) AS compounds,
       p.pit_time, r.position
FROM cars c
LEFT JOIN per_stop p USING (series, raceId, driverId)
LEFT JOIN seq q USING (series, raceId, driverId)
LEFT JOIN results r USING (series, raceId, driverId)
"""
