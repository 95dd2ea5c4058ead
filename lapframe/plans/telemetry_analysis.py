"""Analyses of resampled fastest-lap telemetry, and sector timing from raw samples.

Range conditions (a point inside a sector, a point near a corner) are turned
into equi-joins: sector starts travel as one small array per race, and corners
are matched through distance buckets, so no join emits every point-sector or
point-corner pair of a race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import RACE_KEYS, ms_to_seconds, race_key
from lapframe.operators.dedupe import latest_rows
from lapframe.operators.laps import latest_laps, valid_timed
from lapframe.operators.resample import clean_axis, latest_per_sample

RACE = ["series", "raceId"]
CAR = RACE + ["driverId"]
TRACE_KEYS = RACE_KEYS + ["DriverNumber", "LapNumber"]


def speed_analysis(telemetry: DataFrame, sectors: DataFrame) -> DataFrame:
    """Minimum, mean and maximum speed per sector on each driver's fastest lap.

    A point belongs to the sector with the greatest start at or below its
    distance; points of races without sectors, or before the first start, get
    a NULL sector.
    """
    starts = sectors.groupBy(*RACE).agg(F.array_sort(F.collect_list(F.struct("start_distance", "sector"))).alias("_s"))
    t = telemetry.join(starts, RACE, "left")
    below = F.filter(F.coalesce("_s", F.array()), lambda s: s["start_distance"] <= F.col("distance"))
    sector = F.when(F.size(below) > 0, F.element_at(below, -1)["sector"])
    staged = t.select(*CAR, sector.alias("sector"), "speed")
    return staged.groupBy(*CAR, "sector").agg(
        F.min("speed").alias("min_speed"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.count(F.lit(1)).alias("n_points"),
    )


def track_speed_map(telemetry: DataFrame, step: float = 5.0) -> DataFrame:
    """Mean position and speed per race and stretch of track over all drivers' fastest laps."""
    b = F.floor(F.col("distance") / F.lit(float(step)))
    per = telemetry.groupBy(*RACE, b.alias("_b")).agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg("speed").alias("avg_speed"),
        F.count_distinct("driverId").alias("n_drivers"),
    )
    return per.select(*RACE, (F.col("_b").cast("double") * F.lit(float(step))).alias("distance"), "x", "y", "avg_speed", "n_drivers")


def _beside_reference(points: DataFrame, reference: str, channels: list[str]) -> DataFrame:
    """Points of all but the race's reference driver, with the reference's channels at the same distance in ``other``.

    A window over the race and distance finds the reference's point, so the telemetry is read once.
    Distances that the reference has no point for are left out.
    """
    here = Window.partitionBy(*RACE, "distance")
    own = F.when(F.col("driverId") == F.col(reference), F.struct(*channels))
    return points.withColumn("other", F.max(own).over(here)).where(
        F.col("other").isNotNull() & (F.col("driverId") != F.col(reference))
    )


def speed_comparison(shared: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Speed and elapsed time of driver a minus driver b at equal grid distances.

    ``shared`` is telemetry on the shared grid (multiples of the step), so equal distances are
    exactly equal. Without ``pairs``, each driver is compared with the race's smallest driver id.
    """
    if pairs is None:
        smallest = F.min("driverId").over(Window.partitionBy(*RACE)).alias("driver_b")
        points = shared.select(*RACE, "driverId", "distance", "speed", "time", smallest)
        both = _beside_reference(points, "driver_b", ["speed", "time"]).select(
            *RACE, F.col("driverId").alias("driver_a"), "driver_b", "distance", F.struct("speed", "time").alias("a"), F.col("other").alias("b")
        )
    else:
        point = F.struct("speed", "time")
        a = shared.select(*RACE, F.col("driverId").alias("driver_a"), "distance", point.alias("a"))
        b = shared.select(*RACE, F.col("driverId").alias("driver_b"), "distance", point.alias("b"))
        named = pairs.select(*RACE, "driver_a", "driver_b")
        both = named.join(a, [*RACE, "driver_a"]).join(b, [*RACE, "driver_b", "distance"])
    return both.select(
        *RACE, "driver_a", "driver_b", "distance",
        (F.col("a.speed") - F.col("b.speed")).alias("speed_delta"), (F.col("a.time") - F.col("b.time")).alias("time_delta"),
    )


def pedal_usage(telemetry: DataFrame) -> DataFrame:
    """Throttle and brake use as shares of lap distance (grid points are equally spaced)."""
    n = F.count(F.lit(1))
    return telemetry.groupBy(*CAR).agg(
        n.alias("n_points"),
        F.avg("throttle").alias("avg_throttle"),
        (F.count_if(F.col("throttle") >= 99) / n).alias("full_throttle_share"),
        (F.count_if(F.col("brake") >= 0.5) / n).alias("braking_share"),
        (F.count_if((F.col("throttle") < 5) & (F.col("brake") < 0.5)) / n).alias("coasting_share"),
    )


def braking_zones(telemetry: DataFrame) -> DataFrame:
    """Maximal runs of consecutive braking grid points (brake >= 0.5) on each fastest lap."""
    w = Window.partitionBy(*CAR).orderBy("distance")
    on = F.coalesce(F.col("brake") >= 0.5, F.lit(False))
    staged = telemetry.select(*CAR, "distance", "speed", on.alias("_on")).withColumn(
        "_start", F.col("_on") & ~F.coalesce(F.lag("_on").over(w), F.lit(False))
    )
    staged = staged.withColumn(
        "zone_no", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).where("_on")
    return staged.groupBy(*CAR, "zone_no").agg(
        F.min("distance").alias("start_distance"),
        F.max("distance").alias("end_distance"),
        F.min(F.struct("distance", "speed"))["speed"].alias("entry_speed"),
        F.min("speed").alias("min_speed"),
    ).select(*CAR, F.col("zone_no").cast("int"), "start_distance", "end_distance", "entry_speed", "min_speed")


def circuit_corners(raw_circuits: DataFrame) -> DataFrame:
    """Corners of each race's latest circuit row, label ``number`` + ``letter``; repeats once."""
    cur = latest_rows(raw_circuits, RACE_KEYS)
    c = cur.select("series", race_key().alias("raceId"), F.explode("corners").alias("c"))
    return c.select(
        *RACE,
        F.concat(F.col("c.number").cast("string"), F.coalesce(F.col("c.letter"), F.lit(""))).alias("corner"),
        F.col("c.distance").alias("corner_distance"),
    ).distinct()


def corner_speeds(telemetry: DataFrame, corners: DataFrame, radius: float = 50.0) -> DataFrame:
    """Minimum speed through each corner: grid points within ``radius`` metres of it.

    Points and corners meet through ``radius``-wide distance buckets: a corner
    is copied into its own and both neighbouring buckets, so each point only
    meets the corners near it.
    """
    r = F.lit(float(radius))
    cb = corners.where(F.col("corner_distance").isNotNull()).select(
        *RACE, "corner", "corner_distance",
        F.explode(F.sequence(F.floor(F.col("corner_distance") / r) - 1, F.floor(F.col("corner_distance") / r) + 1)).alias("_b"),
    )
    pts = telemetry.select(*CAR, "distance", "speed", F.floor(F.col("distance") / r).alias("_b"))
    near = pts.join(cb, RACE + ["_b"], "inner").where(F.abs(F.col("distance") - F.col("corner_distance")) <= r)
    one = near.select(*CAR, "corner", "distance", "speed").distinct()
    return one.groupBy(*CAR, "corner").agg(F.min("speed").alias("min_speed"), F.count(F.lit(1)).alias("n_points"))


def minisector_dominance(telemetry: DataFrame, n: int = 25) -> DataFrame:
    """Fastest driver in each of ``n`` equal minisectors of the race's greatest grid distance."""
    length = F.max("distance").over(Window.partitionBy(*RACE))
    t = telemetry.select(*CAR, "distance", "speed", length.alias("_L"))
    ms = F.least(F.floor(F.lit(n) * F.col("distance") / F.col("_L")), F.lit(n - 1)).cast("int")
    per = t.groupBy(*RACE, ms.alias("minisector"), "driverId").agg(F.avg("speed").alias("_v"))
    best = per.groupBy(*RACE, "minisector").agg(
        F.min(F.struct((-F.col("_v")).alias("_nv"), F.col("driverId"))).alias("_b"), F.count(F.lit(1)).alias("n_drivers")
    )
    return best.select(*RACE, "minisector", F.col("_b.driverId").alias("driverId"), (-F.col("_b._nv")).alias("avg_speed"), "n_drivers")


def delta_to_fastest_lap(shared: DataFrame, fastest: DataFrame) -> DataFrame:
    """Running time delta of each driver's fastest lap to the race's overall fastest lap."""
    timed = shared.select(*CAR, "distance", "time").join(fastest.select(*CAR, "lap_time"), CAR)
    quickest = F.min(F.struct("lap_time", "driverId")).over(Window.partitionBy(*RACE))["driverId"]
    both = _beside_reference(timed.withColumn("reference", quickest), "reference", ["time"])
    return both.select(*CAR, "distance", "reference", (F.col("time") - F.col("other.time")).alias("delta"))


def sector_times(raw_laps: DataFrame, raw_samples: DataFrame, raw_circuits: DataFrame) -> DataFrame:
    """Three sector times of every timed lap, from the lap's samples and the sector boundaries.

    ``t(b)`` is the lap time at distance ``b`` interpolated between the
    samples around it; NULL outside the samples' range or with fewer than two
    samples. The boundaries travel as one row per race.
    """
    laps = latest_laps(raw_laps).where(F.col("LapTime").isNotNull())
    bounds = latest_rows(raw_circuits, RACE_KEYS).select(*RACE_KEYS, F.col("sector_1").alias("_b2"), F.col("sector_2").alias("_b3"))
    keys = laps.select(*TRACE_KEYS)
    s = raw_samples.where(F.col("LapNumber").isNotNull()).join(keys, TRACE_KEYS, "left_semi")
    s = latest_per_sample(s, TRACE_KEYS)
    kept, w = clean_axis(s.select(*TRACE_KEYS, "Distance", "Time", "SessionTime"), TRACE_KEYS)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seg = kept.select(
        *TRACE_KEYS,
        F.col("Distance").alias("_d0"),
        F.lead("Distance").over(w).alias("_d1"),
        ms_to_seconds("Time").alias("_t0"),
        ms_to_seconds(F.lead("Time").over(w)).alias("_t1"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    ).where(F.col("_n") >= 2)
    seg = seg.join(bounds, RACE_KEYS)

    def t_at(b: str) -> F.Column:
        bb, d0, d1, t0, t1 = F.col(b), F.col("_d0"), F.col("_d1"), F.col("_t0"), F.col("_t1")
        inside = (d0 <= bb) & (bb < d1)
        at_end = d1.isNull() & (bb == d0)
        value = F.when(bb == d0, t0).otherwise((t1 - t0) / (d1 - d0) * (bb - d0) + t0)
        return F.max(F.when(inside | at_end, value))

    per = seg.groupBy(*TRACE_KEYS).agg(t_at("_b2").alias("_t2"), t_at("_b3").alias("_t3"))
    out = laps.select(*TRACE_KEYS, "Driver", "LapTime").join(per, TRACE_KEYS, "left")
    return out.select(
        "series",
        race_key().alias("raceId"),
        F.col("Driver").alias("driverId"),
        F.col("LapNumber").cast("int").alias("lap"),
        F.col("_t2").alias("s1"),
        (F.col("_t3") - F.col("_t2")).alias("s2"),
        (ms_to_seconds("LapTime") - F.col("_t3")).alias("s3"),
    )


def ideal_lap(sectors: DataFrame, raw_laps: DataFrame, fastest: DataFrame) -> DataFrame:
    """Sum of each driver's best sector times against their actual best lap."""
    ok = valid_timed(latest_laps(raw_laps)).select(
        "series", race_key().alias("raceId"), F.col("Driver").alias("driverId"), F.col("LapNumber").cast("int").alias("lap")
    )
    st = sectors.join(ok, CAR + ["lap"], "left_semi")
    per = st.groupBy(*CAR).agg(F.min("s1").alias("best_s1"), F.min("s2").alias("best_s2"), F.min("s3").alias("best_s3"))
    per = per.withColumn("ideal_time", F.col("best_s1") + F.col("best_s2") + F.col("best_s3"))
    out = per.join(fastest.select(*CAR, F.col("lap_time").alias("best_lap")), CAR, "left")
    return out.select(*CAR, "best_s1", "best_s2", "best_s3", "ideal_time", "best_lap", (F.col("best_lap") - F.col("ideal_time")).alias("gain"))
