"""Race control messages: deleted lap times, safety car periods, track-limits offenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import RACE_KEYS, race_key
from lapframe.operators.dedupe import distinct_ignoring
from lapframe.operators.laps import LATEST_LAPS_CTE, latest_laps

# The stewards' message announcing a lap time struck for track limits, e.g.
# "CAR 18 (ZAR) TIME 1:45.049 DELETED - TRACK LIMITS AT TURN 5 LAP 3 15:05:22".
DELETED_LAP_PATTERN = (
    r"^CAR ([0-9]+) \(([^ ()]+)\) TIME ([0-9]+):([0-9]{2}\.[0-9]{3}) "
    r"DELETED - TRACK LIMITS AT TURN ([0-9]+) LAP ([0-9]+) ([0-9]{2}:[0-9]{2}:[0-9]{2})$"
)

# Messages that open and close a safety car period.
SC_DEPLOYED = "SAFETY CAR DEPLOYED"
SC_IN = "SAFETY CAR IN THIS LAP"


def race_control_deleted_laps(raw_rc: DataFrame) -> DataFrame:
    """Lap times deleted for track limits, parsed from the stewards' messages."""
    m = raw_rc.where(F.col("Message").rlike(DELETED_LAP_PATTERN))

    def part(i: int) -> F.Column:
        return F.regexp_extract("Message", DELETED_LAP_PATTERN, i)

    parsed = m.select(
        *RACE_KEYS,
        part(1).alias("driver_number"),
        part(6).cast("int").alias("lap"),
        part(2).alias("driverId"),
        (part(3).cast("decimal(10,0)") * F.lit(60) + part(4).cast("decimal(12,3)")).cast("double").alias("deleted_time"),
        part(5).cast("int").alias("turn"),
    )
    one = parsed.groupBy(*RACE_KEYS, "driver_number", "lap").agg(
        F.min(F.struct("driverId", "deleted_time", "turn")).alias("_m")
    )
    return one.select(
        "series",
        race_key().alias("raceId"),
        "driver_number",
        F.col("_m.driverId").alias("driverId"),
        "lap",
        F.col("_m.deleted_time").alias("deleted_time"),
        F.col("_m.turn").alias("turn"),
    )


def safety_car_periods(raw_rc: DataFrame) -> DataFrame:
    """Safety car periods per race: opened by a deployment, closed by the next in-this-lap call.

    A deployment while a period is open, or a closing call while none is,
    changes nothing. The state after each event depends only on that event's
    kind, so windows over the race's relevant messages reproduce the state
    machine: a deployment opens a period when the previous event was a close
    (or there was none), and a close ends one when the previous event was a
    deployment.
    """
    rc = distinct_ignoring(raw_rc, ["fetched_at"]).where(F.col("Message").isin(SC_DEPLOYED, SC_IN))
    race = RACE_KEYS
    w = Window.partitionBy(*race).orderBy("Date", "_lap", "Message")
    ev = rc.select(
        *race, "Date", "Message", F.col("Lap").cast("int").alias("_lap"), (F.col("Message") == SC_DEPLOYED).alias("_open")
    ).withColumn("_prev_open", F.lag("_open").over(w))
    ev = ev.withColumn(
        "_starts", F.col("_open") & ~F.coalesce(F.col("_prev_open"), F.lit(False))
    ).withColumn(
        "_ends", ~F.col("_open") & F.coalesce(F.col("_prev_open"), F.lit(False))
    )
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("period_no", F.sum(F.col("_starts").cast("int")).over(run))
    starts = ev.where("_starts").select(*race, "period_no", F.col("_lap").alias("start_lap"), F.col("Date").alias("start_time"))
    ends = ev.where("_ends").select(*race, "period_no", F.col("_lap").alias("end_lap"), F.col("Date").alias("end_time"))
    out = starts.join(ends, race + ["period_no"], "left")
    return out.select(
        "series", race_key().alias("raceId"), F.col("period_no").cast("int"), "start_lap", "end_lap", "start_time", "end_time"
    )


def track_limits_offenders(raw_laps: DataFrame, raw_rc: DataFrame) -> DataFrame:
    """Laps deleted for track limits per driver and season, from the lap feed and race control."""
    cur = latest_laps(raw_laps).select(
        *RACE_KEYS, "DriverNumber", "LapNumber", "Driver", "Deleted", "fetched_at", race_key().alias("raceId")
    )
    named = race_control_deleted_laps(raw_rc).select(
        "series", "raceId", F.col("driver_number").alias("DriverNumber"), F.col("lap").cast("double").alias("LapNumber"),
        F.lit(True).alias("_named"),
    ).distinct()
    deleted = cur.join(named, ["series", "raceId", "DriverNumber", "LapNumber"], "left").where(
        F.coalesce(F.col("Deleted"), F.lit(False)) | F.coalesce(F.col("_named"), F.lit(False))
    )
    per = deleted.groupBy("series", "season", F.col("DriverNumber").alias("driver_number")).agg(
        F.min(F.struct((-F.unix_micros("fetched_at")).alias("_t"), F.col("Driver"))).alias("_d"),
        F.count(F.lit(1)).alias("n_deleted"),
        F.count_distinct("RoundNumber").alias("n_races"),
    )
    return per.select("series", "season", "driver_number", F.col("_d.Driver").alias("driverId"), "n_deleted", "n_races")


def race_control_alerts(rc: DataFrame) -> DataFrame:
    """Classify messages into alerts; messages of no alert class give no row."""
    msg, cat = F.col("Message"), F.col("Category")
    alert = (
        F.when(msg.contains("DELETED"), "deleted_lap")
        .when(msg.contains("PENALTY"), "penalty")
        .when(cat == "SafetyCar", "safety_car")
        .when(cat == "Flag", "flag")
    )
    return rc.select(
        "series",
        race_key().alias("raceId"),
        F.col("Date").alias("time"),
        alert.alias("alert"),
        F.col("RacingNumber").alias("racing_number"),
        F.col("Message").alias("message"),
    ).where(F.col("alert").isNotNull())


# Reference SQL (DuckDB dialect) over the raw feeds registered as tables under
# their own names; the test suite compares it with the Spark plan above.

SAFETY_CAR_PERIODS_SQL = f"""
WITH messages AS (
    SELECT DISTINCT series, season, RoundNumber, Date, Lap, Message FROM raw_race_control
    WHERE Message IN ('{SC_DEPLOYED}', '{SC_IN}')
),
ev AS (
    SELECT *, Message = '{SC_DEPLOYED}' AS is_open,
           lag(Message = '{SC_DEPLOYED}') OVER w AS prev_open
    FROM messages
    WINDOW w AS (PARTITION BY series, season, RoundNumber ORDER BY Date, TRY_CAST(trunc(Lap) AS INTEGER), Message)
),
marked AS (
    SELECT *, is_open AND NOT coalesce(prev_open, false) AS starts,
           NOT is_open AND coalesce(prev_open, false) AS ends
    FROM ev
),
numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (
               PARTITION BY series, season, RoundNumber ORDER BY Date, TRY_CAST(trunc(Lap) AS INTEGER), Message
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period_no
    FROM marked
)
SELECT s.series, CAST(s.season AS VARCHAR) || '_' || CAST(s.RoundNumber AS VARCHAR) AS raceId,
       CAST(s.period_no AS INTEGER) AS period_no,
       TRY_CAST(trunc(s.Lap) AS INTEGER) AS start_lap, TRY_CAST(trunc(e.Lap) AS INTEGER) AS end_lap,
       s.Date AS start_time, e.Date AS end_time
FROM numbered s
LEFT JOIN numbered e
  ON e.series = s.series AND e.season = s.season AND e.RoundNumber = s.RoundNumber
 AND e.period_no = s.period_no AND e.ends
WHERE s.starts
"""

TRACK_LIMITS_OFFENDERS_SQL = f"""
WITH {LATEST_LAPS_CTE},
named AS (
    SELECT DISTINCT series, season, RoundNumber,
           regexp_extract(Message, '{DELETED_LAP_PATTERN}', 1) AS DriverNumber,
           CAST(regexp_extract(Message, '{DELETED_LAP_PATTERN}', 6) AS INTEGER) AS lap
    FROM raw_race_control WHERE regexp_matches(Message, '{DELETED_LAP_PATTERN}')
),
deleted AS (
    SELECT l.* FROM latest_laps l
    WHERE coalesce(l.Deleted, false)
       OR EXISTS (SELECT 1 FROM named n
                  WHERE n.series = l.series AND n.season = l.season AND n.RoundNumber = l.RoundNumber
                    AND n.DriverNumber = l.DriverNumber AND n.lap = l.LapNumber)
),
counts AS (
    SELECT series, season, DriverNumber, count(*) AS n_deleted, count(DISTINCT RoundNumber) AS n_races
    FROM deleted GROUP BY ALL
),
names AS (
    SELECT series, season, DriverNumber, Driver FROM deleted
    QUALIFY row_number() OVER (PARTITION BY series, season, DriverNumber ORDER BY fetched_at DESC, Driver) = 1
)
SELECT c.series, c.season, c.DriverNumber AS driver_number, n.Driver AS driverId, c.n_deleted, c.n_races
FROM counts c JOIN names n USING (series, season, DriverNumber)
"""

DELETED_LAP_MESSAGES_SQL = f"""
WITH found AS (
    SELECT series, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
           regexp_extract(Message, '{DELETED_LAP_PATTERN}', ['car', 'driver', 'minutes', 'seconds', 'turn', 'lap', 'clock']) AS m
    FROM raw_race_control WHERE regexp_matches(Message, '{DELETED_LAP_PATTERN}')
)
SELECT series, raceId, m.car AS driver_number, m.driver AS driverId, CAST(m.lap AS INTEGER) AS lap,
       CAST(m.minutes AS INTEGER) * 60 + CAST(m.seconds AS DOUBLE) AS deleted_time, CAST(m.turn AS INTEGER) AS turn
FROM found
QUALIFY row_number() OVER (PARTITION BY series, raceId, m.car, CAST(m.lap AS INTEGER) ORDER BY driverId, deleted_time, turn) = 1
"""

RACE_CONTROL_ALERTS_SQL = """
WITH messages AS (SELECT DISTINCT * EXCLUDE (fetched_at) FROM raw_race_control),
classified AS (
    SELECT *, CASE WHEN Message LIKE '%DELETED%' THEN 'deleted_lap' WHEN Message LIKE '%PENALTY%' THEN 'penalty'
                   WHEN Category = 'SafetyCar' THEN 'safety_car' WHEN Category = 'Flag' THEN 'flag' END AS alert
    FROM messages
)
SELECT series, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
       Date AS time, alert, RacingNumber AS racing_number, Message AS message
FROM classified WHERE alert IS NOT NULL
"""
