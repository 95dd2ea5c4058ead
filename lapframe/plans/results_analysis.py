"""Classification analyses: standings, ratings, head-to-heads, qualifying, race summaries."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lapframe.functions.columns import all_digits
from lapframe.operators.laps import FASTEST_LAPS_SQL, LATEST_LAPS_CTE, PIT_STOPS_CTE
from lapframe.operators.schedule import ELIGIBLE_CTE
from lapframe.plans.race_control import SAFETY_CAR_PERIODS_SQL

RACE = ["series", "raceId"]
CAR = RACE + ["driverId"]


def _win(pos: str = "position") -> F.Column:
    return F.when(F.col(pos) == 1, 1).otherwise(0)


def championship_standings(results: DataFrame) -> DataFrame:
    """Drivers' championship after every round: points and wins to date, and standing.

    ``results`` is the current classification (one row per entrant). A driver
    appears from the first round of the season that lists them onwards.
    """
    season = ["series", "season"]
    per = results.groupBy(*season, F.col("RoundNumber").alias("round"), "driverId").agg(
        F.sum("points").alias("_pts"), F.sum(_win()).alias("_wins")
    )
    rounds = per.groupBy(*season).agg(F.array_sort(F.collect_set("round")).alias("_rounds"))
    first = per.groupBy(*season, "driverId").agg(F.min("round").alias("_first"))
    grid = first.join(rounds, season, "inner").select(
        *season, "driverId", F.explode(F.filter("_rounds", lambda r: r >= F.col("_first"))).alias("round")
    )
    filled = grid.join(per, season + ["round", "driverId"], "left")
    run = Window.partitionBy(*season, "driverId").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    todate = filled.select(
        *season,
        "round",
        "driverId",
        # A driver whose points are all missing so far has NULL points, as SQL's sum.
        F.sum("_pts").over(run).alias("points_to_date"),
        F.sum(F.coalesce("_wins", F.lit(0))).over(run).cast("long").alias("wins_to_date"),
    )
    rank = Window.partitionBy(*season, "round").orderBy(F.col("points_to_date").desc(), F.col("wins_to_date").desc())
    return todate.withColumn("standing", F.rank().over(rank).cast("int"))


def constructor_standings(results: DataFrame) -> DataFrame:
    """Teams' championship per season: points, wins and standing."""
    per = results.groupBy("series", "season", "team").agg(
        F.sum("points").alias("points"), F.sum(_win()).cast("long").alias("wins")
    )
    rank = Window.partitionBy("series", "season").orderBy(F.col("points").desc(), F.col("wins").desc())
    return per.withColumn("standing", F.rank().over(rank).cast("int"))


def grid_vs_finish(results: DataFrame) -> DataFrame:
    """Starting grid against finishing position for every entrant."""
    return results.select(
        *CAR, "grid", "position", (F.col("grid") - F.col("position")).cast("int").alias("places_gained"), "classified"
    )


def qualifying_best(qualifying: DataFrame) -> DataFrame:
    """Qualifying rows with ``best``, the least of the three part times that exist."""
    return qualifying.withColumn("best", F.least("q1", "q2", "q3"))


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each driver's best qualifying time and its gap to pole, in seconds and percent."""
    q = qualifying_best(qualifying).where(F.col("best").isNotNull())
    race = Window.partitionBy(*RACE)
    pole = F.min("best").over(race)
    return q.select(
        *CAR,
        F.col("best").alias("best_time"),
        (F.col("best") - pole).alias("gap_to_pole"),
        (F.lit(100.0) * (F.col("best") - pole) / pole).alias("gap_pct"),
        F.rank().over(race.orderBy("best")).cast("int").alias("pole_rank"),
    )


def qualifying_progression(qualifying: DataFrame) -> DataFrame:
    """How far each driver got through the parts of qualifying, and the improvement between them."""
    reached = (
        F.when(F.col("q3").isNotNull(), "Q3").when(F.col("q2").isNotNull(), "Q2").when(F.col("q1").isNotNull(), "Q1")
    )
    return qualifying.select(
        *CAR, reached.alias("reached"), (F.col("q1") - F.col("q2")).alias("q1_to_q2"), (F.col("q2") - F.col("q3")).alias("q2_to_q3")
    )


def teammate_comparison(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Head-to-head of the two drivers of each team in each race."""
    r = results.select(*CAR, "team", "position")
    q = qualifying_best(qualifying).select(*CAR, "best")
    rq = r.join(q, CAR, "left")
    # With exactly two rows per race and team, the least and greatest entrant
    # are the pair; min and max combine on the map side and hold no list, so a
    # crowded group (say, entrants with no team) costs no memory.
    entrant = F.struct("driverId", "best", "position")
    pairs = rq.groupBy(*RACE, "team").agg(
        F.count(F.lit(1)).alias("_n"), F.min(entrant).alias("_a"), F.max(entrant).alias("_b")
    )
    two = pairs.where(F.col("_n") == 2)
    a, b = F.col("_a"), F.col("_b")
    quali = (
        F.when(a["best"].isNull() | b["best"].isNull(), None)
        .when(a["best"] < b["best"], a["driverId"])
        .when(b["best"] < a["best"], b["driverId"])
    )
    pa, pb = a["position"], b["position"]
    race = (
        F.when(pa.isNotNull() & pb.isNull(), a["driverId"])
        .when(pb.isNotNull() & pa.isNull(), b["driverId"])
        .when(pa < pb, a["driverId"])
        .when(pb < pa, b["driverId"])
    )
    return two.select(
        *RACE, "team", a["driverId"].alias("driver_a"), b["driverId"].alias("driver_b"), quali.alias("quali_faster"), race.alias("race_ahead")
    )


def driver_comparison(results: DataFrame, qualifying: DataFrame, pace: DataFrame) -> DataFrame:
    """Season comparison of drivers: races, points, finish, places gained and pace gap, ranked."""
    q = qualifying.select(*CAR, F.col("position").alias("_qpos"))
    p = pace.select(*CAR, "gap_to_best")
    per = (
        results.select(*CAR, "season", "position", "points")
        .join(q, CAR, "left")
        .join(p, CAR, "left")
        .groupBy("series", "season", "driverId")
        .agg(
            F.count(F.lit(1)).alias("n_races"),
            F.sum("points").alias("points"),
            F.avg("position").alias("avg_finish"),
            F.avg(F.col("_qpos") - F.col("position")).alias("avg_places_gained"),
            F.avg("gap_to_best").alias("avg_pace_gap"),
        )
    )
    rank = Window.partitionBy("series", "season").orderBy(F.col("points").desc())
    return per.withColumn("season_rank", F.rank().over(rank).cast("int"))


ELO_OUT = StructType(
    [
        StructField("series", StringType()),
        StructField("driverId", StringType()),
        StructField("rating", DoubleType()),
        StructField("races", LongType()),
    ]
)

ELO_START = 1500.0
ELO_K = 32.0


def driver_elo_ratings(results: DataFrame) -> DataFrame:
    """Elo ratings per championship from pairwise finishing-order contests, race by race.

    The replay is sequential by nature (each race starts from the previous
    ratings), so it runs per championship in ``applyInPandas``. Its input is
    reduced first to one small row per classified entrant, and a championship
    holds only its own seasons' classifications. The replay is defined
    inside this function so that it travels to the Python workers with the
    plan instead of needing this package installed there.
    """

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        """Replay one championship's races in order; ratings before a race give the expected scores."""
        ratings: dict[str, float] = {}
        counts: dict[str, int] = {}
        series = pdf["series"].iloc[0]
        for _, race in pdf.sort_values(["season", "RoundNumber", "rank", "driverId"]).groupby(["season", "RoundNumber"], sort=True):
            if len(race) < 2:
                continue
            drivers = list(race["driverId"])
            ranks = list(race["rank"])
            before = {d: ratings.get(d, ELO_START) for d in drivers}
            n = len(drivers)
            for i, d in enumerate(drivers):
                total = 0.0
                for j, o in enumerate(drivers):
                    if i == j:
                        continue
                    expected = 1.0 / (1.0 + 10.0 ** ((before[o] - before[d]) / 400.0))
                    actual = 1.0 if ranks[i] < ranks[j] else 0.0
                    total += actual - expected
                ratings[d] = before[d] + ELO_K / (n - 1) * total
                counts[d] = counts.get(d, 0) + 1
        return pd.DataFrame(
            {"series": [series] * len(ratings), "driverId": list(ratings), "rating": list(ratings.values()), "races": [counts[d] for d in ratings]}
        )

    ranked = results.where(all_digits("classified")).select(
        "series", "season", "RoundNumber", "driverId", F.col("classified").cast("int").alias("rank")
    )
    return ranked.groupBy("series").applyInPandas(replay, ELO_OUT)


def race_summary(
    results: DataFrame, qualifying: DataFrame, fastest: DataFrame, stops: DataFrame, sc_periods: DataFrame
) -> DataFrame:
    """One line per race: winner, pole, fastest lap, entrants, classified, stops and safety cars."""
    base = results.groupBy(*RACE).agg(
        F.min(F.when(F.col("position") == 1, F.col("driverId"))).alias("winner"),
        F.count(F.lit(1)).alias("n_entrants"),
        F.sum(all_digits("classified").cast("long")).alias("n_classified"),
    )
    pole = qualifying.where(F.col("position") == 1).groupBy(*RACE).agg(F.min("driverId").alias("pole"))
    fl = fastest.where(F.col("lap_rank") == 1).groupBy(*RACE).agg(F.min(F.struct("driverId", "lap_time")).alias("_f"))
    ns = stops.groupBy(*RACE).agg(F.count(F.lit(1)).alias("_stops"))
    sc = sc_periods.groupBy(*RACE).agg(F.count(F.lit(1)).alias("_sc"))
    out = base.join(pole, RACE, "left").join(fl, RACE, "left").join(ns, RACE, "left").join(sc, RACE, "left")
    return out.select(
        *RACE,
        "winner",
        "pole",
        F.col("_f.driverId").alias("fastest_driver"),
        F.col("_f.lap_time").alias("fastest_time"),
        "n_entrants",
        F.coalesce("n_classified", F.lit(0)).cast("long").alias("n_classified"),
        F.coalesce("_stops", F.lit(0)).cast("long").alias("n_stops"),
        F.coalesce("_sc", F.lit(0)).cast("long").alias("n_sc_periods"),
    )


def driver_season_report(results: DataFrame, summary: DataFrame) -> DataFrame:
    """Season record per driver: starts, wins, podiums, poles, fastest laps, points, retirements."""
    poles = summary.where(F.col("pole").isNotNull()).select(*RACE, F.col("pole").alias("driverId"), F.lit(1).alias("_pole"))
    fls = summary.where(F.col("fastest_driver").isNotNull()).select(
        *RACE, F.col("fastest_driver").alias("driverId"), F.lit(1).alias("_fl")
    )
    r = results.join(poles, CAR, "left").join(fls, CAR, "left")
    return r.groupBy("series", "season", "driverId").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum(_win()).cast("long").alias("wins"),
        F.sum(F.when(F.col("position") <= 3, 1).otherwise(0)).cast("long").alias("podiums"),
        F.sum(F.coalesce("_pole", F.lit(0))).cast("long").alias("poles"),
        F.sum(F.coalesce("_fl", F.lit(0))).cast("long").alias("fastest_laps"),
        F.sum("points").alias("points"),
        F.sum(F.when(F.col("classified") == "R", 1).otherwise(0)).cast("long").alias("retirements"),
    )


# Reference SQL (DuckDB dialect) over the raw feeds registered under their own
# names; the test suite compares it with the Spark plans above.

LATEST_RESULTS_CTE = """
latest_results AS (
    SELECT DISTINCT * FROM raw_results
    QUALIFY fetched_at IS NOT DISTINCT FROM
        max(fetched_at) OVER (PARTITION BY series, season, RoundNumber, DriverNumber)
),
results AS (
    SELECT series, season, RoundNumber AS round,
           CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
           Abbreviation AS driverId, TeamName, Points, ClassifiedPosition,
           TRY_CAST(trunc(Position) AS INTEGER) AS position,
           TRY_CAST(trunc(GridPosition) AS INTEGER) AS grid
    FROM latest_results
)"""

CHAMPIONSHIP_STANDINGS_SQL = f"""
WITH {LATEST_RESULTS_CTE},
rounds AS (SELECT DISTINCT series, season, round FROM results),
to_date AS (
    SELECT r.series, r.season, r.round, x.driverId,
           sum(x.Points) AS points_to_date,
           count(*) FILTER (WHERE x.position = 1) AS wins_to_date
    FROM rounds r
    JOIN results x ON x.series = r.series AND x.season = r.season AND x.round <= r.round
    GROUP BY r.series, r.season, r.round, x.driverId
)
SELECT series, season, round, driverId, points_to_date, wins_to_date,
       CAST(rank() OVER (PARTITION BY series, season, round
                         ORDER BY points_to_date DESC, wins_to_date DESC) AS INTEGER) AS standing
FROM to_date
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
WITH {LATEST_RESULTS_CTE},
teams AS (
    SELECT series, season, trim(TeamName) AS team, sum(Points) AS points,
           count(*) FILTER (WHERE position = 1) AS wins
    FROM results
    GROUP BY series, season, trim(TeamName)
)
SELECT series, season, team, points, wins,
       CAST(rank() OVER (PARTITION BY series, season ORDER BY points DESC, wins DESC) AS INTEGER) AS standing
FROM teams
"""

GRID_VS_FINISH_SQL = f"""
WITH {LATEST_RESULTS_CTE}
SELECT series, raceId, driverId, grid, position, grid - position AS places_gained,
       ClassifiedPosition AS classified
FROM results
"""


def _clock_seconds_sql(c: str) -> str:
    """DuckDB expression reading a 'm:ss.fff' or 'ss.fff' time text as seconds, else NULL."""
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]+:[0-9]{{1,2}}(\\.[0-9]+)?') "
        f"THEN CAST(CAST(regexp_extract({t}, '^([0-9]+):', 1) AS DECIMAL(10,0)) * 60 "
        f"+ CAST(regexp_extract({t}, ':(.*)$', 1) AS DECIMAL(12,6)) AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[0-9]+(\\.[0-9]+)?') THEN CAST(CAST({t} AS DECIMAL(12,6)) AS DOUBLE) END"
    )


QUALIFYING_CTE = f"""
latest_qualifying AS (
    SELECT DISTINCT * FROM raw_qualifying
    QUALIFY fetched_at IS NOT DISTINCT FROM
        max(fetched_at) OVER (PARTITION BY series, season, RoundNumber, DriverNumber)
),
qualifying AS (
    SELECT series, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
           Abbreviation AS driverId,
           {_clock_seconds_sql("Q1")} AS q1,
           {_clock_seconds_sql("Q2")} AS q2,
           {_clock_seconds_sql("Q3")} AS q3,
           TRY_CAST(trunc(Position) AS INTEGER) AS position
    FROM latest_qualifying
)"""

QUALIFYING_GAP_TO_POLE_SQL = f"""
WITH {QUALIFYING_CTE},
best AS (SELECT series, raceId, driverId, least(q1, q2, q3) AS best_time FROM qualifying)
SELECT series, raceId, driverId, best_time,
       best_time - min(best_time) OVER w AS gap_to_pole,
       100.0 * (best_time - min(best_time) OVER w) / min(best_time) OVER w AS gap_pct,
       CAST(rank() OVER (w ORDER BY best_time) AS INTEGER) AS pole_rank
FROM best WHERE best_time IS NOT NULL
WINDOW w AS (PARTITION BY series, raceId)
"""

TEAMMATE_COMPARISON_SQL = f"""
WITH {LATEST_RESULTS_CTE}, {QUALIFYING_CTE},
entrants AS (
    SELECT r.series, r.raceId, trim(r.TeamName) AS team, r.driverId, r.position,
           least(q.q1, q.q2, q.q3) AS best
    FROM results r
    LEFT JOIN qualifying q ON q.series = r.series AND q.raceId = r.raceId AND q.driverId = r.driverId
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series, raceId, team ORDER BY driverId, best, position) AS k,
           count(*) OVER (PARTITION BY series, raceId, team) AS n
    FROM entrants
),
pairs AS (
    SELECT series, raceId, team,
           max(driverId) FILTER (WHERE k = 1) AS driver_a, max(driverId) FILTER (WHERE k = 2) AS driver_b,
           max(best) FILTER (WHERE k = 1) AS best_a, max(best) FILTER (WHERE k = 2) AS best_b,
           max(position) FILTER (WHERE k = 1) AS pos_a, max(position) FILTER (WHERE k = 2) AS pos_b
    FROM numbered WHERE n = 2
    GROUP BY series, raceId, team
)
SELECT series, raceId, team, driver_a, driver_b,
       CASE WHEN best_a < best_b THEN driver_a WHEN best_b < best_a THEN driver_b END AS quali_faster,
       CASE WHEN pos_a IS NOT NULL AND pos_b IS NULL THEN driver_a
            WHEN pos_b IS NOT NULL AND pos_a IS NULL THEN driver_b
            WHEN pos_a < pos_b THEN driver_a WHEN pos_b < pos_a THEN driver_b END AS race_ahead
FROM pairs
"""

BUILD_RESULTS_SQL = f"""
WITH {ELIGIBLE_CTE}, {LATEST_RESULTS_CTE}
SELECT series, raceId, driverId, position, Points AS points
FROM results x
WHERE EXISTS (SELECT 1 FROM races r WHERE r.series = x.series AND r.raceId = x.raceId)
"""

BUILD_QUALIFYING_SQL = f"""
WITH {ELIGIBLE_CTE}, {QUALIFYING_CTE}
SELECT series, raceId, driverId, q1, q2, q3, position
FROM qualifying q
WHERE EXISTS (SELECT 1 FROM races r WHERE r.series = q.series AND r.raceId = q.raceId)
"""

QUALIFYING_PROGRESSION_SQL = f"""
WITH {QUALIFYING_CTE}
SELECT series, raceId, driverId,
       CASE WHEN q3 IS NOT NULL THEN 'Q3' WHEN q2 IS NOT NULL THEN 'Q2' WHEN q1 IS NOT NULL THEN 'Q1' END AS reached,
       q1 - q2 AS q1_to_q2, q2 - q3 AS q2_to_q3
FROM qualifying
"""

QUALIFYING_TIME_REJECTS_SQL = f"""
WITH {ELIGIBLE_CTE},
latest_qualifying AS (
    SELECT DISTINCT * FROM raw_qualifying
    QUALIFY fetched_at IS NOT DISTINCT FROM
        max(fetched_at) OVER (PARTITION BY series, season, RoundNumber, DriverNumber)
),
parts AS (
    SELECT series, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR) AS raceId,
           Abbreviation AS driverId, 'Q1' AS part, Q1 AS text FROM latest_qualifying
    UNION ALL SELECT series, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR),
           Abbreviation, 'Q2', Q2 FROM latest_qualifying
    UNION ALL SELECT series, CAST(season AS VARCHAR) || '_' || CAST(RoundNumber AS VARCHAR),
           Abbreviation, 'Q3', Q3 FROM latest_qualifying
)
SELECT * FROM parts p
WHERE EXISTS (SELECT 1 FROM races r WHERE r.series = p.series AND r.raceId = p.raceId)
  AND trim(text) IS NOT NULL AND trim(text) <> '' AND ({_clock_seconds_sql("text")}) IS NULL
"""

RACE_SUMMARY_SQL = f"""
WITH {LATEST_RESULTS_CTE}, {QUALIFYING_CTE}, {LATEST_LAPS_CTE}, {PIT_STOPS_CTE},
fastest AS ({FASTEST_LAPS_SQL}),
periods AS ({SAFETY_CAR_PERIODS_SQL}),
entrants AS (
    SELECT series, raceId, min(driverId) FILTER (WHERE position = 1) AS winner, count(*) AS n_entrants,
           count(*) FILTER (WHERE regexp_full_match(ClassifiedPosition, '[0-9]+')) AS n_classified
    FROM results GROUP BY ALL
)
SELECT e.series, e.raceId, winner,
       (SELECT min(q.driverId) FROM qualifying q WHERE q.series = e.series AND q.raceId = e.raceId AND q.position = 1) AS pole,
       (SELECT min(f.driverId) FROM fastest f WHERE f.series = e.series AND f.raceId = e.raceId AND f.lap_rank = 1) AS fastest_driver,
       (SELECT min(f.lap_time) FROM fastest f WHERE f.series = e.series AND f.raceId = e.raceId) AS fastest_time,
       n_entrants, n_classified,
       (SELECT count(*) FROM stops s WHERE s.series = e.series AND s.raceId = e.raceId) AS n_stops,
       (SELECT count(*) FROM periods p WHERE p.series = e.series AND p.raceId = e.raceId) AS n_sc_periods
FROM entrants e
"""

DRIVER_SEASON_REPORT_SQL = f"""
WITH {LATEST_RESULTS_CTE}, summary AS ({RACE_SUMMARY_SQL})
SELECT r.series, r.season, r.driverId, count(*) AS races, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position <= 3) AS podiums, count(*) FILTER (WHERE s.pole = r.driverId) AS poles,
       count(*) FILTER (WHERE s.fastest_driver = r.driverId) AS fastest_laps, sum(r.Points) AS points,
       count(*) FILTER (WHERE r.ClassifiedPosition = 'R') AS retirements
FROM results r JOIN summary s ON s.series = r.series AND s.raceId = r.raceId
GROUP BY ALL
"""
