"""Runnable jobs: each takes a Spark session and a landing folder of raw feeds.

Every function here reads the raw Parquet feeds of ``folder`` with declared
schemas and returns a lazy DataFrame; nothing is collected. Jobs that keep a
table (loads, upserts, streams) write under the session's checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapframe.functions.columns import DEFAULT_SEASONS, race_key
from lapframe.operators import laps as L
from lapframe.operators import schedule as S
from lapframe.operators import telemetry as TM
from lapframe.operators import tables as T
from lapframe.plans import lap_analysis as LA
from lapframe.plans import centreline as CL
from lapframe.plans import duels as DU
from lapframe.plans import race_replay as RR
from lapframe.plans import strategy as ST
from lapframe.plans import weather as WE
from lapframe.plans import models as MD
from lapframe.plans import race_control as RC
from lapframe.plans import results_analysis as RA
from lapframe.plans import sample_analysis as SA
from lapframe.plans import strength as SG
from lapframe.plans import telemetry_analysis as TA
from lapframe.plans import title as TI
from lapframe.plans import validation as VA
from lapframe.plans.gated import GatedFeeds
from lapframe.sources import raw
from lapframe.warehouse import corrections as CO
from lapframe.warehouse import dashboard as DB
from lapframe.warehouse import history as HI
from lapframe.warehouse import load as WL
from lapframe.warehouse import sketches as SK
from lapframe.streaming import live as LV
from lapframe.streaming import silence as SI
from lapframe.warehouse import storage
from lapframe.warehouse import upsert as UP

Seasons = Iterable[int]


# Schedule gate -------------------------------------------------------------


def eligible_events(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Current version of each numbered, dated, already held event."""
    return S.eligible_events(raw.scan_schedule(spark, folder), seasons, as_of)


def pending_races(
    spark: SparkSession, folder: str, loaded: DataFrame | None = None, seasons: Seasons = DEFAULT_SEASONS, as_of=None
) -> DataFrame:
    """Eligible races with laps that are not in ``loaded`` yet."""
    return S.pending_races(raw.scan_schedule(spark, folder), raw.scan_laps(spark, folder), loaded, seasons, as_of)


# Warehouse tables behind the gate -------------------------------------------


def _gated(spark, folder, seasons, as_of) -> GatedFeeds:
    return GatedFeeds.eligible(spark, folder, seasons, as_of)


def build_races(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Races dimension: one row per eligible race with name, place and date."""
    return _gated(spark, folder, seasons, as_of).races_table()


def build_drivers(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Drivers dimension: one row per championship and abbreviation, first name loaded."""
    return _gated(spark, folder, seasons, as_of).drivers()


def build_driver_races(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Who drove which car for which team in each eligible race."""
    return _gated(spark, folder, seasons, as_of).driver_races()


def build_sectors(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Sector start distances of each eligible race."""
    return _gated(spark, folder, seasons, as_of).sectors()


def build_laps(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Laps fact table of the eligible races."""
    return _gated(spark, folder, seasons, as_of).laps()


def build_results(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Race results of the eligible races, late amendments applied."""
    return _gated(spark, folder, seasons, as_of).results()


def build_qualifying(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Qualifying times in seconds and positions of the eligible races."""
    return _gated(spark, folder, seasons, as_of).qualifying()


def qualifying_time_rejects(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Qualifying time texts of eligible races that cannot be parsed (quarantine)."""
    return _gated(spark, folder, seasons, as_of).qualifying_rejects()


def build_telemetry(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Fastest-lap telemetry of the eligible races on a 5 m grid."""
    return _gated(spark, folder, seasons, as_of).telemetry()


def build_pit_stops(spark: SparkSession, folder: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Pit stops of the eligible races, on the in-lap."""
    return _gated(spark, folder, seasons, as_of).pit_stops()


def telemetry_map_view(
    spark: SparkSession, folder: str, season: int = 2026, as_of: str | datetime | None = None, view: str = "telemetry_map_view"
) -> DataFrame:
    """Track-map dataset of one season's finished races, sorted, and published as a view."""
    feeds = _gated(spark, folder, [season], as_of)
    out = TM.telemetry_map_view(feeds.telemetry(), feeds.races_table(), season, as_of)
    out.createOrReplaceTempView(view)
    return out


# Ungated lap analyses ------------------------------------------------------


def all_laps(spark: SparkSession, folder: str) -> DataFrame:
    """The laps table over every race of the lap feed, without the schedule gate."""
    return L.build_laps(raw.scan_laps(spark, folder))


def clean_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Representative racing laps of every race."""
    return L.clean_laps(raw.scan_laps(spark, folder))


def fastest_laps(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Each driver's fastest valid lap per race, ranked within the race."""
    return L.fastest_laps(raw.scan_laps(spark, folder), k)


def all_telemetry(spark: SparkSession, folder: str, origin: float | None = None) -> DataFrame:
    """Fastest-lap telemetry of every race of the lap feed, without the schedule gate."""
    return TM.build_telemetry(L.latest_laps(raw.scan_laps(spark, folder)), raw.scan_samples(spark, folder), origin=origin)


def race_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Mean timed lap per driver and race, gap to the best mean, and rank."""
    return LA.race_pace(all_laps(spark, folder))


def lap_time_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each driver's timed laps per race."""
    return LA.lap_time_distribution(all_laps(spark, folder))


def tire_degradation(spark: SparkSession, folder: str, min_laps: int = 3) -> DataFrame:
    """Least-squares lap-time trend per tyre stint."""
    return LA.tire_degradation(all_laps(spark, folder), min_laps)


def stint_tyre_offsets(spark: SparkSession, folder: str, min_laps: int = 3) -> DataFrame:
    """Tyre age at each stint's start, and its degradation line on a new set."""
    return LA.stint_tyre_offsets(raw.scan_laps(spark, folder), min_laps)


def sprint_results(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the sprint results table, kept apart from the race results, and return it."""
    table = f"{warehouse or storage.fresh_folder(spark, 'sprints')}/sprint_results"
    T.sprint_results(raw.scan_session_results(spark, folder)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def tire_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Compound, first and last lap and length of every stint."""
    return LA.tire_stints(all_laps(spark, folder))


def all_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Pit stops of every race of the lap feed, without the schedule gate."""
    return L.build_pit_stops(raw.scan_laps(spark, folder))


def all_results(spark: SparkSession, folder: str) -> DataFrame:
    """Current classification of every race, with raw columns for further analyses."""
    return T.results_frame(raw.scan_results(spark, folder))


def all_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    """The qualifying table over every race, without the schedule gate."""
    return T.build_qualifying(raw.scan_qualifying(spark, folder))


def pit_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Stops, stop laps, compound sequence, pit time and finish per driver and race."""
    return LA.pit_strategy(all_laps(spark, folder), all_pit_stops(spark, folder), all_results(spark, folder))


def position_by_lap(spark: SparkSession, folder: str) -> DataFrame:
    """Running position lap by lap with places gained."""
    return LA.position_by_lap(all_laps(spark, folder))


def compound_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Median clean lap per race and compound."""
    return LA.compound_performance(clean_laps(spark, folder))


def stint_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-lap pace per stint."""
    return LA.stint_pace(clean_laps(spark, folder))


def track_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Median clean lap time on each lap of a race."""
    return LA.track_evolution(clean_laps(spark, folder))


def lap_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Consistency of each driver's clean laps in a race."""
    return LA.lap_consistency(clean_laps(spark, folder))


def gap_to_leader_by_lap(spark: SparkSession, folder: str) -> DataFrame:
    """Gap of every car to the leader at the end of each lap."""
    return LA.gap_to_leader_by_lap(raw.scan_laps(spark, folder))


def overtakes_by_lap(spark: SparkSession, folder: str) -> DataFrame:
    """On-track position gains per race and lap, excluding pit laps."""
    return LA.overtakes_by_lap(raw.scan_laps(spark, folder))


def pit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Time each pit stop cost against normal clean-lap pace."""
    return LA.pit_loss(all_laps(spark, folder), all_pit_stops(spark, folder), clean_laps(spark, folder))


def pit_position_change(spark: SparkSession, folder: str) -> DataFrame:
    """Places won or lost through each pit stop."""
    return LA.pit_position_change(all_laps(spark, folder), all_pit_stops(spark, folder))


def approx_lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate clean lap time percentiles per championship, season and compound."""
    return LA.approx_lap_time_quantiles(raw.scan_laps(spark, folder))


def lap_time_sketches(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Store mergeable sketches of clean lap times per race; the season's percentiles after every round, merged from them."""
    stored = SK.update_sketches(spark, table or storage.fresh_folder(spark, "lap_time_sketches"), raw.scan_laps(spark, folder))
    return SK.season_so_far(stored)


def circuit_lap_records(spark: SparkSession, folder: str) -> DataFrame:
    """Best race lap ever set at each circuit, with its holder."""
    return LA.circuit_lap_records(raw.scan_laps(spark, folder), raw.scan_schedule(spark, folder))


def weather_pace_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of track temperature and rain per race, and clean laps corrected for them."""
    return WE.weather_pace_correction(WE.laps_with_weather(raw.scan_laps(spark, folder), raw.scan_weather(spark, folder)))


def optimal_pit_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """The fastest strategy of each race for every number of stops."""
    return ST.optimal_pit_strategy(clean_laps(spark, folder), raw.scan_laps(spark, folder), pit_loss(spark, folder))


def pit_rejoin(spark: SparkSession, folder: str) -> DataFrame:
    """Where each car would rejoin if it pitted at the end of a lap."""
    return ST.pit_rejoin(raw.scan_laps(spark, folder), pit_loss(spark, folder))


# Classification analyses ---------------------------------------------------


def championship_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers' championship after every round."""
    return RA.championship_standings(all_results(spark, folder))


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Teams' championship per season."""
    return RA.constructor_standings(all_results(spark, folder))


def grid_vs_finish(spark: SparkSession, folder: str) -> DataFrame:
    """Starting grid against finishing position."""
    return RA.grid_vs_finish(all_results(spark, folder))


def qualifying_gap_to_pole(spark: SparkSession, folder: str) -> DataFrame:
    """Best qualifying time and gap to pole."""
    return RA.qualifying_gap_to_pole(all_qualifying(spark, folder))


def qualifying_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Progress through Q1, Q2 and Q3 and improvement between them."""
    return RA.qualifying_progression(all_qualifying(spark, folder))


def teammate_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Team-mate head-to-head per race."""
    return RA.teammate_comparison(all_results(spark, folder), all_qualifying(spark, folder))


def driver_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Season comparison of drivers, ranked by points."""
    return RA.driver_comparison(all_results(spark, folder), all_qualifying(spark, folder), race_pace(spark, folder))


def driver_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Elo ratings per championship from finishing order."""
    return RA.driver_elo_ratings(all_results(spark, folder))


def driver_team_strength(spark: SparkSession, folder: str) -> DataFrame:
    """How strong each driver and each team is, from all races of a championship together."""
    return SG.driver_team_strength(raw.scan_results(spark, folder))


def title_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's chance of the championship after every round."""
    return TI.title_odds(raw.scan_session_results(spark, folder), raw.scan_schedule(spark, folder))


def results_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the versions of every session's classification in stored tables and return them."""
    return HI.update_history(spark, root or storage.fresh_folder(spark, "history"), raw.scan_session_results(spark, folder))


def safety_car_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Safety car periods per race from race control messages."""
    return RC.safety_car_periods(raw.scan_race_control(spark, folder))


def race_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per race: winner, pole, fastest lap, entrants, finishers, stops, safety cars."""
    return RA.race_summary(
        all_results(spark, folder),
        all_qualifying(spark, folder),
        fastest_laps(spark, folder),
        all_pit_stops(spark, folder),
        safety_car_periods(spark, folder),
    )


def driver_season_report(spark: SparkSession, folder: str) -> DataFrame:
    """Season record per driver."""
    return RA.driver_season_report(all_results(spark, folder), race_summary(spark, folder))


# Race control --------------------------------------------------------------


def race_control_deleted_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Lap times deleted for track limits, parsed from race control text."""
    return RC.race_control_deleted_laps(raw.scan_race_control(spark, folder))


def track_limits_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Deleted laps per driver and season."""
    return RC.track_limits_offenders(raw.scan_laps(spark, folder), raw.scan_race_control(spark, folder))


# Sample analyses -----------------------------------------------------------


def approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile speed per race and 50 m stretch."""
    return SA.approx_speed_percentiles(raw.scan_samples(spark, folder))


def drs_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of samples with the rear-wing flap open or eligible."""
    return SA.drs_usage(raw.scan_samples(spark, folder))


def gear_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of samples over gears."""
    return SA.gear_usage(raw.scan_samples(spark, folder))


def top_speed_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Cars ranked by top speed in each race."""
    return SA.top_speed_ranking(raw.scan_samples(spark, folder))


def trace_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Usability of each car lap's raw telemetry."""
    return SA.trace_quality(raw.scan_samples(spark, folder))


def lap_sample_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation of the lap feed with the sample feed."""
    return SA.lap_sample_coverage(raw.scan_laps(spark, folder), raw.scan_samples(spark, folder))


def resample_all_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Every lap of every car on its own 5 m grid."""
    return SA.resample_all_laps(raw.scan_samples(spark, folder))


def race_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every car's place on track and the running order, second by second."""
    return RR.race_replay(raw.scan_samples(spark, folder))


def overtakes_on_track(spark: SparkSession, folder: str) -> DataFrame:
    """Every pass: who passed whom, on which lap and where."""
    return DU.overtakes_on_track(raw.scan_samples(spark, folder), raw.scan_laps(spark, folder))


def car_battles(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch in which two cars ran within a second of each other."""
    return DU.car_battles(raw.scan_samples(spark, folder))


def track_centreline(spark: SparkSession, folder: str) -> DataFrame:
    """Where every car sample lies on its race's common track line."""
    return CL.track_centreline(raw.scan_samples(spark, folder), all_telemetry(spark, folder), fastest_laps(spark, folder))


def late_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late corrections per race and raw table."""
    feeds = {
        "raw_laps": raw.scan_laps(spark, folder),
        "raw_results": raw.scan_results(spark, folder),
        "raw_qualifying": raw.scan_qualifying(spark, folder),
        "raw_samples": raw.scan_samples(spark, folder),
    }
    return SA.late_data_report(feeds)


# Telemetry analyses --------------------------------------------------------


def all_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sector starts of every race, without the schedule gate."""
    return T.build_sectors(raw.scan_circuits(spark, folder))


def speed_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Speed per sector on each driver's fastest lap."""
    return TA.speed_analysis(all_telemetry(spark, folder), all_sectors(spark, folder))


def track_speed_map(spark: SparkSession, folder: str, step: float = 5.0) -> DataFrame:
    """Mean position and speed per race and 5 m stretch."""
    return TA.track_speed_map(all_telemetry(spark, folder), step)


def speed_comparison(spark: SparkSession, folder: str, pairs: DataFrame | None = None) -> DataFrame:
    """Speed and time differences between two drivers' fastest laps on a shared grid."""
    return TA.speed_comparison(all_telemetry(spark, folder, origin=0.0), pairs)


def pedal_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle and brake shares of lap distance on fastest laps."""
    return TA.pedal_usage(all_telemetry(spark, folder))


def braking_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Braking zones of every driver's fastest lap."""
    return TA.braking_zones(all_telemetry(spark, folder))


def corner_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum speed through each numbered corner on the fastest lap."""
    return TA.corner_speeds(all_telemetry(spark, folder), TA.circuit_corners(raw.scan_circuits(spark, folder)))


def minisector_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest driver in each of 25 minisectors."""
    return TA.minisector_dominance(all_telemetry(spark, folder))


def delta_to_fastest_lap(spark: SparkSession, folder: str) -> DataFrame:
    """Running time delta to the race's fastest lap along the track."""
    return TA.delta_to_fastest_lap(all_telemetry(spark, folder, origin=0.0), fastest_laps(spark, folder))


def sector_times(spark: SparkSession, folder: str) -> DataFrame:
    """Three sector times of every timed lap."""
    return TA.sector_times(raw.scan_laps(spark, folder), raw.scan_samples(spark, folder), raw.scan_circuits(spark, folder))


def ideal_lap(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of best sector times against the actual best lap."""
    return TA.ideal_lap(sector_times(spark, folder), raw.scan_laps(spark, folder), fastest_laps(spark, folder))


# Warehouse loads -----------------------------------------------------------


def incremental_load(
    spark: SparkSession, folder: str, warehouse: str | None = None, seasons: Seasons = DEFAULT_SEASONS, as_of=None, reload=()
) -> DataFrame:
    """Load every eligible race not yet stored into the warehouse; the races loaded by this run.

    Without ``warehouse`` a new warehouse folder is made under the session's
    checkpoint folder.
    """
    warehouse = warehouse or storage.fresh_folder(spark, "warehouse")
    return WL.incremental_load(spark, folder, warehouse, seasons, as_of, reload)


def load_report(
    spark: SparkSession, folder: str, warehouse: str | None = None, seasons: Seasons = DEFAULT_SEASONS, as_of=None, reload=()
) -> DataFrame:
    """Per scheduled race and stage, whether the load takes it and why not."""
    warehouse = warehouse or storage.fresh_folder(spark, "warehouse")
    return WL.load_report(spark, folder, warehouse, seasons, as_of, reload)


def reload_races(
    spark: SparkSession, folder: str, warehouse: str | None = None, races=None, seasons: Seasons = DEFAULT_SEASONS, as_of=None
) -> DataFrame:
    """Load named races again; their row count per table after the reload.

    Without a warehouse, a new one is loaded first, and without ``races``
    every race it holds is reloaded.
    """
    if warehouse is None:
        warehouse = storage.fresh_folder(spark, "warehouse")
        WL.incremental_load(spark, folder, warehouse, seasons, as_of)
    if races is None:
        stored = WL.Warehouse(spark, warehouse).loaded_races()
        races = [(r["series"], r["raceId"]) for r in stored.collect()]
    return WL.reload_races(spark, folder, warehouse, races, seasons, as_of)


def apply_corrections(spark: SparkSession, folder: str, warehouse: str, seasons: Seasons = DEFAULT_SEASONS, as_of=None) -> DataFrame:
    """Load the stored races again that later fetches have changed; the changes per race and table."""
    return CO.apply_corrections(spark, folder, warehouse, seasons, as_of)


def table_counts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Rows of each of the nine tables after a default load into an empty warehouse."""
    if warehouse is None:
        warehouse = storage.fresh_folder(spark, "warehouse")
        WL.incremental_load(spark, folder, warehouse)
    return WL.table_counts(WL.Warehouse(spark, warehouse))


def publish_dashboard(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Refresh the tables behind the dashboard's pages; their rows per race."""
    jobs = [
        position_by_lap, pit_strategy, fastest_laps, lap_time_distribution, tire_degradation, race_pace,
        telemetry_map_view, speed_comparison, pedal_usage,
    ]
    races = raw.scan_laps(spark, folder).select("series", race_key().alias("raceId")).distinct()
    data_sets = {job.__name__: job(spark, folder) for job in jobs}
    return DB.publish(data_sets, races, target or storage.fresh_folder(spark, "dashboard"))


# Upserts and quarantine ----------------------------------------------------


def current_schedule(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge every schedule fetch into a stored schedule table; the current schedule."""
    table = table or storage.fresh_folder(spark, "schedule")
    UP.upsert_schedule(spark, table, raw.scan_schedule(spark, folder))
    return UP.schedule_view(spark, table)


def merge_amended_results(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge classification fetches into a stored results table, flagging amended entries."""
    table = table or storage.fresh_folder(spark, "results")
    UP.upsert_results(spark, table, raw.scan_results(spark, folder))
    return UP.results_view(spark, table)


def validate_raw_laps(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantine failing raw lap rows with their reason; passing rows go to a validated table."""
    root = root or storage.fresh_folder(spark, "lap_validation")
    checked = storage.freeze(VA.check_raw_laps(raw.scan_laps(spark, folder)))
    storage.append_rows(VA.quarantine_rows(checked), f"{root}/quarantine")
    storage.append_rows(VA.passing_rows(checked), f"{root}/validated_laps")
    return spark.read.parquet(f"{root}/quarantine").select(*VA.QUARANTINE_COLUMNS)


# Streams -------------------------------------------------------------------


def live_leaderboard(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Leaderboard kept current from the lap feed read as a stream."""
    return LV.live_leaderboard(spark, folder, root or storage.fresh_folder(spark, "leaderboard"))


def silent_car_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Alerts for cars that stop sending samples while the race runs."""
    return SI.silent_car_alerts(spark, folder, root or storage.fresh_folder(spark, "silence"))


def live_lap_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-lap telemetry summary kept current from the sample feed read as a stream."""
    return LV.live_lap_summary(spark, folder, root or storage.fresh_folder(spark, "lap_summary"))


def stream_pit_events(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Pit stops table kept current from the lap feed read as a stream."""
    return LV.stream_pit_events(spark, folder, root or storage.fresh_folder(spark, "pit_events"))


def stream_race_control_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Alerts classified from race control messages read as a stream."""
    return LV.stream_race_control_alerts(spark, folder, root or storage.fresh_folder(spark, "alerts"))


def stream_samples_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Deduplicated samples table filled from the sample feed read as a stream."""
    root = root or storage.fresh_folder(spark, "samples_ingest")
    return LV.stream_samples_ingest(spark, folder, f"{root}/samples", f"{root}/_checkpoint")


# Models --------------------------------------------------------------------


def lap_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted lap time of every even-numbered clean lap, from a model fitted on the odd ones."""
    return MD.lap_time_model(clean_laps(spark, folder))


def pit_stop_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of pitting at the end of each lap."""
    return MD.pit_stop_forecast(all_laps(spark, folder), all_pit_stops(spark, folder))


def tyre_cliff_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The lap in each stint where tyre performance falls off sharply."""
    return MD.tyre_cliff_detection(clean_laps(spark, folder))


def driving_style_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Drivers grouped by driving style from fastest-lap telemetry."""
    return MD.driving_style_clusters(all_telemetry(spark, folder), k)


def telemetry_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Car samples whose channels are implausible for their place on track."""
    return MD.telemetry_anomalies(raw.scan_samples(spark, folder))
