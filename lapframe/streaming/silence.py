"""Alerts for cars that stop sending samples while the race runs.

What a car has sent is kept as the few spans of session time in which it was heard without a break, and the time at
which each of its laps began. Both merge: samples that are repeated, sent again days later or out of order
lead to the same spans. So each batch only updates the races that it touches, and a batch that
runs again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import CAR_KEYS, RACE_KEYS, race_key
from lapframe.sources.schemas import RAW_SAMPLES
from lapframe.streaming.live import run_to_end, stream_feed
from lapframe.warehouse import storage

LIMIT_MS = 5_000
SPANS = "series string, season int, RoundNumber int, DriverNumber string, heard_from bigint, heard_until bigint"
LAP_STARTS = "series string, season int, RoundNumber int, DriverNumber string, lap int, begun bigint"
ALERTS = "series string, raceId string, driver_number string, silent_from bigint, silent_until bigint, lap int"


def merged_spans(spans: DataFrame, limit_ms: int) -> DataFrame:
    """Spans that are at most ``limit_ms`` apart become one."""
    car = Window.partitionBy(*CAR_KEYS).orderBy("heard_from", "heard_until")
    so_far = F.max("heard_until").over(car.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("heard_from") - so_far > limit_ms, F.lit(True)).cast("int")
    numbered = spans.withColumn("begins", begins).withColumn("span", F.sum("begins").over(car))
    each = numbered.groupBy(*CAR_KEYS, "span").agg(F.min("heard_from").alias("heard_from"), F.max("heard_until").alias("heard_until"))
    return each.drop("span")


def silences(spans: DataFrame, lap_starts: DataFrame, limit_ms: int) -> DataFrame:
    """One row per silence: between two spans of a car, or after its last one if the race went on without it.

    The race went on if another car began a lap that this one never reached, more than ``limit_ms`` after its last sample.
    """
    car = Window.partitionBy(*CAR_KEYS).orderBy("heard_from")
    own = lap_starts.groupBy(*CAR_KEYS).agg(F.collect_list(F.struct("lap", "begun")).alias("own"), F.max("lap").alias("reached"))
    latest = lap_starts.groupBy(*RACE_KEYS, "lap").agg(F.max("begun").alias("begun"))
    race = latest.groupBy(*RACE_KEYS).agg(F.collect_list(F.struct("lap", "begun")).alias("laps"))
    gaps = spans.withColumn("next", F.lead("heard_from").over(car)).join(own, CAR_KEYS).join(race, RACE_KEYS)
    went_on = F.exists("laps", lambda x: (x["lap"] > F.col("reached")) & (x["begun"] > F.col("heard_until") + limit_ms))
    lap = F.array_max(F.transform(F.filter("own", lambda x: x["begun"] <= F.col("heard_until")), lambda x: x["lap"]))
    return gaps.where(F.col("next").isNotNull() | went_on).select(
        "series", race_key().alias("raceId"), F.col("DriverNumber").alias("driver_number"),
        F.col("heard_until").alias("silent_from"), F.col("next").alias("silent_until"), lap.alias("lap"),
    )


def silent_car_alerts(spark: SparkSession, folder: str, root: str, limit_ms: int = LIMIT_MS, files_per_batch: int | None = None) -> DataFrame:
    """Stream the sample feed and keep a table of alerts: one row per silence of more than ``limit_ms``.

    An alert stands in the table from the first batch that shows the silence, with ``silent_until`` NULL until the
    car is heard again. A car that finishes, even a lap down, raises none.
    """
    tables = {"spans": SPANS, "lap_starts": LAP_STARTS, "alerts": ALERTS}
    schemas = {name: spark.createDataFrame([], schema).schema for name, schema in tables.items()}

    def table(name: str) -> DataFrame:
        return storage.read_table(spark, f"{root}/{name}", schemas[name])

    def handle(batch: DataFrame, _batch_id: int) -> None:
        cars = storage.freeze(batch.where(F.col("LapNumber").isNotNull() & ~F.isnan("LapNumber")).select(*CAR_KEYS, "LapNumber", "SessionTime").distinct())
        races = cars.select(*RACE_KEYS, race_key().alias("raceId")).distinct()
        heard = cars.select(*CAR_KEYS, F.col("SessionTime").alias("heard_from"), F.col("SessionTime").alias("heard_until"))
        stored = storage.rows_of(table("spans"), races, RACE_KEYS)
        spans = storage.freeze(merged_spans(stored.unionByName(merged_spans(heard, limit_ms)), limit_ms))
        begun = cars.select(*CAR_KEYS, F.col("LapNumber").cast("int").alias("lap"), F.col("SessionTime").alias("begun"))
        known = storage.rows_of(table("lap_starts"), races, RACE_KEYS).unionByName(begun)
        lap_starts = storage.freeze(known.groupBy(*CAR_KEYS, "lap").agg(F.min("begun").alias("begun")))
        storage.replace_partitions(spans, f"{root}/spans", RACE_KEYS)
        storage.replace_partitions(lap_starts, f"{root}/lap_starts", RACE_KEYS)
        alerts = storage.freeze(silences(spans, lap_starts, limit_ms))
        storage.replace_partitions(alerts, f"{root}/alerts")
        # A late sample may have filled a race's only silence.
        had = storage.rows_of(table("alerts"), races, storage.RACE_PARTITION).select(*storage.RACE_PARTITION).distinct()
        gone = had.join(alerts, storage.RACE_PARTITION, "left_anti").collect()
        storage.empty_partitions(spark, f"{root}/alerts", schemas["alerts"], [tuple(r) for r in gone])

    for name, keys in (("spans", RACE_KEYS), ("lap_starts", RACE_KEYS), ("alerts", storage.RACE_PARTITION)):
        storage.create_table(spark, f"{root}/{name}", schemas[name], keys)
    samples = stream_feed(spark, folder, "raw_samples", files_per_batch).select(*RAW_SAMPLES.fieldNames())
    run_to_end(samples, handle, f"{root}/_checkpoint")
    return table("alerts")
