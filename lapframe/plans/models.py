"""Learned and heuristic race models: lap time, pit probability, tyre cliffs, styles, anomalies.

Models are Spark ML pipelines fitted on DataFrames (training is distributed;
the fitted model is a small set of coefficients). Heuristics are plain
windows and aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import race_key
from lapframe.plans.sample_analysis import car_samples
from lapframe.warehouse.storage import freeze

CAR = ["series", "raceId", "driverId"]


#: Predicted when no lap at all can be learned from, in seconds.
TYPICAL_LAP = 90.0


def lap_time_model(clean: DataFrame) -> DataFrame:
    """Fit lap time on odd-numbered clean laps and predict the even-numbered ones.

    Around the race's mean, lap time follows one slope on lap number (fuel burn, track
    evolution) and one on tyre age. Both are fitted by least squares over deviations
    from each car's own means, so that fast cars on old tyres do not bend them. What is left gives each car an effect, and then each compound
    of the race. An effect of few laps is drawn towards zero, so a car with a single
    training lap does not carry that lap's chance into its predictions.
    """
    race, car, tyre = CAR[:2], CAR, [*CAR[:2], "compound"]
    x = clean.select(
        *CAR, "compound", "lap", "lap_time", F.col("lap").cast("double").alias("_l"), F.col("tyre_life").cast("double").alias("_a")
    )
    train = x.where(F.col("lap") % 2 == 1)
    means = train.groupBy(*race).agg(F.avg("lap_time").alias("_my"), F.avg("_l").alias("_ml"), F.avg("_a").alias("_ma"))

    def deviations(laps: DataFrame) -> DataFrame:
        l, a = F.col("_l") - F.col("_ml"), F.coalesce(F.col("_a") - F.col("_ma"), F.lit(0.0))
        return laps.join(means, race, "left").withColumns({"l": l, "a": a, "y": F.col("lap_time") - F.col("_my")})

    products = [F.sum(F.col(p[0]) * F.col(p[1])).alias(p) for p in ("ll", "aa", "la", "ly", "ay")]
    own = Window.partitionBy(*car)
    within = deviations(train).select(*((F.col(c) - F.avg(c).over(own)).alias(c) for c in ("l", "a", "y")))
    sums = within.agg(*products)
    det = F.col("ll") * F.col("aa") - F.col("la") * F.col("la")
    ok = det > F.lit(1e-9) * F.col("ll") * F.col("aa")
    slopes = sums.select(
        F.when(ok, (F.col("aa") * F.col("ly") - F.col("la") * F.col("ay")) / det).alias("_bl"),
        F.when(ok, (F.col("ll") * F.col("ay") - F.col("la") * F.col("ly")) / det).alias("_ba"),
    ).na.fill(0.0)

    def with_trend(laps: DataFrame) -> DataFrame:
        trend = F.col("_bl") * F.col("l") + F.col("_ba") * F.col("a")
        return deviations(laps).crossJoin(F.broadcast(slopes)).withColumn("_trend", trend)  # one row of slopes

    def effect(rest: Column, drawn: float, name: str) -> Column:
        return (F.sum(rest) / (F.count(F.lit(1)) + F.lit(drawn))).alias(name)

    left = with_trend(train).withColumn("_rest", F.col("y") - F.col("_trend"))
    cars = left.groupBy(*car).agg(effect(F.col("_rest"), 0.3, "_car"))
    tyres = left.join(cars, car).groupBy(*tyre).agg(effect(F.col("_rest") - F.col("_car"), 5.0, "_tyre"))
    test = with_trend(x.where(F.col("lap") % 2 == 0)).join(cars, car, "left").join(tyres, tyre, "left")
    overall = F.broadcast(train.agg(F.avg("lap_time").alias("_all")))
    parts = F.coalesce("_trend", F.lit(0.0)) + F.coalesce("_car", F.lit(0.0)) + F.coalesce("_tyre", F.lit(0.0))
    predicted = F.coalesce("_my", "_all", F.lit(TYPICAL_LAP)) + parts
    return test.crossJoin(overall).select(*CAR, "lap", predicted.alias("predicted"))


def pit_stop_forecast(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Chance that a driver pits at the end of each lap, from tyre age, compound and race progress.

    A logistic regression on every lap (laps without a stint number count as one
    stint of their own): the label is
    whether the lap is an in-lap. Tyre age is laps since the stint began;
    progress is the lap over the race's last lap.
    """
    stint = Window.partitionBy(*CAR, "stint")
    race = Window.partitionBy("series", "raceId")
    base = laps.select(
        *CAR,
        "lap",
        F.coalesce("compound", F.lit("NONE")).alias("tyre"),
        (F.col("lap") - F.min("lap").over(stint) + 1).cast("double").alias("age"),
        (F.col("lap") / F.max("lap").over(race)).cast("double").alias("progress"),
    )
    labelled = base.join(stops.select(*CAR, "lap").withColumn("_stop", F.lit(1.0)), CAR + ["lap"], "left").withColumn(
        "label", F.coalesce("_stop", F.lit(0.0))
    )
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="tyre", outputCol="tyre_ix", handleInvalid="keep"),
            OneHotEncoder(inputCol="tyre_ix", outputCol="tyre_oh", handleInvalid="keep"),
            VectorAssembler(inputCols=["tyre_oh", "age", "progress"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipe.fit(labelled)
    out = model.transform(labelled)
    return out.select(
        *CAR, "lap", "tyre", "age", "progress", vector_to_array("probability")[1].alias("pit_probability"),
        F.col("label").cast("boolean").alias("pitted"),
    )


def tyre_cliff_detection(clean: DataFrame, threshold: float = 1.0, window: int = 3) -> DataFrame:
    """The first lap of each stint where pace falls off sharply and stays off.

    On clean laps of a stint, a lap is a cliff when it is more than
    ``threshold`` seconds slower than the median of the previous ``window``
    clean laps, and the next clean lap is too. One row per stint with a cliff.
    """
    w = Window.partitionBy(*CAR, "stint").orderBy("lap")
    prev = w.rowsBetween(-window, -1)
    staged = clean.where(F.col("stint").isNotNull()).select(
        *CAR,
        "stint",
        "compound",
        "lap",
        "lap_time",
        "tyre_life",
        F.percentile(F.col("lap_time"), F.lit(0.5)).over(prev).alias("_ref"),
        F.count(F.lit(1)).over(prev).alias("_n"),
    )
    staged = staged.withColumn("_loss", F.col("lap_time") - F.col("_ref")).withColumn(
        "_next_loss", F.lead("_loss").over(w)
    )
    cliff = staged.where(
        (F.col("_n") >= window) & (F.col("_loss") > threshold) & (F.col("_next_loss") > threshold)
    )
    first = cliff.groupBy(*CAR, "stint").agg(F.min(F.struct("lap", "compound", "tyre_life", "_ref", "_loss")).alias("_c"))
    return first.select(
        *CAR,
        "stint",
        F.col("_c.compound").alias("compound"),
        F.col("_c.lap").alias("cliff_lap"),
        F.col("_c.tyre_life").alias("tyre_life"),
        F.col("_c._ref").alias("reference_time"),
        F.col("_c._loss").alias("time_loss"),
    )


STYLE_FEATURES = ["avg_throttle", "full_throttle_share", "braking_share", "coasting_share", "avg_speed", "min_corner_speed"]


def driving_style_clusters(telemetry: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group drivers' fastest laps by driving style with k-means on standardised features.

    Features per driver and race: mean throttle, full-throttle, braking and
    coasting shares of distance, mean speed, and the mean of the lap's local
    speed minima (a cornering-speed profile).
    """
    w = Window.partitionBy(*CAR).orderBy("distance")
    minima = telemetry.select(
        *CAR, "speed", (F.col("speed") <= F.lag("speed").over(w)) & (F.col("speed") <= F.lead("speed").over(w))
    ).toDF(*CAR, "speed", "_min")

    def share(condition: Column) -> Column:
        return F.avg(condition.cast("double"))  # of the points where its channels are known

    feats = telemetry.groupBy(*CAR).agg(
        F.avg("throttle").alias("avg_throttle"),
        share(F.col("throttle") >= 99).alias("full_throttle_share"),
        share(F.col("brake") >= 0.5).alias("braking_share"),
        share(F.when(F.col("throttle").isNotNull(), (F.col("throttle") < 5) & (F.col("brake") < 0.5))).alias("coasting_share"),
        F.avg("speed").alias("avg_speed"),
    )
    corners = minima.where("_min").groupBy(*CAR).agg(F.avg("speed").alias("min_corner_speed"))
    # A channel that a car never reported counts as the mean of the others, so no driver is left out.
    feats = feats.join(corners, CAR, "left")
    feats = freeze(feats.withColumns({c: F.nanvl(c, F.lit(None)) for c in STYLE_FEATURES}))  # one row per driver and race, read by every fitting step
    feats = feats.fillna({c: mean or 0.0 for c, mean in feats.agg(*(F.avg(c).alias(c) for c in STYLE_FEATURES)).first().asDict().items()})
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=STYLE_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipe.fit(feats)
    return model.transform(feats).select(*CAR, F.col("cluster").cast("int"), *STYLE_FEATURES)


def telemetry_anomalies(
    raw_samples: DataFrame, bucket: float = 50.0, k: float = 3.0, stuck_run: int = 8, max_accel: float = 60.0
) -> DataFrame:
    """Car samples whose channels are implausible, with the reason.

    - ``throttle_range``: throttle outside 0-100 (sensor spikes);
    - ``gear_range``: gear outside 0-8;
    - ``speed_spike``: speed jumps away from both neighbouring samples with an
      implied acceleration above ``max_accel`` m/s2 (about six g);
    - ``speed_profile``: faster than any plausible car on that 50 m stretch
      of the race (above the upper quartile plus k interquartile ranges);
      slow samples are not flagged, since safety cars and pit laps are slow;
    - ``stuck_speed``: the same speed for ``stuck_run`` samples in a row while
      the car moves on.
    The per-stretch profile is one row per race and stretch. A sample without
    a distance has no profile, but its channels are checked like any other's.
    """
    s = car_samples(raw_samples).withColumns(
        {"raceId": race_key(), "_b": F.floor(F.nanvl("Distance", F.lit(None)) / F.lit(bucket))}
    )
    prof = s.where(F.col("_b").isNotNull()).groupBy("series", "raceId", "_b").agg(
        F.percentile_approx("Speed", [0.25, 0.5, 0.75], 1000).alias("_q")
    )
    flagged = s.join(prof, ["series", "raceId", "_b"], "left")
    lap = Window.partitionBy("series", "raceId", "DriverNumber", "LapNumber").orderBy("SessionTime")
    run = lap.rowsBetween(-(stuck_run - 1), 0)
    flagged = flagged.withColumn("_same", F.max("Speed").over(run) == F.min("Speed").over(run)).withColumn(
        "_moved", (F.max("Distance").over(run) - F.min("Distance").over(run)) > 20.0
    ).withColumn("_cnt", F.count(F.lit(1)).over(run))

    def accel(other_speed: Column, other_time: Column) -> Column:
        # km/h to m/s over the time step in ms; NULL at the ends of a lap.
        dt = F.abs(F.col("SessionTime") - other_time) / F.lit(1000.0)
        return F.abs(F.col("Speed") - other_speed) / F.lit(3.6) / F.when(dt > 0, dt)

    a_prev = accel(F.lag("Speed").over(lap), F.lag("SessionTime").over(lap))
    a_next = accel(F.lead("Speed").over(lap), F.lead("SessionTime").over(lap))
    up_prev = F.col("Speed") - F.lag("Speed").over(lap)
    up_next = F.col("Speed") - F.lead("Speed").over(lap)
    spike = (a_prev > max_accel) & (a_next > max_accel) & ((up_prev > 0) == (up_next > 0))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    reason = (
        F.when((F.col("Throttle") < 0) | (F.col("Throttle") > 100), "throttle_range")
        .when((F.col("nGear") < 0) | (F.col("nGear") > 8), "gear_range")
        .when(spike, "speed_spike")
        .when(F.col("Speed") > F.col("_q")[2] + F.lit(k) * F.greatest(iqr, F.lit(10.0)), "speed_profile")
        .when((F.col("_cnt") == stuck_run) & F.col("_same") & F.col("_moved"), "stuck_speed")
    )
    out = flagged.withColumn("anomaly", reason).where(F.col("anomaly").isNotNull())
    return out.select(
        "series",
        "raceId",
        F.col("DriverNumber").alias("driver_number"),
        F.col("LapNumber").cast("int").alias("lap"),
        F.col("SessionTime").alias("session_time"),
        F.col("Distance").alias("distance"),
        F.col("Speed").alias("speed"),
        F.col("Throttle").alias("throttle"),
        "anomaly",
    )
