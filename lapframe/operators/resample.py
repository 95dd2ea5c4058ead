"""Resampling keyed series onto a regular distance grid, without a UDF.

A trace is the samples of one key (for example one car's lap). The grid is
``o + step * k``: from the trace's least distance ``o`` (or a fixed ``origin``,
for a grid shared across traces) up to but excluding its greatest distance.
Every channel is interpolated linearly between neighbouring samples.

How it runs on Spark: copies of a sample collapse in one shuffle, and a second one, on
the trace key, serves every window below, since all are ``partitionBy(keys)``. Each pair of neighbouring samples ``(d0, d1)`` owns the grid
indexes ``ceil((d0 - o) / step)`` to ``ceil((d1 - o) / step) - 1``; exploding
that integer range places every grid point exactly once, so no grid-to-sample
join is needed and the maximum is excluded by construction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapframe.functions.columns import ms_to_seconds, round_half_even_int
from lapframe.operators.dedupe import latest_rows

DEFAULT_STEP = 5.0
DEFAULT_MIN_SAMPLES = 10


def car_channels() -> dict[str, Column]:
    """The interpolated car channels, from raw sample columns (time in seconds, brake as 0/1)."""
    return {
        "time": ms_to_seconds("Time"),
        "x": F.col("X"),
        "y": F.col("Y"),
        "speed": F.col("Speed"),
        "throttle": F.col("Throttle"),
        "brake": F.when(F.col("Brake"), F.lit(1.0)).otherwise(F.lit(0.0)),
        "rpm": F.col("RPM"),
        "gear": F.col("nGear").cast("double"),
        "drs": F.col("DRS").cast("double"),
    }


# Channels that are interpolated and then rounded half to even to an integer.
ROUNDED_CHANNELS = ("gear", "drs")


def latest_per_sample(samples: DataFrame, keys: Sequence[str], sample_key: str = "SessionTime") -> DataFrame:
    """Within each trace, keep the latest fetch of every sample.

    An aggregate on the trace and sample key: copies of a sample collapse before any shuffle, so a sample sent many times costs one
    row past the first stage, and the trace windows that follow only sort
    distinct samples. Equal fetch times break ties on the remaining columns.
    """
    return latest_rows(samples, [*keys, sample_key])


def clean_axis(
    samples: DataFrame,
    keys: Sequence[str],
    axis: str = "Distance",
    tie_break: Sequence[str] = ("Time", "SessionTime"),
) -> tuple[DataFrame, Window]:
    """Drop samples with a NULL or NaN axis and keep the earliest sample per axis value.

    Returns the cleaned samples and the ordered window they were cleaned on,
    so later windows reuse the same sort.
    """
    order = [F.col(axis)] + [F.col(c).asc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    good = samples.where(F.col(axis).isNotNull() & ~F.isnan(axis))
    prev = F.lag(axis).over(w)
    kept = good.withColumn("_prev_axis", prev).where(
        F.col("_prev_axis").isNull() | (F.col("_prev_axis") != F.col(axis))
    ).drop("_prev_axis")
    return kept, w


def _interp(v0: Column, v1: Column, d0: Column, d1: Column, g: Column) -> Column:
    # At the left sample itself return its value, so a NULL neighbour cannot
    # erase a known value; elsewhere NULL propagates.
    return F.when(g == d0, v0).otherwise((v1 - v0) / (d1 - d0) * (g - d0) + v0)


def resample(
    samples: DataFrame,
    keys: Sequence[str],
    channels: Mapping[str, Column] | None = None,
    *,
    axis: str = "Distance",
    tie_break: Sequence[str] = ("Time", "SessionTime"),
    step: float = DEFAULT_STEP,
    origin: float | None = None,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    rounded: Sequence[str] = ROUNDED_CHANNELS,
    axis_name: str = "distance",
) -> DataFrame:
    """Resample each trace onto ``o + step * k`` below its greatest axis value.

    ``samples`` holds one row per sample (already de-duplicated per sample
    key); traces with fewer than ``min_samples`` distinct axis values give no
    rows. Output: ``keys``, ``axis_name`` and one column per channel.
    """
    channels = dict(channels or car_channels())
    keys = list(keys)
    staged = samples.select(
        *keys,
        F.col(axis).alias("_d"),
        *[F.col(c) for c in tie_break],
        *[expr.alias(f"_c_{name}") for name, expr in channels.items()],
    )
    kept, w = clean_axis(staged, keys, "_d", tie_break)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    o = F.lit(float(origin)) if origin is not None else F.min("_d").over(whole)
    seg = kept.select(
        *keys,
        F.col("_d").alias("_d0"),
        F.lead("_d").over(w).alias("_d1"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        o.alias("_o"),
        *[F.col(f"_c_{n}").alias(f"_v0_{n}") for n in channels],
        *[F.lead(f"_c_{n}").over(w).alias(f"_v1_{n}") for n in channels],
    )
    s = F.lit(float(step))
    seg = seg.where((F.col("_n") >= min_samples) & F.col("_d1").isNotNull())
    seg = seg.withColumn("_k0", F.ceil((F.col("_d0") - F.col("_o")) / s)).withColumn(
        "_k1", F.ceil((F.col("_d1") - F.col("_o")) / s) - F.lit(1)
    )
    # sequence(3, 2) counts down, so empty segments are removed before exploding.
    seg = seg.where(F.col("_k0") <= F.col("_k1"))
    pts = seg.withColumn("_k", F.explode(F.sequence("_k0", "_k1"))).withColumn(
        "_g", F.col("_o") + F.col("_k").cast("double") * s
    )
    g, d0, d1 = F.col("_g"), F.col("_d0"), F.col("_d1")
    out = [*keys, g.alias(axis_name)]
    for n in channels:
        v = _interp(F.col(f"_v0_{n}"), F.col(f"_v1_{n}"), d0, d1, g)
        out.append((round_half_even_int(v) if n in rounded else v).alias(n))
    return pts.select(*out)
