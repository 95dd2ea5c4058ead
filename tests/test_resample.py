"""The distance-grid resampler against a plain-Python interpolation of the same traces."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lapframe.operators.resample import clean_axis, resample

SCHEMA = "k string, Distance double, Time long, SessionTime long, Speed double, nGear long"

# Made-up traces for the test: "a" is a normal trace with a repeated distance, a
# NaN and a NULL distance and a NULL speed; "b" has fewer than 10 distinct
# distances after cleaning and must give no rows; "c" starts away from zero.
ROWS = (
    [("a", float(d), 100 * i, i, 100.0 + d, 1 + i // 4) for i, d in enumerate([0, 3, 7.5, 12, 19, 26, 31, 38, 44, 50, 57])]
    + [("a", 12.0, 9999, 99, 5.0, 9), ("a", float("nan"), 5, 100, 1.0, 1), ("a", None, 6, 101, 1.0, 1)]
    + [("a", 60.0, 1200, 12, None, 3), ("a", 66.0, 1300, 13, 180.0, 4)]
    + [("b", float(d), d, d, 50.0, 2) for d in range(9)] + [("b", 8.0, 99, 99, 1.0, 1)]
    + [("c", 2.5 + 4.2 * i, 10 * i, i, float(i * i), 2 + (i % 3)) for i in range(14)]
)


def brute_force(rows, step=5.0, min_samples=10, origin=None):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        good = [r for r in rs if r[1] is not None and not math.isnan(r[1])]
        good.sort(key=lambda r: (r[1], r[2] is None, r[2], r[3]))
        kept = []
        for r in good:
            if not kept or kept[-1][1] != r[1]:
                kept.append(r)
        if len(kept) < min_samples:
            continue
        o = kept[0][1] if origin is None else origin
        for i in range(len(kept) - 1):
            d0, d1 = kept[i][1], kept[i + 1][1]
            for j in range(math.ceil((d0 - o) / step), math.ceil((d1 - o) / step)):
                g = o + j * step

                def interp(c):
                    v0, v1 = kept[i][c], kept[i + 1][c]
                    if g == d0:
                        return v0
                    if v0 is None or v1 is None:
                        return None
                    return (v1 - v0) / (d1 - d0) * (g - d0) + v0

                gear = interp(5)
                out[(k, round(g, 6))] = (interp(4), None if gear is None else round(gear))
    return out


def _run(spark, origin=None):
    df = spark.createDataFrame(ROWS, SCHEMA)
    channels = {"speed": F.col("Speed"), "gear": F.col("nGear").cast("double")}
    got = resample(df, ["k"], channels, origin=origin, rounded=("gear",)).collect()
    return {(r["k"], round(r["distance"], 6)): (r["speed"], r["gear"]) for r in got}, len(got)


def _same(got, want):
    assert set(got) == set(want)
    for key, (speed, gear) in want.items():
        g_speed, g_gear = got[key]
        assert (speed is None and g_speed is None) or math.isclose(speed, g_speed, abs_tol=1e-9), key
        assert gear == g_gear, key


def test_resample_matches_brute_force(spark):
    got, n = _run(spark)
    assert n == len(got)
    _same(got, brute_force(ROWS))
    assert not any(k == "b" for k, _ in got)


def test_resample_on_fixed_origin(spark):
    got, n = _run(spark, origin=0.0)
    assert n == len(got)
    _same(got, brute_force(ROWS, origin=0.0))


def test_grid_excludes_the_greatest_distance(spark):
    got, _ = _run(spark)
    assert ("a", 66.0) not in got and ("a", 65.0) in got


def test_clean_axis_keeps_first_sample_per_distance(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).where("k = 'a'")
    kept, _ = clean_axis(df, ["k"])
    rows = {r["Distance"]: r["Time"] for r in kept.collect()}
    assert rows[12.0] == 300
    assert all(d is not None and not math.isnan(d) for d in rows)
