"""One common track line per race, and where every car sample lies on it.

A car's own distance drifts over a lap; the place on a common line does not. The line is the trace of the race's fastest
lap, closed to a loop. Every car's samples meet their race's line in one task, where a grid of square
cells leaves each sample only the few segments that can be the nearest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.functions.columns import CAR_KEYS, race_key
from lapframe.operators.dedupe import latest_rows

RACE = ["series", "raceId"]
#: Side of a grid cell, in the samples' units (decimetres).
CELL = 200.0


def _known(*columns: str):
    """None of the columns is NULL or NaN."""
    known = F.lit(True)
    for c in columns:
        known = known & F.col(c).isNotNull() & ~F.isnan(c)
    return known


def fastest_lines(telemetry: DataFrame, fastest: DataFrame) -> DataFrame:
    """Per race, the ``xs`` and ``ys`` of the quickest driver's trace, in order; ties go to the smaller driver id."""
    point = F.when(_known("x", "y"), F.struct("distance", "x", "y"))
    traces = telemetry.groupBy(*RACE, "driverId").agg(F.sort_array(F.collect_list(point)).alias("trace"))
    timed = traces.join(fastest.select(*RACE, "driverId", "lap_time"), [*RACE, "driverId"])
    lines = timed.groupBy(*RACE).agg(F.min_by("trace", F.struct("lap_time", "driverId")).alias("trace"))
    return lines.where(F.size("trace") >= 2).select(*RACE, F.col("trace.x").alias("xs"), F.col("trace.y").alias("ys"))


class TrackLine:
    """A closed line of straight segments."""

    def __init__(self, points: np.ndarray):
        self.start, self.end = points, np.roll(points, -1, axis=0)
        self.step = self.end - self.start
        self.squared = (self.step**2).sum(axis=1)
        self.length = np.sqrt(self.squared)
        self.before = np.append(0, np.cumsum(self.length)[:-1])

    def _nearest_on(self, points: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance from each point to each of its segments, and how far along the segment the nearest place is (0 to 1)."""
        start, end, step = self.start[segments], self.end[segments], self.step[segments]
        share = np.clip(((points[:, None] - start) * step).sum(axis=2) / np.maximum(self.squared[segments], 1e-300), 0, 1)
        # At the end of a segment stands exactly the point that begins the next one, so both are equally far.
        place = np.where(share[..., None] < 1, start + share[..., None] * step, end)
        return np.sqrt(((points[:, None] - place) ** 2).sum(axis=2)), share

    def locate(self, points: np.ndarray, cell: float = CELL) -> tuple[np.ndarray, np.ndarray]:
        """Length along the line to the place nearest each point (ties: the smaller), and the distance from it, positive on the left."""
        along, offset = np.empty(len(points)), np.empty(len(points))
        cells, of_point = np.unique(np.floor(points / cell), axis=0, return_inverse=True)
        every = np.arange(len(self.start))
        for i in range(0, len(cells), 256):
            block = cells[i : i + 256]
            far, _ = self._nearest_on((block + 0.5) * cell, np.broadcast_to(every, (len(block), len(every))))
            # No point of a cell is more than half a diagonal from its centre.
            possible = far <= far.min(axis=1, keepdims=True) + cell * 2**0.5 + 1e-6
            for j in range(len(block)):
                here = np.flatnonzero(of_point.ravel() == i + j)
                segments = np.broadcast_to(np.flatnonzero(possible[j]), (len(here), possible[j].sum()))
                apart, share = self._nearest_on(points[here], segments)
                best = apart.argmin(axis=1)
                rows = np.arange(len(here))
                segment, share = segments[rows, best], share[rows, best]
                along[here] = self.before[segment] + share * self.length[segment]
                side = self.step[segment, 0] * (points[here, 1] - self.start[segment, 1]) - self.step[segment, 1] * (points[here, 0] - self.start[segment, 0])
                offset[here] = np.where(side < 0, -1, 1) * apart[rows, best]
        return along, offset


PLACES = "series string, raceId string, driver_number string, session_time bigint, lap int, track_distance double, offset double"


def track_centreline(raw_samples: DataFrame, telemetry: DataFrame, fastest: DataFrame) -> DataFrame:
    """``track_distance`` and ``offset`` (metres) of every car sample on its race's line.

    Samples without a lap number or position are left out, as are races whose line has fewer than two points.
    """
    keys = [*CAR_KEYS, "SessionTime"]
    # The first columns decide between rows fetched at once, as they do for whole samples.
    held = raw_samples.where(_known("LapNumber")).select(*keys, "LapNumber", "Time", "Date", "Distance", "X", "Y", "fetched_at")
    samples = latest_rows(held, keys).where(_known("X", "Y")).select(
        "series", race_key().alias("raceId"), F.col("DriverNumber").alias("driver_number"), F.col("SessionTime").alias("session_time"),
        F.col("LapNumber").cast("int").alias("lap"), "X", "Y",
    )
    cars = samples.select(*(F.col(c).alias(c) for c in RACE), F.col("driver_number").alias("car")).distinct()
    lines = fastest_lines(telemetry, fastest).join(cars, RACE)

    def place(rows: pd.DataFrame, line: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or line.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in PLACES.split(", ")])
        track = TrackLine(np.column_stack([line["xs"].iat[0], line["ys"].iat[0]]))
        along, offset = track.locate(rows[["X", "Y"]].to_numpy())
        return rows.drop(columns=["X", "Y"]).assign(track_distance=along / 10, offset=offset / 10)

    return samples.groupBy(*RACE, "driver_number").cogroup(lines.groupBy(*RACE, "car")).applyInPandas(place, PLACES)
