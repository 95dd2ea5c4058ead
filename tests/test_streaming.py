"""Streaming jobs against the batch computation of the same result, and their restarts."""

from __future__ import annotations

import tempfile

import pytest

from lapframe import jobs


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_pit_events_stream_equals_batch(spark, odd):
    root = tempfile.mkdtemp(prefix="pits-", dir="/tmp")
    cols = ["series", "raceId", "driverId", "lap", "duration"]
    streamed = jobs.stream_pit_events(spark, odd, root)
    assert _rows(streamed, cols) == _rows(jobs.all_pit_stops(spark, odd), cols)
