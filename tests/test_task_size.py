"""The rows that one task holds do not grow with the car sample feed."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import FETCHED, feed
from lapframe.operators import dedupe
from lapframe.plans import sample_analysis as SA


@pytest.fixture
def samples(spark, monkeypatch):
    """Made up: 40 cars of one race with 50 samples each, where a task should sort some 100."""
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 100)
    return feed(spark, "raw_samples", [
        {"series": "X", "season": 2025, "RoundNumber": 1, "DriverNumber": str(i % 40), "LapNumber": 1.0, "SessionTime": i, "Date": FETCHED, "Distance": float(i)}
        for i in range(2000)
    ])


def test_trace_quality_deals_cars_to_more_tasks(samples):
    laps = SA.trace_quality(samples).withColumn("task", F.spark_partition_id()).collect()
    assert len(laps) == 40 and {(r["n_samples"], r["max_gap_ms"]) for r in laps} == {(50, 40)}
    held = Counter()
    for r in laps:
        held[r["task"]] += r["n_rows"]
    assert max(held.values()) <= 500
