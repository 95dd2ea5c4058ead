"""Small feeds that tests make up."""

from __future__ import annotations

from datetime import datetime

from lapframe.sources import raw

FETCHED = datetime(2025, 3, 1)


def feed(spark, name, rows):
    """Rows given as dictionaries, in a feed's columns; all else is NULL."""
    schema = raw.RAW[name]
    return spark.createDataFrame([tuple(({"fetched_at": FETCHED} | r).get(f) for f in schema.fieldNames()) for r in rows], schema)
