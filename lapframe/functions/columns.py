"""Column expressions shared by every job.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default load parameters: the two championship seasons and the cut-off instant.
DEFAULT_SEASONS = (2025, 2026)
DEFAULT_AS_OF = "2026-09-17 00:00:00"

# Keys of one race and one car within it, as they appear in the raw feeds.
RACE_KEYS = ["series", "season", "RoundNumber"]
CAR_KEYS = RACE_KEYS + ["DriverNumber"]
LAP_KEYS = CAR_KEYS + ["LapNumber"]


def race_key(season: str | Column = "season", rnd: str | Column = "RoundNumber") -> Column:
    """Race identifier such as ``2026_3``: season, underscore, unpadded round.

    ``concat`` (not ``concat_ws``) so that a NULL part gives a NULL key.
    """
    s = F.col(season) if isinstance(season, str) else season
    r = F.col(rnd) if isinstance(rnd, str) else rnd
    return F.concat(s.cast("string"), F.lit("_"), r.cast("string"))


def ms_to_seconds(c: str | Column) -> Column:
    """Integer milliseconds to seconds as a double; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double") / F.lit(1000.0)


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating NaN into SQL NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def as_int(c: str | Column) -> Column:
    """A float that holds a whole number, as an integer; NaN and NULL give NULL."""
    return nan_to_null(c).cast("int")


def text_as_int(c: str | Column) -> Column:
    """Digits in text (a car number) as an integer; anything else gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(c).rlike(r"^[0-9]+$"), F.trim(c).cast("int"))


def clean_compound(c: str | Column = "Compound") -> Column:
    """Tyre compound with blanks trimmed and upper-cased; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def round_half_even_int(c: Column) -> Column:
    """Nearest integer with ties to even; NaN and NULL give NULL."""
    return F.bround(nan_to_null(c), 0).cast("int")


def all_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(r"^[0-9]+$"), F.lit(False))


def lap_clock_seconds(c: str | Column) -> Column:
    """Parse a lap time text into seconds.

    ``m:ss.fff`` is minutes times 60 plus seconds and ``ss.fff`` is seconds,
    after trimming blanks. Empty text, NULL or anything else gives NULL.
    Decimal arithmetic keeps the result the double nearest the written value.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    clock = r"^([0-9]+):([0-9]{1,2}(\.[0-9]+)?)$"
    plain = r"^[0-9]+(\.[0-9]+)?$"
    minutes = F.regexp_extract(t, clock, 1).cast("decimal(10,0)")
    secs = F.regexp_extract(t, clock, 2).cast("decimal(12,6)")
    return (
        F.when(t.rlike(clock), (minutes * F.lit(60) + secs).cast("double"))
        .when(t.rlike(plain), t.cast("decimal(12,6)").cast("double"))
    )


def is_unparseable_clock(c: str | Column) -> Column:
    """A non-empty time text that ``lap_clock_seconds`` cannot read (such as DNF)."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return t.isNotNull() & (t != "") & lap_clock_seconds(c).isNull()


def utc_naive(as_of: str | datetime | None) -> str:
    """Normalise an instant to ``YYYY-MM-DD HH:MM:SS[.ffffff]`` in UTC, without zone."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
        return as_of.isoformat(sep=" ")
    return str(as_of)


def as_of_ntz(as_of: str | datetime | None) -> Column:
    """The cut-off instant as a zone-less timestamp, to compare with zone-less UTC times."""
    return F.lit(utc_naive(as_of)).cast("timestamp_ntz")


def as_of_date(as_of: str | datetime | None) -> Column:
    """The calendar date (UTC) of the cut-off instant."""
    return F.to_date(as_of_ntz(as_of))
