"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapframe.warehouse.storage import freeze

#: A side of a join is broadcast only up to this many bytes; a larger one is shuffled.
BROADCAST_BYTES = 8 * 1024 * 1024


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Store ``df`` in the checkpoint folder and mark it for broadcast if it is at most ``max_bytes`` as text."""
    stored = freeze(df)
    size = stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored


def with_columns_last(df: DataFrame, row: str, **columns: Column) -> DataFrame:
    """Unpack the struct column ``row`` and add ``columns``; one of the same name in ``row`` is replaced."""
    taken = {name.lower() for name in columns}
    kept = [F.col(row)[f].alias(f) for f in df.schema[row].dataType.fieldNames() if f.lower() not in taken]
    return df.select(*kept, *(c.alias(name) for name, c in columns.items()))
