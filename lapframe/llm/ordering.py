"""Look at the next row in the order of an id, over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

#: Ranges that are searched at once when a row's range is looked up.
FAN = 64


def _range_of(value: Column, bounds: list[float]) -> Column:
    """Number of the range that a value falls in: first the group of bounds, then the place within it."""
    if not bounds:
        return F.lit(0)
    groups = [bounds[i : i + FAN] for i in range(0, len(bounds), FAN)]
    tops = F.array(*(F.lit(g[-1]) for g in groups[:-1])).cast("array<double>")
    group = F.size(F.filter(tops, lambda top: top < value))
    within = F.get(F.array(*(F.array(*map(F.lit, g)) for g in groups)), group)
    return group * FAN + F.size(F.filter(within, lambda bound: bound < value))


def in_descending_ranges(rows: DataFrame, id_column: str) -> tuple[DataFrame, WindowSpec]:
    """Rows with a window in which ``lead`` finds the next row in descending order of a numeric, unique id.

    After the row with the smallest id comes the one with the largest. The ids are cut into ranges of
    about equal size, so no task orders all rows. Each range also gets a copy of the
    row that follows its last one, with ``guest`` true: drop those after the last use of the window.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    bounds = rows.stat.approxQuantile(id_column, [i / parts for i in range(1, parts)], 0.1 / parts)
    number = F.col(id_column).cast("double")
    ranged = rows.withColumn("range", _range_of(number, sorted(set(bounds))))
    # One row per range: the largest id of each follows the smallest of the range above it.
    tops = sorted((r["range"], r["top"]) for r in ranged.groupBy("range").agg(F.max(id_column).alias("top")).collect())
    above = [r for r, _ in tops[1:]] + [r for r, _ in tops[:1]]
    guests = rows.sparkSession.createDataFrame(
        [(top, host) for (_, top), host in zip(tops, above)], f"top {rows.schema[id_column].dataType.simpleString()}, host int"
    )
    places = F.array(
        F.struct(F.col("range").cast("int").alias("range"), F.lit(False).alias("guest")),
        F.struct(F.col("host").alias("range"), F.lit(True).alias("guest")),
    )
    placed = (
        ranged.join(F.broadcast(guests), F.col(id_column) == F.col("top"), "left")
        .select(*rows.columns, F.explode(places).alias("place"))
        .select(*rows.columns, "place.range", "place.guest")
        .filter("range is not null")
    )
    return placed, Window.partitionBy("range").orderBy("guest", F.desc(id_column))
