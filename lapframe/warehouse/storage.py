"""Where jobs keep their tables, and how a race's rows are replaced.

Scratch and job tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session. A local session without one
gets a private temporary folder; on a cluster it must be set.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

RACE_PARTITION = ["series", "raceId"]


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session may do without; a cluster raises ValueError."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="lapframe-checkpoints-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root, for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used before a job writes to a table it has read, so the plan never reads
    a table while overwriting it, and survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back: Spark then plans with its real size."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_of(table: DataFrame, wanted: DataFrame, keys: list[str], most: int = 500) -> DataFrame:
    """Rows of a stored table whose partition keys are among those of ``wanted``.

    Up to ``most`` different keys become plain filters, so Spark reads only their partitions; more are joined.
    """
    found = wanted.select(*keys).distinct().limit(most + 1).collect()
    if len(found) > most:
        return table.join(wanted.select(*keys).distinct(), keys, "left_semi")
    first, *rest = keys
    held: dict = {}
    for row in found:
        held.setdefault(tuple(row[1:]), []).append(row[0])
    matches = (reduce(and_, (F.col(k) == v for k, v in zip(rest, others)), F.col(first).isin(firsts)) for others, firsts in held.items())
    return table.where(reduce(or_, matches, F.lit(False)))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table in its declared column order (partition columns come back last)."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def create_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None) -> None:
    """Create an empty table if absent; an existing table and its data are kept."""
    w = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str] = RACE_PARTITION) -> None:
    """Replace the partitions present in ``df``; partitions it has no rows for are untouched.

    The rows are rebalanced on the partition columns first, so each race is
    written by few tasks (few files per race) instead of by every task that
    holds some of its rows; AQE splits a race too large for one task and
    merges small ones.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a table."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def empty_partitions(spark: SparkSession, path: str, schema: StructType, races: list[tuple[str, str]]) -> None:
    """Remove every row of the given races from a race-partitioned table.

    Spark's static-partition ``INSERT OVERWRITE`` of an empty result replaces
    each named partition with nothing. The catalog entry is a session-local
    name over the same files and is dropped afterwards (the files stay).
    """
    if not races:
        return
    name = f"lapframe_replace_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name not in RACE_PARTITION]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(
        f"CREATE TABLE {name} ({cols}, series string, raceId string) USING parquet "
        f"PARTITIONED BY (series, raceId) LOCATION '{path}'"
    )
    try:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for series, race_id in races:
            s = series.replace("'", "\\'")
            r = race_id.replace("'", "\\'")
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (series='{s}', raceId='{r}') SELECT {nulls} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
