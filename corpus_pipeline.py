"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last returns where each piece of a tokenised document lies in which sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapframe.llm import jobs, line_dedup, mixing, packing, simhash
from lapframe.llm.common import documents
from lapframe.warehouse.storage import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the folder's labels takes for toxic."""
    scored = jobs.toxicity_model(spark, sf_dir).score(docs)
    return scored.filter(F.col("score") < jobs.TOXIC).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; ``n_chars`` follows the text."""
    changed = line_dedup.delete_shared_lines(docs)
    n_chars = F.when(F.col("deleted_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", n_chars.cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their pieces into sequences."""
    return packing.pack_pieces(packing.tokenize_pieces(docs, jobs.tokenizer_file(), digest=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the checkpoint folder and read again."""
    docs = documents(spark, sf_dir)
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
