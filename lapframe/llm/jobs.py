"""Corpus jobs: each reads the tables of a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapframe.llm import chat_repair, lexical_search, license_scan, line_dedup, mixing, neighbours, packing, secret_scan, simhash, toxicity, vector_groups
from lapframe.llm.common import documents

#: Documents that score at least this much count as toxic.
TOXIC = 0.7


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: counts, a digest of the certain ones and all spans."""
    certain = [k.name for k in secret_scan.KINDS if not k.weak]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")

    def of_kind(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["name"] == name)).cast("long").alias(f"n_{name}")

    certain_spans = F.filter("spans", lambda s: s["name"].isin(certain))
    return secret_scan.scan_secrets(documents(spark, folder)).select(
        "doc_id",
        *map(of_kind, certain),
        F.sha2(joined(certain_spans), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License labels per document, with the places of the fixed phrases and a score."""
    return license_scan.scan_licenses(documents(spark, folder)).drop("places")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model learned from the folder's labels, but for the held-out third of the ids."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    texts = documents(spark, folder).select(F.col("doc_id").alias("id"), "text")
    return toxicity.ToxicityModel(labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")), texts)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether an id is in the third that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    texts = documents(spark, folder).select("doc_id", "text")
    scores = toxicity_model(spark, folder).score(texts)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's words and target."""
    sizes = mixing.keyed_sizes(documents(spark, folder))
    mixed = mixing.with_copies(sizes, mixing.mixing_plan(sizes))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and offset of every piece of every tokenised document."""
    pieces = packing.tokenize_pieces(documents(spark, folder), tokenizer_file(), digest=True)
    packed = packing.pack_pieces(pieces).withColumns({"start": F.col("start").cast("long"), "length": F.col("length").cast("long")})
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(documents(spark, folder))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Turns of all conversations with legal roles, and their rendered text."""
    return chat_repair.repair_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return line_dedup.delete_shared_lines(documents(spark, folder)).select("doc_id", "deleted_lines", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector, among those with its label."""
    return vector_groups.link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item by its terms."""
    return lexical_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
