"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and works on what the
stage before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm import packing, secrets, similarity, toxicity
from recsmith.llm.tables import saved
from recsmith.sources.tables import read_table

#: Documents that score this much or more are rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the toxic ones, as learned from the labelled ones."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    weights = toxicity.train(docs.select("doc_id", "text"), labels)
    return docs.where(toxicity.score(F.col("text"), weights) < TOXIC)


def keep_one_of_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word
    shingles.  Documents without words are no copies of each other; rows that
    are equal in every column count as one."""
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    groups = similarity.similar_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    stay = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(stay, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the kind of each secret in its place."""
    clean = docs.withColumn("text", secrets.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return packing.pack(docs.select("doc_id", "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_group),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table of documents, each read back from Parquet."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
