"""Jobs that apply the operators of this package to the tables of a corpus.

Each takes a session and the folder of the tables and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm import (
    collocations,
    filter_audit,
    fingerprints,
    licenses,
    neighbours,
    packing,
    quality,
    redirects,
    secrets,
    similarity,
    toxicity,
    unigram,
)
from recsmith.sources.tables import read_table


def _held_out(doc_id: F.Column) -> F.Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    weights = toxicity.train(docs.where(~_held_out(F.col("doc_id"))), labels.where(~_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "random")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id",
        *(number(kind) for kind in secrets.KINDS),
        F.sha2(secrets.span_text(base).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.col("found")).alias("spans"),
    )


def group_similar(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return similarity.similar_groups(docs, similarity.JoinSettings(words=3, percent=90))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, root, "documents").select("doc_id", "text"))


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    pieces = unigram.encoded(read_table(spark, root, "documents"))
    return pieces.select("doc_id", F.size("ids").alias("n_ids"), "ids", "exact")


def count_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number of pieces of every document."""
    return read_table(spark, root, "documents").select("doc_id", unigram.piece_count(F.col("text")).alias("n_pieces"))


#: Hosts, with their subdomains, and beginnings of paths.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by URL_RULES and its aliases' verdicts."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return redirects.judge(read_table(spark, root, "pages").select("page_id", "url", "html"), rules)


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a document that is a licence notice."""
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    return licenses.scan(read_table(spark, root, "documents").select("doc_id", "text"), templates)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, beside those of half-replaced copies."""
    return fingerprints.fingerprint_edits(read_table(spark, root, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    best = collocations.collocations(read_table(spark, root, "documents").select("text", "lang"))
    return best.withColumn("rank", F.col("rank").cast("long"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document, and whether it is worth keeping: not too short,
    not mostly repetition, and good by the rules' votes."""
    judged = quality.judge(read_table(spark, root, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "good")


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What each filter removes at its place in every order, by language."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return filter_audit.audit(docs, read_table(spark, root, "labels").select("doc_id", "quality", "toxic"))
