"""Corpus operators applied to the tables of a data folder.

Every function takes the session and the folder and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrace.llm import (
    byte_quality,
    line_dedup,
    minhash,
    multi_index,
    prefix_tokenizer,
    simhash,
    source_mixing,
    toxic_spans,
    whitening,
)
from pooltrace.llm.common import small_batches
from pooltrace.sources.tables import load

TOKENIZER_FILE = "piece_bpe_32k.model"
SIMHASH_SHINGLE_WORDS = 3
MINHASH_SHINGLE_WORDS, MINHASH_PERCENT = 5, 85
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
NEIGHBOURS = 5
QUERY_EVERY = 50
COMPONENTS = 32
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)
MIX = {"weights": (5, 2, 1), "share": 1.5, "max_copies": 2}


def tokenizer_model(folder: str | None = None) -> bytes:
    """The tokenizer's model, by default from the folder that TOKENIZER_DIR names."""
    return prefix_tokenizer.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    cleaned = line_dedup.without_repeated_passages(load(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc.doc_id", "text", "removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a byte network that never saw the held-out labels."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = _held_out(4, 2)
    network = byte_quality.trained_network(docs, labels, "quality", ~held_out)
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        byte_quality.quality_score(F.col("text"), network).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its toxic spans, by a tagger that never saw the held-out labels."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = _held_out(5, 0)
    tagger = toxic_spans.trained_tagger(docs, labels, "toxic", ~held_out)
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxic_spans.toxicity(F.col("text"), tagger).alias("toxicity"),
    )
    return scored.select(
        "doc_id",
        "held_out",
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxicity.spans",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, found through a multi-index."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0).withColumnRenamed("vec_id", "query_id")
    return multi_index.nearest(vectors, queries, NEIGHBOURS)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    small_batches(spark)
    model = tokenizer_model()
    docs = load(spark, data_dir, "documents")
    tokens = docs.select("doc_id", prefix_tokenizer.encoded(F.col("text"), model).alias("tokens"))
    return tokens.select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(prefix_tokenizer.decoded(F.col("tokens"), model), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(load(spark, data_dir, "documents"), SIMHASH_SHINGLE_WORDS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by the similarity of its shingles, and whether it stays."""
    docs = load(spark, data_dir, "documents")
    groups = minhash.near_duplicate_groups(docs, MINHASH_SHINGLE_WORDS, MINHASH_PERCENT)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    mixed = source_mixing.mix(load(spark, data_dir, "documents"), F.struct("doc_id"), **MIX)
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of every vector, one row for each of the main components.

    Entries are first turned into whole numbers, so that sums are exact.
    Vectors that are null or hold a null or non-finite entry take no part.
    """
    vectors = load(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.filter(~broken).withColumn("vector", F.transform("vector", lambda x: F.floor(64 * x) + 1_000_000))
    found = whitening.main_components(whole, COMPONENTS)
    if found is None:
        return spark.createDataFrame([], WHITENED)
    explained = F.array(*[F.lit(float(v / found.total_variance)) for v in found.variances]).cast("array<double>")
    rows = whole.select(
        "vec_id",
        whitening.deviation(F.col("vector"), found).alias("deviation"),
        F.posexplode(whitening.whitened(F.col("vector"), found)).alias("place", "whitened"),
    )
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
