"""Prepare a corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes the session, the documents left by the stage before it and
the data folder, and returns a DataFrame.  All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrace.llm import byte_quality, jobs, line_dedup, prefix_tokenizer, simhash, source_mixing
from pooltrace.llm.common import small_batches, stored
from pooltrace.sources.tables import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the byte network takes for junk.

    It learns from the labelled documents among ``docs``; without labels of
    both classes every document stays.
    """
    network = byte_quality.trained_network(docs, load(spark, sf_dir, "labels"), "quality", F.lit(True))
    if network is None:
        return docs
    return docs.filter(byte_quality.quality_score(F.col("text"), network) >= jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, jobs.SIMHASH_SHINGLE_WORDS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines out of documents that an earlier document already has."""
    cleaned = line_dedup.without_repeated_passages(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask."""
    mixed = source_mixing.mix(docs, F.struct("*"), **jobs.MIX)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, tokens, decoded_sha256`` of every document of the mix.

    ``tokens`` holds packed ids, and the digest is that of the text they decode to.
    """
    small_batches(spark)
    model = jobs.tokenizer_model()
    tokens = docs.select("doc_id", prefix_tokenizer.encoded(F.col("text"), model).alias("tokens"))
    return tokens.select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        "tokens",
        F.sha2(prefix_tokenizer.decoded(F.col("tokens"), model), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing what each one returns."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
