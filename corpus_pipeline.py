"""Build a training corpus from a table of documents, stage by stage.

Each stage takes (spark, docs, base_dir), works on all documents that the stage before it left, and returns
the documents that go on. The result of a stage is written to the shared work folder and read again. The last
stage returns the encoded corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import byte_bpe, jaccard_join, language_id, mixing, suffix_dedup
from contrail.llm.tables import Stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents without a letter, whose language cannot be named."""
    model = language_id.fit_document_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], language_id.VOCABULARY))
    return language_id.with_known_language(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A document is known by its id and text, so different texts with one id are different documents. Rows that
    repeat both are one document, and stay or go together.
    """
    own = F.xxhash64("doc_id", "text")
    ids = docs.select(own.alias("document"), "doc_id")
    groups = jaccard_join.similar_documents(docs.select(own.alias("document"), "text"), key="document")
    first = ids.join(groups.distinct(), "document").groupBy("component_id").agg(F.min_by("document", F.struct("doc_id", "document")).alias("_document"))
    return docs.withColumn("_document", own).join(first.select("_document"), "_document", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document has; a document may end up empty."""
    # The other columns travel under names that clash with nothing.
    other = {c: f"_carried_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    named = docs.select("doc_id", "text", *(F.col(f"`{c}`").alias(name) for c, name in other.items()))
    cut = suffix_dedup.remove_repeated_passages(named, as_text=True, carry=tuple(other.values()))
    of = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast("long"), **{c: F.col(name) for c, name in other.items()}}
    return cut.select(*(of[c].alias(c) for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.take_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every text; returns doc_id, n_tokens, ids and digests of the ids and of the decoded text."""
    encoded = byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    return byte_bpe.with_digests(encoded).select("doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256")


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_by_source),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded corpus."""
    docs, before = spark.read.parquet(f"{base_dir}/documents.parquet"), None
    for name, stage in STAGES:
        after = Stored(stage(spark, docs, base_dir), f"corpus_{name}")
        if before is not None:
            before.drop()
        docs, before = after.df, after
    return docs
