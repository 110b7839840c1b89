"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of the
source tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import exact_dedup, language_id, mixing, near_dedup, packing, queries
from feedwright.operators.checkpoints import ensure_checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language cannot be told."""
    model = language_id.fit_language_model(docs)
    told = language_id.identify_language(docs, model, language="_language", score="_score", rejected="_rejected")
    return told.filter(~F.col("_rejected")).select(*docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_duplicates(docs, F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of nearly equal documents."""
    return near_dedup.drop_near_duplicates(docs, width=5, percent=80).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose nine tenths of the tokens, each document at most once, by the mix's weights."""
    chosen = mixing.mix_sources(queries.with_domain(docs), queries.MIX_LEVELS, queries.MIX_WEIGHTS, share=0.9, epochs=1)
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_json())


STAGES = [("language", known_language), ("exact duplicates", exact_copies), ("near duplicates", near_copies),
          ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is written to the shared folder and read back."""
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
