"""From raw documents to packed training sequences.

Stages, in order: documents of low quality go; of equal texts one stays; of near copies one
stays; sources are mixed to target weights; the mix is tokenized and packed. Each stage is a
function ``(spark, docs, data_dir)``; its result is written as Parquet and read again as the
next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import exact_index, mixing, near_copies, packing, quality_votes
from ratewise.llm.queries import QUALITY_THRESHOLD
from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize, materialize_counted, scratch_folder


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps what a model that learnt from the labelled documents does not reject."""
    model = quality_votes.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "quality")
    return docs.where(quality_votes.quality(model, docs) >= QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_index.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near copies."""
    classes = near_copies.near_copies(docs).where("id <> class_id").select(F.col("id").alias("doc_id"))
    copies, count = materialize_counted(classes, scratch_folder(spark, "near-copies-dropped"))
    return docs.join(broadcast_if_small(copies, rows=count), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
