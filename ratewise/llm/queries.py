"""The corpus operators applied to whole tables, each a function ``(spark, data_dir)``.

Every function reads the table it is meant for under ``data_dir``, runs its operator with
production parameters and derives compact columns (ids, counts, digests) from what the
operator returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ratewise.llm import quality_votes as voting
from ratewise.llm import bpe_codec, chat_template, exact_index, mixing, near_copies as near, packing, product_search
from ratewise.llm import repeated_strings as repeats, reply_trees, token_alignment
from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize_counted, scratch_folder

# Documents scored below this are rejected.
QUALITY_THRESHOLD = 0.3


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return exact_index.exact_groups(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its size, its source's target and the words the mix takes of it."""
    return mixing.copies_taken(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text itself.

    ``turns`` has ``conv_id, turn, role, text``. Roles and texts are read back from the
    formatted text, trained texts from under its loss mask.
    """
    formatted = reply_trees.conversations(reply_trees.thread_messages(turns, "conv_id", "turn", "role", "text"))
    read = formatted.select(
        F.col("tree").alias("conv_id"),
        chat_template.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat_template.read_spans(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    tokenizer = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer, with_ids=False).drop("ids")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding by inner product of whole numbers."""
    raw = _table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = raw.where(F.col("v").isNotNull() & finite).select(
        F.col("vec_id").alias("id"), F.transform("v", lambda x: F.floor(x * 256)).alias("vector")
    )
    found = product_search.top_products(vectors, vectors.where(F.col("id") % 50 == 0), k=5)
    return found.withColumnRenamed("id", "vec_id")


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document as a model sees it that learnt from four fifths of the
    labels; ``held_out`` marks the other fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = voting.train(docs, _table(spark, data_dir, "labels").where(~held_out), "quality")
    return docs.select("doc_id", held_out.alias("held_out"), voting.quality(model, docs).alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document and how many documents it is linked with."""
    return near.near_copies(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    docs = _table(spark, data_dir, "documents")
    left = repeats.remove_spans(docs, repeats.repeated_spans(docs))
    return left.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("begin").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer overlap in every document,
    and how usual these overlaps are in the corpus."""
    aligned = token_alignment.aligned(
        _table(spark, data_dir, "documents"),
        _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir),
        _tokenizer("piece_bpe_32k.model", tokenizer_dir),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.compare(aligned.withColumn("groups", digest)).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"),
    )


def encoded_texts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that these decode to."""
    tokenizer = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    return bpe_codec.coded(_table(spark, data_dir, "documents"), tokenizer).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
