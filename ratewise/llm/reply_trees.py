"""Reply trees as training conversations, one per root-to-leaf path.

Messages name their parent. Paths are found with self-joins that double their reach: after
k joins every message knows its ancestor 2**k levels up, so the deepest thread of n messages
takes log2(n) joins. Branches of a tree are ranked by the mean score of their messages, and
each chosen branch is formatted with the chat template, with a loss mask over the texts of
the assistant.

Defined results: a null text or role is empty; a missing score counts as 0 and equal
branches rank by leaf; a message whose parent is missing starts a tree of its own branch;
messages below a cycle of parents have no root and are left out; of rows that repeat a
message id the first by parent, role and text counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.chat_template import END, escape, turn_head
from ratewise.session import materialize_counted, scratch_folder

MESSAGE_COLUMNS = ["tree", "message", "parent", "role", "text", "score"]


def thread_messages(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Plain conversations as trees without branches: each turn replies to the one before.

    Turns without a number come last; equal numbers are ordered by role and text.
    """
    order = Window.partitionBy("tree").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    place = F.row_number().over(order).cast("long")
    named = turns.select(
        F.col(conversation).alias("tree"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    return named.withColumn("message", place).select(
        "tree",
        "message",
        F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def branches(messages: DataFrame, folder: str) -> DataFrame:
    """Every ``tree, leaf, message, above``: the messages of each path from its leaf up,
    ``above`` counting the steps. ``messages`` has one row per message."""
    links = messages.where("parent IS NOT NULL").select("tree", "message", F.col("parent").alias("up"))
    links, count = materialize_counted(links, f"{folder}/up-0")
    leaves = messages.select("tree", "message").join(
        links.select("tree", F.col("up").alias("message")), ["tree", "message"], "left_anti"
    )
    jumps, longest = [], count
    while count:
        jumps.append(links)
        if 2 ** (len(jumps) - 1) > longest:
            # Only messages below a cycle still have an ancestor this far up.
            leaves = leaves.join(links, ["tree", "message"], "left_anti")
            break
        further = links.select("tree", F.col("message").alias("up"), F.col("up").alias("further"))
        links, count = materialize_counted(
            links.join(further, ["tree", "up"]).select("tree", "message", F.col("further").alias("up")),
            f"{folder}/up-{len(jumps)}",
        )
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above"))
    # Longest jumps first: a short path then stays one row until the last few joins.
    for k, jump in reversed(list(enumerate(jumps))):
        here = F.struct("message", "above")
        there = F.struct(F.col("up").alias("message"), (F.col("above") + 2**k).alias("above"))
        paths = (
            paths.join(jump, ["tree", "message"], "left")
            .select("tree", "leaf", F.explode(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("at"))
            .select("tree", "leaf", "at.*")
        )
    return paths


def conversations(messages: DataFrame, best: int | None = None, assistant: str = "assistant") -> DataFrame:
    """One row per chosen branch: ``tree, leaf, branch_rank, score, turns, formatted, loss_spans``.

    ``best`` keeps that many branches of each tree; None keeps all. ``loss_spans`` holds
    ``start, length`` in characters of ``formatted``.
    """
    folder = scratch_folder(messages.sparkSession, "reply-trees")
    first = F.min(F.struct("parent", "role", "text", "score")).alias("m")
    messages, _ = materialize_counted(
        messages.groupBy("tree", "message")
        .agg(first)
        .select("tree", "message", "m.parent", *[F.coalesce(f"m.{c}", F.lit("")).alias(c) for c in ("role", "text")],
                F.coalesce("m.score", F.lit(0.0)).alias("score")),
        f"{folder}/messages",
    )
    paths, _ = materialize_counted(branches(messages, folder), f"{folder}/paths")

    scored = (
        paths.join(messages.select("tree", "message", "score"), ["tree", "message"])
        .groupBy("tree", "leaf")
        .agg(F.avg("score").alias("branch_score"))
    )
    by_score = Window.partitionBy("tree").orderBy(F.desc("branch_score"), "leaf")
    ranked = scored.withColumn("branch_rank", F.row_number().over(by_score))
    if best is not None:
        ranked = ranked.where(F.col("branch_rank") <= best)

    written = messages.select(
        "tree", "message", "role", turn_head(F.col("role")).alias("head"), escape(F.col("text")).alias("body")
    )
    path = Window.partitionBy("tree", "leaf").orderBy(F.desc("above"))
    whole = F.length("head") + F.length("body") + len(END)
    before = F.sum(whole.cast("long")).over(path) - whole
    span = F.struct((before + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))
    piece = F.struct(
        (-F.col("above")).alias("place"),
        F.concat("head", "body", F.lit(END)).alias("turn"),
        F.when(F.col("role") == assistant, span).alias("span"),
    )
    formatted = (
        paths.join(written, ["tree", "message"])
        .select("tree", "leaf", piece.alias("piece"))
        .groupBy("tree", "leaf")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    )
    return ranked.join(formatted, ["tree", "leaf"]).select(
        "tree",
        "leaf",
        "branch_rank",
        F.col("branch_score").alias("score"),
        F.size("pieces").cast("long").alias("turns"),
        F.array_join("pieces.turn", "").alias("formatted"),
        F.filter("pieces.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )
