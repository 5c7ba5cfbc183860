"""Formats reply trees as training conversations.

Messages point at the message they answer. Self-joins that double their reach
each time (1, 2, 4, ... answers up) sum the scores of every root-to-leaf path;
the best-scored paths of each conversation are listed by following the same
jumps back from their leaves, and each becomes one formatted conversation with
the spans of assistant text that the training loss covers.

A turn is written ``<|start|>role<|says|>text<|end|>``. Control strings that
occur inside a role or text, of this template or of other common ones, get an
``&`` after their first character (and one more if they have some already), so
they lose their meaning to a tokenizer and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cograph.sources.tables import read_table
from cograph.storage import materialize

START, SAYS, END = "<|start|>", "<|says|>", "<|end|>"
# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(\||/?s>|/?INST\]|</?SYS>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(&*){_REST}", "$1&$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])&(&*){_REST}", "$1$2$3")


def ranked_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The ``paths`` best root-to-leaf paths of each conversation, one row per message on them.

    ``messages`` has ``conv``, ``node``, ``parent`` (null at a root) and
    ``score``, one row per (conv, node). A path's score is the sum over its
    messages (null counts 0); equal scores rank by leaf. A parent that is not
    in the table is as good as none. Messages whose parents run in a circle
    have no root and are on no path.

    Returns ``conv, leaf, rank, node, up``: ``up`` is the distance to the leaf.
    """
    level = materialize(messages.select("conv", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("total")))
    rounds = level.count().bit_length() + 1
    jumps = []
    for _ in range(rounds):
        jumps.append(level.select("conv", F.col("node").alias("_from"), F.col("parent").alias("_to")))
        above = level.select("conv", F.col("node").alias("parent"), F.col("parent").alias("_next"), F.col("total").alias("_more"))
        # Messages that have reached their root are carried over without a join.
        level = materialize(
            level.where("parent is not null").join(above, ["conv", "parent"], "left")
            .select("conv", "node", F.col("_next").alias("parent"), (F.col("total") + F.coalesce("_more", F.lit(0.0))).alias("total"))
            .unionAll(level.where("parent is null").select("conv", "node", "parent", "total"))
        )
        if level.where("parent is not null").isEmpty():
            break
    answered = jumps[0].where("_to is not null").select("conv", F.col("_to").alias("node"))
    leaves = level.where("parent is null").join(answered, ["conv", "node"], "left_anti")
    best = Window.partitionBy("conv").orderBy(F.desc("total"), "node")
    members = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= paths).select(
        "conv", F.col("node").alias("leaf"), "rank", "node", F.lit(0).cast("long").alias("up"))
    for k, jump in reversed(list(enumerate(jumps))):
        # Every message found so far leads to one that lies 2^k answers further up.
        # The longest jumps come first, while there are only the leaves to join.
        members = (
            members.join(jump.where("_to is not null").withColumnRenamed("_from", "node"), ["conv", "node"], "left")
            .select("conv", "leaf", "rank", F.explode(F.array(
                F.struct("node", "up"), F.struct(F.col("_to").alias("node"), (F.col("up") + (1 << k)).alias("up")))).alias("_m"))
            .select("conv", "leaf", "rank", "_m.node", "_m.up").where("node is not null")
        )
    return members


def format_conversations(messages: DataFrame, *, conversation: str, node: str, parent: str, role: str, text: str,
                         score: str, paths: int = 1) -> DataFrame:
    """Format the ``paths`` best-scored reply paths of each conversation.

    Returns ``conversation, path_rank, formatted, loss_spans``: ``loss_spans``
    lists start (0-based) and length, in characters of ``formatted``, of each
    assistant text. Null roles and texts are written as empty. Of rows that
    repeat a node one is used (the smallest by parent, role, text, score); rows
    without a conversation or node id belong to no tree. An empty table gives an
    empty result, and other columns are ignored.
    """
    named = messages.select(
        F.col(conversation).alias("conv"), F.col(node).alias("node"),
        F.struct(F.col(parent).alias("parent"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                 F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(score).cast("double").alias("score")).alias("_m"),
    ).where("conv is not null and node is not null")
    kept = materialize(named.groupBy("conv", "node").agg(F.min("_m").alias("_m")).select("conv", "node", "_m.*"))
    role_text, body = escaped(F.col("role")), escaped(F.col("text"))
    turns = (
        ranked_paths(kept, paths).join(kept.select("conv", "node", "role", "text"), ["conv", "node"])
        .withColumns({"_head": F.concat(F.lit(START), role_text, F.lit(SAYS)), "_body": body})
        .withColumn("_chars", F.length("_head") + F.length("_body") + len(END))
    )
    before = Window.partitionBy("conv", "leaf", "rank").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("_at", F.coalesce(F.sum("_chars").over(before), F.lit(0)) + F.length("_head"))
    listed = placed.groupBy("conv", "leaf", "rank").agg(F.array_sort(F.collect_list(F.struct(
        "_at", F.length("_body").cast("long").alias("length"), (F.col("role") == "assistant").alias("learned"),
        F.concat("_head", "_body", F.lit(END)).alias("turn")))).alias("_turns"))
    return listed.select(
        F.col("conv").alias("conversation"), F.col("rank").alias("path_rank"),
        F.array_join("_turns.turn", "").alias("formatted"),
        F.transform(F.filter("_turns", lambda t: t.learned),
                    lambda t: F.struct(t["_at"].alias("start"), t.length.alias("length"))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), control strings restored."""
    pieces = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescaped(F.substring_index(F.substr(p, F.lit(len(START) + 1)), SAYS, 1)).alias("role"),
        unescaped(F.substring_index(p, SAYS, -1)).alias("text")))


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order, control strings restored."""
    return F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, (s.start + 1).cast("int"), s.length.cast("int"))))


def as_reply_chain(turns: DataFrame) -> DataFrame:
    """Plain conversations as trees without branches: each turn answers the one before it.

    Turns are taken in order of ``turn``, those that share a number by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(order))
    return numbered.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(1.0)})


def format_chat_table(turns: DataFrame) -> DataFrame:
    """Format a table of plain conversations and report, from the formatted text, what it holds.

    Per conversation: the number of turns and a digest of them, the length and
    digest of the text the loss covers, and the length of the formatted text.
    """
    formatted = format_conversations(as_reply_chain(turns), conversation="conv_id", node="node", parent="parent",
                                     role="role", text="text", score="score")
    read = formatted.withColumns({
        "_turns": read_turns(F.col("formatted")),
        "_learned": F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), ""),
    })
    digest = F.array_join(F.transform("_turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(digest, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversations_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored conversation, formatted for training."""
    return format_chat_table(read_table(spark, tables_dir, "conversations"))
