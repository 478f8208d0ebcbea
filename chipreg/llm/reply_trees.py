"""Formats trees of replies as conversations: one root-to-leaf path, one text.

Everything is DataFrame work. Ancestors are found by doubling: each self-join
lets a message look twice as far up, so a thread of a thousand replies takes
ten joins. Only ids take part in them; texts join once, at the end.

The format of a turn is ``### role: text</turn>`` and a line feed. A backslash
inside a role or text hides the character after it, so no text can contain the
marks, and dropping those backslashes gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipreg.llm.shared import saved

START, END = "### ", "</turn>\n"


def escape(text: Column) -> Column:
    """Hides backslashes, turn ends, and each # after another."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>")), "(?<=#)#", r"\\#")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def root_paths(messages: DataFrame) -> DataFrame:
    """Every message on the way from each leaf to its root.

    ``messages`` has ``tree_id``, ``message_id`` and ``parent_id`` (null, or an id
    that the tree lacks: a root). The result has ``tree_id``, ``leaf_id``,
    ``message_id`` and ``up``, the message's distance from the leaf. Messages
    in a circle of replies have no root and are left out.
    """
    ids = messages.select("tree_id", "message_id", "parent_id").distinct()
    known = ids.select("tree_id", F.col("message_id").alias("parent_id"))
    links = saved(ids.join(known, ["tree_id", "parent_id"]).select("tree_id", "message_id", "parent_id"))
    parents = links.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = ids.select("tree_id", "message_id").distinct().join(parents, ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("up"))
    jump, step = links, 1
    while True:
        above = jump.select("tree_id", "message_id", F.col("parent_id").alias("_above"))
        further = paths.join(above, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("_above").alias("message_id"), (F.col("up") + step).alias("up")
        )
        more = saved(further)
        if more.isEmpty():
            return paths
        paths = saved(paths.unionByName(more))
        far = jump.select("tree_id", F.col("message_id").alias("parent_id"), F.col("parent_id").alias("_above"))
        jump = saved(jump.join(far, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("_above").alias("parent_id")))
        step *= 2


def best_conversations(messages: DataFrame, branches: int | None = 1, learn_from: str = "assistant") -> DataFrame:
    """Formats the ``branches`` best root-to-leaf paths of each tree; None formats all.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``. A path's score is the mean of its messages' scores, a null counting
    as 0; ties go to the smaller leaf. Null roles and texts are empty. Message ids
    are unique in a tree.

    The result has ``tree_id``, ``leaf_id``, ``branch`` (rank from 1), ``formatted``
    and ``loss_spans``: start and length, in characters of ``formatted``, of each
    text with the role ``learn_from``.
    """
    paths = root_paths(messages)
    scores = messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    ranked = (
        paths.join(scores, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))
        .withColumn("branch", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")))
    )
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)
    # A role ends at the first colon and space, so its own are parted.
    role = F.replace(escape(F.col("role")), F.lit(": "), F.lit(":\\ "))
    turns = (
        paths.join(ranked.select("tree_id", "leaf_id", "branch"), ["tree_id", "leaf_id"])
        .join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
        .select("tree_id", "leaf_id", "branch", "up", (F.col("role") == learn_from).alias("learn"),
                F.concat(F.lit(START), role, F.lit(": ")).alias("head"), escape(F.col("text")).alias("body"))
    )
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct((-F.col("up")).alias("place"), F.concat("head", "body", F.lit(END)).alias("text"), "start",
                    F.length("body").cast("long").alias("length"), F.coalesce("learn", F.lit(False)).alias("learn"))
    return (
        turns.groupBy("tree_id", "leaf_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("tree_id", "leaf_id", "branch", F.array_join("turns.text", "").alias("formatted"),
                F.transform(F.filter("turns", lambda t: t.learn), lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss_spans"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, END)
    colon = lambda p: F.instr(p, ": ")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(unescape(F.substring(p, F.lit(len(START) + 1), colon(p) - len(START) - 1)).alias("role"),
                           unescape(F.substring(p, colon(p) + 2, F.length(p))).alias("text")),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations: each row answers the one before it.

    Rows are ordered by ``turn``, null last; ties by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return (
        conversations.withColumn("message_id", F.row_number().over(order).cast("long"))
        .select(F.col("conv_id").alias("tree_id"), "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                "role", "text", F.lit(0.0).alias("score"))
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and describes what can be read back from the result.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask.
    """
    done = best_conversations(saved(thread_messages(conversations)))
    turns, loss = read_turns(F.col("formatted")), loss_text(F.col("formatted"), F.col("loss_spans"))
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    return (
        done.withColumn("turns", turns).withColumn("loss", loss)
        .select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(F.transform("turns", line), "").cast("binary"), 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))
    )
