"""Conversations from reply trees, formatted for training.

Messages that answer each other form trees. Joining each message with the one above it, then
each known stretch with the stretch above it, lists all paths from a root to a leaf in a number of
joins that grows with the logarithm of the depth. The paths with the best scores are
written as one text each, with marked turns and a record of the assistant's parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

HEAD, TAIL = "### ", " </turn>\n"
# Control strings inside a text, and how they are written there. The backslash comes first, so
# that no text can contain an escape by chance.
ESCAPES = [("\\", "\\s"), ("###", "\\h"), ("</turn>", "\\t")]
ROLE_ESCAPES = [*ESCAPES, (": ", "\\c")]


def escaped(text: Column, escapes: list[tuple[str, str]] = ESCAPES) -> Column:
    """The text without control strings."""
    for plain, code in escapes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """The original of an escaped text."""
    for plain, code in reversed(ROLE_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths: ``tree_id, leaf_id, message_id, above`` with a row per message.

    ``messages`` has ``tree_id, message_id, parent_id``; message ids are unique within a tree.
    ``above`` counts the steps up from the leaf. A message whose parent is null or missing is a
    root. Messages that answer each other in a circle have no root and no path. Messages with a null
    ``tree_id`` form one tree.
    """
    messages = messages.withColumn("tree_id", F.struct("tree_id"))  # joins match a null inside a struct
    nodes = messages.select("tree_id", "message_id")
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    up = (messages.select("tree_id", "message_id", "parent_id").join(parents, ["tree_id", "parent_id"])
          .select("tree_id", "message_id", F.col("parent_id").alias("top")).checkpoint())
    leaves = nodes.join(up.select("tree_id", F.col("top").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id",
                          F.lit(0).cast("long").alias("above"))
    ends, step, most = up, 1, messages.count()
    while step <= most and not up.isEmpty():
        paths = paths.unionByName(paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("top").alias("message_id"), (F.col("above") + step).alias("above"))).checkpoint()
        high = up.select("tree_id", F.col("message_id").alias("top"), F.col("top").alias("higher"))
        up = (up.join(high, ["tree_id", "top"])
              .select("tree_id", "message_id", F.col("higher").alias("top")).checkpoint())
        step *= 2
    rooted = (paths.join(ends.select("tree_id", "message_id"), ["tree_id", "message_id"], "left_anti")
              .select("tree_id", "leaf_id"))
    return (paths.join(rooted, ["tree_id", "leaf_id"], "left_semi")
            .select(F.col("tree_id.tree_id").alias("tree_id"), "leaf_id", "message_id", "above"))


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """The best branches of every reply tree, one formatted text each.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; other columns are
    ignored. Branches rank by the mean score of their messages (null: 0), then by the smaller leaf
    id, and the first ``branches`` of a tree are kept. Returns ``tree_id, leaf_id, branch`` (from
    1), ``formatted`` and ``mask``: where the texts of the role ``learn_from`` stand in it, as
    ``array<struct<start,length>>`` in characters from 0.

    A turn is written as ``### role: text </turn>`` and a line end. Control strings in roles and
    texts are escaped; :func:`parsed_turns` gives the originals back. Null roles and texts are empty.
    """
    whole = F.struct(
        F.col("above"), escaped(F.coalesce("role", F.lit("")), ROLE_ESCAPES).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"), F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("own"))
    paths = reply_paths(messages).withColumn("tree_id", F.struct("tree_id"))
    messages = messages.withColumn("tree_id", F.struct("tree_id"))
    scored = (paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
              .groupBy("tree_id", "leaf_id").agg(F.avg(F.coalesce(F.col("score").cast("double"), F.lit(0.0))).alias("score")))
    best = Window.partitionBy("tree_id").orderBy(F.col("score").desc(), "leaf_id")
    chosen = scored.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches).drop("score")
    turns = (paths.join(chosen, ["tree_id", "leaf_id"])
             .join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
             .groupBy("tree_id", "leaf_id", "branch").agg(F.reverse(F.array_sort(F.collect_list(whole))).alias("turns")))
    lead = lambda t: F.length(t["role"]) + len(HEAD) + 2
    start = F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("mask")),
                        lambda s, t: F.struct(
                            (s["at"] + lead(t) + F.length(t["text"]) + len(TAIL)).alias("at"),
                            F.when(t["own"], F.concat(s["mask"], F.array(F.struct(
                                (s["at"] + lead(t)).alias("start"), F.length(t["text"]).alias("length")))))
                            .otherwise(s["mask"]).alias("mask")))["mask"]
    written = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(HEAD), t["role"], F.lit(": "), t["text"], F.lit(TAIL))), "")
    return turns.select(F.col("tree_id.tree_id").alias("tree_id"), "leaf_id", "branch", written.alias("formatted"), start.alias("mask"))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role,text>>``, as they were."""
    parts = F.filter(F.split(formatted, TAIL), lambda x: x != "")
    colon = lambda x: F.instr(x, ": ")
    return F.transform(parts, lambda x: F.struct(
        unescaped(F.substring(x, F.lit(len(HEAD) + 1), colon(x) - len(HEAD) - 1)).alias("role"),
        unescaped(F.substring(x, colon(x) + 2, F.length(x))).alias("text")))


def masked_text(formatted: Column, mask: Column) -> Column:
    """What stands under the mask, as it was before formatting."""
    return F.array_join(F.transform(mask, lambda m: unescaped(F.substring(formatted, m["start"] + 1, m["length"]))), "")


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as reply trees with one branch.

    Each row answers the one before it by turn; rows with equal turns follow each other by role
    and text. Every row is kept, repeated ones too; rows with a null ``conv_id`` are one conversation.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "turn", "role", "text").withColumn("message_id", F.row_number().over(by_turn))
            .select(F.col("conv_id").alias("tree_id"), "message_id",
                    F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text",
                    F.lit(0.0).alias("score")))
