"""Chat formatting of reply trees.

A reply tree holds messages that name their parent.  Iterative self-joins follow
the parents to every root, doubling the distance each time; the branches of a
tree are ranked by the sum of their messages' scores, and the best ones become
conversations of the form ``<|role|>text</s><|role|>text</s>...``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.storage import stored

END = "</s>"
# Characters that control strings start or end with, and what stands for them inside texts.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("[", "&#91;"))


def escaped(text: F.Column) -> F.Column:
    """Text in which no control string can occur; ``unescaped`` gives it back."""
    for char, name in ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(name))
    return text


def unescaped(text: F.Column) -> F.Column:
    for char, name in reversed(ESCAPES):
        text = F.replace(text, F.lit(name), F.lit(char))
    return text


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths: tree_id, leaf_id, depth, role, text.

    ``messages`` has tree_id, node_id, parent_id, role, text and score.  Paths
    are ranked by total score, ties by the smaller leaf id.  A parent that does
    not exist makes its child a root; messages on a cycle have no root and are
    left out; of rows that repeat a node id, the first by (role, text) counts.  A null
    tree id is a tree of its own; null scores count zero.
    """
    node = F.struct("tree_id", "node_id")
    repeated = Window.partitionBy("tree_id", "node_id").orderBy("role", "text", "parent_id", "score")
    rows = (messages.select("tree_id", "node_id", "parent_id", "role", "text", F.coalesce("score", F.lit(0)).cast("double").alias("score"))
            .withColumn("row", F.row_number().over(repeated)).where("row = 1").drop("row"))
    rows = stored(rows.withColumn("node", node), "messages")
    known = rows.select(F.col("node").alias("up"))
    links = rows.select("node", F.struct("tree_id", F.col("parent_id").alias("node_id")).alias("up"), "score")
    first = stored(links.join(known, "up", "left_semi").select("node", "up", "score")
                   .unionByName(links.join(known, "up", "left_anti")
                                .select("node", F.lit(None).cast(links.schema["up"].dataType).alias("up"), "score")), "links")
    # Only messages that have not reached their root take part in the next round.
    finished, jumps = first.where("up IS NULL"), [first.where("up IS NOT NULL")]
    open_nodes = jumps[0].count()
    while open_nodes:
        onward = (finished.unionByName(jumps[-1])
                  .select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more")))
        step = stored(jumps[-1].join(onward, "up")
                      .select("node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score")), "links")
        finished = finished.unionByName(step.where("up IS NULL"))
        jumps.append(step.where("up IS NOT NULL"))
        left = jumps[-1].count()
        if left == open_nodes:  # only cycles are left
            break
        open_nodes = left

    parents = jumps[0].select(F.col("up").alias("node"))
    best = Window.partitionBy("node.tree_id").orderBy(F.desc("score"), "node.node_id")
    leaves = (finished.join(parents, "node", "left_anti")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
              .select(F.col("node").alias("leaf"), "node", F.lit(0).alias("height")))
    path = stored(leaves, "paths")
    for k, jump in enumerate(jumps[:-1]):
        higher = (path.join(jump.select("node", "up"), "node")
                  .select("leaf", F.col("up").alias("node"), (F.col("height") + 2 ** k).alias("height")))
        path = path.unionByName(stored(higher, "paths"))
    # Depths come before the join, so that texts are not sorted for them.
    depth = F.row_number().over(Window.partitionBy("leaf").orderBy(F.desc("height"))) - 1
    placed = path.select("node", F.col("leaf.node_id").alias("leaf_id"), depth.alias("depth"))
    return placed.join(rows, "node").select("tree_id", "leaf_id", "depth", "role", "text")


def format_chats(messages: DataFrame, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """One conversation per chosen branch: tree_id, leaf_id, formatted, loss_spans.

    ``loss_spans`` are the (start, length) ranges of ``formatted``, in code
    points, that hold the texts of ``learn_role``, in order; only they count for
    the training loss.  Null roles and texts are empty.
    """
    head = F.concat(F.lit("<|"), escaped(F.coalesce("role", F.lit(""))), F.lit("|>"))
    text = escaped(F.coalesce("text", F.lit("")))
    earlier = Window.partitionBy("tree_id", "leaf_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = (best_branches(messages, branches)
             .withColumn("learned", F.coalesce(F.col("role") == learn_role, F.lit(False)))
             .select("tree_id", "leaf_id", "depth", "learned", head.alias("head"), text.alias("text"))
             .withColumn("piece", F.concat("head", "text", F.lit(END)))
             .withColumn("start", F.coalesce(F.sum(F.char_length("piece")).over(earlier), F.lit(0)) + F.char_length("head"))
             .withColumn("span", F.when(F.col("learned"), F.struct(F.col("start").cast("int").alias("start"),
                                                                  F.char_length("text").alias("length")))))
    return (turns.groupBy("tree_id", "leaf_id")
            .agg(F.array_sort(F.collect_list(F.struct("depth", "piece", "span"))).alias("turns"))
            .select("tree_id", "leaf_id", F.concat_ws("", "turns.piece").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Conversations stored turn by turn as reply trees with one branch.

    Rows follow ``turn``; rows that share a turn all stay, ordered by (role, text).
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.withColumn("node_id", F.row_number().over(order))
            .select(F.col("conv_id").alias("tree_id"), "node_id", (F.col("node_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and digest what its formatted form says.

    conv_id, n_turns, turns_sha256 (role and text of every turn, a line feed after each),
    loss_chars and loss_sha256 (all text under the loss mask) and formatted_chars, all
    read back from the formatted conversation.
    """
    turns = F.transform(F.filter(F.split("formatted", END), lambda t: t != ""), lambda t: F.split(t, "\\|>", 2))
    told = F.transform(turns, lambda t: F.concat(
        unescaped(F.substring(t[0], 3, 2 ** 31 - 1)), F.lit("\n"), unescaped(t[1]), F.lit("\n")))
    learned = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return (format_chats(linear_messages(conversations))
            .withColumn("told", told).withColumn("learned", F.concat_ws("", learned))
            .select(F.col("tree_id").alias("conv_id"), F.size("told").cast("long").alias("n_turns"),
                    F.sha2(F.concat_ws("", "told").cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
