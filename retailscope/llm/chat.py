"""Conversations from reply trees, formatted as chat training text with a loss mask.

Messages form trees through their ``parent``. Path doubling (self-joins, each
over links twice as long) sums every branch's score from leaf to root, the
branches of a tree are ranked, and the same links then list the messages of
each chosen branch, so a thread of depth d takes about log2(d) joins.

A formatted turn is ``<|turn|>role<|text|>text<|end|>``. Control strings inside
roles and texts are escaped with character entities and can be restored. All
work is done by Spark's own expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailscope.llm.components import written

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that chat templates treat as control, and what replaces their first
# character; the ampersand comes first because entities start with it.
CONTROLS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Make every control string in ``text`` harmless, reversibly."""
    text = F.replace(text, F.lit("&"), F.lit(ENTITIES["&"]))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(ENTITIES[c[0]] + c[1:])), CONTROLS, text)


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return reduce(lambda t, c: F.replace(t, F.lit(ENTITIES[c]), F.lit(c)), ("[", "<", "&"), text)


def thread_links(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``):
    each turn answers the one before it. Turns of equal number follow role and
    text; a null turn comes first. A turn's score is its text's length."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text",
                        F.length("text").cast("double").alias("score")) \
        .withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))


def branches(spark: SparkSession, messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Messages of the ``per_tree`` best root-to-leaf branches of every tree (all if None).

    ``messages``: ``tree``, ``node`` (unique in its tree), ``parent`` (null or
    unknown for a root) and ``score`` (null counts 0). Branches rank by summed
    score, then by the least leaf. Result: ``tree``, ``leaf``, ``rank``, ``node``
    and ``height`` (0 at the leaf). Messages whose parents form a loop have no
    root and are on no branch.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("tree", F.col("node").alias("parent"))
    linked = nodes.join(parents, ["tree", "parent"], "left_semi")
    # hops: from a node to its ancestor 2^k steps up, and the score of the steps below it.
    hops = [written(spark, linked.select("tree", "node", F.col("parent").alias("up"), "score"), "hops")]
    n_links = hops[0].count()
    total = nodes.join(linked.select("tree", "node"), ["tree", "node"], "left_anti") \
        .select("tree", "node", "score")  # roots; grows downwards to all nodes
    count = n_links
    while count and 2 ** (len(hops) - 1) <= n_links:
        last = hops[-1]
        above = last.select("tree", F.col("node").alias("up"), F.col("up").alias("top"), F.col("score").alias("more"))
        joined = last.join(above, ["tree", "up"])
        hops.append(written(spark, joined.select("tree", "node", F.col("top").alias("up"),
                                                 (F.col("score") + F.col("more")).alias("score")), "hops"))
        count = hops[-1].count()
    for hop in reversed(hops):
        reached = hop.join(total.select("tree", F.col("node").alias("up"), F.col("score").alias("above")),
                           ["tree", "up"])
        total = written(spark, total.unionByName(
            reached.select("tree", "node", (F.col("score") + F.col("above")).alias("score"))), "scores")
    leaves = total.join(linked.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "node"))
    ranked = leaves.withColumn("rank", rank)
    if per_tree is not None:
        ranked = ranked.where(F.col("rank") <= per_tree)
    path = written(spark, ranked.select("tree", F.col("node").alias("leaf"), "rank", "node",
                                        F.lit(0).cast("long").alias("height")), "branches")
    for k, hop in enumerate(hops):
        up = path.join(hop.select("tree", "node", "up"), ["tree", "node"]) \
            .select("tree", "leaf", "rank", F.col("up").alias("node"), (F.col("height") + 2 ** k).alias("height"))
        path = written(spark, path.unionByName(up), "branches")
    return path


def format_branches(messages: DataFrame, path: DataFrame, loss_role: str = LOSS_ROLE) -> DataFrame:
    """One row per branch: ``tree``, ``leaf``, ``rank``, ``formatted`` and
    ``loss_spans``, the code points [start, end) that training predicts: the
    texts of ``loss_role``. Null roles and texts are empty."""
    role, text = (escape(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in ("role", "text"))
    turns = path.join(messages.select("tree", "node", role.alias("role"), text.alias("text")), ["tree", "node"]) \
        .withColumn("lead", F.concat(F.lit(TURN), "role", F.lit(TEXT))) \
        .withColumn("size", F.length("lead") + F.length("text") + len(END))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("height"))
    start = F.sum("size").over(before) - F.length("text") - len(END)
    turns = turns.select("tree", "leaf", "rank", (-F.col("height")).alias("at"), start.alias("start"),
                         (start + F.length("text")).alias("end"), (F.col("role") == loss_role).alias("loss"),
                         F.concat("lead", "text", F.lit(END)).alias("turn"))
    ordered = F.array_sort(F.collect_list(F.struct("at", "start", "end", "loss", "turn")))
    return turns.groupBy("tree", "leaf", "rank").agg(ordered.alias("turns")).select(
        "tree", "leaf", "rank", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["loss"]),
                    lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation as structs of unescaped role and text."""
    quoted = lambda s: s.replace("|", r"\|")
    parts = F.filter(F.split(formatted, quoted(TURN)), lambda p, i: i > 0)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    under = F.transform(spans, lambda s: F.substring(formatted, s["start"].cast("int") + 1,
                                                     (s["end"] - s["start"]).cast("int")))
    return F.array_join(F.transform(under, unescape), "")


def format_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Plain conversations formatted whole: ``conv_id``, ``formatted``, ``loss_spans``.
    Turns with a null ``conv_id`` are one conversation."""
    # A null meets no other in a join; a struct that holds one does.
    messages = written(spark, thread_links(turns).withColumn("tree", F.struct("tree")), "messages")
    return format_branches(messages, branches(spark, messages)) \
        .select(F.col("tree.tree").alias("conv_id"), "formatted", "loss_spans")


def digests(formatted: DataFrame) -> DataFrame:
    """Sizes and hashes of what can be read back from formatted conversations."""
    said = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = read_loss_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        "conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
