"""Chat transcripts from reply trees.

Messages point to the one that they answer.  Self-joins that double their
reach in every round find each leaf's way to the root, the branches of a tree
are ranked by score, and the messages of each chosen one become a training text.  The
template puts every turn between marks; marks that occur inside a text are
escaped so that the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.columns import stored

TURN_START, TURN_END = "<s>", "</s>"

# Strings that may not stand in a text as they are: the marks of this template and of instruction prompts.
CONTROLS = (TURN_START, TURN_END, "[INST]", "[/INST]")

# Stands for a line break inside a role.
ROLE_BREAK = "<\\n>"

ASSISTANT = "assistant"


def _broken(control: str) -> str:
    return control[0] + "\\" + control[1:]


def escape(text: Column) -> Column:
    """``text`` without control strings: backslashes double, then one breaks each control string."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in CONTROLS:
        out = F.replace(out, F.lit(c), F.lit(_broken(c)))
    return out


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    out = text
    for c in CONTROLS:
        out = F.replace(out, F.lit(_broken(c)), F.lit(c))
    return F.replace(out, F.lit("\\\\"), F.lit("\\"))


def ranked_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """The messages on the root-to-leaf paths of each tree: tree_id, leaf_id, message_id and distance from the leaf.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id and
    score.  Of each tree the ``best`` paths by mean score are returned, or
    all; null scores count as 0, ties go to the smaller leaf.  A message whose
    parent is missing is a root; messages that answer each other in a ring are
    on no path, and neither are those with a null tree_id or message_id.
    """
    nodes = stored(messages.select("tree_id", "message_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    there = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    rooted = nodes.join(there.withColumn("known", F.lit(True)), ["tree_id", "parent_id"], "left")
    up = F.when(F.col("known"), F.col("parent_id"))
    first = stored(rooted.select("tree_id", "message_id", up.alias("up"), "score", F.lit(1).cast("long").alias("steps")), "jumps")
    # After round k a message knows its ancestor 2**k steps up and the sums on the way; one that has reached its root is done.
    jumps, done = [first.filter("up IS NOT NULL")], first.filter("up IS NULL")
    longest = nodes.count()
    while 1 << len(jumps) <= 2 * longest and not jumps[-1].isEmpty():
        above = jumps[-1].unionByName(done).select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("steps").alias("far"))
        total = [(F.col(a) + F.col(b)).alias(a) for a, b in (("score", "more"), ("steps", "far"))]
        farther = stored(jumps[-1].join(above, ["tree_id", "up"]).select("tree_id", "message_id", F.col("next").alias("up"), *total), "jumps")
        jumps.append(farther.filter("up IS NOT NULL"))
        done = done.unionByName(farther.filter("up IS NULL"))

    leaves = done.join(nodes.select("tree_id", F.col("parent_id").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    leaves = leaves.filter("tree_id IS NOT NULL AND message_id IS NOT NULL")
    if best is not None:
        by_score = Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("steps")), "message_id")
        leaves = leaves.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= best)
    path = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("distance"))
    for k in reversed(range(len(jumps) - 1)):
        farther = path.join(jumps[k], ["tree_id", "message_id"])
        path = stored(path.unionByName(farther.select("tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("distance") + (1 << k)).alias("distance"))), "paths")
    return path


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One training text for each of the ``best`` paths of every tree, or for all: tree_id, leaf_id, ``formatted`` and ``loss_mask``.

    ``messages`` also has role and text; null ones count as empty.  The mask
    lists start and length, in characters from 0, of the assistant's texts.
    """
    chosen = ranked_paths(messages, best).join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    head, text = F.concat(F.lit(TURN_START), role, F.lit("\n")), escape(F.coalesce("text", F.lit("")))
    turns = chosen.select("tree_id", "leaf_id", "distance", head.alias("head"), text.alias("text"), (F.col("role") == ASSISTANT).alias("learn"))
    turns = turns.withColumn("turn", F.concat("head", "text", F.lit(TURN_END)))
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("turn")).over(before), F.lit(0)).alias("start")
    placed = turns.select("tree_id", "leaf_id", F.struct(start, "turn", "learn", (start + F.char_length("head")).alias("from"), F.char_length("text").alias("length")).alias("t"))
    whole = placed.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list("t")).alias("all"))
    mask = F.transform(F.filter("all", lambda t: t["learn"]), lambda t: F.struct(t["from"].alias("start"), t["length"].alias("length")))
    return whole.select("tree_id", "leaf_id", F.array_join("all.turn", "").alias("formatted"), mask.alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a training text as an array of (role, text)."""
    pieces = F.split(formatted, TURN_END)

    def turn(p: Column) -> Column:
        head = F.substring_index(p, "\n", 1)
        role = F.replace(F.substring(head, F.lit(len(TURN_START) + 1), F.char_length(head)), F.lit(ROLE_BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(p, F.char_length(head) + 2, F.char_length(p))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_mask, lambda m: unescape(F.substring(formatted, (m["start"] + 1).cast("int"), m["length"]))), "")


def chain(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Repeated turns all stay; those with equal numbers go by role and text.
    Rows with a null conv_id belong to no conversation and are left out later.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return turns.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"), F.lit(0.0).alias("score"), "role", "text"
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return sizes and digests of what was read."""
    texts = format_trees(stored(chain(turns), "turns"))
    back = texts.select("tree_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
