"""Formats conversations for training, from reply trees.

A message answers its parent, so several branches can leave one message.
Self-joins that double their reach in each round add up the scores from every
leaf to its root, and then list the messages of the branches that rank best.
Each chosen branch becomes one text, with the places of the assistant's words.

The template marks turns with control strings that begin with ``<|``. A text
that holds ``<|`` gets a backslash between the two characters, and one more if
it has some there already, so that reading takes one away again.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import saved_table

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
TRAINED_ROLE = "assistant"

_FORMATTED = pa.struct([
    ("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns, and the spans of the trained role's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` was given."""
    turns = (part.removeprefix(TURN).split(TEXT) for part in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def _up(messages: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ...: each message's ancestor 2^k above, and the score and number of messages before it on the way."""
    ids = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("up"))
    known = messages.join(ids, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("parent_id") == F.col("up")), "left")
    steps = [saved_table(known.select("tree_id", "message_id", "up", F.coalesce("score", F.lit(0.0)).alias("total")), "replies")]
    most = messages.count().bit_length()
    while len(steps) <= most and steps[-1].where("up is not null").limit(1).count():
        step = steps[-1]
        above = step.select(
            F.col("tree_id").alias("t"), F.col("message_id").alias("id"), F.col("up").alias("next"), F.col("total").alias("more")
        )
        # Messages whose way has reached the root are done; only the others go on.
        going = step.where("up is not null").join(above, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("up") == F.col("id")))
        going = going.select("tree_id", "message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"))
        steps.append(saved_table(going.unionByName(step.where("up is null")), "replies"))
    return steps


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, leaf_id, message_id, above): the messages of each tree's best branches, numbered from the leaf up.

    ``messages`` has tree_id, message_id, parent_id and score; message ids are
    unique in a tree. A branch ranks by the sum of its scores, null counting as
    0, and ties go to the smaller leaf id. A message whose parent is null or
    missing is a root. Messages that answer each other in a circle have no root
    and are left out.
    """
    steps = _up(messages)
    parents = steps[0].where("up is not null").select(F.col("tree_id").alias("t"), F.col("up").alias("id")).distinct()
    leaves = steps[-1].where("up is null").join(parents, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("id")), "left_anti")
    order = Window.partitionBy("tree_id").orderBy(F.desc("total"), "message_id")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    path = saved_table(chosen.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("above")), "branches")
    for k, step in enumerate(steps[:-1]):
        above = step.where("up is not null").select(F.col("tree_id").alias("t"), F.col("message_id").alias("id"), "up")
        more = path.join(above, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("id")))
        path = saved_table(path.unionByName(more.select("tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("above") + 2**k).alias("above"))), "branches")
    return path


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, leaf_id, formatted, loss_spans): one text for each of a tree's best branches.

    ``messages`` also has role and text, null meaning empty. ``loss_spans`` are the assistant's texts, in code points.
    """

    @F.arrow_udf("formatted string, loss_spans array<struct<start: bigint, end: bigint>>")
    def formatted(branches: pa.Array) -> pa.Array:
        rows = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in branches.to_pylist()]
        return pa.array([{"formatted": f, "loss_spans": [{"start": s, "end": e} for s, e in spans]} for f, spans in rows], _FORMATTED)

    texts = messages.select(
        F.col("tree_id").alias("t"), F.col("message_id").alias("id"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    path = best_branches(messages, branches).join(texts, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("id")))
    turns = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("place"), "role", "text")))
    grouped = path.groupBy("tree_id", "leaf_id").agg(turns.alias("turns"))
    return grouped.withColumn("_made", formatted("turns")).select("tree_id", "leaf_id", "_made.formatted", "_made.loss_spans")


def conversation_trees(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as reply trees with a single branch.

    Turns are in the order of turn, then role and text; repeated rows stay as turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.withColumn("message_id", F.row_number().over(order).cast("long")).select(
        F.col("conv_id").alias("tree_id"), "message_id", (F.col("message_id") - 1).alias("parent_id"), F.lit(0.0).alias("score"), "role", "text"
    )


def _read_back(formatted: Column, loss_spans: Column) -> Column:
    """What a reader of a formatted text finds: number and digest of its turns, characters and digest of what is trained on."""

    @F.arrow_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, trained in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in trained)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), sha256(whole.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest()))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string()]
        return pa.array([dict(zip(names, row, strict=True)) for row in rows], pa.struct(list(zip(names, types, strict=True))))

    return read(formatted, loss_spans)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and reads it back: conv_id, digests of turns and trained text, and the text itself."""
    made = format_trees(saved_table(conversation_trees(conversations), "conversations"))
    return made.withColumn("_read", _read_back(F.col("formatted"), F.col("loss_spans"))).select(
        F.col("tree_id").alias("conv_id"), "_read.*", F.length("formatted").cast("long").alias("formatted_chars"), "formatted", "loss_spans"
    )
