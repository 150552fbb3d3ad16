r"""Reply trees formatted as conversations with a loss mask.

Messages that answer each other form trees. Self-joins that double the distance
covered each time give every message its depth, its first message and the summed
score of its branch, so a thread of n turns takes log2(n) joins. Leaves are ranked
by branch score, and the same distances, read backwards, list the messages of the
chosen branches.

A turn is written as ``### role`` on a line of its own, the text, and ``</turn>``.
A backslash stands before each control string or backslash that is part of a text,
so every conversation can be read back exactly. Roles escape line ends as well.

Null roles and texts are written as empty ones. Of messages that share an id, one
is kept. A reply to an unknown message starts a tree; messages that answer each
other in a circle belong to no branch.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from farebox.llm.staging import Staging
from farebox.operators.topk import top_per_group

HEAD, END = "### ", "</turn>"
_CONTROL = re.compile(r"\\|### |</turn>")
_ESCAPED = re.compile(r"\\(\\|### |</turn>|n)")
# Possessive, so that reading a very long text never backtracks.
_TURN = re.compile(r"### ((?:[^\\\n]|\\.)*+)\n((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)

Turn = tuple[str, str]
FORMATTED = "conversation string, text string, loss array<struct<start:long,stop:long>>"


def _escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def format_turns(turns: list[Turn], learned_role: str = "assistant") -> tuple[str, list[dict]]:
    """One text for all turns, and the spans in it that a model learns to write."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head = f"{HEAD}{_escape(role).replace(chr(10), chr(92) + 'n')}\n"
        body = _escape(text)
        if role == learned_role:
            loss.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), loss


def parse_turns(formatted: str) -> list[Turn]:
    """The roles and texts that ``format_turns`` was given."""
    return [(_unescape(role), _unescape(text)) for role, text in _TURN.findall(formatted)]


def masked_text(formatted: str, loss: list[dict]) -> str:
    """Everything under the loss mask, without escapes."""
    return "".join(_unescape(formatted[s["start"]:s["stop"]]) for s in loss)


def reply_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of each tree, or all of them.

    ``messages`` has unique ``message_id``, ``parent_id`` (null for a first message)
    and ``score``. Returns ``path_id`` (the leaf), ``message_id`` and ``depth``.
    A path's score is the sum of its messages' scores; ties go to the smaller leaf.
    """
    staging = Staging(messages.sparkSession, "reply-paths")
    level = staging.store(messages.select(
        "message_id", F.col("parent_id").alias("up"), F.col("message_id").alias("root"), F.lit(1).alias("depth"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total")))
    total = level.count()
    levels = [level]
    while 2 ** (len(levels) - 1) <= total and not level.where(F.col("up").isNotNull()).isEmpty():
        above = level.select(F.col("message_id").alias("up"), F.col("up").alias("next"),
                             F.col("root").alias("above_root"), F.col("depth").alias("above_depth"),
                             F.col("total").alias("above_total"))
        level = staging.store(level.join(above, "up", "left").select(
            "message_id", F.col("next").alias("up"), F.coalesce("above_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("above_depth", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("above_total", F.lit(0.0))).alias("total")))
        levels.append(level)
    ended = level.where(F.col("up").isNull())  # the others answer each other in a circle
    answered = messages.select(F.col("parent_id").alias("message_id")).where(F.col("message_id").isNotNull())
    leaves = ended.join(answered, "message_id", "left_anti")
    if branches is not None:
        leaves = top_per_group(leaves, ["root"], [F.col("total").desc(), F.col("message_id")], branches)
    paths = leaves.select(F.col("message_id").alias("path_id"), "message_id")
    for jump in reversed(levels[:-1]):
        farther = (paths.join(jump.where(F.col("up").isNotNull()).select("message_id", "up"), "message_id")
                   .select("path_id", F.col("up").alias("message_id")))
        paths = staging.store(paths.union(farther))
    return paths.join(ended.select("message_id", "depth"), "message_id")


def format_reply_trees(messages: DataFrame, branches: int | None = 1, learned_role: str = "assistant") -> DataFrame:
    """One formatted ``text`` per chosen branch, with its ``loss`` spans.

    ``messages`` has ``message_id``, ``parent_id``, ``score``, ``conversation`` (a
    name that the result carries), ``role`` and ``text``.
    """
    named = messages.select(*[F.col(c).cast("string") for c in ("message_id", "parent_id", "conversation", "role", "text")],
                            F.col("score").cast("double"))
    unique = top_per_group(named, ["message_id"], [F.col(c) for c in ("parent_id", "score", "role", "text")])
    unique = Staging(messages.sparkSession, "reply-trees").store(unique)
    turns = (reply_paths(unique, branches).join(unique, "message_id")
             .groupBy("path_id").agg(F.array_sort(F.collect_list(F.struct(
                 "depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                 "conversation"))).alias("turns")))

    def write(batches):
        for batch in batches:
            rows = []
            for turns in batch.column(0).to_pylist():
                text, loss = format_turns([(t["role"], t["text"]) for t in turns], learned_role)
                rows.append({"conversation": turns[-1]["conversation"], "text": text, "loss": loss})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conversation", pa.string()), ("text", pa.string()),
                ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]))

    return turns.select("turns").mapInArrow(write, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted texts hold: ``turns`` and the ``learned`` text under the loss mask."""
    schema = pa.schema([("conversation", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        ("learned", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([
                {"conversation": row["conversation"], "learned": masked_text(row["text"], row["loss"]),
                 "turns": [{"role": r, "text": t} for r, t in parse_turns(row["text"])],
                 "formatted_chars": len(row["text"])} for row in batch.to_pylist()], schema=schema)

    return formatted.mapInArrow(read, "conversation string, turns array<struct<role:string,text:string>>, "
                                      "learned string, formatted_chars long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations stored turn by turn, and digest what reading them back gives.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each row
    answers the one before it. Repeated rows are turns of their own.
    """
    turn = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    numbered = conversations.select(F.col("conv_id").cast("string").alias("conversation"), name.alias("name"),
                                    turn.alias("place"), "role", "text")
    messages = numbered.select(
        F.concat_ws(":", "name", "place").alias("message_id"),
        F.when(F.col("place") > 1, F.concat_ws(":", "name", F.col("place") - 1)).alias("parent_id"),
        F.lit(0.0).alias("score"), "conversation", "role", "text")
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_back(format_reply_trees(messages)).select(
        F.col("conversation").cast(conversations.schema["conv_id"].dataType).alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")

