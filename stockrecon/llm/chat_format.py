"""Chat conversations as training examples, one per assistant turn.

Prefix-target expansion: every assistant turn becomes an example of its own, with all turns
before it as context and only that reply trainable. A conversation is formatted once, as one
segment per turn, and :func:`prefix_targets` writes the context of each example out in full.

A segment is ``<|turn|>role``, a line break, the text and ``<|end|>``. Strings in roles and
texts that a chat template could take for its own are escaped, and come back unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.sources.stages import save_scratch

START, END = "<|turn|>", "<|end|>"
#: (pattern, replacement, plain text) of each escape. The patterns find the first character
#: of control strings of common templates: <|...|>, <s>, </s>, <<SYS>>, [INST] and [/INST].
ESCAPES = (
    ("&", "&amp;", "&"),
    (r"<(?=\||/?s>|</?SYS>)", "&#60;", "<"),
    (r"\[(?=/?INST\])", "&#91;", "["),
)


def escape(text: Column) -> Column:
    return reduce(lambda t, e: F.regexp_replace(t, e[0], e[1]), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[2])), reversed(ESCAPES), text)


def _segment(turn: Column) -> Column:
    role = F.replace(escape(F.coalesce(turn["role"], F.lit(""))), F.lit("\n"), F.lit("&#10;"))
    return F.concat(F.lit(START), role, F.lit("\n"), escape(F.coalesce(turn["text"], F.lit(""))),
                    F.lit(END))


def segment_role(segment: Column) -> Column:
    head = F.substring_index(F.substr(segment, F.lit(len(START) + 1)), "\n", 1)
    return unescape(F.replace(head, F.lit("&#10;"), F.lit("\n")))


def segment_body(segment: Column) -> Column:
    """The part of a segment that holds the turn's text, still escaped."""
    head = F.length(F.substring_index(segment, "\n", 1)) + 1
    return F.substr(segment, head + 1, F.length(segment) - head - len(END))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments`` (an array in order of ``turn``) for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. NULL roles and texts read as
    empty; turns with the same number are ordered by role and text, and repeated rows are
    turns of their own. NULL turn numbers come first. Rows without ``conv_id`` form one
    conversation.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return (turns.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.transform("turns", _segment).alias("segments")))


def prefix_targets(formatted: DataFrame, role: str = "assistant") -> DataFrame:
    """One example per turn of ``role``: ``conv_id``, ``target`` (position of its last
    segment, from 0), ``context`` (all text before the reply: the earlier segments and the
    head of the last one) and ``reply``, the trainable part of that segment as formatted.
    ``context``, ``reply`` and the end mark make up the example's text. Conversations without
    such a turn have no example."""
    segment = F.col("segment")
    head = F.concat(F.substring_index(segment, "\n", 1), F.lit("\n"))
    return (formatted.select("conv_id", "segments", F.posexplode("segments").alias("target", "segment"))
            .where(segment_role(segment) == role)
            .select("conv_id", "target",
                    F.concat(example_text(F.col("segments"), F.col("target") - 1), head).alias("context"),
                    segment_body(segment).alias("reply")))


def example_text(segments: Column, target: Column) -> Column:
    """Full text of an example: its context followed by the target's segment."""
    return F.array_join(F.slice(segments, F.lit(1), target + 1), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted output holds, read back from it, per conversation. The examples are
    saved whole, and the trainable text is read from them.

    ``n_turns``; ``turns_sha256`` over role, line break, text and line break of each turn;
    ``loss_chars`` and ``loss_sha256`` of the trainable text of all examples in order;
    ``formatted_chars`` of the formatted conversation.
    """
    formatted = format_conversations(turns)
    replies = F.transform(F.array_sort(F.collect_list(F.struct("target", "reply"))), lambda e: e["reply"])
    examples = save_scratch(prefix_targets(formatted), "examples")
    loss = examples.groupBy("conv_id").agg(
        unescape(F.array_join(replies, "")).alias("loss"))
    said = F.transform("segments", lambda s: F.concat(
        segment_role(s), F.lit("\n"), unescape(segment_body(s)), F.lit("\n")))
    loss_text = F.coalesce("loss", F.lit(""))
    return (formatted.join(loss.withColumnRenamed("conv_id", "id"),
                           F.col("conv_id").eqNullSafe(F.col("id")), "left")
            .select("conv_id", F.size("segments").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
                    F.length(loss_text).cast("long").alias("loss_chars"),
                    F.sha2(loss_text.cast("binary"), 256).alias("loss_sha256"),
                    F.length(F.array_join("segments", "")).cast("long").alias("formatted_chars")))
