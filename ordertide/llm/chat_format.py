"""Chat formatting: logs of message events become one training text per conversation.

The log is folded with joins, windows and aggregates only; no Python runs on the
executors. Texts are escaped, so a message that contains the template's own marks
can't open or close a turn, and the output can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Characters with a meaning in the template, and what stands for them in texts; unescaped in reverse order.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of a log: ``conv_id, message, role, text``.

    ``events`` has ``conv_id, message, seq, kind, role, text``. A ``delta`` appends its
    text to the message, an ``edit`` replaces all text so far, and a ``regenerate``
    discards it and starts anew with its own text. Null texts are empty; the role is that
    of the last event naming one. Events with one ``seq`` follow in order of kind and text,
    so repeated events append twice. A message without events does not exist.
    """
    message = Window.partitionBy("conv_id", "message")
    restart = F.max(F.when(F.col("kind") != "delta", F.struct("seq", "kind", "text"))).over(message)
    live = (events.select("conv_id", "message", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("restart", restart)
            .withColumn("live", F.col("restart").isNull()
                        | (F.struct("seq", "kind", "text") >= F.col("restart"))
                        | ((F.col("seq") == F.col("restart.seq")) & (F.col("kind") == "delta"))))
    # At one seq a replacement comes first and the deltas append to it.
    step = F.struct("seq", (F.col("kind") == "delta").alias("appends"), "text")
    parts = F.sort_array(F.collect_list(F.when(F.col("live"), step)))
    return (live.groupBy("conv_id", "message")
            .agg(parts.alias("parts"),
                 F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"))
            .select("conv_id", "message", "role",
                    F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text")))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    ``messages`` has ``conv_id, message, role, text``; messages follow in order of
    ``message``, then role and text. Each is rendered as ``<turn role>text</turn>`` and a
    line end. ``segments`` cuts ``formatted`` into stretches of ``text`` with the flag
    ``loss``, which is true for exactly the texts of the role to learn from. A null role
    or text is empty.
    """
    role = F.coalesce("role", F.lit(""))
    turn = F.struct("message", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = F.sort_array(F.collect_list(turn))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def render(t: Column) -> Column:
        return F.array(segment(F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">")), F.lit(False)),
                       segment(t["text"], t["role"] == learn_from),
                       segment(F.lit("</turn>\n"), F.lit(False)))

    return (messages.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", render)).alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    # Escaped texts hold no angle brackets, so each capture ends where its turn does.
    marks = F.regexp_extract_all(formatted, F.lit("<turn [^<>]*>[^<>]*</turn>"), F.lit(0))

    def parse(mark: Column) -> Column:
        role = F.substring_index(F.substring_index(mark, ">", 1), "<turn ", -1)
        text = F.substring_index(F.substring_index(mark, "</turn>", 1), ">", -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(marks, parse)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    learned = F.filter(segments, lambda s: s["loss"])
    return unescape(F.array_join(F.transform(learned, lambda s: s["text"]), ""))
