"""Chat logs to training text: fold each conversation's events into final messages and render them with a template.

A conversation log is a table of events. ``message`` starts a message, ``delta`` appends streamed text to it, ``edit``
replaces its text, and ``regenerate`` replaces its text and withdraws the messages that had followed it by then.

The template marks every message as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. A
text that itself holds a control string keeps it in an escaped form: one backslash more stands between ``<`` and
``|``. No text can therefore open or close a message, and ``read_messages`` gives back the exact texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>\n"
# Stands for a line break in a role. It can't come from the role itself, whose own "<|" is escaped.
ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    """Put one backslash more into every ``<|``, ``<\\|``, ``<\\\\|`` and so on, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def turn_events(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Finished turns as events, one ``message`` each, in the order of ``turn``.

    Turns with the same number follow one another by role and text, and repeated rows are repeated messages. Turns
    without a number come first. Null roles and texts are empty.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("_turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conversation").orderBy("_turn", "role", "text")
    return rows.select(
        "conversation",
        F.row_number().over(order).cast("bigint").alias("seq"),
        F.lit("message").alias("kind"),
        F.row_number().over(order).cast("bigint").alias("message"),
        "role",
        "text",
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of every conversation: ``conversation``, ``message``, ``role``, ``text``.

    ``events`` has the columns ``conversation``, ``seq`` (order of events), ``kind``, ``message`` (the place of the
    message that the event is about), ``role`` and ``text``. Events are grouped by message, so a long conversation is
    folded by many tasks. A message's text is that of its last ``message``, ``edit`` or ``regenerate`` event and of
    the deltas after it; its role is the last one that an event names. Deltas without any start are kept as they
    are. A withdrawn message comes back only with a new ``message`` event, and then nothing before it counts. Other kinds
    are ignored, null texts are empty, and events that share a ``seq`` are taken by kind and text.
    """
    known = events.filter(F.col("kind").isin("message", "delta", "edit", "regenerate"))
    grouped = known.groupBy("conversation", "message").agg(
        F.array_sort(
            F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role"))
        ).alias("events"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("renewed"),
    )
    earlier = Window.partitionBy("conversation").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    cut = grouped.withColumn("cut", F.max("renewed").over(earlier))

    # Where a message was withdrawn, its events count from the first new one on.
    again = F.array_position(
        F.transform("events", lambda e: (e["kind"] == "message") & (e["seq"] > F.col("cut"))), F.lit(True)
    ).cast("int")
    begin = F.when(F.col("cut").isNull(), 1).otherwise(again)
    live = cut.withColumn("begin", begin).filter("begin > 0")
    live = live.withColumn("events", F.slice("events", F.col("begin"), F.size("events")))
    starts = F.transform("events", lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(1))
    text = F.slice("events", F.array_max(starts), F.size("events")).getField("text")
    roles = F.array_compact(F.col("events").getField("role"))
    return live.select(
        "conversation",
        "message",
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(text, "").alias("text"),
    )


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conversation``, ``messages`` (their count) and ``segments``.

    ``messages`` is what ``fold_events`` gives. Messages that share a place follow one another by role and text; an empty
    table gives no rows.

    The segments, end to end, are the training text (``rendered_text``). Each is a struct of ``text`` and ``loss``;
    ``loss`` is true for the texts of ``learned_role`` and false for everything else, the template included. A
    conversation is one training example and so becomes one row, however long it is.
    """
    name = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK))
    parts = messages.select(
        "conversation",
        F.struct(
            "message",
            F.concat(F.lit(START), name, F.lit("\n")).alias("head"),
            escape(F.col("text")).alias("text"),
            (F.col("role") == learned_role).alias("loss"),
        ).alias("part"),
    )
    whole = parts.groupBy("conversation").agg(F.array_sort(F.collect_list("part")).alias("parts"))

    def segments(part: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(part["head"], F.lit(False)),
            segment(part["text"], part["loss"]),
            segment(F.lit(END), F.lit(False)),
        )

    return whole.select(
        "conversation",
        F.size("parts").cast("bigint").alias("messages"),
        F.flatten(F.transform("parts", segments)).alias("segments"),
    )


def rendered_text(segments: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(segments.getField("text"), "")


def learned_text(segments: Column) -> Column:
    """The text under the loss mask, unescaped, end to end."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_messages(rendered: Column) -> Column:
    """The messages in a rendered text: an array of structs of ``role`` and ``text``, exact inverse of ``render``."""
    blocks = F.split(rendered, r"<\|im_start\|>")

    def message(block: Column) -> Column:
        name = F.substring_index(block, "\n", 1)
        text = F.substr(block, F.length(name) + 2, F.length(block) - F.length(name) - 1 - len(END))
        return F.struct(
            unescape(F.replace(name, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text")
        )

    return F.transform(F.slice(blocks, 2, F.size(blocks)), message)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversation turns (``conv_id``, ``turn``, ``role``, ``text``) and digest what the output says.

    Per conversation: ``n_turns``, the SHA-256 of its turns (role, line break, text, line break) as read back from
    the rendered text, the length in characters and SHA-256 of the text under the loss mask, and the length of the
    rendered text.
    """
    chats = render(fold_events(turn_events(turns, "conv_id", "turn", "role", "text")))
    texts = chats.select(
        F.col("conversation").alias("conv_id"),
        rendered_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments")).alias("learned"),
    )
    read = texts.withColumn("turns", read_messages(F.col("formatted")))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
