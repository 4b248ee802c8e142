"""Rebuild conversations from logs of events and render them as training text with a loss mask.

Only Spark's own functions run here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text):
    """Put a backslash into every ``<|``, and one more where backslashes stand between, so no text can mark a turn."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text):
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages: ``conv_id``, ``message``, ``role`` and ``text``.

    Events have ``conv_id``, ``seq``, ``message`` (its place in the
    conversation), ``kind``, ``role`` and ``text``.  A ``delta`` adds its text
    to the message; an ``edit`` or a ``regenerate`` puts its text in place of all
    that came before.  The role is that of the last event.  Null texts are
    empty; events of equal ``seq`` follow in the order of kind and text, a null
    kind counting as a delta.
    """
    kind = F.coalesce("kind", F.lit("delta"))
    log = F.sort_array(F.collect_list(F.struct("seq", kind.alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
                                               F.coalesce("role", F.lit("")).alias("role"))))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"))
    # The place of the last event that replaced the text; 1 if none did.
    last = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(1)))
    parts = F.transform(F.slice("log", F.col("last"), F.size("log")), lambda e: e["text"])
    return folded.withColumn("last", last).select(
        "conv_id", "message", F.element_at("log", -1)["role"].alias("role"), F.array_join(parts, "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``segments``.

    The segments' texts joined are ``formatted``; ``loss`` marks those to learn
    from, the assistant's words.  Roles are URL-encoded, texts escaped.  The
    messages of one conversation become one text, so each must fit a row.
    """
    turns = F.sort_array(F.collect_list(F.struct("message", "role", "text")))

    def segment(text, loss):
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn(t):
        return F.array(segment(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
                       segment(escape(t["text"]), t["role"] == "assistant"),
                       segment(F.lit(END + "\n"), F.lit(False)))

    return (messages.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", turn)).alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def read_turns(formatted):
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    def turn(part):
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2)
        return F.struct(F.url_decode(role).alias("role"), unescape(F.substring_index(body, END, 1)).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format all conversations of a log and digest what the output gives back."""
    chats = render(fold_events(events))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
