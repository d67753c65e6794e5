"""Formats conversations as training text, with a mask of the parts to learn from.

A message is ``### role: text</turn>`` and a line break.  Adjacent turns of one
role become one message whose texts are separated by ``<next>``.  Control
strings inside a text are escaped with a backslash, so the turns can be read
back exactly.  Everything is a Spark expression over one row per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caddie.llm.expressions import let

HEADER, ROLE_END, NEXT, END = "### ", ": ", "<next>", "</turn>"
# What stands for a control string inside a text; a backslash itself is doubled.
ESCAPES = {"###": r"\h", END: r"\e", NEXT: r"\p", ROLE_END: r"\c"}


def escape(text: Column, in_role: bool = False) -> Column:
    """``text`` without control strings; only roles also escape what ends a role."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control, code in ESCAPES.items():
        if in_role or control != ROLE_END:
            out = F.replace(out, F.lit(control), F.lit(code))
    return out


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given.

    Doubled backslashes are split off first, so every backslash left starts a code.
    """

    def decoded(part: Column) -> Column:
        for control, code in ESCAPES.items():
            part = F.replace(part, F.lit(code), F.lit(control))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), decoded), "\\")


def _messages(turns: Column) -> Column:
    """Adjacent turns of one role, merged: an array of (role, texts)."""

    def merged(starts: Column) -> Column:
        end = lambda i: F.coalesce(F.get(starts, i + 1), F.size(turns))
        return F.transform(
            starts,
            lambda s, i: F.struct(
                F.get(turns, s)["role"].alias("role"),
                F.transform(F.slice(turns, s + 1, end(i) - s), lambda t: t["text"]).alias("texts"),
            ),
        )

    first_of_role = lambda i: F.coalesce(F.get(turns, i - 1)["role"] != F.get(turns, i)["role"], F.lit(True))
    return let(F.filter(F.sequence(F.lit(0), F.size(turns) - 1), first_of_role), merged)


def _segments(messages: Column, learned_role: str) -> Column:
    """The formatted text in pieces, each with a flag that says whether to learn from it."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    mark = lambda text: F.array(piece(text, F.lit(False)))

    def of_message(m: Column) -> Column:
        learned = m["role"] == learned_role
        texts = F.transform(
            m["texts"],
            lambda t, i: F.concat(
                F.when(i > 0, mark(F.lit(NEXT))).otherwise(F.slice(mark(F.lit("")), 1, 0)),
                F.array(piece(escape(t), learned)),
            ),
        )
        header = F.concat(F.lit(HEADER), escape(m["role"], in_role=True), F.lit(ROLE_END))
        return F.concat(mark(header), F.flatten(texts), mark(F.lit(END + "\n")))

    return F.flatten(F.transform(messages, of_message))


def format_conversations(
    rows: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``segments``.

    Turns are ordered by ``turn``, then role and text, so ties and repeated
    rows have a fixed order and all stay.  A NULL role or text is empty, a NULL
    turn comes first, and rows without a conversation id form one conversation.
    The ``segments`` joined give ``formatted``; their flag marks the texts of
    ``learned_role``.
    """
    col = lambda name: F.col(f"`{name}`")
    one = F.struct(
        col(turn).alias("turn"),
        F.coalesce(col(role), F.lit("")).alias("role"),
        F.coalesce(col(text), F.lit("")).alias("text"),
    )
    grouped = rows.groupBy(col(conversation).alias(conversation)).agg(F.sort_array(F.collect_list(one)).alias("_turns"))
    segments = let(let(F.col("_turns"), _messages), lambda m: _segments(m, learned_role))
    return grouped.select(conversation, segments.alias("segments")).select(
        conversation,
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "segments",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""

    def of_message(message: Column) -> Column:
        return let(
            F.instr(message, ROLE_END),
            lambda at: let(
                unescape(F.substring(message, F.lit(len(HEADER) + 1), at - len(HEADER) - 1)),
                lambda role: F.transform(
                    F.split(F.substring(message, at + len(ROLE_END), F.char_length(message)), NEXT),
                    lambda t: F.struct(role.alias("role"), unescape(t).alias("text")),
                ),
            ),
        )

    messages = F.filter(F.split(formatted, END + "\n"), lambda m: m != "")
    return F.flatten(F.transform(messages, of_message))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and digests of each formatted conversation, read back from its text and mask."""
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        conversation,
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned, "").alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
