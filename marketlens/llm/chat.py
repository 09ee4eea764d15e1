"""Bring chat records of different layouts into one turn form and one training format.

A record is a JSON document.  Its fingerprint is a hash of its schema: the nested field paths without the
types of their values.  The fingerprint selects a declarative mapping, which says where the roles and
texts lie.  Records of an unknown layout are reported with their fingerprint, not guessed at.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """One layout of chat records.

    ``examples`` are records that show the layout's fields, one for each set of fields it may have.
    Either ``turns`` is the path of a list of messages whose fields ``role`` and ``text`` hold the
    values, or ``fields`` lists (role, path) for records that keep each text in a field of its own.
    """

    examples: tuple[str, ...]
    turns: str = ""
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = {
    "messages": Layout(('{"messages": [{"role": "", "content": ""}]}', '{"messages": []}'), turns="$.messages"),
    "from_value": Layout(
        ('{"conversations": [{"from": "", "value": ""}]}', '{"conversations": []}'),
        turns="$.conversations", role="from", text="value",
    ),
    "turn": Layout(('{"role": "", "text": ""}',), fields=(("$.role", "$.text"),)),
    "prompt_completion": Layout(
        ('{"prompt": "", "completion": ""}', '{"system": "", "prompt": "", "completion": ""}'),
        fields=(("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.completion")),
    ),
    "instruction": Layout(
        (
            '{"instruction": "", "output": ""}',
            '{"instruction": "", "input": "", "output": ""}',
        ),
        fields=(("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")),
    ),
}

#: Other names of the usual roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings with a meaning in this template or in other common ones; texts hold them only escaped.
CONTROL_STRINGS = (
    TURN, TEXT, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant; the types of its values do not matter."""
    shape = F.regexp_replace(F.schema_of_variant(record), r": [A-Z]+(\(\d+,\d+\))?(?=[,>])", ": VALUE")
    return F.sha2(shape.cast("binary"), 256)


def _turns(record: Column, layout: Layout) -> Column:
    """The turns of a record in a known layout, as an array of role and text."""

    def value(path: str) -> Column:
        return F.try_variant_get(record, path, "string")

    if layout.turns:
        found = F.try_variant_get(record, layout.turns, f"array<struct<{layout.role}:string,{layout.text}:string>>")
        return F.transform(found, lambda t: F.struct(t[layout.role].alias("role"), t[layout.text].alias("text")))
    turns = [
        F.struct((value(role) if role.startswith("$") else F.lit(role)).alias("role"), value(path).alias("text"))
        for role, path in layout.fields
    ]
    if len(turns) == 1:
        return F.array(*turns)
    return F.filter(F.array(*turns), lambda t: t["text"].isNotNull())


def canonical_turns(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """Every record with its ``fingerprint``, the name of its ``layout`` and its ``turns``.

    ``records`` holds the JSON text ``record``.  Records that are null, no JSON or of an unknown layout
    have a null ``layout`` and no turns; their fingerprint tells which layout to add.  Null roles and
    texts become empty strings.  The new columns replace any of the same name.
    """
    parsed = records.withColumn("_record", F.try_parse_json("record"))
    parsed = parsed.withColumn("fingerprint", fingerprint(F.col("_record")))
    known = {name: F.col("fingerprint").isin(*[fingerprint(F.parse_json(F.lit(e))) for e in layout.examples]) for name, layout in layouts.items()}
    layout = F.coalesce(*[F.when(fits, name) for name, fits in known.items()])
    turns = F.coalesce(*[F.when(F.col("layout") == name, _turns(F.col("_record"), layouts[name])) for name in layouts], F.array().cast("array<struct<role:string,text:string>>"))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])

    def tidy(t: Column) -> Column:
        role = F.coalesce(t["role"], F.lit(""))
        return F.struct(F.coalesce(names[role], role).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))

    return parsed.withColumn("layout", layout).withColumn("turns", F.transform(turns, tidy)).drop("_record")


def _control(control_strings: Sequence[str]) -> tuple[str, str]:
    """Patterns for the first character of a control string, and for what follows it."""
    firsts = "".join(sorted({"\\" + c[0] for c in control_strings}))
    return f"([{firsts}])", rf"(?=\\*(?:{'|'.join(sorted({re.escape(c[1:]) for c in control_strings}))}))"


def escaped(text: Column, control_strings: Sequence[str] = CONTROL_STRINGS) -> Column:
    """``text`` without control strings: each gets a backslash after its first character, and so does one
    that already has backslashes there, which makes the step reversible."""
    first, rest = _control(control_strings)
    return F.regexp_replace(text, first + rest, r"$1\\")


def unescaped(text: Column, control_strings: Sequence[str] = CONTROL_STRINGS) -> Column:
    first, rest = _control(control_strings)
    return F.regexp_replace(text, first + r"\\" + rest, "$1")


def format_conversations(turns: DataFrame, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row for each ``conv_id`` with its ``segments``: text and whether it bears ``loss``.

    ``turns`` holds ``conv_id``, ``position`` and an array ``turns`` for each record; a conversation
    has the turns of its records by position, those of equal positions by role and text.  The segments
    joined are the training text.  Only texts of the ``learned`` roles bear loss.
    """

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t["text"]).alias("text"), t["role"].isin(*learned).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "turns"))).alias("records"))
    in_order = F.flatten(F.col("records.turns"))
    return whole.select("conv_id", F.flatten(F.transform(in_order, segments)).alias("segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, TEXT, 1)
        text = F.substring(part, F.length(role) + len(TEXT) + 1, F.length(part) - F.length(role) - len(TEXT + END))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    parts = F.split(formatted, re.escape(TURN))  # the first one, before any turn, is empty
    return F.transform(F.filter(parts, lambda _, i: i > 0), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: their turns and the text that bears loss."""
    text = F.array_join(F.col("segments.text"), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = formatted.select("conv_id", text.alias("formatted"), loss.alias("loss")).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def format_chat_records(records: DataFrame) -> DataFrame:
    """Digests of the training texts made from records with ``conv_id``, ``position`` and ``record``."""
    return conversation_digests(format_conversations(canonical_turns(records)))
