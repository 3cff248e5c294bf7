"""Formatting conversations for training, with a loss flag for every piece of text.

A template lists the roles, the order in which they may follow each other, and the literal
text around a turn.  A finite-state machine over the roles, whose state is the role of the
last turn, checks the order.  Each turn becomes text segments with a loss flag, so that a
trainer can mask all but the answers.  Control strings inside texts are escaped, so a user
cannot forge a turn, and the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """A turn is ``opening``, role, ``separator``, text, ``closing``.

    ``follows`` gives for every role, and for ``start``, the roles that may come next.
    ``learned`` has the roles whose texts count for the loss.  ``reserved`` lists further control
    strings of the tokenizer that texts may not contain unescaped.
    """

    opening: str = "<|start_header|>"
    separator: str = "<|end_header|>\n"
    closing: str = "<|end_turn|>\n"
    learned: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    def controls(self) -> list[str]:
        """Every string that an escaped text must not contain, checked to be safe to escape.

        None may arise where a text meets the template, so no part of one may end a literal
        before a text or begin one behind it.
        """
        literals = (self.opening, self.separator, self.closing)
        found = sorted({*(x.strip() for x in literals), *self.reserved})
        for c in found:
            cuts = range(1, len(c))
            if len(c) < 2 or ESCAPE in c or any(x.startswith(c[k:]) or x.endswith(c[:k]) for x in literals for k in cuts):
                raise ValueError(f"not safe as a control string of this template: {c!r}")
        return found


CHAT = Template()


def escape(text: Column, template: Template = CHAT) -> Column:
    """``text`` without any of the template's control strings; ``unescape`` undoes it.

    A backslash is put behind every backslash and behind the first character of each control string.
    """
    heads = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls())
    return F.regexp_replace(text, rf"(\\|{heads})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_segments(role: Column, text: Column, template: Template = CHAT) -> Column:
    """The segments ``(text, loss)`` of one turn, without empty ones; their texts in a row are the formatted turn."""
    header = F.concat(F.lit(template.opening), escape(F.coalesce(role, F.lit("")), template), F.lit(template.separator))
    learned = F.coalesce(role.isin(*template.learned), F.lit(False))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    parts = F.array(segment(header, F.lit(False)), segment(escape(F.coalesce(text, F.lit("")), template), learned),
                    segment(F.lit(template.closing), F.lit(False)))
    return F.filter(parts, lambda s: s["text"] != "")


def first_bad_turn(roles: Column, template: Template = CHAT) -> Column:
    """Position (from 0) of the first role that the machine does not accept after the one before; null if none."""
    allowed = F.array(*(F.lit(f"{a}\n{b}") for a, following in template.follows.items() for b in following))
    step = lambda role, i: F.concat_ws("\n", F.when(i == 0, F.lit(START)).otherwise(
        F.coalesce(F.get(roles, F.greatest(i - 1, F.lit(0))), F.lit(""))), F.coalesce(role, F.lit("")))
    bad = F.array_position(F.transform(roles, lambda role, i: F.array_contains(allowed, step(role, i))), F.lit(False))
    return F.nullif(bad, F.lit(0)).cast("int") - 1


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text): ``n_turns``, ``bad_turn`` and ``segments``.

    ``segments`` has the conversation's text in order, each piece with its loss flag.
    ``bad_turn`` is the position of the first turn out of order, null if the order is right; such
    conversations are formatted all the same, and the caller decides.  Null texts are empty, a
    null role is an empty name that no machine accepts, and rows without a conv_id form one
    conversation.  Turns with equal numbers are ordered by role and text; repeated rows count.
    """
    formatted = turns.select("conv_id", F.struct(
        "turn", "role", "text", turn_segments(F.col("role"), F.col("text"), template).alias("segments")).alias("t"))
    whole = formatted.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return whole.select(
        "conv_id",
        F.size("t").cast("long").alias("n_turns"),
        first_bad_turn(F.col("t.role"), template).alias("bad_turn"),
        F.flatten("t.segments").alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns ``(role, text)`` that a formatted text holds, unescaped."""
    pieces = F.split(formatted, re.escape(template.opening))
    end = len(template.closing)
    body = F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))),
                       lambda p: F.left(p, F.length(p) - end))
    cut = lambda p: F.instr(p, template.separator)
    return F.transform(body, lambda p: F.struct(
        unescape(F.left(p, cut(p) - 1)).alias("role"),
        unescape(F.substring(p, cut(p) + len(template.separator), F.length(p))).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss flags, unescaped, with nothing between the pieces."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
