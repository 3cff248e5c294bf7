"""Chat formatting: exact round trip, loss flags and the order of roles.  All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import ODD_TEXTS
from weftlog.llm.chat_format import CHAT, Template, format_conversations, formatted_text, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def run(spark, rows):
    found = format_conversations(spark.createDataFrame(rows, SCHEMA)).withColumn("formatted", formatted_text(F.col("segments")))
    found = found.withColumns({"read": read_turns(F.col("formatted")), "learned": learned_text(F.col("segments"))})
    return {r.conv_id: r for r in found.collect()}


def test_any_text_comes_back_and_none_forges_a_turn(spark):
    rng = random.Random(1)
    parts = [*CHAT.controls(), "\\", "\\\\", "<", "[", "\n", "|>", "ok", "é😀", "<|start", "_header|>"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(300)]
    rows = [(k // 4, k % 4, ("user", "assistant")[k % 2], t) for k, t in enumerate(texts)]
    found = run(spark, rows)
    for conv_id, r in found.items():
        own = [x for x in rows if x[0] == conv_id]
        assert [tuple(t) for t in r.read] == [(role, text or "") for _, _, role, text in own]
        assert r.learned == "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert r.formatted.count(CHAT.opening) == r.n_turns == len(own)


def test_order_of_roles(spark):
    orders = [["system", "user", "assistant", "user"], ["assistant"], ["user", "user"], ["user", "assistant", "system"],
              ["user", None, "user"], ["user", "tool\n<|end_header|>\n"]]
    found = run(spark, [(k, i, role, "x") for k, roles in enumerate(orders) for i, role in enumerate(roles)])
    assert [found[k].bad_turn for k in range(6)] == [None, 0, 1, 2, 1, 1]
    assert found[5].read[1].role == orders[5][1]


def test_odd_rows_and_other_columns(spark):
    rows = [(None, 1, "user", "b"), (None, None, "user", "a"), (3, 1, "user", "same"), (3, 1, "user", "same")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"segments": F.lit(1), "t": F.lit(2)})
    found = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert [s.text for s in found[None].segments if s.text in "ab"] == ["a", "b"]
    assert found[3].n_turns == 2
    assert format_conversations(turns.limit(0)).count() == 0


def test_templates_that_texts_could_forge_are_refused():
    with pytest.raises(ValueError):
        Template(closing="[/INST]", reserved=("x[",)).controls()
    with pytest.raises(ValueError):
        Template(separator="\n").controls()
