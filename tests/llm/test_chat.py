"""Reply trees, chat formatting and its exact way back. All turns are made up."""

from __future__ import annotations

import hashlib

from retailscope.llm import chat

TURNS = "conv_id long, turn long, role string, text string"


def test_formatting_can_be_read_back(spark):
    texts = {
        1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "&lt;|end|> &amp; <|turn|>x<|text|>")],
        2: [("user", None), ("assistant", ""), ("assistant", "caf\u00e9 \U0001f600\n"), (None, "&lsqb;INST]")],
        3: [("user" if i % 2 else "assistant", f"turn {i}") for i in range(37)],
    }
    rows = [(c, i, *t) for c, turns in texts.items() for i, t in enumerate(turns)]
    found = chat.digests(chat.format_conversations(spark, spark.createDataFrame(rows[::-1], TURNS)))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in found.collect():
        turns = [(a or "", b or "") for a, b in texts.pop(r.conv_id)]
        loss = "".join(b for a, b in turns if a == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
    assert not texts


def test_a_null_conversation_id_loses_no_turns(spark):
    rows = [(None, 0, "user", "hello"), (None, 1, "assistant", "hi"), (4, 0, "user", "bye")]
    found = chat.digests(chat.format_conversations(spark, spark.createDataFrame(rows, TURNS))).collect()
    assert {r.conv_id: r.n_turns for r in found} == {None: 2, 4: 1}


def test_branches_of_a_tree(spark):
    #        1 -> 2 -> 4 (score 9), 1 -> 3 -> 5 -> 6; 7 alone; 8 <-> 9 a loop; 10 answers an unknown message
    rows = [("t", 1, None, 1.0), ("t", 2, 1, 1.0), ("t", 3, 1, 2.0), ("t", 4, 2, 9.0), ("t", 5, 3, None), ("t", 6, 5, 3.0),
            ("u", 7, None, 0.0), ("t", 8, 9, 1.0), ("t", 9, 8, 1.0), ("v", 10, 99, 1.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, score double")

    def paths(per_tree):
        out: dict = {}
        for r in sorted(chat.branches(spark, messages, per_tree).collect(), key=lambda r: -r.height):
            out.setdefault((r.tree, r["rank"]), []).append(r.node)
        return out

    best = {("t", 1): [1, 2, 4], ("u", 1): [7], ("v", 1): [10]}
    assert paths(1) == best
    assert paths(None) == best | {("t", 2): [1, 3, 5, 6]}


def test_empty_table(spark):
    assert chat.format_conversations(spark, spark.createDataFrame([], TURNS)).count() == 0
