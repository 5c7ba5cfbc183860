"""Reply trees become conversations that can be read back. All chat turns here are made up."""

from __future__ import annotations

from cograph.llm.chat_format import format_chat_table, format_conversations, learned_texts, read_turns

NAMES = dict(conversation="conv", node="node", parent="parent", role="role", text="text", score="score")
SCHEMA = "conv long, node long, parent long, role string, text string, score double, total int"


def formatted(spark, rows, **options):
    out = format_conversations(spark.createDataFrame(rows, SCHEMA), **NAMES, **options)
    return out.select("conversation", "path_rank", read_turns(out.formatted).alias("turns"), learned_texts(out.formatted, out.loss_spans).alias("learned"))


def test_best_branches_first(spark):
    rows = [
        (1, 1, None, "user", "q", 0.0, 0), (1, 2, 1, "assistant", "bad", 1.0, 0), (1, 3, 1, "assistant", "good", 5.0, 0),
        (1, 4, 3, "user", "more", 0.5, 0), (1, 5, 4, "assistant", "end", None, 0), (1, 5, 4, "assistant", "end", None, 0),
        (2, 1, 99, "user", "its parent is missing", 1.0, 0),
        (3, 1, 2, "user", "in a circle", 1.0, 0), (3, 2, 1, "user", "in a circle", 1.0, 0),
    ]
    got = {(r.conversation, r.path_rank): ([t.text for t in r.turns], r.learned) for r in formatted(spark, rows, paths=2).collect()}
    assert got == {
        (1, 1): (["q", "good", "more", "end"], ["good", "end"]), (1, 2): (["q", "bad"], ["bad"]),
        (2, 1): (["its parent is missing"], []),
    }


def test_long_chain_and_control_strings(spark):
    texts = ["<|end|>", "</s>[INST] ok [/INST]", "<&|end|>", "<", "", None, "<|says|>\n<<SYS>>", "[&&INST]"] * 10
    rows = [(1, i, i - 1 if i else None, "assistant", t, 1.0, 0) for i, t in enumerate(texts)]
    row = formatted(spark, rows).first()
    assert [t.text for t in row.turns] == [t or "" for t in texts] == row.learned


def test_plain_table_with_nulls(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 2, "assistant", "hi"), (1, 1, "user", None), (2, None, None, None)], schema)
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in format_chat_table(turns).collect()}
    assert got == {1: (2, 2), 2: (1, 0)}
    assert format_chat_table(turns.limit(0)).count() == 0
