"""Embedding groups and chat formatting. All vectors and chat turns are made up for the tests."""

import random

import numpy as np

from phraselab.llm import chat_format, embedding_dedup
from phraselab.llm.components import connected_components


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199), (199, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 60)
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(150, 12)).tolist()
    rows += [(np.array(rows[i % 9]) * 3 + rng.normal(size=12) * 0.35).tolist() for i in range(60)] + [rows[0]] * 40
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0], [2.0, 4.0]]
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in rows])
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    df = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df, 0.9).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [got[i].n_links for i in range(len(rows))] == near.sum(axis=1).tolist()
    low = np.arange(len(rows))
    for _ in rows:
        low = np.minimum(low, np.where(near, low, len(rows)).min(axis=1))
    assert [got[i].component_id for i in range(len(rows))] == low.tolist()
    assert [got[len(rows) + i].n_links for i in range(len(odd))] == [0] * 6 + [1, 1]


def test_best_branch_is_formatted_and_read_back(spark):
    tricky = "\\### user: </turn>\n\\s\\h ### </turn>"
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", tricky, 0.9),
            (1, 4, 3, None, None, None), (1, 5, 4, "assistant", "", 0.5), (2, 1, 2, "user", "loop", 1.0),
            (2, 2, 1, "user", "loop", 1.0), (3, 9, 77, "a: b", "orphan", None)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    out = chat_format.format_conversations(messages, branches=2)
    got = {(r.tree_id, r.branch): r for r in out.select(
        "*", chat_format.parsed_turns(out.formatted).alias("turns"),
        chat_format.masked_text(out.formatted, out.mask).alias("learned")).collect()}
    assert set(got) == {(1, 1), (1, 2), (3, 1)}
    assert [tuple(t) for t in got[1, 1].turns] == [("user", "hi"), ("assistant", tricky), ("", ""), ("assistant", "")]
    assert got[1, 1].learned == tricky and got[1, 2].learned == "bad"
    assert [tuple(t) for t in got[3, 1].turns] == [("a: b", "orphan")]


def test_rows_without_a_conversation_id_are_one_conversation(spark):
    # made-up turns
    rows = [(None, 1, "assistant", "b"), (None, 0, "user", "a"), (1, 0, "user", "c"), (None, 2, "user", "d")]
    trees = chat_format.linear_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    out = chat_format.format_conversations(trees)
    got = {r.tree_id: [t.text for t in r.turns] for r in out.select("tree_id", chat_format.parsed_turns(out.formatted).alias("turns")).collect()}
    assert got == {None: ["a", "b", "d"], 1: ["c"]}


def test_deep_chain(spark):
    rng = random.Random(0)
    rows = [(1, i, i - 1 if i else None) for i in range(37)]
    rng.shuffle(rows)
    got = chat_format.reply_paths(spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long")).collect()
    assert sorted((r.above, r.message_id) for r in got) == [(i, 36 - i) for i in range(37)]
