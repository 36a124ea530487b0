"""The conversation trie against a plain walk over all prefixes, on small rows
made up for the tests."""

import hashlib
import random

from starlayer.llm import tries

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows, ids):
    talks = {i: [] for i in ids}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        talks[conv].append((role or "", text or ""))
    members = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv)
    out = set()
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(len(m) > len(n) and m[: len(n)] == n for m in under)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def check(spark, rows, ids):
    found = tries.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long")).select(*COLUMNS).collect()
    assert set(map(tuple, found)) == plain_trie(rows, ids) and len(found) == len(set(found))


def test_nodes_equal_a_plain_walk(spark):
    draw = random.Random(4)
    rows = []
    for conv in range(120):
        for turn in range(draw.randrange(6)):
            rows.append((conv, turn if turn else None, draw.choice(["user", "assistant", None]), draw.choice(["", None, "a", "häé👍"])))
    check(spark, rows, range(-3, 120))


def test_long_conversations_are_added_up_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(tries, "STRETCH", 4)
    monkeypatch.setattr(tries, "PIECE", 3)
    talk = [("user", f"{i % 3}") for i in range(23)]
    rows = [(conv, turn, *said) for conv, size in enumerate([23, 23, 20, 9, 8, 4, 3, 23]) for turn, said in enumerate(talk[:size])]
    check(spark, rows + [(7, 99, "user", "more")], range(8))


def test_odd_rows(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert tries.prefix_trie(nothing).collect() == []
    # A repeated row is a repeated turn; a turn without conversation is left out.
    rows = spark.createDataFrame([(1, 0, "user", "x"), (1, 0, "user", "x"), (None, 0, "user", "x")], TURNS)
    assert sorted((r.depth, r.n_convs) for r in tries.prefix_trie(rows).collect()) == [(0, 1), (1, 1), (2, 1)]
