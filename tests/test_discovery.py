"""Keys, references, near spellings and drift against plain versions on small rows."""

import datetime as dt
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from starlayer.plans import discovery
from starlayer.session import checkpoint_dir


@pytest.fixture(autouse=True)
def checkpoints(spark):
    checkpoint_dir(spark)


def edits(word: str, letters: str) -> set[str]:
    places = range(len(word) + 1)
    changed = {word[:i] + word[i + 1 :] for i in places} | {word[:i] + c + word[i:] for i in places for c in letters}
    changed |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return changed | {word[:i] + word[i + 1] + word[i] + word[i + 2 :] for i in range(len(word) - 1)} | {word}


def test_keys_equal_those_found_by_trying_every_set(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i // 2), int(rng.integers(0, 40)), None if i % 50 == 0 else str(i % 7), float(i % 2)) for i in range(300)]
    rows += rows[:40] + [(0, 1, None, None), (0, 1, "x", None)]
    columns = ["a", "b", "c", "d"]
    different = set(rows)
    keys = {}
    for size in range(1, 5):
        for at in combinations(range(4), size):
            groups = Counter(tuple(r[i] for i in at) for r in different)
            clashing = sum(n for n in groups.values() if n > 1)
            if clashing * 100 <= len(different) and not any(set(k) <= set(at) for k in keys):
                keys[at] = clashing
    found = discovery.key_candidates({"t": spark.createDataFrame(rows, "a long, b long, c string, d double")}).collect()
    assert {(tuple(r.key_columns), r.clashing_rows, r.different_rows) for r in found} == {
        (tuple(columns[i] for i in at), n, len(different)) for at, n in keys.items()
    }
    empty = discovery.key_candidates({"t": spark.createDataFrame([], "a long, b long")}).collect()
    assert [(r.key_columns, r.clashing_rows, r.different_rows) for r in empty] == [(["a"], 0, 0), (["b"], 0, 0)]


def test_key_search_writes_little_however_many_sets_it_tries(spark):
    """No set of under seven columns identifies these rows."""
    rng = np.random.default_rng(8)
    rows = spark.createDataFrame(rng.integers(0, 5, (60_000, 9)).tolist(), ", ".join(f"c{i} long" for i in range(9))).checkpoint()
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return {f.getPath(): f.length() for f in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(blocks.getAllFiles())}

    before = files()
    _, total = discovery.table_keys(rows)
    written = sum(size for path, size in files().items() if path not in before)
    assert written < 9 * 8 * total * 2


def test_references_equal_those_found_pair_by_pair(spark):
    parents = [(i, f"k{i}", dt.date(2024, 1, 1 + i)) for i in range(20)] + [(None, None, None)]
    children = [(i % 21, f"k{i % 18}", str(i % 20), None) for i in range(210)] + [(None, "K1", None, None)]
    tables = {
        "parents": (parents, "id long, code string, day date"),
        "children": (children, "parent int, code string, text string, nothing string"),
    }
    frames = {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}
    kinds = {"long": "int", "int": "int"}
    columns = {}
    for name, (rows, schema) in tables.items():
        for i, part in enumerate(schema.split(", ")):
            column, kind = part.split()
            columns[name, column] = (kinds.get(kind, kind), [r[i] for r in rows if r[i] is not None])
    expected = set()
    for (child, (kind, values)), (parent, (other, held)) in product(columns.items(), columns.items()):
        if child != parent and values and kind == other and 2 * len(set(held)) >= len(held):
            orphans = sum(v not in set(held) for v in values)
            if orphans * 10 <= len(values):
                expected.add((*child, *parent, len(values), orphans))
    assert {tuple(r) for r in discovery.column_references(frames).collect()} == expected
    assert ("children", "parent", "parents", "id", 210, 10) in expected
