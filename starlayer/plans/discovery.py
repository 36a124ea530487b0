"""Keys and references found in the data, where no one declared them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.operators.profile import union_all

# Share of a table's different rows that may clash on a key, in percent.
CLASH_PERCENT = 1
# Share of a child's rows that may lack their parent, in percent.
ORPHAN_PERCENT = 10
# Rows that a task compares at a time, as far as no single value has more.
ROWS_TOGETHER = 250_000
# A column with fewer values for each task deals rows out unevenly.
VALUES_PER_TASK = 100
# Column sets counted in one pass; all of a table with up to ten columns.
SETS_TOGETHER = 512


def _kind(dtype: T.DataType) -> str:
    """Only values of one kind compare with each other."""
    return "integer" if isinstance(dtype, T.IntegralType) else dtype.typeName()


def column_values(df: DataFrame, table: str) -> DataFrame:
    """``(kind, value, holder, rows)``: how many rows hold each value in each column."""
    cells = [
        F.struct(F.lit(_kind(f.dataType)).alias("kind"), F.col(f.name).cast("string").alias("value"), F.struct(F.lit(table).alias("table"), F.lit(f.name).alias("column")).alias("holder"))
        for f in df.schema.fields
    ]
    return df.select(F.inline(F.array(*cells))).where("value is not null").groupBy("kind", "value", "holder").agg(F.count(F.lit(1)).alias("rows"))


def column_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of columns where at least nine tenths of the child's rows have their
    value in the parent, and at least half of the parent's rows differ.

    An index from each value to the columns that hold it answers all pairs at once:
    every value adds the child's rows to each pair of its holders. A column paired
    with itself gives its rows and different values. What remains after adding up
    is one row per pair of columns, whatever the size of the tables.
    """
    index = union_all([column_values(df, name) for name, df in tables.items()])
    holders = index.groupBy("kind", "value").agg(F.collect_list(F.struct("holder", "rows")).alias("held"))
    pairs = (
        holders.select(F.explode("held").alias("child"), "held")
        .select("child", F.explode("held.holder").alias("parent"))
        .groupBy(F.col("child.holder").alias("child"), "parent")
        .agg(F.sum("child.rows").alias("found"), F.count(F.lit(1)).alias("values"))
    )
    itself = F.col("child") == F.col("parent")
    known = (
        pairs.withColumn("child_rows", F.max(F.when(itself, F.col("found"))).over(Window.partitionBy("child")))
        .withColumn("parent_rows", F.max(F.when(itself, F.col("found"))).over(Window.partitionBy("parent")))
        .withColumn("parent_values", F.max(F.when(itself, F.col("values"))).over(Window.partitionBy("parent")))
    )
    orphans = F.col("child_rows") - F.col("found")
    refers = ~itself & (orphans * 100 <= F.col("child_rows") * ORPHAN_PERCENT) & (F.col("parent_values") * 2 >= F.col("parent_rows"))
    return known.where(refers).select(
        F.col("child.table").alias("child_table"),
        F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"),
        F.col("parent.column").alias("parent_column"),
        "child_rows",
        orphans.alias("orphan_rows"),
    )


def clashes_by_grouping(rows: DataFrame, names: Sequence[str]) -> int:
    """How many of ``rows`` agree with another on the columns ``names``."""
    n = F.col("_rows")
    return rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows")).agg(F.sum(F.when(n > 1, n))).head()[0] or 0


def count_clashes(codes: Sequence[np.ndarray], sets: Sequence[tuple[int, ...]]) -> Iterator[tuple[tuple[int, ...], int]]:
    """Each set of columns with its number of clashing rows. ``codes`` holds a
    number from 0 for every value of a column.

    A set is counted over the rows that clash on its first columns only: others can't
    clash on more.
    """
    size = len(codes[0])
    path = [((), np.arange(size), np.zeros(size, np.int64))]
    for columns in sorted(sets):
        while path[-1][0] != columns[: len(path) - 1]:
            path.pop()
        for column in columns[len(path) - 1 :]:
            before, rows, groups = path[-1]
            code = codes[column]
            _, groups, sizes = np.unique(groups * (code.max(initial=0) + 1) + code[rows], return_inverse=True, return_counts=True)
            clashing = sizes[groups] > 1
            path.append(((*before, column), rows[clashing], groups[clashing]))
        yield columns, len(path[-1][1])


def clashes_within_parts(parts: DataFrame, columns: Sequence[str], sets: Sequence[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """The clashing rows of each of ``sets``, given as places in ``columns``. Rows
    that agree on such a set must lie in one partition of ``parts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if some := [b for b in batches if b.num_rows]:
            values = pa.Table.from_batches(some)
            codes = [values[c].combine_chunks().dictionary_encode("encode").indices.to_numpy().astype(np.int64) for c in columns]
            found = dict(count_clashes(codes, sets))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sets)), pa.int32()), pa.array([found[s] for s in sets], pa.int64())], names=["number", "clashing"])

    counted = parts.mapInArrow(count, "number int, clashing long").groupBy("number").agg(F.sum("clashing")).collect()
    return dict.fromkeys(sets, 0) | {sets[number]: clashing for number, clashing in counted}


def table_keys(df: DataFrame) -> tuple[list[tuple[list[str], int]], int]:
    """The smallest column sets that identify a row of ``df``, each with its
    clashing rows, and the number of different rows.

    Rows are dealt out by the column with the most values. Rows that agree on any set
    with this column then lie together, so all these sets are counted in place. The
    sets without it follow in the same way by the next column. Before rows are dealt
    out by a column with few values, it is asked whether all columns that are left
    identify a row together; if not, none of their sets does. A set that contains a key
    is not tried.
    """
    spread = df.agg(*[F.approx_count_distinct(c).alias(c) for c in df.columns]).head().asDict()
    columns = sorted(df.columns, key=lambda c: -spread[c])
    tasks = max(1, -(-df.count() // ROWS_TOGETHER))
    # Equal rows lie together already, so that distinct() leaves them where they are.
    rows = df.repartition(tasks, columns[0]).distinct().checkpoint()
    total = rows.count()
    keys: dict[tuple[int, ...], int] = {}

    def try_sets(parts: DataFrame, sets: Sequence[tuple[int, ...]]) -> None:
        for names, clashing in clashes_within_parts(parts, columns, sets).items():
            if clashing * 100 <= total * CLASH_PERCENT:
                keys[names] = clashing

    def untried(first: int, size: int) -> list[tuple[int, ...]]:
        sets = ((first, *others) for others in combinations(range(first + 1, len(columns)), size))
        return [names for names in sets if not any(set(key) <= set(names) for key in keys)]

    for first in range(len(columns)):
        uneven = spread[columns[first]] < VALUES_PER_TASK * tasks
        if first and uneven and clashes_by_grouping(rows, columns[first:]) * 100 > total * CLASH_PERCENT:
            break
        parts = rows.repartition(tasks, columns[first]) if first else rows
        sets: list[tuple[int, ...]] = []
        for size in range(len(columns) - first):
            if sets and len(sets) + len(untried(first, size)) > SETS_TOGETHER:
                try_sets(parts, sets)
                sets = []
            sets += untried(first, size)
        if sets:
            try_sets(parts, sets)
    smallest = {names: n for names, n in keys.items() if not any(set(key) < set(names) for key in keys)}
    return [([c for c in df.columns if columns.index(c) in names], clashing) for names, clashing in smallest.items()], total


def key_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and smallest set of columns on which at most one in a
    hundred of its different rows agrees with another. NULL equals NULL; repeated
    rows count once. In an empty table every single column qualifies."""
    spark = next(iter(tables.values())).sparkSession
    found = []
    for name, df in tables.items():
        keys, total = table_keys(df)
        found += [(name, names, clashing, total) for names, clashing in keys]
    return spark.createDataFrame(found, "table_name string, key_columns array<string>, clashing_rows bigint, different_rows bigint")
