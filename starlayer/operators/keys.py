"""Keyed row selection, ranking and numbering.

All four operators avoid sending a whole table, or a whole hot group, to one
task: the latest record per key is an aggregate with map-side combining, and
ranking and numbering use range partitioning over the full sort key, which
splits a hot key across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.session import checkpoint_dir

# Rows that one task should group or sort at most, unless a single key has more.
TASK_ROWS = 500_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_date: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Keeps one whole row per key: the latest ``order_date`` (NULL dates
    last), remaining ties going to the smallest ``tiebreak`` values, NULLs
    first. Older rows never fill gaps of the winner.

    A first-row-per-key window: Spark plans it with a partial group limit
    before the shuffle, so each task sends at most one row per key and a hot
    key costs no more than a cold one.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.col(order_date).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tiebreak]
    )
    return (
        df.withColumn("_latest_rank", F.row_number().over(w))
        .where(F.col("_latest_rank") == 1)
        .drop("_latest_rank")
    )


def superseded_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_date: str,
    tiebreak: Sequence[str],
    rank_name: str = "rank",
) -> DataFrame:
    """Rows that lose :func:`latest_per_key`, with their rank 2, 3, ... within
    the key. NULL keys form one group. Exact repeats get consecutive ranks.

    Rank is a row's global position in (key, order) minus the first position
    of its key, so a key holding a large share of the rows is numbered by many
    tasks instead of one.
    """
    order = [F.col(k).asc_nulls_first() for k in keys] + [
        F.col(order_date).desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in tiebreak],
    ]
    numbered = surrogate_keys(df, order, "_pos")
    first = numbered.groupBy(*[F.col(k).alias(f"_first_{k}") for k in keys]).agg(
        F.min("_pos").alias("_first")
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_first_{k}")) for k in keys]
    ranked = numbered.join(first, cond, "inner").select(
        *df.columns,
        (F.col("_pos") - F.col("_first") + 1).cast("int").alias(rank_name),
    )
    return ranked.where(F.col(rank_name) > 1)


def derive_end_dates(
    df: DataFrame, keys: Sequence[str], start: str, tiebreak: Sequence[str], end: str
) -> DataFrame:
    """``end`` becomes the next version's ``start`` minus one day within the
    key (ordered by start, then ``tiebreak``), NULL for the last version."""
    w = Window.partitionBy(*keys).orderBy(F.col(start), *[F.col(c) for c in tiebreak])
    return df.withColumn(end, F.date_sub(F.lead(F.col(start)).over(w), 1))


def surrogate_keys(df: DataFrame, order: Sequence[Column], name: str, buckets: int | None = None) -> DataFrame:
    """Numbers all rows 1..N without gaps in the global ``order``.

    ``order`` must be a total order up to exact repeats. The rows are range
    partitioned on the whole sort key, so a hot leading value is split across
    buckets; with ``buckets`` unset, adaptive execution sizes the buckets by
    bytes. Each bucket is sorted and the result checkpointed, which freezes
    bucket contents and order. A row's number is its bucket's offset (a
    prefix sum over one count per bucket) plus its position in the bucket.
    No step gathers the table into a single task.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(buckets, *order) if buckets else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    sizes = dict(ranged.groupBy(pid.alias("p")).count().collect())
    offsets, running = [], 0
    for p in range(ranged.rdd.getNumPartitions()):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return ranged.select((offset + position + 1).alias(name), *df.columns)


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of at most ``rows`` rows, dealt out by ``keys`` to tasks of about
    :data:`TASK_ROWS` rows or fewer.

    Left to itself, Spark joins partitions up to a size in compressed bytes; rows
    that compress well then take many times that size in a task's memory.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    return df.repartition(parts, *keys)


def quantile_groups(df: DataFrame, order: Sequence[Column], groups: int, name: str) -> DataFrame:
    """Splits rows, in ``order``, into ``groups`` groups numbered 1..groups
    whose sizes differ by at most one, larger groups first (SQL ``NTILE``).

    Positions come from :func:`surrogate_keys`, so no single task sees the
    whole table.
    """
    numbered = surrogate_keys(df, order, "_pos")
    total = numbered.count()
    size, extra = divmod(total, groups)
    pos = F.col("_pos")
    big = extra * (size + 1)
    group = F.when(pos <= big, F.floor((pos - 1) / (size + 1)) + 1)
    if size > 0:
        group = group.otherwise(F.floor((pos - big - 1) / size) + extra + 1)
    return numbered.withColumn(name, group.cast("int")).drop("_pos")
