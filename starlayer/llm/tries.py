"""A prefix trie over conversations, built from whole sequences of turns.

A conversation's first d turns are named by a running 128-bit hash, so equal
beginnings have equal names and no text is compared or moved. Conversations
with equal last names are collapsed into one weighted sequence with a list of
those that end there; only sequences are then unfolded into their prefixes.
Sequences whose name is a proper prefix of another are no leaves, and the
weighted prefixes are added up to the trie's nodes.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.keys import surrogate_keys
from starlayer.session import checkpoint_dir

# Turns of one conversation that one task adds up; longer ones are shared out.
STRETCH = 65_536
# Conversation ids written into one piece of an end list.
PIECE = 10_000
NAME = ["a", "b"]


def running(rows: DataFrame, by: str, place: str, values: list[str], total, add) -> DataFrame:
    """Each of ``values`` becomes its running ``total`` over the rows of equal
    ``by`` in the order of ``place``. Sums of whole stretches are joined to
    the stretches after them, so no task needs all rows of one ``by``."""
    placed = rows.withColumn("_stretch", F.floor(F.col(place) / STRETCH))
    within = Window.partitionBy(by, "_stretch").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    # Only conversations of several stretches have anything to carry over.
    carried = (
        placed.groupBy(by, "_stretch")
        .agg(*[total(F.col(v)).alias(v) for v in values])
        .select(by, "_stretch", *[total(F.col(v)).over(earlier).alias(f"_{v}") for v in values])
        .where("_stretch > 0")
    )
    summed = placed.withColumns({v: total(F.col(v)).over(within) for v in values}).join(carried, [by, "_stretch"], "left")
    return summed.select(*[(add(F.col(c), F.coalesce(f"_{c}", F.lit(0))) if c in values else F.col(c)).alias(c) for c in rows.columns])


def _names(*parts: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in enumerate(NAME)]


def named_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, a, b, parent_a, parent_b, chars, ends)``: every prefix
    of every conversation, the empty one included; ``ends`` marks the whole one."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    short = turns.where("conv_id is not null").select("conv_id", "turn", *_names(role, text), F.length(text).cast("long").alias("chars"))
    numbered = surrogate_keys(short, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "n")
    first = numbered.groupBy("conv_id").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("turns"))
    depth = F.col("n") - F.col("first") + 1
    placed = numbered.join(first, "conv_id").select("conv_id", depth.alias("depth"), *_names(depth, F.col("a"), F.col("b")), "chars", (depth == F.col("turns")).alias("ends"))
    # A name is the exclusive or of the hashes of its turns and their places.
    turn_names = placed.withColumns({f"parent_{c}": F.col(c) for c in NAME})
    chained = running(turn_names, "conv_id", "depth", NAME, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    chained = chained.withColumns({f"parent_{c}": F.col(c).bitwiseXOR(F.col(f"parent_{c}")) for c in NAME})
    empty = {**dict.fromkeys(["depth", *NAME, "chars"], F.lit(0).cast("long")), "ends": F.col("turns").isNull()}
    roots = conversations.join(first, "conv_id", "left").select("conv_id", *[value.alias(name) for name, value in empty.items()])
    return chained.unionByName(roots, allowMissingColumns=True).checkpoint()


def end_lists(ends: DataFrame) -> DataFrame:
    """``(a, b, ends_sha256)``: the digest of the comma-joined ids of the
    conversations that end at each name, in ascending order.

    Ids are joined in pieces of bounded length; the digest itself needs their
    order, so one task reads a name's pieces one after another.
    """
    pieces = (
        ends.groupBy("a", "b", F.expr(f"conv_id div {PIECE}").alias("piece"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "piece")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state, done = None, None, []
        for batch in batches:
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if name != (a, b):
                    if state:
                        done.append((*name, state.hexdigest()))
                    name, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield _rows(done)
            done = []
        if state:
            yield _rows([(*name, state.hexdigest())])

    return pieces.mapInArrow(digest, "a long, b long, ends_sha256 string")


def _rows(values: list[tuple]) -> pa.RecordBatch:
    columns = zip(*values) if values else ([], [], [])
    types = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``
    ``(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation with that beginning, ``depth`` its
    turns, ``parent_conv_id`` the ``conv_id`` of the beginning one turn shorter,
    ``n_convs`` the conversations that share it and ``n_children`` its different
    continuations. Over the beginning and all its continuations, ``n_leaves``
    counts those without any and ``saved_tokens`` adds up the letters of last
    turns that sharing saves. ``ends_sha256`` is the digest of the ids of the
    conversations that are no longer than it.

    Turns are ordered by ``turn``, NULL first, and equal ones by content, so
    repeated rows are repeated turns. NULL roles and texts count as empty;
    rows without ``conv_id`` are left out. ``conversations`` names, by
    ``conv_id``, those that may have no turns. An empty table has no nodes.
    """
    checkpoint_dir(turns.sparkSession)
    if conversations is None:
        conversations = turns
    prefixes = named_prefixes(turns, conversations.select("conv_id").where("conv_id is not null").distinct())
    ends = prefixes.where("ends").select("conv_id", *NAME)
    sequences = ends.groupBy(*NAME).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    unfolded = prefixes.drop("ends").join(sequences.select("conv_id", "weight"), "conv_id")
    continued = unfolded.select(*[F.col(f"parent_{c}").alias(c) for c in NAME]).where("a is not null").distinct()
    leaves = sequences.join(continued, NAME, "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))
    unfolded = unfolded.join(leaves, "conv_id", "left").checkpoint()
    nodes = (
        unfolded.groupBy(*NAME)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
            *[F.first(c).alias(c) for c in ("depth", "chars", "parent_a", "parent_b")],
        )
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
        .checkpoint()
    )
    # A node is counted for its smallest conversation, whose own nodes are the
    # last ones on its path. A subtree then saves what its conversations'
    # own nodes save, less those of its smallest conversation above it.
    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("own"))
    below = unfolded.select("conv_id", *NAME).join(own, "conv_id").groupBy(*NAME).agg(F.sum("own").alias("below"))
    above = running(nodes.select(*NAME, "conv_id", "depth", F.col("saved").alias("above")), "conv_id", "depth", ["above"], F.sum, lambda x, y: x + y)
    children = nodes.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(below, NAME)
        .join(above.select(*NAME, "above"), NAME)
        .join(children, NAME, "left")
        .join(end_lists(ends), NAME, "left")
        .join(parents, ["parent_a", "parent_b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            (F.col("below") - F.col("above") + F.col("saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
