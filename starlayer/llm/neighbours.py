"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and fast Hadamard transforms, three times) turns
a vector, and the signed axis nearest to it names its cell. Several rotations
make several tables. A query visits, in every table, the cells of the axes
nearest to it, and the vectors found there are compared exactly. How many cells
are needed is measured on a sample of queries compared with every vector.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.session import checkpoint_dir

TABLES = 4
SEED = 20
# Queries, chosen by hash, whose true neighbours set the number of cells to visit.
SAMPLE = 256
# Share of the sample's true neighbours that the visited cells must hold.
FOUND = 0.95
# Vectors and queries compared in one task; larger cells are dealt to several.
CELL_VECTORS, CELL_QUERIES = 16_384, 4_096
# Queries compared at a time.
ROWS = 256


class Rotations:
    """The tables' pseudo-rotations for vectors of up to ``size`` components;
    shorter ones count as padded with zeros."""

    def __init__(self, size: int):
        self.size = size
        self.width = 1 << max(1, size - 1).bit_length()
        self.signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (TABLES, 3, self.width))

    def matrix(self, vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
        sizes = np.diff(vectors.offsets.to_numpy())
        out = np.zeros((len(vectors), width or self.size))
        out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
        return out

    def axes(self, vectors: pa.ListArray) -> Iterator[np.ndarray]:
        """Per table, how near each vector is to each signed axis."""
        plain = self.matrix(vectors, self.width)
        for signs in self.signs:
            turned = plain
            for flips in signs:
                turned = turned * flips
                half = 1
                while half < self.width:
                    pairs = turned.reshape(len(turned), -1, 2, half)
                    turned = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(plain.shape)
                    half *= 2
            yield np.concatenate([turned, -turned], 1)

    def cells(self, vectors: pa.ListArray, visits: int = 1) -> np.ndarray:
        """The ``visits`` nearest cells of each vector in every table."""
        found = [np.argsort(-near, 1, kind="stable")[:, :visits] + i * 2 * self.width for i, near in enumerate(self.axes(vectors))]
        return np.concatenate(found, 1)

    def visits_needed(self, queries: pa.ListArray, cells: np.ndarray) -> np.ndarray:
        """For each query and each row of ``cells``: how many cells the query
        must visit before it meets that vector in some table."""
        least = np.full((len(queries), len(cells)), 2 * self.width)
        for i, near in enumerate(self.axes(queries)):
            place = np.argsort(np.argsort(-near, 1, kind="stable"), 1)
            least = np.minimum(least, place[:, cells[:, i] - i * 2 * self.width] + 1)
        return least


def highest(scores: np.ndarray, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``size`` highest scores of each row, equal ones by
    smaller key."""
    if scores.shape[1] > size:
        least = np.partition(scores, -size, 1)[:, -size]
        rows, columns = np.nonzero(scores >= least[:, None])
    else:
        rows, columns = np.nonzero(np.ones(scores.shape, bool))
    order = np.lexsort((keys[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < size
    return rows[kept], columns[kept]


def _cells(rotations: Rotations, visits: int) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            cells = rotations.cells(vectors, visits)
            yield pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], pa.array(cells.ravel(), pa.int32()))

    return F.explode(F.arrow_udf(run, "array<int>")("vector"))


def visits_for(points: DataFrame, queries: DataFrame, rotations: Rotations, top: int) -> int:
    """The least number of cells per table that hold the share :data:`FOUND` of
    the true neighbours of a sample of ``queries``."""
    sample = queries.select("key", "vector").orderBy(F.xxhash64("key"), "key").limit(SAMPLE).toArrow().combine_chunks()
    if not sample.num_rows:
        return 1
    asked, own = sample["vector"].combine_chunks(), sample["key"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = rotations.matrix(asked)
        for batch in batches:
            keys = batch["key"].to_numpy()
            scores = plain @ rotations.matrix(batch["vector"]).T
            scores[own[:, None] == keys] = -np.inf
            rows, columns = highest(scores, keys, top)
            visits = rotations.visits_needed(asked, rotations.cells(batch["vector"]))
            values = [rows, scores[rows, columns], visits[rows, columns]]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["query", "score", "visits"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    compared = points.select("key", "vector").mapInArrow(compare, "query long, score double, visits long").where("score > double('-infinity')")
    nearest = compared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    needed = nearest.agg(F.percentile("visits", F.lit(FOUND))).head()[0]
    return int(np.ceil(needed or 1))


def nearest_neighbours(vectors: DataFrame, asked: Column, top: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors``
    ``(vec_id, embedding)`` that meets ``asked``, the ``top`` other rows with the
    largest inner product among those found, or all if there are fewer. Equal
    scores are ranked by smaller ``vec_id``.

    Rows without id or vector, and vectors that are zero or hold NULL, NaN or
    infinite components, take no part. A shorter vector counts as padded with
    zeros. Equal vectors are compared once, whatever their number.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").alias("vector"), asked.alias("asked"))
    # A query may be among the copies itself, so one more than asked for is kept.
    copies = usable.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("copy") <= top + 1)
    points = copies.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select(F.col("ids")[0].alias("key"), "ids", "vector").checkpoint()
    members = usable.where("asked").select(F.col("vec_id").alias("query_id"), "vector").join(points.select("key", "vector"), "vector").select("query_id", "key").checkpoint()
    queries = points.join(members.select("key").distinct(), "key", "left_semi")

    rotations = Rotations(points.agg(F.max(F.size("vector"))).head()[0] or 1)
    visits = visits_for(points, queries, rotations, top)
    found = compare_cells(
        points.select("key", "ids", "vector", _cells(rotations, 1).alias("cell")),
        queries.select(F.col("key").alias("query"), F.col("vector").alias("wanted"), _cells(rotations, visits).alias("cell")),
        rotations,
        top + 1,
    )
    # A vector met in several tables counts once.
    met = found.groupBy("query", "key").agg(F.first("score").alias("score"), F.first("ids").alias("ids"))
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = met.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= top + 1)
    lists = best.groupBy(F.col("query").alias("key")).agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, top)
    ranked = members.join(lists, "key").select("query_id", F.posexplode(others).alias("place", "f"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "f.vec_id", "f.score")


def compare_cells(points: DataFrame, queries: DataFrame, rotations: Rotations, top: int) -> DataFrame:
    """``(query, key, ids, score)``: the ``top`` vectors of each cell for every
    query that visits it. A cell with many vectors or queries is dealt to
    several tasks, each with a part of both."""

    def parts(cells: DataFrame, size: int, name: str) -> DataFrame:
        return cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    # One row per cell: their number depends on the vectors' length only.
    shares = F.broadcast(parts(points, CELL_VECTORS, "p").join(parts(queries, CELL_QUERIES, "q"), "cell"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        all_others = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_part")
        return rows.join(shares, "cell").select(*rows.columns, F.pmod(F.xxhash64(rows.columns[0]), F.col(own)).cast("int").alias(f"{own}_part"), all_others)

    def compare(near: pa.Table, asking: pa.Table) -> pa.Table:
        keys, plain = near["key"].to_numpy(), rotations.matrix(near["vector"].combine_chunks())
        wanted, names = rotations.matrix(asking["wanted"].combine_chunks()), asking["query"].to_numpy()
        out = [[], [], []]
        for start in range(0, len(wanted) if len(keys) else 0, ROWS):
            rows, columns = highest(wanted[start : start + ROWS] @ plain.T, keys, top)
            # Added up in one order, whatever the cell, so that equal pairs have equal scores.
            exact = (wanted[start + rows] * plain[columns]).sum(1)
            for column, values in zip(out, (names[start + rows], columns, exact)):
                column.append(values)
        query, at, score = (np.concatenate(c) if c else np.array([], np.int64) for c in out)
        found = near.select(["key", "ids"]).take(pa.array(at, pa.int64()))
        return pa.table({"query": pa.array(query, pa.int64()), "key": found["key"], "ids": found["ids"].cast(pa.list_(pa.int64())), "score": pa.array(score, pa.float64())})

    by = ["cell", "p_part", "q_part"]
    pairs = dealt(points, "p", "q").groupBy(*by).cogroup(dealt(queries, "q", "p").groupBy(*by))
    return pairs.applyInArrow(compare, "query long, key long, ids array<long>, score double")
