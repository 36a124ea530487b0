"""Product recommendations from what customers bought together.

For every pair of products it is counted how many customers bought both. The
chance that a buyer of one product buys another is estimated from these counts and
drawn towards the other product's share of all customers, so that products with few
buyers don't lead by chance. A customer's score for a product is the mean of these
chances over the products they have bought.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.session import checkpoint_dir

# Buyers' worth of weight that a product's overall share has in each estimate.
PRIOR_BUYERS = 200.0
# The table of all product pairs is sent to every task. It grows with the
# catalogue, not with sales; beyond this size the scores are refused.
MAX_PRODUCTS = 8_000
# Customers scored at a time.
CUSTOMERS = 1_024
# Products whose pairs are counted or sent at a time.
ROWS = 256


def _in_parts(batches: Iterator[pa.RecordBatch], products: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Customers, and for each the ascending places in ``products`` of what they bought."""
    for batch in batches:
        for start in range(0, batch.num_rows, CUSTOMERS):
            part = batch.slice(start, CUSTOMERS)
            sizes = pc.list_value_length(part["products"]).to_numpy()
            yield part["customer_key"].to_numpy(), np.split(np.searchsorted(products, part["products"].flatten().to_numpy()), np.cumsum(sizes)[:-1])


def _best(score: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, rank from 0 and column of the ``size`` highest scores of each row,
    ties to the smaller column; negative scores are left out."""
    least = np.partition(score, -min(size, score.shape[1]), 1)[:, -min(size, score.shape[1])]
    rows, columns = np.nonzero((score >= least[:, None]) & (score >= 0))
    order = np.lexsort((columns, -score[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[ranks < size], ranks[ranks < size], columns[ranks < size]


def purchase_sets(fact: DataFrame, until: dt.date) -> DataFrame:
    """``(customer_key, products)``: the different products each customer bought
    before ``until``, in ascending order; at most the whole catalogue."""
    lines = fact.where("product_key is not null and customer_key is not null").where(F.col("order_date") < F.lit(until))
    return lines.select("customer_key", "product_key").distinct().groupBy("customer_key").agg(F.sort_array(F.collect_list("product_key")).alias("products"))


def recommend_products(fact: DataFrame, until: dt.date, size: int = 10) -> DataFrame:
    """``(customer_key, rank, product_key, score)``: up to ``size`` products sold
    before ``until`` for each customer who had bought something by then, but not
    those. Equal scores go to the smaller product key."""
    checkpoint_dir(fact.sparkSession)
    sets = purchase_sets(fact, until).checkpoint()
    products = np.array(sorted(r[0] for r in sets.select(F.explode("products")).distinct().limit(MAX_PRODUCTS + 1).collect()), np.int64)
    if len(products) > MAX_PRODUCTS:
        raise ValueError(f"more than {MAX_PRODUCTS} products")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((len(products), len(products)), np.int32)
        for _, sets in _in_parts(batches, products):
            for bought in sets:
                for start in range(0, len(bought), ROWS):
                    together[bought[start : start + ROWS, None], bought[start:]] += 1
        for start in range(0, len(products), ROWS):
            a, b = np.nonzero(np.triu(together[start : start + ROWS], start))
            columns = [a + start, b, together[a + start, b].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "n"])

    # One table of pairs a core: what is added up then doesn't grow with the customers.
    dealt = sets.coalesce(fact.sparkSession.sparkContext.defaultParallelism)
    pairs = dealt.mapInArrow(count_pairs, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
    together = np.zeros((len(products), len(products)))
    a, b = pairs["a"].to_numpy(), pairs["b"].to_numpy()
    together[a, b] = together[b, a] = pairs["n"].to_numpy()
    buyers = together.diagonal()
    share = buyers / max(1, sets.count())
    chance = ((together + PRIOR_BUYERS * share) / (buyers[:, None] + PRIOR_BUYERS)).astype(np.float32)
    shared = fact.sparkSession.sparkContext.broadcast(chance)

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for customers, sets in _in_parts(batches, products):
            score = np.zeros((len(sets), len(products)), np.float32)
            for total, bought in zip(score, sets):
                for product in bought:
                    total += shared.value[product]
                total[bought] = -1
            rows, ranks, found = _best(score, size)
            mean = score[rows, found].astype(float) / np.array([len(bought) for bought in sets])[rows]
            columns = [customers[rows], (ranks + 1).astype(np.int32), products[found], mean]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["customer_key", "rank", "product_key", "score"])

    return sets.mapInArrow(recommend, "customer_key long, rank int, product_key long, score double")
