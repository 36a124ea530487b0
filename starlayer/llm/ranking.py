"""Ranked lexical search: a set of queries against every document.

Documents are first turned into counts of the words that any query holds. Each
task then searches its documents block by block with an inverted index of the
block. Short posting lists are added up term by term into accumulators; these
count as one more list, with a bound of its own, among the long lists, which
are read document by document. Lists whose bounds together can't lift a
document into the best found so far are only looked up, and documents that
can't get there are skipped.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.texts import text_function
from starlayer.session import checkpoint_dir

# Word characters keep their place, capital letters A-Z become small, the rest parts words.
_WORD = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_LETTERS = bytes(b if b in _WORD else 32 for b in bytes(range(256)).lower())
# Bytes of a text whose words are split off at a time.
PIECE = 1 << 22
# Text of queries searched in one pass over the documents; more take further passes.
QUERY_BYTES = 8 << 20
# Posting lists are short as long as together they name at most this share of a block's documents.
SHORT = 0.5
# Documents read at a time from the long lists.
STEP = 2048


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, piece by piece."""
    plain, start = text.translate(_LETTERS), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def count_words(docs: DataFrame, vocabulary: dict[bytes, int], text: str = "text") -> DataFrame:
    """``(doc_id, n, terms, counts)``: the number of words of each document and
    how often it holds those of ``vocabulary``, whose numbers start at 1."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        number = shared.value.get

        def count(value: bytes) -> tuple:
            n, found = 0, np.zeros(len(shared.value) + 1, np.int64)
            for words in words_of(value):
                n += len(words)
                found += np.bincount(np.fromiter(map(number, words, repeat(0)), np.int64, len(words)), minlength=len(found))
            terms = np.flatnonzero(found[1:]) + 1
            return n, terms.astype(np.int32), found[terms]

        return count

    counted = text_function(prepare, "n long, terms array<int>, counts array<long>")(F.col(text))
    return docs.select("doc_id", counted.alias("c")).select("doc_id", "c.*")


class Postings:
    """An inverted index of a block of documents. Each posting already holds
    what its term adds to the document's score."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray, size: int):
        order = np.lexsort((docs, terms))
        terms = terms[order]
        self.size, self.docs, self.scores = size, docs[order], scores[order]
        names, starts = np.unique(terms, return_index=True)
        bounds = np.maximum.reduceat(self.scores, starts) if len(starts) else starts
        self.lists = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(terms)], bounds.tolist())))

    def best(self, query: list[int], top: "Best") -> None:
        """Adds the block's documents that may be among the best of ``query``."""
        lists = sorted((self.lists[t] for t in query if t in self.lists), key=lambda e: e[1] - e[0])
        sizes = np.cumsum([end - start for start, end, _ in lists])
        short = int(np.searchsorted(sizes, SHORT * self.size, "right"))
        entries = [(self.docs[a:b], self.scores[a:b], bound) for a, b, bound in lists]
        if short:
            # Sums stay far below 2^53, so they are exact as doubles.
            sums = np.bincount(np.concatenate([e[0] for e in entries[:short]]), np.concatenate([e[1] for e in entries[:short]]), self.size)
            found = np.flatnonzero(sums)
            entries = [(found, sums[found].astype(np.int64), int(sums.max())), *entries[short:]]
        entries.sort(key=lambda e: e[2])
        reach = np.cumsum([e[2] for e in entries])
        for start in range(0, self.size, STEP):
            if not entries or reach[-1] < top.least:
                return
            # Documents found only in the lists before this one can't be among the best.
            needed = int(np.searchsorted(reach, top.least))
            sums = np.zeros(STEP, np.int64)
            for docs, scores, _ in entries[needed:]:
                a, b = np.searchsorted(docs, (start, start + STEP))
                sums[docs[a:b] - start] += scores[a:b]
            alive = np.flatnonzero(sums)
            sums = sums[alive]
            for i in range(needed - 1, -1, -1):
                hopeful = sums + reach[i] >= top.least
                alive, sums = alive[hopeful], sums[hopeful]
                docs, scores, _ = entries[i]
                at = np.minimum(np.searchsorted(docs, alive + start), len(docs) - 1)
                sums += np.where(docs[at] == alive + start, scores[at], 0)
            top.add(alive + start, sums)


class Best:
    """The highest-scoring documents of a query so far, and the score that the
    next one must reach."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.docs = self.scores = np.array([], np.int64)
        self.names = self.docs

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            docs, scores = np.concatenate([self.docs, self.names[docs[good]]]), np.concatenate([self.scores, scores[good]])
            kept = np.lexsort((docs, -scores))[: self.size]
            self.docs, self.scores = docs[kept], scores[kept]
            if len(kept) == self.size:
                self.least = max(1, int(self.scores[-1]))


def _search(index: DataFrame, queries: list[tuple[int | None, list[int]]], weights: np.ndarray, documents: int, words: int, top: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        found = [Best(top) for _ in asked]
        for batch in batches:
            counts = batch["counts"].flatten().to_numpy()
            terms = batch["terms"].flatten().to_numpy()
            docs = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["terms"]).to_numpy())
            length = 50 + 50 * batch["n"].to_numpy() * documents // words
            scores = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[docs]))
            block = Postings(terms, docs, scores, batch.num_rows)
            names = batch["doc_id"].to_numpy()
            for (_, query), best in zip(asked, found):
                best.names = names
                block.best(query, best)
        for (item, _), best in zip(asked, found):
            columns = [pa.array([item] * len(best.docs), pa.int64()), pa.array(best.docs, pa.int64()), pa.array(best.scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return index.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of ``docs`` for
    each item of ``items`` ``(item_id, text)``, best first, equal scores by
    ascending ``doc_id``. Documents that share no word with an item, or only
    words that every document holds, are not listed for it.

    A word counts for more the fewer documents hold it, and for less the
    longer the document. NULL texts hold no words. Documents without
    ``doc_id`` count in the statistics but are not listed; rows of equal
    ``doc_id`` are listed each. Items of equal ``item_id`` are one item.
    """
    checkpoint_dir(docs.sparkSession)
    size = items.agg(F.sum(F.octet_length("text") + 16)).head()[0] or 0
    passes = -(-size // QUERY_BYTES)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes)))
    found = [_one_pass(docs, items.where(part == i), top) for i in range(max(1, passes))]
    ranked = found[0]
    for other in found[1:]:
        ranked = ranked.unionByName(other)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _one_pass(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    asked: dict[int | None, set[bytes]] = {}
    for item, text in items.select("item_id", F.coalesce("text", F.lit("")).cast("binary")).toLocalIterator():
        asked.setdefault(item, set()).update(w for words in words_of(bytes(text)) for w in words)
    vocabulary = {word: i + 1 for i, word in enumerate(sorted(set().union(*asked.values())))}
    index = count_words(docs, vocabulary).checkpoint()
    documents, words = index.agg(F.count_if(F.col("n") > 0), F.sum("n")).head()
    holding = np.zeros(len(vocabulary) + 1)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding], np.int64)
    queries = [(item, [vocabulary[w] for w in sorted(found)]) for item, found in asked.items()]
    return _search(index, queries, weights, documents, words or 1, top)
