"""Toxicity by two class-conditional Kneser-Ney models over letters.

Words are read letter by letter, each letter predicted from the five before
it, so an insulting stem is known with any ending. The toxic and the ordinary
model keep their own counts for the longest context and share the
continuation counts of all shorter ones: an expression rare in both classes is
as likely under either and says nothing. A word's evidence is the difference
of both log-likelihoods beyond what chance brings, and a text's evidence that of
its words over their number.

The model is a table in shared storage that grows with the labelled texts. Tasks
read it slice by slice to look up the words they meet.
"""

import re
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.texts import batch_function, kept, text_function
from starlayer.session import checkpoint_dir, scratch_path

ORDER = 6
DISCOUNT = 0.75
# How many occurrences the shared model counts for within each class.
PRIOR = 100.0
# Evidence of a word up to this many nats is what chance brings, and is left out.
CHANCE = 1.0
START, END = "\x01", "\x02"
# Entries of the model that a task holds at a time.
SLICE = 1 << 21
# One odd multiplier per letter of a run; their weighted sum is the run's key.
MULTIPLIERS = np.random.default_rng(6).integers(1 << 62, 1 << 63, ORDER, np.uint64) | np.uint64(1)
# Labelled documents whose evidence sets the threshold.
CALIBRATION_ROWS = 20_000
# Labels are sent to every task up to this many rows of 16 bytes, and joined by shuffle beyond.
BROADCAST_ROWS = 2_000_000
# Words whose evidence a task remembers; beyond it the memory starts afresh, which costs time only.
REMEMBERED = 150_000
# New words looked up at a time.
LEARNT_TOGETHER = 1 << 15
FOLDS = 5

_WORD = re.compile(r"\w+")


def words_of(text: bytes) -> list[str]:
    return _WORD.findall(text.decode("utf-8", "replace").lower())


def fold_of(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % FOLDS


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text, toxic)`` of documents with a label, one row each; a
    document labelled both ways counts as toxic."""
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if labels.count() <= BROADCAST_ROWS:
        marks = F.broadcast(marks)
    return docs.select("doc_id", "text").join(marks, "doc_id")


def word_counts(labelled: DataFrame) -> DataFrame:
    """``(word, ordinary, toxic)``: how many texts of either class hold each word."""
    words = labelled.select(
        F.split(text_function(lambda: lambda value: (" ".join(set(words_of(value))),), "words string")(F.col("text"))["words"], " ").alias("words"),
        (F.col("toxic") > 0).cast("long").alias("bad"),
    )
    return (
        # For a plain explode Spark would look for texts without words first, and so read every text twice.
        words.select(F.explode_outer("words").alias("word"), "bad")
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum(1 - F.col("bad")).alias("ordinary"), F.sum("bad").alias("toxic"))
    )


def run_keys(letters: np.ndarray) -> np.ndarray:
    """The key of every run of :data:`ORDER` letters, given as code points."""
    n = max(0, len(letters) - ORDER + 1)
    keys = np.zeros(n, np.uint64)
    for i, multiplier in enumerate(MULTIPLIERS):
        keys += letters[i : i + n].astype(np.uint64) * multiplier
    return keys.view(np.int64)


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _keys_of_runs(runs: pa.Array) -> list[np.ndarray]:
    return [run_keys(_letters("".join(run.as_py().decode() for run in runs)))[::ORDER]]


def evidence_table(counts: DataFrame) -> DataFrame:
    """``(key, evidence)``: log-ratio of the toxic to the ordinary
    probability of the last letter of each run of six seen. What neither class
    has seen is left to the shared counts and so says nothing."""
    padded = F.concat(F.lit(START * (ORDER - 1)), "word", F.lit(END))
    grams = (
        counts.select("ordinary", "toxic", padded.alias("w"))
        .select("ordinary", "toxic", "w", F.explode(F.sequence(F.lit(1), F.length("w") - ORDER + 1)).alias("i"))
        .groupBy(F.expr(f"substring(w, i, {ORDER})").alias("gram"))
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .checkpoint()
    )
    shorter = {ORDER: grams}
    for order in range(ORDER - 1, 0, -1):
        shorter[order] = shorter[order + 1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    total = shorter[1].agg(F.sum("n")).head()[0] or 1
    shared = shorter[1].select("gram", (F.col("n") / total).alias("p"))
    for order in range(2, ORDER):
        level = shorter[order].select("gram", "n", F.expr(f"substring(gram, 1, {order - 1})").alias("context"), F.expr("substring(gram, 2)").alias("rest"))
        sums = level.groupBy("context").agg(F.sum("n").alias("s"), F.count(F.lit(1)).alias("t"))
        shared = (
            level.join(sums, "context")
            .join(shared.select(F.col("gram").alias("rest"), F.col("p").alias("q")), "rest")
            .select("gram", ((F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("t") * F.col("q")) / F.col("s")).alias("p"))
        )
    top = grams.select("*", F.expr(f"substring(gram, 1, {ORDER - 1})").alias("context"), F.expr("substring(gram, 2)").alias("rest"))
    contexts = top.groupBy("context").agg(
        F.sum("ordinary").alias("s_ordinary"), F.sum("toxic").alias("s_toxic"), F.count(F.lit(1)).alias("t")
    )
    both, all_after = F.col("ordinary") + F.col("toxic"), F.col("s_ordinary") + F.col("s_toxic")
    pooled = (both - DISCOUNT + DISCOUNT * F.col("t") * F.col("p")) / all_after

    def likelihood(c: str) -> Column:
        return (F.col(c) + PRIOR * pooled) / (F.col(f"s_{c}") + PRIOR)

    joined = top.join(contexts, "context").join(shared.select(F.col("gram").alias("rest"), "p"), "rest")
    key = batch_function(lambda: _keys_of_runs, "key long")(F.col("gram"))["key"]
    return joined.select(key.alias("key"), F.log(likelihood("toxic") / likelihood("ordinary")).cast("float").alias("evidence"))


def write_model(table: DataFrame, folder: str) -> int:
    """Writes the evidence table to ``folder`` in slices of about :data:`SLICE`
    entries and returns their number."""
    table = table.checkpoint()
    slices = max(1, -(-table.count() // SLICE))
    number = F.pmod("key", F.lit(slices)).cast("int")
    table.withColumn("slice", number).repartitionById(slices, F.col("slice")).write.partitionBy("slice").parquet(folder)
    return slices


def read_slice(folder: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of a slice and their evidence."""
    store, root = fs.FileSystem.from_uri(f"{folder}/slice={number}")
    if store.get_file_info(root).type == fs.FileType.NotFound:
        return np.zeros(1, np.int64), np.zeros(1, np.float32)
    rows = pq.read_table(root, columns=["key", "evidence"], filesystem=store)
    keys, evidence = rows["key"].to_numpy(), rows["evidence"].to_numpy()
    order = np.argsort(keys)
    return keys[order], evidence[order]


class _Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordEvidence:
    """Mean evidence per word of texts. New words of a batch are looked up
    together, letter by letter."""

    def __init__(self, folder: str, slices: int):
        self.folder, self.slices = folder, slices
        self.forget()

    def forget(self) -> None:
        self.numbers, self.evidence = _Numbers(), np.zeros(0)

    def learn(self, words: list[str]) -> None:
        sizes = np.array([len(w) + ORDER for w in words])
        starts = np.cumsum(sizes) - sizes
        keys, inverse = np.unique(run_keys(_letters("".join(START * (ORDER - 1) + w + END for w in words))), return_inverse=True)
        value = np.zeros(len(keys))
        # The last slice read is kept, so a model of a single slice is read once.
        for known, evidence in (kept(read_slice, self.folder, i) for i in range(self.slices)):
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            value += np.where(known[at] == keys, evidence[at], 0)
        # The runs that reach into the next word's start are left out.
        n = len(inverse)
        inside = np.arange(n) - np.repeat(starts, sizes)[:n] <= np.repeat(sizes, sizes)[:n] - ORDER
        found = np.add.reduceat(value[inverse] * inside, starts)
        self.evidence = np.concatenate([self.evidence, np.maximum(found - CHANCE, 0)])

    def means(self, texts: pa.Array) -> list[list[float]]:
        if len(self.numbers) > REMEMBERED:
            self.forget()
        numbered = []
        for text in texts:
            words = words_of(text.as_py())
            numbered.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        new = islice(self.numbers, len(self.evidence), None)
        while some := list(islice(new, LEARNT_TOGETHER)):
            self.learn(some)
        return [[float(self.evidence[words].mean()) if len(words) else 0.0 for words in numbered]]


def fit_threshold(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over the evidence per word,
    by Newton's method with a slight pull towards zero slope."""
    scale = evidence.std() or 1.0
    x = np.column_stack([evidence / scale, np.ones(len(evidence))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-4]), x.T @ (toxic - p) - np.array([1e-2, 1e-4]) * beta)
        beta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return float(beta[0] / scale), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1 (likelier toxic), which
    replaces an input column of that name.

    Labels are learnt only from documents whose ``crc32(doc_id) % 5`` is not
    0; of those, remainder 1 sets the threshold and the others are counted.
    ``known`` holds the texts of labelled documents where ``docs`` lacks some.
    A NULL or empty text has no evidence and scores by the threshold alone;
    without labels of both classes every score is the toxic share, or 0.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    labelled = labelled_texts(docs if known is None else known, labels).withColumn("fold", fold_of(F.col("doc_id")))
    folder = scratch_path(spark, "toxicity-model")
    slices = write_model(evidence_table(word_counts(labelled.where("fold > 1"))), folder)
    measure = batch_function(lambda: WordEvidence(folder, slices).means, "evidence double")
    rows = (
        labelled.where("fold = 1")
        .select("doc_id", measure(F.col("text"))["evidence"].alias("evidence"), (F.col("toxic") > 0).cast("double").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(CALIBRATION_ROWS)
        .toArrow()
    )
    toxic = rows["toxic"].to_numpy()
    if 0 < toxic.sum() < len(toxic):
        slope, offset = fit_threshold(rows["evidence"].to_numpy(), toxic)
        score = 1 / (1 + F.exp(-(slope * measure(F.col("text"))["evidence"] + offset)))
    else:
        score = F.lit(float(toxic.mean()) if len(toxic) else 0.0)
    return docs.withColumn("toxicity", score)
