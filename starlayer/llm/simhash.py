"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint takes each bit from the majority of its
shingles' hashes. Fingerprints within ``radius`` bits are found without
comparing all pairs: every bit position is given a vector of radius + 1 bits,
and each non-zero vector of that length makes one table, keyed by the bits whose
vectors have an odd product with it. Any ``radius`` differing bits leave some
table's key untouched, so every pair in reach meets in some table.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.texts import text_function
from starlayer.operators.components import connected_components
from starlayer.session import checkpoint_dir

BITS = 64
HASH_SEED = 42
# Shingles counted at a time, so that a very long text needs no more memory.
BLOCK = 65_536
# Distinct fingerprints compared pair by pair; larger buckets are divided further.
BUCKET = 128


def _shingles(text: bytes, length: int):
    """Hashes of the runs of ``length`` words, in blocks."""
    words = text.lower().split()  # bytes: A-Z only, and ASCII white space
    if 0 < len(words) < length:
        yield [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]
    for start in range(0, len(words) - length + 1, BLOCK):
        part = words[start : start + BLOCK + length - 1]
        runs = zip(*(part[i:] for i in range(length)))
        yield [xxhash.xxh64_intdigest(run, HASH_SEED) for run in map(b" ".join, runs)]


def fingerprint(text: bytes, length: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words."""
    total, ones = 0, np.zeros(BITS, np.int64)
    for hashes in _shingles(text, length):
        data = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(data, axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """The tables' bit masks as signed 64-bit integers. ``turn`` deals the
    vectors to the bit positions in another way."""
    vectors = 2 ** (radius + 1) - 1
    step = [s for s in range(1, BITS, 2) if s % 3 and s % 5][turn % 8]
    dealt = [(i * step % BITS) % vectors + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, v in enumerate(dealt) if (v & t).bit_count() % 2) for t in range(1, vectors + 1)]
    return [m - 2**BITS if m >= 2 ** (BITS - 1) else m for m in masks]


def _tables(members: DataFrame, radius: int, turn: int) -> DataFrame:
    keys = [
        F.xxhash64("bucket", F.lit(i), F.col("fp").bitwiseAND(F.lit(m).cast("long")))
        for i, m in enumerate(covering_masks(radius, turn))
    ]
    return members.select("fp", F.explode(F.array(*keys)).alias("bucket"))


def near_pairs(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(src, dst)`` of the distinct values of ``fp`` that differ in at
    most ``radius`` bits, together with enough to connect every group.

    A bucket above :data:`BUCKET` members is dealt into further tables by
    other masks until it is small; members differ somewhere, so this ends.
    """
    checkpoint_dir(fingerprints.sparkSession)
    members = fingerprints.select("fp", F.lit(0).cast("long").alias("bucket"))
    found, turn = None, 0
    while True:
        buckets = _tables(members, radius, turn).checkpoint()
        sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        small = buckets.join(sizes.where(F.col("n") <= BUCKET).select("bucket"), "bucket")
        other = small.select("bucket", F.col("fp").alias("dst"))
        pairs = (
            small.withColumnRenamed("fp", "src")
            .join(other, "bucket")
            .where((F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius))
            .select("src", "dst")
        )
        found = pairs if found is None else found.unionByName(pairs)
        members = buckets.join(sizes.where(F.col("n") > BUCKET).select("bucket"), "bucket").checkpoint()
        turn += 1
        if members.isEmpty():
            return found.distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is
    the smallest key reachable over links of at most ``radius`` differing
    bits. Texts without words share fingerprint zero and are linked like any
    other. Rows with a NULL key take part and link others.
    """
    checkpoint_dir(docs.sparkSession)
    hashed = text_function(lambda: lambda value: (fingerprint(value, shingle),), "fp long")
    prints = docs.select(F.col(key).alias("_key"), hashed(F.col(text))["fp"].alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("_key").alias("least")).checkpoint()
    groups = connected_components(distinct.select(F.col("fp").alias("node")), near_pairs(distinct, radius))
    groups = distinct.join(groups, distinct["fp"] == groups["node"]).select("fp", "least", "component")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("_key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group kept: that of the smallest
    ``doc_id``. Documents with a NULL ``doc_id`` are kept."""
    found = near_duplicates(docs, shingle, radius)
    repeats = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
