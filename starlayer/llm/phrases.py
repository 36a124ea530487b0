"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by its own letters: deterministic coin tossing gives
each letter a small label that depends on a few letters before it, and labels
higher than both neighbours start a phrase. A phrase is named by a hash of its
letters, the names are parsed in the same way, and so on. Equal passages thus get
equal phrase names inside, wherever they stand. The fingerprint keeps the
least name of each of 64 classes of names, so the share of equal places of two
fingerprints estimates how much text they have in common.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.texts import batch_function, ordered_ranges

PLACES = 64
LEVELS = 8
# Phrases of the first levels are syllables that all texts share.
FIRST_LEVEL = 3
# Letters parsed together; a longer text is parsed by itself.
LETTERS = 1 << 19
EMPTY = 0xFFFF
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _name(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each run of symbols, from their values and order."""
    sizes = np.diff(starts, append=len(symbols))
    place = (np.arange(len(symbols)) - np.repeat(starts, sizes)).astype(np.uint64)
    return _mix(np.add.reduceat(_mix(symbols + place * _MULTIPLIER), starts))


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Coin tossing: the lowest bit in which a symbol differs from the one
    before it, and that bit's value; repeated until labels are below 6. The
    first symbol of a text is compared with its own opposite."""
    for _ in range(4):
        before = np.roll(symbols, 1)
        before[first] = ~symbols[first]
        differ = symbols ^ before
        bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        symbols = bit * np.uint64(2) + (symbols >> bit & np.uint64(1))
    return symbols


def parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases that ``symbols`` fall into. ``first``
    marks where texts start; no phrase reaches over such a place, so a text's
    phrases don't depend on the texts parsed with it."""
    runs = np.flatnonzero(first | (symbols != np.roll(symbols, 1)))
    symbols, first = _name(symbols, runs), first[runs]
    labels = _labels(symbols, first)
    # The last symbol of a text starts no phrase either.
    inner = ~(first | np.roll(first, -1))
    peak = inner & (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    starts = np.flatnonzero(first | peak)
    return _name(symbols, starts), first[starts]


def _fingerprints(texts: list[str]) -> np.ndarray:
    least = np.full((len(texts), PLACES), EMPTY, np.uint64)
    sizes = np.array([len(t) for t in texts])
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.flatnonzero(sizes)
    first = np.zeros(len(symbols), bool)
    first[(np.cumsum(sizes) - sizes)[owner]] = True
    for depth in range(1, LEVELS + 1):
        if not len(owner):
            break
        symbols, first = parse(symbols, first)
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(symbols))
        single = np.repeat(sizes == 1, sizes)
        text = np.repeat(owner, sizes)
        told = single | (depth >= FIRST_LEVEL)
        np.minimum.at(least, (text[told], (symbols[told] >> np.uint64(58)).astype(int)), symbols[told] >> np.uint64(40) & np.uint64(0xFFFF))
        # A text that has become one phrase is done.
        symbols, first, owner = symbols[~single], first[~single], owner[sizes > 1]
    return least.astype(np.uint16)


def text_fingerprints(texts: list[str]) -> np.ndarray:
    """One row of :data:`PLACES` numbers per text; :data:`EMPTY` where no name falls."""
    found, group, letters = [np.zeros((0, PLACES), np.uint16)], [], 0
    for text in texts:
        if group and letters + len(text) > LETTERS:
            found.append(_fingerprints(group))
            group, letters = [], 0
        group.append(text)
        letters += len(text)
    return np.concatenate([*found, _fingerprints(group)]) if group else found[0]


def written(fingerprints: np.ndarray) -> list[str]:
    """Four hexadecimal digits per place."""
    return [row.tobytes().hex() for row in fingerprints.astype(">u2")]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of places, among those either fingerprint fills, where both
    are equal; 1 for two empty texts."""
    filled = (a != EMPTY) | (b != EMPTY)
    return np.where(filled.any(1), (filled & (a == b)).sum(1) / np.maximum(filled.sum(1), 1), 1.0)


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in column ``name``, in place of an
    input column of that name. NULL counts as an empty text; equal texts have
    equal fingerprints."""
    found = batch_function(lambda: lambda texts: [written(text_fingerprints([t.as_py().decode("utf-8", "replace") for t in texts]))], "fingerprint string")
    return docs.withColumn(name, found(F.col(text))["fingerprint"])


NEIGHBOURS = "doc_id long, n_chars long, fingerprint string, near_next double, edited_sha256 string, edited_fingerprint string, near_edited double"


def compare_neighbours(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """One row of :data:`NEIGHBOURS` per document, in ascending order of ``doc_id``:
    its fingerprint, how like it is to the next document's, and the same for
    ``edit(text, next text)``. The first document follows the last.

    NULL texts count as empty. Documents without an id come first, and rows of
    equal id follow each other by text. An empty table gives no rows.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place, firsts = ordered_ranges(docs, "doc_id", ranges)
    # The first document of a range is also sent to the end of the range before it.
    own = F.struct("range", F.lit(False).alias("copy"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(firsts))).alias("range"), F.lit(True).alias("copy"))
    starts = F.col("doc_id").isNull() | F.col("doc_id").isin([f for f in firsts if f is not None])
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("range"))
        .select("doc_id", "text", F.explode(F.when(starts, F.array(own, before)).otherwise(F.array(own))).alias("to"))
        .select("doc_id", "text", "to.*")
        .repartitionById(len(firsts), F.col("range"))
        .sortWithinPartitions("range", "copy", "doc_id", "text")
    )
    return ordered.mapInArrow(lambda batches: _compare(batches, edit), NEIGHBOURS)


def _compare(batches: Iterator[pa.RecordBatch], edit: Callable[[str, str], str]) -> Iterator[pa.RecordBatch]:
    rows, letters, closed = [], 0, False
    for batch in batches:
        for doc, text, copy in zip(batch["doc_id"].to_pylist(), batch["text"], batch["copy"].to_pylist()):
            if closed and copy:
                continue  # Of the copies that close a range only the first is the next document.
            if closed:
                rows, letters = [], 0
            closed = copy
            rows.append((doc, text.as_py()))
            letters += len(rows[-1][1])
            if closed or letters > LETTERS and len(rows) > 1:
                yield _neighbours(rows, edit)
                rows, letters = rows[-1:], len(rows[-1][1])


def _neighbours(rows: list[tuple[int | None, str]], edit: Callable[[str, str], str]) -> pa.RecordBatch:
    """Compares each row with the next; the last one is only looked at."""
    texts = [text for _, text in rows]
    edited = [edit(*pair) for pair in zip(texts, texts[1:])]
    plain, changed = text_fingerprints(texts), text_fingerprints(edited)
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in edited]
    columns = [[doc for doc, _ in rows[:-1]], [len(t) for t in texts[:-1]], written(plain[:-1]), likeness(plain[:-1], plain[1:]), digests, written(changed), likeness(plain[:-1], changed)]
    types = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.string(), pa.string(), pa.float64()]
    names = [field.split()[0] for field in NEIGHBOURS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
