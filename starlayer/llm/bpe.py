"""Byte-pair encoding by forced boundaries.

Two bytes that never stand together inside any token of a vocabulary can never
be merged, so the text may be cut between them: the fragments are encoded
independently and their ids joined. White space is such a place wherever no
token holds any, and so is every place where the tokenizer parts words. Words recur
all the time: each is cut further inside, encoded once per worker process and then
looked up.
"""

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from starlayer.llm.texts import kept, text_function

# Words remembered per process; beyond it the memory starts afresh, which costs time only.
REMEMBERED = 200_000
# str.split() cuts at these, the tokenizers' white space does not include them.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
# Letters and marks that need no normalisation but lower case.
_PLAIN = re.compile(r"[ \t\n\r!-~\u00c0-\u00ff]*+")
# Byte-level vocabularies write bytes that have no printable Latin-1 letter as U+0100 and on.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


def byte_letters(word: str) -> str:
    """A word as the vocabulary spells it: one letter for each UTF-8 byte."""
    return word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(_BYTE_LETTERS)


def plain_pattern(pattern: str) -> str:
    """``pattern`` for texts of plain letters only, its letter and number classes spelt out."""
    for kind in "LN":
        members = "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)
        pattern = pattern.replace(rf"[\p{{{kind}}}]", f"[{members}]").replace(rf"\p{{{kind}}}", members)
    return pattern


class Learnt(dict):
    """Remembers what ``find`` gives for each key."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, key: str) -> bytes:
        self[key] = value = self.find(key)
        return value


class FragmentEncoder:
    """Encodes texts to token ids, as little-endian unsigned 32-bit integers.

    Takes the JSON text of a tokenizer that splits at white space, marks word
    ends by a suffix and keeps no white space in its tokens.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(definition)
        model = described["model"]
        suffix = model.get("end_of_word_suffix")
        inner = [t.removesuffix(suffix or "") for t in model["vocab"]]
        self.joined = {(a, b) for t in inner for a, b in zip(t, t[1:])}
        if not suffix or any(mark in pair for pair in self.joined for mark in "ĠĊ "):
            raise ValueError("white space is no certain cut for this tokenizer")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.last = self.tokenizer.model
        self.inside = models.BPE(vocab=model["vocab"], merges=merges)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.plain_words = re.compile(plain_pattern(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])).findall
        self.words = Learnt(lambda word: self._encode_word(byte_letters(word)))
        self.pieces = Learnt(self._encode_piece)

    def fragments(self, word: str) -> list[str]:
        """``word``, given in the vocabulary's byte letters, cut at every pair
        that no token holds."""
        if self.joined.issuperset(zip(word, word[1:])):
            return [word]
        cuts = [i for i in range(1, len(word)) if (word[i - 1], word[i]) not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _encode_word(self, word: str) -> bytes:
        """One word in byte letters, its fragments encoded independently."""
        *inner, last = self.fragments(word)
        ids = [t.id for f in inner for t in self.inside.tokenize(f)]
        ids += [t.id for t in self.last.tokenize(last)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_piece(self, piece: str) -> bytes:
        """Any text without white space, by the tokenizer's own steps."""
        if any(s in piece for s in self.special):
            return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        plain = self.tokenizer.normalizer.normalize_str(piece)
        return b"".join(self._encode_word(w) for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def encode(self, text: str) -> bytes:
        if len(self.words) + len(self.pieces) > REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        if any(c in text for c in _NOT_SPACE):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            return b"".join(map(self.words.__getitem__, self.plain_words(text.lower())))
        return b"".join(map(self.pieces.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` in order, as the tokenizer joins them when it
        has no decoder of its own."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoder_for(definition: str) -> FragmentEncoder:
    """The process's encoder. Later tasks go on with the words it has learnt."""
    return kept(FragmentEncoder, definition)


def encoder_factory(spark: SparkSession, tokenizer_file: str) -> Callable[[], FragmentEncoder]:
    """Gives a task its encoder. The definition, a file of fixed size, is
    read here and sent to the executors, which need not see the file."""
    shared = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    return lambda: encoder_for(shared.value)


ENCODED_FIELDS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with a binary column ``ids``: the token ids of each text as
    little-endian unsigned 32-bit integers, in place of an input column of that
    name. A NULL or empty text has none."""
    factory = encoder_factory(docs.sparkSession, tokenizer_file)

    def prepare():
        encoder = factory()
        return lambda value: (encoder.encode(value.decode("utf-8", "replace")),)

    return docs.withColumn("ids", text_function(prepare, "ids binary")(F.col(text))["ids"])


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``encoded`` of :data:`ENCODED_FIELDS`:
    each text encoded, its ids decoded again, and digests of both. A NULL text
    counts as empty."""
    factory = encoder_factory(docs.sparkSession, tokenizer_file)

    def prepare():
        encoder = factory()

        def run(value: bytes) -> tuple:
            ids = encoder.encode(value.decode("utf-8", "replace"))
            decoded = encoder.decode(ids).encode("utf-8")
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return run

    return docs.withColumn("encoded", text_function(prepare, ENCODED_FIELDS)(F.col(text)))
