"""Licence scan: which licences a text names, and what its terms allow.

An Aho-Corasick automaton finds notice phrases and ``SPDX-License-Identifier``
tags in one pass over the words. The expression after a tag (``MIT OR
(GPL-2.0-only WITH Classpath-exception-2.0)``) is turned to postfix order by
the shunting-yard method and evaluated.
"""

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.texts import text_function

# Notice phrases whose places are counted, with the label each one gives.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases that only add labels.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# How freely text under a licence may be reused, from 0 (not at all) to 1.
FREEDOM = {
    "0bsd": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.9, "cc-by": 0.8,
    "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
UNKNOWN_FREEDOM = 0.1
EXCEPTION_BONUS = 0.2
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_WORDS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
_EXPRESSION = re.compile(rb"[ \t:]*([A-Za-z0-9.+() \t-]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9.+-]+")


def postfix(expression: str) -> list[str] | None:
    """The expression's tokens in postfix order; ``None`` when it is malformed."""
    output, waiting, operand_next = [], [], True
    for token in _TOKEN.findall(expression.lower()):
        if token == "(":
            if not operand_next:
                break
            waiting.append(token)
        elif token == ")" or token in PRECEDENCE:
            if operand_next:
                return None
            rank = PRECEDENCE.get(token, 0)
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= rank:
                output.append(waiting.pop())
            if token == ")":
                if not waiting:
                    break
                waiting.pop()
            else:
                waiting.append(token)
                operand_next = True
        else:
            if not operand_next:
                break  # prose after the expression
            output.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    return output + waiting[::-1]


def family(identifier: str) -> str:
    """The label of a licence identifier: the longest known name it starts with."""
    known = [name for name in FREEDOM if identifier.startswith(name)]
    return max(known, key=len) if known else identifier


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels named by an expression and how freely it allows reuse: the best
    of alternatives, the worst of joint terms; an exception loosens a term."""
    tokens = postfix(expression)
    if tokens is None:
        return None
    stack = []
    for token in tokens:
        if token not in PRECEDENCE:
            label = family(token)
            stack.append(({label}, FREEDOM.get(label, UNKNOWN_FREEDOM)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, min(1.0, a + EXCEPTION_BONUS)))
        else:
            stack.append((left | right, max(a, b) if token == "or" else min(a, b)))
    return stack[0]


def _scanner():
    automaton = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **MORE_PHRASES, TAG: ""}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan(text: bytes) -> tuple:
        spaced = text.translate(_WORDS)
        words = spaced.split()
        line = f" {b' '.join(words).decode('latin-1')} "
        starts, base, labels, freedoms, tags = [], set(), set(), [], []
        word, seen = 0, 0
        for end, phrase in automaton.iter(line):
            start = end - len(phrase) - 1
            # Matches come by their end; counting on from the last start keeps this linear.
            word += line.count(" ", seen, start) if start >= seen else -line.count(" ", start, seen)
            seen = start
            if phrase == TAG:
                tags.append(word)
                continue
            label = BASE_PHRASES.get(phrase)
            if label:
                starts.append(word)
                base.add(label)
            label = label or MORE_PHRASES[phrase]
            labels.add(label)
            freedoms.append(FREEDOM[label])
        if tags:
            ends = [m.end() for m in re.finditer(rb"[^ ]+", spaced)]
            for tag in tags:
                found = evaluate(_EXPRESSION.match(text, ends[tag + 2])[1].decode())
                if found:
                    labels |= found[0]
                    freedoms.append(found[1])
        return (
            len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(freedoms, default=0.0),
        )

    return scan


SCAN_FIELDS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``licence`` of :data:`SCAN_FIELDS`.

    ``score`` says how freely the strictest licence named allows reuse; 0 when
    none is named. NULL counts as an empty text. Rows and their other columns
    are kept as they are, except a column already called ``licence``.
    """
    return docs.withColumn("licence", text_function(_scanner, SCAN_FIELDS)(F.col(text)))
