"""Chat conversations formatted for training, and read back.

Every turn becomes one segment between turn marks; a conversation's training
text is its segments in order. A visitor flattens a turn's typed parts into one
text: attachments become placeholders, with their references and the tokens they
expand to recorded beside it. Control strings inside texts are broken by a
backslash, which reading takes out again. Turns are formatted independently, so a
conversation of any length needs no more memory than one turn.
"""

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
# Strings that chat templates and tokenizers treat as marks.
CONTROL = [TURN, END, "<|image|>", "<|audio|>", "<|document|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>"]
# Tokens an attachment takes up once the model has expanded its placeholder.
EXPANDED = {"image": 256, "audio": 750, "document": 1024}
PARTS = "array<struct<type: string, text: string, ref: string>>"
FORMATTED = "segment string, text_from int, text_to int, refs array<string>, attachment_tokens long"

_CONTROL = re.compile("|".join(map(re.escape, sorted(CONTROL, key=len, reverse=True))))


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


class PartVisitor:
    """Collects the text and attachments of a turn's parts in their order."""

    def __init__(self):
        self.text, self.refs, self.tokens = [], [], 0

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        if kind in EXPANDED:
            self.text.append(f"<|{kind}|>")
            self.refs.append(part["ref"] or "")
            self.tokens += EXPANDED[kind]
        elif kind == "text":
            self.text.append(escape(part["text"] or ""))
        else:
            raise ValueError(f"unknown part type: {kind}")


def format_turns(turns: DataFrame, content: str = "content") -> DataFrame:
    """``turns`` with a struct ``formatted`` of :data:`FORMATTED`. ``content``
    is a text or an array of :data:`PARTS`; NULL counts as an empty text.
    ``text_from`` and ``text_to`` bound the turn's text in its segment, which
    is the loss mask of an assistant's turn."""
    parts = F.col(content)
    if dict(turns.dtypes)[content] == "string":
        parts = F.array(F.struct(F.lit("text").alias("type"), parts.alias("text"), F.lit(None).cast("string").alias("ref")))
    fields = pa.struct([("segment", pa.string()), ("text_from", pa.int32()), ("text_to", pa.int32()), ("refs", pa.list_(pa.string())), ("attachment_tokens", pa.int64())])

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for roles, contents in batches:
            rows = []
            for role, content_parts in zip(roles.to_pylist(), contents):
                visitor = PartVisitor()
                for part in content_parts.as_py() or []:
                    visitor.visit(part or {"type": None, "text": None})
                head, text = f"{TURN}{escape(role or '').replace(chr(10), ' ')}\n", "".join(visitor.text)
                rows.append({"segment": head + text + END, "text_from": len(head), "text_to": len(head) + len(text), "refs": visitor.refs, "attachment_tokens": visitor.tokens})
            yield pa.array(rows, fields)

    return turns.withColumn("formatted", F.arrow_udf(run, FORMATTED)(F.col("role"), parts.cast(PARTS)))


READ_FIELDS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_conversations(formatted: DataFrame) -> DataFrame:
    """One row of :data:`READ_FIELDS` per conversation, read from the segments
    of :func:`format_turns` in order of ``turn`` (ties by segment): digests of
    all turns and of the assistants' texts.

    A conversation streams through one task turn by turn, as digests need
    its order; nothing of it is kept but running totals.
    """
    segments = formatted.select("conv_id", "turn", "formatted.segment", "formatted.text_from", "formatted.text_to")
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
    names = READ_FIELDS.replace(" long", "").replace(" string", "").split(", ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, state = (), [], None

        def close() -> list:
            return [*current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

        for batch in batches:
            for conv, segment, start, end in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                if (conv,) != current:
                    if current:
                        done.append(close())
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = unescape(segment[len(TURN) : start - 1]), unescape(segment[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[4] += len(segment)
                if role == "assistant":
                    state[2] += len(text)
                    state[3].update(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
                done = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64() if isinstance(v, int) or v is None else None) for v in close()], names=names)

    return ordered.mapInArrow(run, READ_FIELDS)
