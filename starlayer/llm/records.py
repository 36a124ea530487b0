"""Token ids in length-delimited binary records.

A record is the sequence's byte length (unsigned 64-bit), a masked checksum of
that length, the ids (unsigned 16-bit where the vocabulary allows, else
32-bit), and a masked checksum of those, all little-endian. Beside every data file
lies an index of 64-bit record offsets for reading in shuffled order. The list of
files a run has finished is its commit: files of lost attempts are not on it.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.bpe import encoder_factory
from starlayer.session import checkpoint_dir

HEADER = struct.Struct("<QI")
MASK_DELTA = 0xA282EAD8
FILES = "range int, path string, width int, records long, ids long"
READ_BATCH = 1000
# Stands for a missing document id, which sorts first.
NO_ID = -(2**63)


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data that holds
    checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_checksum(length)) + payload + struct.pack("<I", masked_checksum(payload))


def read_record(stream) -> bytes:
    head = stream.read(HEADER.size)
    size, check = HEADER.unpack(head)
    if check != masked_checksum(head[:8]):
        raise ValueError("damaged record length")
    payload = stream.read(size)
    if struct.unpack("<I", stream.read(4))[0] != masked_checksum(payload):
        raise ValueError("damaged record")
    return payload


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, files: int) -> DataFrame:
    """Writes every text's ids and ``end_id`` in ascending ``doc_id`` order to
    about ``files`` files under ``folder`` and returns the list of
    :data:`FILES`. NULL texts count as empty; rows of equal ``doc_id``, and those
    without one, which come first, follow each other by the hash of their text.
    ``folder`` is a URI that every executor can write to."""
    checkpoint_dir(docs.sparkSession)
    factory = encoder_factory(docs.sparkSession, tokenizer_file)
    order = ["doc_id", "mark"]
    ordered = (
        docs.select("doc_id", F.xxhash64("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(files, *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text", F.spark_partition_id())
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = data = None
        offsets, ids, part = [], 0, None
        for batch in batches:
            if data is None and batch.num_rows:
                encoder = factory()
                width = 2 if max(len(encoder.names), end_id + 1) <= 1 << 16 else 4
                part = batch.column(2)[0].as_py()
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name = f"{root}/{part:06d}-{uuid.uuid4().hex}"
                data = store.open_output_stream(f"{name}.records")
                end = np.array([end_id], f"<u{width}").tobytes()
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(encoder.encode(text.as_py()), "<u4").astype(f"<u{width}").tobytes()
                offsets.append(data.tell())
                data.write(frame(struct.pack("<q", NO_ID if doc is None else doc) + found + end))
                ids += len(found) // width + 1
        if data is not None:
            data.close()
            with store.open_output_stream(f"{name}.index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            values = [part, f"{name}.records", width, len(offsets), ids]
            types = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=["range", "path", "width", "records", "ids"])

    return ordered.mapInArrow(run, FILES).checkpoint()


READ_FIELDS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def read_token_records(files: DataFrame, folder: str) -> DataFrame:
    """One row of :data:`READ_FIELDS` per record of the listed files: where its
    ids start among all ids in order, their number and checksum as 32-bit
    integers. Every checksum in the files is verified."""
    # One row per file, so one task orders them.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                start, left = file["start"], file["records"]
                with store.open_input_stream(file["path"], buffer_size=1 << 20) as stream:
                    while left:
                        rows = []
                        for _ in range(min(left, READ_BATCH)):
                            payload = read_record(stream)
                            ids = np.frombuffer(payload, f"<u{file['width']}", offset=8).astype("<u4")
                            doc = struct.unpack("<q", payload[:8])[0]
                            rows.append((None if doc == NO_ID else doc, start, len(ids), zlib.crc32(ids.tobytes())))
                            start += len(ids)
                        left -= len(rows)
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartitionById(max(1, files.count()), F.col("range"))
    return spread.mapInArrow(run, READ_FIELDS)
