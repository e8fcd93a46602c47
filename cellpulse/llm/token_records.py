"""Token ids as length-delimited binary records with an offset index.

A record file holds the documents' sequences one after another, each framed as

    length of the sequence in bytes   unsigned 64-bit
    masked checksum of the length     unsigned 32-bit
    token ids                         unsigned 16-bit each if the vocabulary allows it, else 32-bit
    masked checksum of the ids        unsigned 32-bit

all little-endian. The checksum is CRC-32; masking rotates it right by 15 bits and adds a constant,
so that a checksum stored inside checked data does no harm. The index file beside it holds, for each
record, its doc_id (signed 64-bit) and its offset in the record file (unsigned 64-bit), so that a
reader can fetch records in any order. Files follow each other in ascending doc_id order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellpulse.llm.tokens import encoder, read_tokenizer

MASK_DELTA = 0xA282EAD8
HEADER, CHECKSUM, INDEX_ENTRY = "<QI", "<I", "<qQ"
NO_DOC_ID = -(1 << 63)
MANIFEST_SCHEMA = "part int, records string, index string, n_records long, n_tokens long, id_bytes int"
RECORDS_AT_ONCE = 1024


def masked_checksum(data: bytes) -> int:
    value = zlib.crc32(data)
    return ((value >> 15 | value << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(sequence: bytes) -> bytes:
    length = struct.pack("<Q", len(sequence))
    return length + struct.pack(CHECKSUM, masked_checksum(length)) + sequence + struct.pack(CHECKSUM, masked_checksum(sequence))


def read_record(file) -> bytes | None:
    """The next record of an open file; None at its end. A broken record raises ValueError."""
    header = file.read(struct.calcsize(HEADER))
    if not header:
        return None
    if len(header) < struct.calcsize(HEADER):
        raise ValueError("a record's header is cut off")
    length, checksum = struct.unpack(HEADER, header)
    if masked_checksum(header[:8]) != checksum:
        raise ValueError("a record's length fails its checksum")
    sequence, checksum = file.read(length), file.read(struct.calcsize(CHECKSUM))
    if len(sequence) < length or checksum != struct.pack(CHECKSUM, masked_checksum(sequence)):
        raise ValueError("a record's ids fail their checksum")
    return sequence


def write_token_records(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, append ``end_id`` and write record and index files below ``folder``.

    Documents are range-partitioned by doc_id, a file pair a partition. A repeated task writes files
    of new names; only those of tasks that Spark committed are in the manifest table that this
    writes to ``folder``/manifest and returns: (part, records, index, n_records, n_tokens, id_bytes), parts
    ascending. Null texts are empty sequences with the end id alone. Null doc_ids come first. Rows that share a doc_id are
    in order of a hash of their text.
    """
    description = read_tokenizer(tokenizer)
    largest = max(end_id, *Tokenizer.from_str(description).get_vocab(with_added_tokens=True).values())
    id_bytes = 2 if largest < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/data", recursive=True)
        part = TaskContext.get().partitionId()
        name = f"{root}/data/{part:06d}-{uuid.uuid4().hex}"
        at = records = tokens = 0
        with store.open_output_stream(f"{name}.records") as data, store.open_output_stream(f"{name}.index") as index:
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(description).encode(batch.column(1).to_pylist())):
                    framed = frame(np.r_[np.frombuffer(ids, "<u4"), end_id].astype(f"<u{id_bytes}").tobytes())
                    data.write(framed)
                    index.write(struct.pack(INDEX_ENTRY, NO_DOC_ID if doc_id is None else doc_id, at))
                    at, records, tokens = at + len(framed), records + 1, tokens + len(ids) // 4 + 1
        if records:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "records": [f"{name}.records"], "index": [f"{name}.index"],
                "n_records": [records], "n_tokens": [tokens], "id_bytes": pa.array([id_bytes], pa.int32())})

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read record files back: (doc_id, start, n_tokens, ids_crc32, ids: 32-bit each), a row per record.

    ``start`` counts the ids of all records before it. Every checksum is checked on the way.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # one row a file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                yield from _read_file(store, file["records"], file["index"], file["start"], file["id_bytes"])

    return manifest.select("records", "index", before.alias("start"), "id_bytes").repartition("records").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def _read_file(store: fs.FileSystem, records: str, index: str, start: int, id_bytes: int) -> Iterator[pa.RecordBatch]:
    with store.open_input_stream(records, buffer_size=1 << 20) as data, store.open_input_stream(index) as entries:
        while known := entries.read(struct.calcsize(INDEX_ENTRY) * RECORDS_AT_ONCE):
            doc_ids = np.frombuffer(known, "<i8")[::2]
            sequences = [np.frombuffer(read_record(data), f"<u{id_bytes}").astype("<u4").tobytes() for _ in doc_ids]
            lengths = np.array([len(s) // 4 for s in sequences])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, mask=doc_ids == NO_DOC_ID),
                "start": start + np.cumsum(lengths) - lengths, "n_tokens": lengths,
                "ids_crc32": pa.array(map(zlib.crc32, sequences), pa.int64()), "ids": pa.array(sequences, pa.binary())})
            start += int(lengths.sum())
