"""Token ids in Arrow files that hold sequences of equal length, for training loops to map into memory.

Each file holds the documents of one range of ids, end to end and cut into sequences:

- ``tokens``: fixed-size list of ids, 16 bits each if the tokeniser's vocabulary allows it, else 32;
- ``mask``: fixed-size list of bits, of the same length: set for tokens, clear for padding;
- ``documents``: ids of the documents that end in the sequence, in order;
- ``ends``: the places of their last tokens.

Every record batch but the last one of a file has the same number of sequences, so the place of a
sequence follows from its number, and reading it copies nothing. Tasks write under names of their
own. The manifest, a Parquet table beside the files, names those of the attempts that count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from caselake.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 2048
#: Sequences of a record batch: 4 or 8 MB.
BATCH_SEQUENCES = 1024
_MANIFEST = "part int, file string, documents long, tokens long, sequences long"


def _open(path: str, mode: str) -> pa.NativeFile:
    """A file in any store that Arrow knows; local files are mapped into memory to be read."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)
    if mode == "w":
        return store.open_output_stream(name)
    return pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)


class _SequenceWriter:
    """Cuts a stream of documents into sequences and writes a record batch whenever one is full."""

    def __init__(self, path: str, length: int, id_type: pa.DataType, vocabulary: int):
        self.length, self.documents, self.tokens, self.sequences = length, 0, 0, 0
        width = np.uint16 if vocabulary <= 1 << 16 else np.uint32
        columns = {"tokens": pa.list_(pa.from_numpy_dtype(width), length), "mask": pa.list_(pa.bool_(), length)}
        self.schema = pa.schema({**columns, "documents": pa.list_(id_type), "ends": pa.list_(pa.int32())})
        self._sink = _open(path, "w")
        self._file = pa.ipc.new_file(self._sink, self.schema)
        self._ids = np.zeros(BATCH_SEQUENCES * length, width)
        self._start()

    def _start(self) -> None:
        self._used = 0
        self._documents, self._ends = ([[] for _ in range(BATCH_SEQUENCES)] for _ in range(2))

    def add(self, key: object, ids: np.ndarray) -> None:
        self.documents += 1
        self.tokens += len(ids)
        while len(ids):
            taken = min(len(ids), len(self._ids) - self._used)
            self._ids[self._used : self._used + taken] = ids[:taken]
            ids, self._used = ids[taken:], self._used + taken
            if not len(ids):
                sequence, place = divmod(self._used - 1, self.length)
                self._documents[sequence].append(key)
                self._ends[sequence].append(place)
            if self._used == len(self._ids):
                self._flush()

    def _flush(self) -> None:
        n = -(-self._used // self.length)
        if n:
            self._ids[self._used :] = 0
            mask = pa.array(np.arange(n * self.length) < self._used)
            columns = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(self._ids[: n * self.length]), mask)]
            columns += [pa.array(x[:n], self.schema.field(name).type) for name, x in (("documents", self._documents), ("ends", self._ends))]
            self._file.write_batch(pa.record_batch(columns, schema=self.schema))
        self.sequences += n
        self._start()

    def close(self) -> None:
        self._flush()
        self._file.close()
        self._sink.close()


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    end_id: int = 0,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all documents in ascending order of ``id_col``; returns the manifest.

    The manifest has one row per file: part, file, documents, tokens, sequences. ``path`` is a new
    folder that all executors share. Each document ends with ``end_id``, so a null or empty text
    has one token. Rows without an id come first; repeated ones stay. An empty table gives no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, writer = word_tokenizer(tokenizer_file, keeps_space=True), None
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4")
        name = f"part-{part:05d}-{uuid.uuid4().hex[:12]}.arrow"
        for batch in batches:
            writer = writer or _SequenceWriter(f"{path}/{name}", sequence_tokens, batch.column(0).type, tokenizer.size)
            texts = (text.as_py() or "" for text in batch.column(1))
            for key, ids in zip(batch.column(0), tokenizer.encode(texts)):
                writer.add(key.as_py(), np.append(ids, end))
        if writer:
            writer.close()
            row = [part, name, writer.documents, writer.tokens, writer.sequences]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()))], _MANIFEST.split()[::2])

    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id")
    spark.createDataFrame([], _MANIFEST).write.parquet(f"{path}/manifest")
    rows.sortWithinPartitions("id", "text").mapInArrow(write, _MANIFEST).write.mode("append").parquet(f"{path}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")


def read_sequence(file: str, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """One sequence and its mask, by its number in the file: views of the file, without reading the rest."""
    opened = pa.ipc.open_file(_open(file, "r"))
    size = opened.get_batch(0).num_rows
    batch = opened.get_batch(number // size)
    start, length = number % size, opened.schema.field("tokens").type.list_size
    tokens, mask = (batch.column(c).flatten()[start * length : (start + 1) * length] for c in (0, 1))
    return tokens.to_numpy(zero_copy_only=True), mask


def _documents_of(file: str) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and tokens (32-bit) of the documents that end in each record batch."""
    with pa.ipc.open_file(_open(file, "r")) as opened:
        length, open_parts = opened.schema.field("tokens").type.list_size, []
        for number in range(opened.num_record_batches):
            batch = opened.get_batch(number)
            tokens, used = batch.column(0).flatten().to_numpy(), batch.column(1).flatten().true_count
            cuts = [0, *(i * length + end + 1 for i, ends in enumerate(batch.column(3).to_pylist()) for end in ends)]
            found = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]
            if found:
                found[0], open_parts = b"".join([*open_parts, found[0]]), []
            open_parts.append(tokens[cuts[-1] : used].astype("<u4").tobytes())
            yield batch.column(2).flatten().to_pylist(), found


def read_documents(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The documents of a folder of token files: id, start, n_tokens and ids (little-endian unsigned 32-bit).

    ``start`` counts the tokens of all documents before it, over all files.
    """
    schema = T.StructType().add("id", id_type).add("start", "long").add("n_tokens", "long").add("ids", "binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start in ((f, s) for batch in batches for f, s in zip(*(c.to_pylist() for c in batch.columns))):
            for keys, texts in _documents_of(f"{path}/{file}"):
                sizes = np.array([len(t) // 4 for t in texts], np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(starts), pa.array(sizes), pa.array(texts, pa.binary())], schema.names)

    from pyspark.sql.pandas.types import to_arrow_type

    key_type = to_arrow_type(schema["id"].dataType)
    files = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
    # One row per file, so that the running total needs no partitions.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    # The number is given because Spark would join such small rows, and with them all reading, into one task.
    return starts.repartition(max(files.count(), 1), "file").mapInArrow(read, schema)
