"""Packing tokenised documents into training sequences of a fixed length.

Documents are shuffled into random groups that fit in memory. Within a group, whole sequences
are cut off the longer documents, and what remains of each is placed first-fit decreasing: a
tournament tree over the free room of all open sequences finds the first one with enough
room in logarithmic time. The few sequences that end up less than full are joined, cut anew
and finished with sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from caselake.llm.tables import release_memory
from caselake.llm.tokens import word_tokenizer

#: Tokens that a task packs at a time, which bounds its memory.
GROUP_TOKENS = 1 << 22
#: Free tokens up to which a sequence counts as full.
SPARE = 16


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """The bin of each item, longest items first, each in the first bin with room for it.

    ``room`` is a tournament tree: leaf b has the room left in bin b, and every inner node the
    larger room of its two children.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[item], 1
        while node < leaves:
            node *= 2
            node += room[node] < need
        bins[item] = node - leaves
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def _recut(parts: list[tuple[int, int, int]], capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """The pieces (document, start, length) laid end to end and cut into full sequences; the
    last tokens go to sequences of decreasing powers of two."""
    left = sum(x[2] for x in parts)
    parts = parts[::-1]
    while left:
        free = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        left -= free
        sequence = []
        while free:
            doc, start, length = parts.pop()
            taken = min(free, length)
            sequence.append((doc, start, taken))
            if taken < length:
                parts.append((doc, start + taken, length - taken))
            free -= taken
        yield sequence


def pack_group(lengths: list[int], capacity: int, ids: list | None = None) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (document number, start, length) that cover all tokens.

    Documents with the same one of ``ids`` are copies, which are packed one set after the other,
    so that a sequence only holds two of them where nothing else fills it.
    """
    rests, met = defaultdict(list), Counter()
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            yield [(doc, start, capacity)]
        if length > whole:
            copy = met[ids[doc]] if ids and ids[doc] is not None else 0
            rests[copy].append((doc, whole, length - whole))
        if ids:
            met[ids[doc]] += 1
    loose = []
    for parts in rests.values():
        sequences = defaultdict(list)
        for part, place in zip(parts, first_fit_decreasing([x[2] for x in parts], capacity)):
            sequences[place].append(part)
        for sequence in sequences.values():
            if sum(x[2] for x in sequence) >= capacity - SPARE:
                yield sequence
            else:
                loose += sequence
    yield from _recut(loose, capacity)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = 4096,
    end_id: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it comes from, where it goes, and its token ids.

    Columns: ``id_col``, start and length (tokens within the document), doc_tokens, sequence_id,
    offset (tokens before the piece in its sequence) and ids (little-endian unsigned 32-bit).
    Each document ends with ``end_id``, so a null or empty text still has one token. Repeated
    rows are packed each on its own, and ids may be null. An empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file, keeps_space=False)
        next_id = TaskContext.get().partitionId() << 40

        def packed(ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for sequence in pack_group([len(x) for x in tokens], sequence_tokens, ids):
                offset = 0
                for doc, start, length in sequence:
                    piece = tokens[doc][start : start + length].tobytes()
                    rows.append((ids[doc], start, length, len(tokens[doc]), next_id, offset, piece))
                    offset += length
                next_id += 1
            names = [f.name for f in schema]
            columns = zip(*rows)
            arrays = [pa.array(next(columns), ids_type)] + [pa.array(next(columns), pa.int64()) for _ in range(5)]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(next(columns), pa.binary())], names)

        ids, tokens, held = [], [], 0
        for batch in batches:
            ids_type = batch.column(0).type
            texts = (text.as_py() or "" for text in batch.column(1))
            for key, found in zip(batch.column(0), tokenizer.encode(texts)):
                ids.append(key.as_py())
                tokens.append(np.append(found, np.array([end_id], "<u4")))
                held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    yield packed(ids, tokens)
                    ids, tokens, held = [], [], 0
                    release_memory()
        if tokens:
            yield packed(ids, tokens)
            del ids, tokens
        release_memory()

    # A seeded order, the same in every attempt of a task, makes the groups random. The row's own
    # number keeps repeated rows apart.
    place = F.xxhash64(F.lit(seed), id_col, text_col, F.monotonically_increasing_id())
    rows = docs.select(F.col(id_col), F.col(text_col), place.alias("place"))
    rows = rows.repartition("place").sortWithinPartitions("place")
    return rows.select(id_col, text_col).mapInArrow(run, schema)
