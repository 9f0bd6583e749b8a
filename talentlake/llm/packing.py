"""Packing token ids into training sequences of one length by harmonic classes.

A piece of more than capacity / (k + 1) and at most capacity / k ids belongs to class k,
and k such pieces fill a sequence. Every task fills its sequences alone, so nothing is
shuffled. As documents may be cut, a document gives full sequences first; where its rest
would leave much of its place empty, a piece that fills a place of the next class exactly
is cut off, and what remains is placed by the same rule. Short pieces follow each other
until a sequence is full. What is left in the open sequences of a task at its end (a few
hundred pieces at most) is packed together, largest first.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import WordTokenizer, arrow_schema, documents, text_slices

SMALLEST_CLASS = 32  # pieces of at most capacity / 32 ids follow each other
SLACK = 1 / 32  # of a place that a piece may leave empty

PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Lengths and classes of the pieces of a document of `length` ids."""
    for _ in range(length // capacity):
        yield capacity, 1
    rest = length % capacity
    while rest:
        k = capacity // rest
        if k >= SMALLEST_CLASS:
            yield rest, SMALLEST_CLASS
            return
        if capacity // k - rest <= capacity // k * SLACK:
            yield rest, k
            return
        yield capacity // (k + 1), k + 1
        rest -= capacity // (k + 1)


class HarmonicPacker:
    """Fills sequences with pieces; each piece is a tuple that ends with its length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.room = capacity  # in the sequence of short pieces

    def add(self, piece: tuple, k: int) -> list[tuple] | None:
        """Place a piece; the pieces of a sequence that can take no more, if there is one."""
        full = None
        if k == SMALLEST_CLASS:
            if piece[-1] > self.room:
                full, self.open[k], self.room = self.open[k], [], self.capacity
            self.room -= piece[-1]
        self.open[k].append(piece)
        if k < SMALLEST_CLASS and len(self.open[k]) == k:
            full = self.open.pop(k)
        return full

    def close(self) -> list[list[tuple]]:
        """Pack what the open sequences hold, largest piece first."""
        packed: list[tuple[list[int], list[tuple]]] = []
        for piece in sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -p[-1]):
            for room, pieces in packed:
                if room[0] >= piece[-1]:
                    break
            else:
                room, pieces = [self.capacity], []
                packed.append((room, pieces))
            room[0] -= piece[-1]
            pieces.append(piece)
        return [pieces for _, pieces in packed]


def _pack(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int,
          schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    packer = HarmonicPacker(capacity)
    sequence = TaskContext.get().partitionId() << 40
    rows: list[tuple] = []

    def write(pieces: list[tuple]) -> None:
        nonlocal sequence
        offset = 0
        for doc_id, start, doc_tokens, ids, length in pieces:
            rows.append((doc_id, start, length, doc_tokens, sequence, offset, ids))
            offset += length
        sequence += 1

    def flush() -> pa.RecordBatch:
        arrays = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
        rows.clear()
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    for batch in text_slices(batches, "text"):
        ids, ends = WordTokenizer.shared(path).encode(batch["text"], end_id)
        for doc_id, own in zip(batch["id"].to_pylist(), documents(ids, ends)):
            start = 0
            for length, k in cut(len(own), capacity):
                piece = (doc_id, start, len(own), own[start:start + length].tobytes(), length)
                if full := packer.add(piece, k):
                    write(full)
                start += length
        if rows:
            yield flush()
    for pieces in packer.close():
        write(pieces)
    if rows:
        yield flush()


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence of `capacity` ids.

    Columns: the id; `start`, the document's ids before the piece; `length`;
    `doc_tokens`, the document's ids with its end id; `sequence_id`; `offset` in the
    sequence; and `ids`, unsigned 32-bit little-endian. Null counts as the empty text,
    which is its end id alone. Rows that share an id are packed each by itself.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    out = f"id {id_type}, {PIECE_COLUMNS}"
    run = functools.partial(_pack, path=tokenizer_path, capacity=capacity, end_id=end_id, schema=arrow_schema(out))
    return source.mapInArrow(run, out).withColumnRenamed("id", id_col)


def assemble_sequences(pieces: DataFrame, capacity: int = 2048, pad_id: int = 0) -> DataFrame:
    """One row per sequence: `sequence_id` and its `ids`, padded to `capacity` at the end."""
    joined = F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))),
                                         lambda p: p["ids"]))
    pad = F.lit(pad_id.to_bytes(4, "little").hex().upper() * capacity)
    padded: Column = F.substring(F.concat(joined, pad), 1, capacity * 8)
    return pieces.groupBy("sequence_id").agg(F.unhex(padded).alias("ids"))
