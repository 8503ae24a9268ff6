"""Packing of tokenised documents into training sequences of one length.

Each task packs the documents it reads, with no shuffle. It keeps a fixed number of
sequences open and puts each piece where it leaves the least room, found through a bitset of
the amounts of free space. If a piece fits nowhere and no more may be opened, the fullest
sequence closes. The pieces of an Arrow batch are placed from the longest to the shortest.
A sequence never spans two tasks, so a repeated task replaces whole sequences.

Every document ends with one end id, so null and empty texts have one token. Repeated rows
are packed each for itself; a null id stays null; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.byte_level import byte_level_codec, sections

#: Sequences that a task keeps open.
OPEN_SEQUENCES = 4096


class OpenSequences:
    """Bounded best fit over a stream of lengths."""

    def __init__(self, size: int, most: int = OPEN_SEQUENCES):
        self.size, self.most = size, most
        self.open = self.made = 0
        self.rooms = 0  # bit r is set if a sequence has r tokens of free space
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's place in it."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.open == self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            room, sequence = self.size, self.made
            self.made += 1
        if left := room - length:
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.size - room


def cuts(length: int, size: int) -> list[int]:
    """Where a document's pieces begin and end; only the first may be shorter than ``size``."""
    return [0, *range(length % size or size, length + 1, size)] if length > size else [0, length]


def pack_documents(docs: DataFrame, tokenizer_json: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers. ``start`` is
    the piece's place in its document, ``offset`` that in its sequence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_level_codec(tokenizer_json, True)
        open_sequences, first = OpenSequences(size), TaskContext.get().partitionId() << 40
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join([*(codec.encode(s).astype("<u4").tobytes() for s in sections(text.as_py() or "")), end])
                at = cuts(len(ids) // 4, size)
                pieces += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(at, at[1:]))]
            lengths = np.array([p[3] for p in pieces], np.int64)
            places = np.empty((len(pieces), 2), np.int64)
            for i in np.argsort(-lengths, kind="stable").tolist():
                places[i] = open_sequences.place(pieces[i][3])
            columns = [*(zip(*pieces) if pieces else [[]] * 5), places[:, 0] + first, places[:, 1]]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
