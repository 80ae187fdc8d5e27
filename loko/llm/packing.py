"""Packing token ids into sequences of one length with little padding.

Documents are placed one by one by the sum-of-squares rule: a level array
counts the partly filled sequences of every fill level, and a document goes
where the sum of the squared counts becomes smallest, which keeps partners for
all later lengths at hand. Longer documents fill whole sequences first. What
is still partly filled at the end is poured together, cut where a sequence is
full, so padding does not grow with the number of tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loko.llm.tokenizing import text_encoder

#: Partly filled sequences that a task holds before it pours them together.
OPEN_SEQUENCES = 2048
ID_BYTES = 4

Piece = tuple[object, int, bytes, int]  # document, start, ids, ids of the whole document
Placed = tuple[Piece, int, int]  # piece, sequence, offset


class Packer:
    """Places documents online; yields the pieces of every sequence that is finished."""

    def __init__(self, length: int, open_sequences: int = OPEN_SEQUENCES):
        self.length, self.open_sequences = length, open_sequences
        self.counts = np.zeros(length + 1, np.int64)
        self.levels: dict[int, list[list[Piece]]] = defaultdict(list)
        self.sequences = 0

    def _finish(self, pieces: list[Piece]) -> Iterator[Placed]:
        offset = 0
        for piece in pieces:
            yield piece, self.sequences, offset
            offset += len(piece[2]) // ID_BYTES
        self.sequences += 1

    def _level_for(self, size: int) -> int:
        """The fill level to add ``size`` ids to; 0 opens a sequence."""
        counts, full = self.counts, self.length
        before, after = counts[: full - size + 1], counts[size:]
        change = 2 * (after - before) + 2
        change[-1] = 1 - 2 * before[-1]  # a full sequence no longer counts
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[size] + 1
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, document: object, ids: bytes) -> Iterator[Placed]:
        """Place a document's ids (4 bytes each)."""
        total, whole = len(ids) // ID_BYTES, self.length * ID_BYTES
        cut = len(ids) - len(ids) % whole
        for i in range(0, cut, whole):
            yield from self._finish([(document, i // ID_BYTES, ids[i : i + whole], total)])
        if cut == len(ids):
            return
        size = (len(ids) - cut) // ID_BYTES
        level = self._level_for(size)
        pieces = []
        if level:
            pieces = self.levels[level].pop()
            self.counts[level] -= 1
        pieces.append((document, cut // ID_BYTES, ids[cut:], total))
        if level + size == self.length:
            yield from self._finish(pieces)
            return
        self.levels[level + size].append(pieces)
        self.counts[level + size] += 1
        if self.counts.sum() > self.open_sequences:
            yield from self.pour(last=False)

    def pour(self, last: bool = True) -> Iterator[Placed]:
        """Join the partly filled sequences, cutting pieces where one is full.

        The rest, shorter than a sequence, stays open. If it is the last,
        it is cut to powers of two, which need no padding.
        """
        waiting = [p for level in sorted(self.levels, reverse=True) for s in self.levels[level] for p in s]
        self.levels.clear()
        self.counts[:] = 0
        left = sum(len(p[2]) for p in waiting) // ID_BYTES
        room = self._next_length(left, last)
        pieces: list[Piece] = []
        for document, start, ids, total in waiting:
            while ids:
                part, ids = ids[: room * ID_BYTES], ids[room * ID_BYTES :]
                taken = len(part) // ID_BYTES
                pieces.append((document, start, part, total))
                start, room, left = start + taken, room - taken, left - taken
                if room == 0:
                    yield from self._finish(pieces)
                    pieces, room = [], self._next_length(left, last)
        if pieces:
            level = sum(len(p[2]) for p in pieces) // ID_BYTES
            self.levels[level].append(pieces)
            self.counts[level] = 1

    def _next_length(self, left: int, last: bool) -> int:
        if left >= self.length or not last:
            return self.length
        return 1 << (left.bit_length() - 1) if left else 0


def pack_documents(
    docs: DataFrame, definition: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    Columns: ``doc_id``, ``start`` (its document's ids before it), ``ids``
    (little-endian 32-bit ids, as binary), ``doc_tokens`` (ids of the whole
    document with ``end_id``), ``sequence_id`` and ``offset`` (place in the
    sequence). Every id is in exactly one piece. Null and empty texts have the
    end id only; null ids and repeated rows are packed like any other row.
    Other columns are ignored; an empty table gives an empty result. Tasks
    pack on their own, each with sequence ids of its own.
    """
    id_type = docs.schema[id_col].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(definition), end_id.to_bytes(4, "little")
        packer, first = Packer(length), TaskContext.get().partitionId() << 33
        kind, rows, held = None, [], 0

        def batch_of(rows: list[Placed]) -> pa.RecordBatch:
            pieces = [r[0] for r in rows]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([p[0] for p in pieces], kind),
                    pa.array([p[1] for p in pieces], pa.int64()),
                    pa.array([p[2] for p in pieces], pa.binary()),
                    pa.array([p[3] for p in pieces], pa.int64()),
                    pa.array([first + r[1] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.int64()),
                ],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            kind = batch.schema.field(0).type
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for placed in packer.add(document, encoder.encode(text.as_py()) + end):
                    rows.append(placed)
                    held += len(placed[0][2])
                if held > 8 << 20:
                    yield batch_of(rows)
                    rows, held = [], 0
        rows.extend(packer.pour())
        if rows:
            yield batch_of(rows)

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).mapInArrow(
        pack, f"doc_id {id_type.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
