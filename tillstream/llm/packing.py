"""Packing tokenised documents into rows of one length, for training without padding waste.

Each document becomes one segment; one longer than a row is split losslessly
into several. Segments are placed by best-fit decreasing: the longest first,
each into the row whose free room fits it most tightly. A segment tree over
the rows, ordered by free room, finds that row in logarithmic time.

Documents are packed in pools of bounded size where they are read, so nothing
is shuffled and no task holds more than a pool, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.bpe import load_codec


class FreeRoom:
    """Segment tree over free room 0..capacity: how many open rows have exactly that much left."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += change
            node //= 2

    def add(self, row: int, room: int) -> None:
        """Offer ``row`` with ``room`` left."""
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the row with the smallest room of at least ``least``, and that room."""
        node = least + self.size
        if not self.open[node]:
            # climb until a right-hand neighbour has open rows, then go down to its smallest room
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return self.rows[room].pop(), room


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of segment numbers; each row's lengths sum up to ``capacity`` at most."""
    room, rows = FreeRoom(capacity), []
    for segment in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = room.take(lengths[segment])
        row, left = found or (len(rows), capacity)
        if found is None:
            rows.append([])
        rows[row].append(segment)
        if left > lengths[segment]:
            room.add(row, left - lengths[segment])
    return rows


_PACKED = (
    "doc_ids array<long>, parts array<int>, cu_seqlens array<int>, n_tokens int, input_ids binary, position_ids binary"
)


def _rows_of(pool: list[tuple[int | None, int, np.ndarray]], capacity: int, pad_id: int) -> Iterator[dict]:
    for row in pack_lengths([len(ids) for _, _, ids in pool], capacity):
        lengths = [len(pool[i][2]) for i in row]
        used = sum(lengths)
        yield {
            "doc_ids": [pool[i][0] for i in row],
            "parts": [pool[i][1] for i in row],
            "cu_seqlens": [0, *np.cumsum(lengths).tolist()],
            "n_tokens": used,
            "input_ids": np.concatenate([*(pool[i][2] for i in row), np.full(capacity - used, pad_id, "<u4")]).astype("<u4").tobytes(),
            "position_ids": np.concatenate([np.arange(n, dtype="<u4") for n in (*lengths, capacity - used)]).tobytes(),
        }


def pack_documents(
    docs: DataFrame, rank_file: bytes, row_tokens: int = 2048, end_id: int = 50256, pool_tokens: int = 1 << 20,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token rows of ``row_tokens`` ids each, packed from all texts.

    ``end_id`` ends each document and fills the rest of a row. A row has
    ``input_ids`` and ``position_ids`` (binary, four little-endian bytes a
    number; positions start again at 0 with each segment and with the
    filling), ``cu_seqlens`` (where segments start, and where the last ends),
    ``n_tokens`` without filling, and for each segment its ``doc_ids`` entry
    and its number in ``parts``, from 0, if the document was split. An empty or
    null text is a segment that holds only ``end_id``.
    """
    schema = pa.schema([
        ("doc_ids", pa.list_(pa.int64())), ("parts", pa.list_(pa.int32())), ("cu_seqlens", pa.list_(pa.int32())),
        ("n_tokens", pa.int32()), ("input_ids", pa.binary()), ("position_ids", pa.binary()),
    ])

    def pack(batches):
        codec, pool, held = load_codec(rank_file), [], 0

        def packed():
            # a few hundred rows a batch keep the output small in memory
            rows = list(_rows_of(pool, row_tokens, end_id))
            for at in range(0, len(rows), 256):
                yield pa.RecordBatch.from_pylist(rows[at : at + 256], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch[0], batch[1]):
                ids = np.append(codec.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                for part, start in enumerate(range(0, len(ids), row_tokens)):
                    pool.append((doc_id.as_py(), part, ids[start : start + row_tokens]))
                    held += len(pool[-1][2])
                    if held >= pool_tokens:
                        yield from packed()
                        pool, held = [], 0
        yield from packed()

    return docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).mapInArrow(pack, _PACKED)
