"""Exact top-k by inner product over a bit-sliced index.

Vectors are quantised to whole numbers. The index keeps, for blocks of rows,
one bitmap for each bit of each attribute: bit ``b`` of attribute ``d`` for all
rows of the block. A query's scores are sums of these bitmaps, weighted by the
query's own bits; full adders on whole bitmaps add them up column by column,
which gives the scores of all rows of the block as bitmaps again. The best
rows are then selected from the most significant score bit downward; rows that
tie at the border are resolved exactly by id.

Queries meet the index in blocks: each block of queries is joined with each
block of rows by the row block's number, and only the best ``k`` rows of each
block go on to the final ranking.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.shared import stored


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vec)`` with double components; rows with a null id, a null vector, or a null or non-finite component are left out."""
    vec = table[vector_col].cast("array<double>")
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(table[id_col].cast("long").alias("id"), vec.alias("vec")).where(
        F.col("id").isNotNull() & F.col("vec").isNotNull() & finite
    )


class BitSlicedBlock:
    """Bitmaps of the attribute values of up to a few ten thousand rows."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.low = int(values.min(initial=0))
        self.bits = max(1, int(values.max(initial=0) - self.low).bit_length())
        raised = (values - self.low).astype(np.uint64).T  # attributes x rows
        slices = (raised[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[None, :, None]) & np.uint64(1)
        packed = np.packbits(slices.astype(np.uint8), axis=2, bitorder="little")
        self.words = -(-self.rows // 64)
        padded = np.zeros((*packed.shape[:2], self.words * 8), dtype=np.uint8)
        padded[:, :, : packed.shape[2]] = packed
        slices = padded.view(np.uint64)
        self.slices = np.stack([slices, ~slices])  # plain and complement x attributes x bits x words

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Score bitmaps (least significant first) and the constant to add to their numbers.

        A negative weight counts the complement of its attribute's bits, so
        that only positive numbers are added.
        """
        weight = np.abs(query)
        flip = (query < 0).astype(int)
        top = (1 << self.bits) - 1
        shift = int(self.low * query.sum() + (query[query < 0]).sum() * top)
        columns: list[list[np.ndarray]] = []
        for bit in range(int(weight.max(initial=0)).bit_length()):
            chosen = np.nonzero((weight >> bit) & 1)[0]
            for b in range(self.bits):
                while len(columns) <= bit + b:
                    columns.append([])
                columns[bit + b].append(self.slices[flip[chosen], chosen, b])
        result, carried = [], np.empty((0, self.words), dtype=np.uint64)
        place = 0
        while place < len(columns) or len(carried):
            maps = np.concatenate([*(columns[place] if place < len(columns) else []), carried])
            carries = []
            while len(maps) > 1:
                if len(maps) == 2:
                    a, b = maps[:1], maps[1:]
                    carries.append(a & b)
                    maps = a ^ b
                else:
                    third = len(maps) // 3
                    a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third : 3 * third]
                    ab = a ^ b
                    carries.append((a & b) | (ab & c))
                    maps = np.concatenate([ab ^ c, maps[3 * third :]])
            result.append(maps[0] if len(maps) else np.zeros(self.words, dtype=np.uint64))
            carried = np.concatenate(carries) if carries else np.empty((0, self.words), dtype=np.uint64)
            place += 1
        return (np.stack(result) if result else np.zeros((0, self.words), dtype=np.uint64)), shift

    def best(self, query: np.ndarray, k: int, ids: np.ndarray, own_id: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(id, score)`` of the block, without ``own_id``; ids ascend with the rows."""
        slices, shift = self.scores(query)
        allowed = np.zeros(self.words * 64, dtype=np.uint8)
        allowed[: self.rows] = ids != own_id
        tied = np.packbits(allowed, bitorder="little").view(np.uint64)
        sure = np.zeros(self.words, dtype=np.uint64)
        found = 0
        if int(np.bitwise_count(tied).sum()) > k:
            for bitmap in slices[::-1]:
                higher = tied & bitmap
                n = int(np.bitwise_count(higher).sum())
                if found + n > k:
                    tied = higher
                else:
                    sure, found, tied = sure | higher, found + n, tied & ~bitmap
                    if found == k:
                        break
        border = _rows(tied)[: k - found] if found < k else np.empty(0, dtype=int)
        rows = np.concatenate([_rows(sure), border])
        bits = (slices[:, rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
        values = (bits.astype(np.int64) << np.arange(len(slices))[:, None]).sum(axis=0) + shift
        return [(int(ids[row]), int(value)) for row, value in zip(rows, values)]


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.nonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))[0]


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    """Rows of whole numbers; vectors shorter than ``width`` end in zeros."""
    values = np.zeros((len(vectors), width), dtype=np.int64)
    for i, vector in enumerate(vectors):
        values[i, : len(vector)] = vector
    return values


def _in_blocks(vectors: DataFrame, blocks: int, name: str) -> DataFrame:
    """``(block, <name>)``: about equally many rows in each block, as an array of ``(id, v)`` by id."""
    return vectors.groupBy(F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("id", "v"))).alias(name)
    )


def top_inner_products(
    rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block_rows: int = 32_768, block_queries: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """For each query its ``k`` rows of largest inner product between vectors quantised to ``floor(scale * x)``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and rows with the query's own id are no candidates.
    Unusable vectors (see ``usable_vectors``) take no part; the shorter of two
    vectors counts as ending in zeros. Scores are 64-bit numbers: the size of
    quantised components times that of the other vector's must stay below 2**63
    in sum. Equal rows are candidates once.
    """

    def quantised(table: DataFrame) -> DataFrame:
        whole = F.transform("vec", lambda x: F.floor(x * scale))
        return usable_vectors(table, id_col, vector_col).select("id", whole.alias("v")).distinct()

    stored_rows, stored_queries = stored(quantised(rows), "quantised-rows"), stored(quantised(queries), "quantised-queries")
    row_blocks = max(1, -(-stored_rows.count() // block_rows))
    query_blocks = max(1, -(-stored_queries.count() // block_queries))
    index = _in_blocks(stored_rows, row_blocks, "rows")
    asked = _in_blocks(stored_queries, query_blocks, "queries").select(
        F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("block"), "queries"
    )

    def search(batches):
        for batch in batches:
            for block, questions in zip(batch["rows"], batch["queries"]):
                ids, vectors = block.values.field("id").to_numpy(), block.values.field("v").to_pylist()
                asking, wanted = questions.values.field("id").to_pylist(), questions.values.field("v").to_pylist()
                width = max(map(len, [*vectors, *wanted]))
                sliced = BitSlicedBlock(_matrix(vectors, width))
                found = [
                    (q, vec_id, score)
                    for q, vector in zip(asking, _matrix(wanted, width))
                    for vec_id, score in sliced.best(vector, k, ids, q)
                ]
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    # one pair of blocks a batch bounds the memory of a task
    pairs = index.join(asked, "block").select("rows", "queries").repartition(row_blocks * query_blocks)
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
