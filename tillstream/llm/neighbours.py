"""Approximate nearest neighbours by cosine over balanced posting lists.

Centroids fitted on a bounded sample divide the vectors into posting lists. A
vector near the border between clusters is filed in several lists, so that a
query on the other side still finds it. A query looks for its nearest
centroids in a graph held in memory, in which each centroid knows the ones
around it, and reads all lists whose centroid is not much farther away than
the nearest. Long lists are divided into parts of bounded size, so a group of
equal vectors is spread over many tasks.

Every vector is filed; only the centroids come from a sample.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.shared import stored
from tillstream.llm.topk import usable_vectors


#: Vectors compared with all centroids at a time, which bounds the memory that their distances take.
_BLOCK = 512


def _blocks(vectors: np.ndarray) -> list[np.ndarray]:
    """Views of up to ``_BLOCK`` consecutive vectors each."""
    return [vectors[at : at + _BLOCK] for at in range(0, max(len(vectors), 1), _BLOCK)]


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """K-means centroids of unit vectors; clusters above the mean size repel vectors, in proportion to the excess."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), size=min(lists, len(sample)), replace=False)]
    push = np.zeros(len(centroids))
    for _ in range(rounds):
        nearest = np.concatenate([np.argmin(2 - 2 * (block @ centroids.T) + push, axis=1) for block in _blocks(sample)])
        sizes = np.bincount(nearest, minlength=len(centroids))
        push = np.maximum(0, push + 0.02 * (sizes / max(sizes.mean(), 1) - 1))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


class CentroidGraph:
    """Centroids with links to their nearest ones, searched best first."""

    def __init__(self, centroids: np.ndarray, links: int = 24):
        self.centroids = centroids
        near = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, 1 : links + 1]
        around = [set(row.tolist()) for row in near]
        for i, row in enumerate(near):
            for j in row:
                around[j].add(i)
        # a ring through all centroids keeps every one reachable
        for i in range(len(centroids)):
            around[i].add((i + 1) % len(centroids))
        self.around = [np.fromiter(x, int) for x in around]

    def nearest(self, vector: np.ndarray, ratio: float, least: int) -> list[int]:
        """Centroids up to ``ratio`` times as far away as the nearest one, at least ``least``, nearest first."""
        seen = np.zeros(len(self.centroids), dtype=bool)
        seen[0] = True
        first = float(np.sqrt(max(0.0, 2 - 2 * self.centroids[0] @ vector)))
        queue, found = [(first, 0)], [first]
        visited: list[tuple[float, int]] = []
        while queue:
            distance, at = heapq.heappop(queue)
            if len(visited) >= max(least, 32) and distance > ratio * found[0]:
                break
            visited.append((distance, at))
            fresh = self.around[at][~seen[self.around[at]]]
            seen[fresh] = True
            for d, i in zip(np.sqrt(np.maximum(0, 2 - 2 * (self.centroids[fresh] @ vector))).tolist(), fresh.tolist()):
                heapq.heappush(queue, (d, i))
                found[0] = min(found[0], d)
        visited.sort()
        return [i for n, (d, i) in enumerate(visited) if n < least or d <= ratio * found[0]]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of an Arrow list column as a matrix; shorter ones end in zeros, longer ones are cut for the index only."""
    offsets = column.offsets.to_numpy()
    flat = column.values.to_numpy()
    if len(column) and (np.diff(offsets) == width).all():
        return flat[offsets[0] : offsets[-1]].reshape(len(column), width)
    rows = np.zeros((len(column), width))
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        rows[i, : min(width, b - a)] = flat[a : min(b, a + width)]
    return rows


def _file_vectors(vectors: DataFrame, graph: CentroidGraph, ratio: float, most: int, purpose: str) -> DataFrame:
    """``(list, id, vec)``: each vector in the lists of the centroids near it.

    Rows are filed in up to ``most`` lists, leaving out centroids that lie
    closer to one already chosen than to the vector; queries read all lists
    within the ratio.
    """
    width = graph.centroids.shape[1]

    def file(batches):
        for batch in (whole.slice(at, _BLOCK) for whole in batches for at in range(0, whole.num_rows, _BLOCK)):
            units = _rows(batch["vec"], width)
            units = units / np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-300)
            if purpose == "queries":
                lists = [graph.nearest(unit, ratio, 3) for unit in units]
            else:
                closeness = units @ graph.centroids.T
                order = np.argsort(-closeness, axis=1, kind="stable")[:, : 4 * most]
                lists = []
                for i, candidates in enumerate(order):
                    chosen = [int(candidates[0])]
                    limit = 1 - ratio**2 * (1 - closeness[i, chosen[0]])
                    for c in candidates[1:]:
                        if len(chosen) == most or closeness[i, c] < limit:
                            break
                        if (graph.centroids[chosen] @ graph.centroids[c]).max() <= closeness[i, c]:
                            chosen.append(int(c))
                    lists.append(chosen)
            copies = np.repeat(np.arange(len(units)), [len(x) for x in lists])
            rows = batch.take(pa.array(copies))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(lists), pa.int32()), rows["id"], rows["vec"]], names=["list", "id", "vec"]
            )

    return vectors.mapInArrow(file, "list int, id long, vec array<double>")


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    list_rows: int = 1_000, max_lists: int = 2_048, sample_rows: int = 20_000, part_rows: int = 4_096, query_block: int = 1_024,
    file_ratio: float = 1.1, copies: int = 4, search_ratio: float = 1.2,
) -> DataFrame:
    """For each query the ``k`` nearest rows found: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the cosine of the original vectors in double precision; ties
    go to the smaller id, and rows with the query's own id are no candidates.
    Unusable vectors (see ``usable_vectors``) and zero vectors take no part.
    There is one list for each ``list_rows`` rows, up to ``max_lists``;
    ``sample_rows`` bounds what the centroids are fitted on. Larger ratios
    find more of the true neighbours and read more lists. With so few rows
    that one list holds them all, the result is exact. Equal rows are
    candidates once.
    """

    def usable(table: DataFrame) -> DataFrame:
        return usable_vectors(table, id_col, vector_col).where(F.exists("vec", lambda x: x != 0)).distinct()

    stored_rows, stored_queries = stored(usable(rows), "vectors"), stored(usable(queries), "query-vectors")
    total, asked = stored_rows.count(), stored_queries.count()
    share = int(min(1.0, sample_rows / max(total, 1)) * (1 << 32))
    sample = stored_rows.where(F.xxhash64("id", "vec").bitwiseAND(F.lit((1 << 32) - 1)) < share).limit(2 * sample_rows)
    vectors = [row["vec"] for row in sample.select("vec").collect()] or [[1.0]]
    width = max(map(len, vectors))
    matrix = _unit(np.array([v + [0.0] * (width - len(v)) for v in vectors]))
    graph = CentroidGraph(balanced_centroids(matrix, min(max_lists, max(1, total // list_rows))))

    filed = stored(_file_vectors(stored_rows, graph, file_ratio, copies, "rows"), "posting-lists")
    sizes = filed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts"))
    # at most max_lists rows of sizes
    parted = filed.join(F.broadcast(sizes), "list").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    lists = parted.groupBy("list", "part").agg(F.collect_list(F.struct("id", "vec")).alias("rows"))
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-asked // query_block))))
    questions = _file_vectors(stored_queries, graph, search_ratio, 0, "queries").withColumn("block", block)
    questions = questions.groupBy("list", "block").agg(F.collect_list(F.struct("id", "vec")).alias("queries"))

    def search(batches):
        for batch in batches:
            for members, wanted in zip(batch["rows"], batch["queries"]):
                yield _best_of_part(members.values, wanted.values, k)

    pairs = lists.join(questions, "list").select("rows", "queries")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best_of_part(members: pa.StructArray, wanted: pa.StructArray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest members of one list part for each query that reads it."""
    ids, asking = members.field("id").to_numpy(), wanted.field("id").to_numpy()
    width = max(int(np.diff(side.field("vec").offsets.to_numpy()).max(initial=1)) for side in (members, wanted))
    rows, questions = _rows(members.field("vec"), width), _rows(wanted.field("vec"), width)
    norms, lengths = np.sqrt((rows * rows).sum(axis=1)), np.sqrt((questions * questions).sum(axis=1))
    closeness = (questions / lengths[:, None]) @ (rows / norms[:, None]).T
    closeness[asking[:, None] == ids[None, :]] = -np.inf
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i, near in enumerate(closeness):
        border = np.partition(near, -k)[-k] if len(near) > k else -2.0
        # the matrix product may round equal vectors differently: measure all at the border again, alike
        close = np.nonzero(near >= max(border - 1e-9, -2.0))[0]
        exact = (rows[close] * questions[i]).sum(axis=1) / (norms[close] * lengths[i])
        first = np.lexsort((ids[close], -exact))[:k]
        found.append((np.full(len(first), asking[i]), ids[close][first], exact[first]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])
