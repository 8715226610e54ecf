"""Nearest neighbours through an inverted multi-index.

The two halves of a vector are quantised separately, so ``CODES`` centroids
each name ``CODES * CODES`` cells.  A query walks the cells in order of the
summed distances of its halves to the two centroids, with a heap, until the
cells hold the wanted share of all vectors.  The vectors of those cells are
then ranked by their exact distance.  Cells are dealt to tasks in tiles of
bounded size; a hot cell fills several tiles.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.frames import saved

CODES = 32
# The codebooks are fitted on at most this many vectors; all vectors are indexed.
SAMPLE_ROWS = 20_000
# Share of all vectors that a query's cells must hold.  The test vectors have little cluster structure,
# so their neighbours lie spread over many cells; clustered vectors need far less.
SEARCH_SHARE = 0.6
# A query's cells hold at least this many vectors, or all of them.
LEAST_SEARCHED = 1000
# Vectors and queries that meet in one tile.
TILE_ROWS = 2048
TILE_QUERIES = 2048


def codebook(points: np.ndarray, codes: int, steps: int = 12) -> np.ndarray:
    """Centroids of a sample by k-means, from evenly spaced starting points."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)].copy()
    for _ in range(steps):
        nearest = half_distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def half_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of each point to each centre."""
    return np.maximum((points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T, 0)


def nearest_cells(left: np.ndarray, right: np.ndarray, counts: np.ndarray, wanted: float) -> np.ndarray:
    """Cells ``i * len(right) + j`` by growing ``left[i] + right[j]``, until ``counts`` adds up to ``wanted``."""
    rows, columns = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, seen, out, held = [(left[rows[0]] + right[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = rows[i] * len(right) + columns[j]
        if counts[cell]:
            out.append(cell)
            held += counts[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (left[rows[a]] + right[columns[b]], a, b))
    return np.array(out, dtype=np.int64)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int):
    """The ``k`` nearest allowed vectors of each query: rows of query number, vector number, distance."""
    rough = half_distances(queries, vectors)
    rough[~allowed | (query_ids[:, None] == ids)] = np.inf
    out = []
    for i, row in enumerate(rough):
        # Rounding moves the rough distances a little, so all near the k-th are measured again.
        bound = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
        near = np.flatnonzero((row <= bound + 1e-9 * (1 + abs(bound))) & np.isfinite(row)) if np.isfinite(bound) else np.flatnonzero(np.isfinite(row))
        exact = np.sqrt(((vectors[near] - queries[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids[near], exact))[:k]
        out += [(i, near[o], exact[o]) for o in order]
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                    share: float = SEARCH_SHARE) -> DataFrame:
    """``query_id, rank, <id>, score``: the ``k`` nearest vectors found for each query, by Euclidean distance.

    A query's own id is no candidate; ties go to the smaller id.  Vectors that
    are null, zero, hold a null or non-finite component or have another length
    than most, and rows without an id, take no part.
    """
    spark = vectors.sparkSession

    def valid(frame: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        return frame.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector")).where(fine & F.col(id_col).isNotNull())

    usable, asked = valid(vectors), valid(queries)
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    result = f"query_id long, rank int, `{id_col}` long, score double"
    if not sizes:
        return spark.createDataFrame([], result)
    size = sizes[0]["size"]
    usable, asked = usable.where(F.size("vector") == size), asked.where(F.size("vector") == size)

    sample = _matrix(usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow().column("vector"))
    half = (size + 1) // 2
    books = codebook(sample[:, :half], CODES), codebook(sample[:, half:], CODES)
    cells = len(books[0]) * len(books[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _matrix(batch.column("vector"))
                cell = half_distances(points[:, :half], books[0]).argmin(1) * len(books[1]) + half_distances(points[:, half:], books[1]).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], ["id", "vector", "cell"])

    index = saved(usable.mapInArrow(assign, "id long, vector array<float>, cell int"), "vector-index")
    counts = np.zeros(cells, dtype=np.int64)
    for row in index.groupBy("cell").count().collect():  # at most CODES * CODES rows
        counts[row.cell] = row["count"]

    # Small cells share a tile, in order of their number; a hot cell is cut by a hash of the ids.
    parts = np.maximum(1, -(-counts // TILE_ROWS))
    first_tile, tile, held = np.zeros(cells, dtype=np.int64), 0, 0
    for cell in range(cells):
        if parts[cell] > 1 or held + counts[cell] > TILE_ROWS:
            tile, held = tile + (held > 0), 0
        first_tile[cell] = tile
        held += counts[cell]
        if parts[cell] > 1:
            tile, held = tile + parts[cell], 0
    query_parts = max(1, -(-asked.count() // TILE_QUERIES))
    wanted = max(share * counts.sum(), min(LEAST_SEARCHED, counts.sum()))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector")) if len(batch) else np.zeros((0, size))
            for i, point in enumerate(points):
                found = nearest_cells(half_distances(point[None, :half], books[0])[0], half_distances(point[None, half:], books[1])[0], counts, wanted)
                spread = np.repeat(found, parts[found])
                tiles = first_tile[spread] + np.concatenate([np.arange(n) for n in parts[found]])
                order = np.argsort(tiles, kind="stable")
                tiles, spread = tiles[order], spread[order]
                numbers, begin = np.unique(tiles, return_index=True)
                offsets = np.append(begin, len(spread)).astype(np.int32)
                one = pa.array(np.zeros(len(numbers), dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(i, 1).take(one), batch.column("vector").slice(i, 1).take(one), pa.array(numbers),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(spread.astype(np.int32)))], ["id", "vector", "tile", "cells"])

    block = F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int")
    probes = asked.mapInArrow(walk, "id long, vector array<float>, tile long, cells array<int>").withColumn("block", block)
    part = F.pmod(F.xxhash64("id"), F.element_at(F.lit(parts.tolist()), F.col("cell") + 1))
    spread = (index.withColumn("tile", F.element_at(F.lit(first_tile.tolist()), F.col("cell") + 1) + part)
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))))

    def meet(asked_here: pa.Table, here: pa.Table) -> pa.Table:
        found = []
        ids, query_ids = here.column("id").to_numpy(), asked_here.column("id").to_numpy()
        if len(ids) and len(query_ids):
            cell = here.column("cell").to_numpy()
            allowed = np.stack([np.isin(cell, own) for own in asked_here.column("cells").to_pylist()])
            found = nearest(_matrix(asked_here.column("vector")), query_ids, _matrix(here.column("vector")), ids, allowed, k)
        return pa.table({"query_id": pa.array([query_ids[i] for i, _, _ in found], pa.int64()), "id": pa.array([ids[j] for _, j, _ in found], pa.int64()),
                         "score": pa.array([score for _, _, score in found], pa.float64())})

    near = probes.groupBy("tile", "block").cogroup(spread.groupBy("tile", "block")).applyInArrow(meet, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
