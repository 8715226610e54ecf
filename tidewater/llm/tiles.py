"""Bounded groups in which every pair of rows with an equal key meets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tidewater.session import shuffle_partitions

# Small tiles are handed to Python in batches of about this many rows.
BATCH_ROWS = 20_000
TILE = ["tile_i", "tile_j"]
# Pairs of rows that are compared at once.
PAIRS = 1 << 17
# So many of a row's first tokens tell whether a pair met before, and so many of them are compared in a tile.  Fewer
# only mean that some pairs are looked at again.
FIRST_TOKENS, COMPARED_TOKENS = 32, 1024


def tiled(rows: DataFrame, keys: list[str], row_key: str, block: int) -> DataFrame:
    """Spread the rows of each key over tiles of at most about ``2 * block`` rows.

    A key with up to ``block`` rows is one tile.  A hot key is cut by a hash of
    ``row_key`` into blocks, and each pair of blocks is a tile of its own, so
    that no task holds a whole hot key.  Keys with a single row are dropped.
    Adds ``tile_i <= tile_j`` (a tile is the keys with both) and ``tile_b``, the row's block.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1")
    cut = rows.join(counts, keys).withColumn("_blocks", F.ceil(F.col("_rows") / block).cast("int"))
    cut = cut.withColumn("tile_b", F.pmod(F.xxhash64(row_key), F.col("_blocks")).cast("int"))
    return (cut.withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
            .withColumn("tile_i", F.least("tile_b", "_other")).withColumn("tile_j", F.greatest("tile_b", "_other"))
            .drop("_rows", "_blocks", "_other"))


def _by_tile(table: pa.Table, keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    """The rows ordered by tile, and where each tile starts, with the number of rows at the end."""
    columns = [table.column(key).to_numpy() for key in keys]
    order = np.lexsort(columns)
    new = np.any([np.diff(column[order]) != 0 for column in columns], axis=0)
    return table.take(pa.array(order)), np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])


def map_tiles(rows: DataFrame, keys: list[str], count: int, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to each tile of ``tiled`` rows; ``count`` is about how many rows there are.

    Tiles are whole numbers of rows with equal ``keys``, ``tile_i`` and ``tile_j``, and tasks take many of them at once.
    """
    def run(table: pa.Table, cuts: np.ndarray) -> pa.Table:
        return pa.concat_tables([work(table.slice(start, end - start)) for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist())])

    return map_tile_batches(rows, keys, count, run, schema)


def map_tile_batches(rows: DataFrame, keys: list[str], count: int, work: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """``map_tiles`` for work on many tiles in one call: it gets their rows in order, and where each tile starts and the last ends."""
    batches = max(shuffle_partitions(rows.sparkSession), -(-count // BATCH_ROWS))

    def run(table: pa.Table) -> pa.Table:
        return work(*_by_tile(table, [*keys, *TILE]))

    return rows.withColumn("_batch", F.pmod(F.xxhash64(*keys, *TILE), F.lit(batches))).groupBy("_batch").applyInArrow(run, schema)


def tile_pairs(table: pa.Table, cuts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that meet in the tiles of a batch, about ``PAIRS`` at a time.

    In a tile of two blocks, only rows of different blocks meet.
    """
    rows = np.arange(len(table))
    apart = table.column("tile_i").to_numpy() != table.column("tile_j").to_numpy()
    block = table.column("tile_b").to_numpy()
    counts = np.repeat(cuts[1:], np.diff(cuts)) - rows - 1
    before = np.concatenate([[0], np.cumsum(counts)])
    start = 0
    while start < len(rows):
        end = max(start + 1, int(np.searchsorted(before, before[start] + PAIRS, side="right")) - 1)
        left = np.repeat(rows[start:end], counts[start:end])
        right = np.arange(before[start], before[end]) - before[left] + left + 1
        meet = ~apart[left] | (block[left] != block[right])
        yield left[meet], right[meet]
        start = end


def fitting_pairs(sizes: np.ndarray, bits: np.ndarray, apart: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``i < j`` of a tile whose bitmaps allow a similarity of ``percent``.

    Rows with equal values in ``apart`` are not compared, except value -1.
    """
    count = len(sizes)
    ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    step = max(1, (1 << 21) // (bits.shape[1] * count))
    for start in range(0, count, step):
        rows = np.arange(start, min(count, start + step))
        both = np.bitwise_count(bits[rows, None] & bits[None]).sum(axis=2, dtype=np.int64)
        # A bit that only one side sets stands for a token or more that only this side has.
        most = np.minimum(sizes[rows, None] - (ones[rows, None] - both), sizes - (ones - both))
        fits = 100 * most >= percent * (sizes[rows, None] + sizes - most)
        fits &= (rows[:, None] < np.arange(count)) & ((apart[rows, None] != apart) | (apart == -1))
        left, right = np.nonzero(fits)
        yield left + start, right


def fitting_scaled(sizes: np.ndarray, bitmaps: list[bytes], apart: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``fitting_pairs`` for bitmaps whose widths grow with the sets in powers of two; of a pair, the wider is folded."""
    widths = np.array(list(map(len, bitmaps)))
    for width in np.unique(widths):
        # Similar sets are of similar sizes, so their widths differ by less than 200 / percent times.
        rows = np.flatnonzero((widths >= width) & (percent * widths <= 200 * width))
        bits = np.stack([np.bitwise_or.reduce(np.frombuffer(bitmaps[i], dtype=np.uint64).reshape(-1, width // 8)) for i in rows])
        for left, right in fitting_pairs(sizes[rows], bits, apart[rows], percent):
            left, right = rows[left], rows[right]
            here = (widths[left] == width) | (widths[right] == width)
            yield left[here], right[here]


def first_tokens(met: DataFrame, keys: list[str]) -> DataFrame:
    """``<keys>, first``: up to ``FIRST_TOKENS`` of the tokens under which each row of ``met`` meets others, in order."""
    return met.groupBy(*keys).agg(F.slice(F.array_sort(F.collect_set("token")), 1, FIRST_TOKENS).alias("first"))


def met_before(token: int, first: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of a tile's rows also meet under a token before ``token``, going by their ``first_tokens``."""
    rows = np.repeat(np.arange(len(first)), pc.list_value_length(first).to_numpy(zero_copy_only=False))
    tokens = first.flatten().to_numpy()
    early = tokens < token
    rows = rows[early]
    _, slot, counts = np.unique(tokens[early], return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    width = min(int(np.count_nonzero(counts > 1)), COMPARED_TOKENS)
    place = rank[slot]
    held = np.zeros((len(first), width // 64 + 1), dtype=np.uint64)
    rows, place = rows[place < width], place[place < width]
    np.bitwise_or.at(held, (rows, place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
    return (held[left] & held[right]).any(axis=1)
