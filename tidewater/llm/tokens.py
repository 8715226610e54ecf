"""Word n-gram sets of texts or lines, ordered from rare to common tokens for prefix filters.

A token is a hash of ``size`` consecutive words; fewer words make one token
together.  Tokens are numbered so that their natural order is an order by
rarity: tokens that many texts share come last, by growing count.  For all
others, counts would be as many as the corpus has words, so they are ordered
by how frequent their words are.  Windows of rare words hardly ever recur by
chance, in a corpus of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater.llm.frames import join_checked, saved, slices
from tidewater.llm.words import Runs, Texts, lines, mix, windows, words

# The order by count covers this many of the most frequent tokens, and as many words.  The order only steers how
# much work a join does, never its result, and the bound keeps the tables small enough for every task.
COMMON_TOKENS = 50_000
# A token joins the count if one piece of a batch, of about so many bytes, holds it this often.
LEAST_IN_PIECE, PIECE_BYTES = 4, 4 * 1024 * 1024

# From the highest bit: common or not; a common token's rank, or another's level; bits of the hash.
_COMMON, _RANK_AT, _LEVEL_AT, _MAX_LEVEL = 1 << 62, 45, 56, 63
_LOW_BITS = (1 << 20) - 1


@dataclass
class Rarity:
    """What orders tokens: the common ones, rarest first, and a level for each slot of hashed words, 0 for rare words."""

    common: np.ndarray
    levels: np.ndarray

    @cached_property
    def ranks(self) -> np.ndarray:
        """The places of the common tokens in ascending order of their hashes."""
        return np.argsort(self.common)

    @cached_property
    def low_bits(self) -> np.ndarray:
        """Which lowest bits common tokens have."""
        held = np.zeros(_LOW_BITS + 1, dtype=bool)
        held[self.common & _LOW_BITS] = True
        return held


@dataclass
class TokenSets:
    """Distinct tokens of each text or line, ascending: ``tokens[first[i]:first[i + 1]]``."""

    tokens: np.ndarray
    first: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit values that are equal for equal sets."""
        tokens = self.tokens.astype(np.uint64)
        both = []
        for seed in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ np.uint64(seed)))])
            both.append((sums[self.first[1:]] - sums[self.first[:-1]]).astype(np.int64))
        return both[0], both[1]

    def prefixes(self, percent: int) -> pa.Array:
        """The tokens of which sets as similar as ``percent`` share one at least."""
        sizes = self.sizes()
        taken = np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)
        offsets = np.concatenate([[0], np.cumsum(taken)])
        at = np.arange(offsets[-1]) + np.repeat(self.first[:-1] - offsets[:-1], taken)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(self.tokens[at]))

    def bitmaps(self, width: int) -> pa.Array:
        """A hashed bitmap of ``width`` bits per set."""
        bit = ((self.tokens * 0x9E3779B97F4A7C1) >> 20) & (width - 1)
        held = np.zeros((len(self.first) - 1) * width, dtype=bool)
        held[np.repeat(np.arange(len(self.first) - 1) * width, self.sizes()) + bit] = True
        out = np.packbits(held, bitorder="little")
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width // 8), len(self.first) - 1, [None, pa.py_buffer(out)]).cast(pa.binary())

    def scaled_bitmaps(self, least: int, most: int) -> pa.Array:
        """A hashed bitmap per set with a bit or more per token: a power of two from ``least`` to ``most`` bits wide."""
        width = np.clip(1 << np.ceil(np.log2(np.maximum(self.sizes(), 1))).astype(np.int64), least, most)
        begin = np.concatenate([[0], np.cumsum(width // 64)])
        bit = ((self.tokens * 0x9E3779B97F4A7C1) >> 20) & (np.repeat(width, self.sizes()) - 1)
        out = np.zeros(begin[-1], dtype=np.uint64)
        np.bitwise_or.at(out, np.repeat(begin[:-1], self.sizes()) + (bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
        return pa.Array.from_buffers(pa.large_binary(), len(width), [None, pa.py_buffer(begin * 8), pa.py_buffer(out)]).cast(pa.binary())

    def binaries(self, rows: np.ndarray | slice = slice(None)) -> pa.Array:
        return pa.array([self.tokens[a:b].tobytes() for a, b in zip(self.first[:-1][rows], self.first[1:][rows])], pa.binary())


def token_sets(hashes: np.ndarray, first: np.ndarray, size: int, rarity: Rarity) -> TokenSets:
    """Sets of ``size``-word tokens of the word runs ``first[i]:first[i + 1]``."""
    counts, common = np.diff(first), rarity.common
    grams, begin = windows(hashes, first, size)
    owner = np.repeat(np.arange(len(counts)), np.diff(begin))
    single = (windows(hashes, np.array([0, len(hashes)]), 1)[0] >> np.uint64(2)).astype(np.int64)
    sums = np.concatenate([[0], np.cumsum(rarity.levels[single & _LOW_BITS], dtype=np.int64)])
    at = np.arange(len(grams)) + (first[:-1] - begin[:-1])[owner]
    levels = np.minimum(sums[at + size] - sums[at], _MAX_LEVEL)
    for words_left in range(1, size):
        short = np.flatnonzero(counts == words_left)
        if len(short):
            ends = np.concatenate([[0], np.cumsum(np.full(len(short), words_left))])
            at = (first[:-1][short][:, None] + np.arange(words_left)).ravel()
            grams = np.concatenate([grams, windows(hashes[at], ends, words_left)[0]])
            owner = np.concatenate([owner, short])
    hashed = (grams >> np.uint64(2)).astype(np.int64)
    tokens = hashed & ((1 << _LEVEL_AT) - 1)
    tokens[:len(levels)] |= levels << _LEVEL_AT
    if len(common):
        # The lowest bits rule out nearly all tokens that are not common, so few are searched for.
        at, ranks = np.flatnonzero(rarity.low_bits[hashed & _LOW_BITS]), rarity.ranks
        near = np.minimum(np.searchsorted(common, hashed[at], sorter=ranks), len(common) - 1)
        hit = common[ranks[near]] == hashed[at]
        tokens[at[hit]] = _COMMON | ranks[near[hit]] << _RANK_AT | hashed[at[hit]] & ((1 << _RANK_AT) - 1)
    # One sort by owner and the upper bits of the token is right but for rare ties.
    order = np.argsort(owner << 44 | tokens >> 19) if len(counts) < 1 << 19 else np.lexsort((tokens, owner))
    ordered, owners = tokens[order], owner[order]
    if np.any((ordered[1:] < ordered[:-1]) & (owners[1:] == owners[:-1])):
        order = np.lexsort((tokens, owner))
        ordered, owners = tokens[order], owner[order]
    tokens, owner = ordered, owners
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return TokenSets(tokens[new], np.searchsorted(owner[new], np.arange(len(counts) + 1)))


def lower_ascii(texts: Texts) -> Texts:
    """The texts with A-Z in lower case."""
    upper = texts.data - np.uint8(0x41) < 26  # bytes below A wrap around
    return Texts(texts.data | upper.view(np.uint8) << 5, texts.starts, texts.ends)


def text_sets(column: pa.Array, size: int, rarity: Rarity) -> TokenSets:
    """The token set of each text, A-Z in lower case."""
    texts = lower_ascii(Texts.of(column))
    found = words(texts)
    return token_sets(found.hashes(texts), found.first, size, rarity)


def line_sets(column: pa.Array, size: int, rarity: Rarity) -> tuple[Runs, np.ndarray, TokenSets]:
    """The lines of each text, each line's number of words, and its token set."""
    texts = lower_ascii(Texts.of(column))
    rows, found = lines(texts), words(texts)
    first = np.searchsorted(found.starts, np.concatenate([rows.starts, rows.ends[-1:]]))
    return rows, np.diff(first), token_sets(found.hashes(texts), first, size, rarity)


def token_counts(texts: Column, docs: DataFrame, sizes: tuple[int, ...], by_line: bool, least: int) -> DataFrame:
    """``size, token, times``: how often windows of each of the ``sizes`` occur in all texts (or lines).

    Every text is read.  Windows are counted per piece of a batch, those with
    fewer than ``least`` dropped there, and the counts added up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", PIECE_BYTES):
            texts = lower_ascii(Texts.of(piece.column("text")))
            found = words(texts)
            first = np.searchsorted(found.starts, np.append(lines(texts).starts, len(texts.data))) if by_line else found.first
            hashes = found.hashes(texts)
            for size in sizes:
                tokens, counts = np.unique((windows(hashes, first, size)[0] >> np.uint64(2)).astype(np.int64), return_counts=True)
                often = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(np.full(np.count_nonzero(often), size, np.int32)), pa.array(tokens[often]),
                                                  pa.array(counts[often])], ["size", "token", "times"])

    return (docs.select(texts.cast("string").alias("text")).mapInArrow(run, "size int, token long, times long")
            .groupBy("size", "token").agg(F.sum("times").alias("times")))


def _most_frequent(counts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``COMMON_TOKENS`` tokens and their counts, rarest first."""
    top = counts.where(F.col("size") == size).orderBy(F.desc("times"), "token").limit(COMMON_TOKENS).select("token", "times").toPandas()[::-1]
    return top["token"].to_numpy(np.int64).copy(), top["times"].to_numpy(np.int64).copy()


def common_words(texts: Column, docs: DataFrame) -> np.ndarray:
    """The hashes of the most frequent words of all texts, rarest first; the same however the texts are partitioned."""
    return _most_frequent(token_counts(texts, docs, (1,), False, 1), 1)[0]


def token_rarity(texts: Column, docs: DataFrame, size: int, by_line: bool = False) -> Rarity:
    """The order by rarity of the ``size``-word tokens of all texts (or lines)."""
    counts = saved(token_counts(texts, docs, tuple({1, size}), by_line, LEAST_IN_PIECE), "token-counts")
    hashes, times = _most_frequent(counts, 1)
    levels = np.zeros(_LOW_BITS + 1, dtype=np.uint8)
    if len(times):
        # A level is a doubling of the count.
        level = np.minimum(1 + np.log2(times / times[0]), _MAX_LEVEL // size).astype(np.uint8)
        np.maximum.at(levels, hashes & _LOW_BITS, level)
    return Rarity(_most_frequent(counts, size)[0], levels)


def meeting_rows(index: DataFrame, row_key: str, percent: int, block: int) -> DataFrame:
    """The rows of an index ``token, <row_key>, n, at`` that share their token with a row they may match.

    ``n`` is the size of the row's set and ``at`` the token's place in it.
    Where several tokens are held by exactly the same rows, only the first in
    the order by rarity is kept: the others would bring up the same pairs.
    Adds ``rows``, how many rows hold the token.  Tokens of up to ``block``
    rows lose the rows whose size fits no other row's; hot ones are left whole.
    """
    shared = saved(index.groupBy("token").agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64(row_key)).alias("members"))
                   .where("rows > 1").groupBy("rows", "members").agg(F.min("token").alias("token")).select("token", "rows"), "shared-tokens")
    met = join_checked(index, shared, ["token"], "inner", 32)
    by_size = Window.partitionBy("token").orderBy("n", row_key)
    near = met.where(F.col("rows") <= block)
    for name, step in (("below", F.lag), ("above", F.lead)):
        near = near.withColumn(name, step(F.struct("n", "at")).over(by_size))

    def fits(other: str) -> Column:
        # Two rows alone share nothing before their first shared token, so what follows it bounds the overlap.
        size = F.col(f"{other}.n")
        most = F.when(F.col("rows") == 2, F.least(F.col("n") - F.col("at"), size - F.col(f"{other}.at"))).otherwise(F.least("n", size))
        return F.coalesce(100 * most >= percent * (F.col("n") + size - most), F.lit(False))

    return near.where(fits("below") | fits("above")).drop("below", "above").unionByName(met.where(F.col("rows") > block))
