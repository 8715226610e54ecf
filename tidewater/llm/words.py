"""Words, lines and word windows of Arrow text columns as arrays of 64-bit hashes.

The operators on texts compare words, lines and n-grams for equality only, so
they work on 64-bit hashes computed for a whole Arrow batch at once.  Two
different words share a hash with a chance of about 2**-64 per pair.

A word is a run of bytes other than space and the control characters tab to
carriage return; other Unicode white space belongs to words.  A null text has
no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Runs longer than this are hashed one by one; shorter ones eight bytes at a time, all together.
LONG_RUN = 256

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(value: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection)."""
    value = value ^ (value >> np.uint64(32))
    value *= _M2
    value ^= value >> np.uint64(29)
    value *= _M1
    value ^= value >> np.uint64(32)
    return value


# What the hash of a run starts from, by the run's size.
_SEEDS = mix(np.arange(LONG_RUN + 1, dtype=np.uint64) + _M1)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes stand between words: space, and tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)  # bytes below tab wrap around


@dataclass
class Texts:
    """The bytes of a batch of texts, and where each text starts and ends."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
        if not len(column):
            return cls(data, np.zeros(0, np.int64), np.zeros(0, np.int64))
        data = data[offsets[0]:offsets[-1]]
        starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        if column.null_count:
            ends = np.where(np.asarray(column.is_null()), starts, ends)
        return cls(data, starts, ends)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes ``data[start:end]``."""
    sizes = ends - starts
    out = _SEEDS[np.minimum(sizes, LONG_RUN)]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    usual = (sizes > 0) & (sizes <= LONG_RUN)
    # Most words end within the first eight bytes, so these are hashed for all runs without picking any.
    np.copyto(out, mix(out ^ (lanes[starts] & _MASKS[np.minimum(sizes, 8)])), where=usual)
    live, at = np.flatnonzero(usual & (sizes > 8)), 8
    while len(live):
        left = sizes[live] - at
        out[live] = mix(out[live] ^ (lanes[starts[live] + at] & _MASKS[np.minimum(left, 8)]))
        at += 8
        live = live[left > 8]
    for i in np.flatnonzero(sizes > LONG_RUN):
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return out


@dataclass
class Runs:
    """Words or lines of a batch, in order: bounds in the batch's bytes, and ``first[t]:first[t + 1]`` for text ``t``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, texts: Texts) -> np.ndarray:
        return run_hashes(texts.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The text that each run belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: Texts) -> Runs:
    """The words of each text."""
    solid = ~is_space(texts.data)
    edge = np.zeros(len(solid) + 1, dtype=bool)  # a text starts or ends here
    edge[texts.starts] = edge[texts.ends] = True
    before = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
    after = np.concatenate([solid[1:], [False]]) if len(solid) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    first = np.searchsorted(starts, np.concatenate([texts.starts, texts.ends[-1:]]))
    return Runs(starts, ends, first)


def lines(texts: Texts) -> Runs:
    r"""The parts of each text between line feeds; an empty text is one empty line, a null one too."""
    feeds = np.flatnonzero(texts.data == 0x0A)
    left = np.searchsorted(feeds, texts.starts)
    counts = np.searchsorted(feeds, texts.ends) - left + 1
    first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    inner = np.ones(first[-1], dtype=bool)
    inner[first[:-1]] = False
    starts[first[:-1]], starts[inner] = texts.starts, feeds + 1
    inner = np.ones(first[-1], dtype=bool)
    inner[first[1:] - 1] = False
    ends[first[1:] - 1], ends[inner] = texts.ends, feeds
    return Runs(starts, ends, first)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and where each text's windows start.

    The windows of text ``t`` are ``out[begin[t]:begin[t + 1]]``; a text with fewer words has none.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    count = max(len(hashes) - size + 1, 0)
    out = np.full(count, np.uint64(size), dtype=np.uint64)
    for i in range(size):
        out *= _M1
        out += hashes[i:i + count]
    return mix(out[at]), begin
