"""Packing token sequences: best fit for whole runs of documents at a time.

Documents and the gaps left in sequences are kept in order of size.  In each
step the longest documents that are still without a place look for the
smallest gap that holds them, and the gaps they enter shrink.  Sizes are whole
numbers up to the capacity, so documents of one length form a run, sequences
filled alike form another, and a step matches a run with a run: a step's work
does not grow with the corpus.  Documents then find their places in parallel:
the one of rank k in its run goes to the k-th sequence of the run it met.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.frames import saved, slices
from tidewater.llm.words import Texts, is_space, run_hashes

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# A text that holds this string gets the vocabulary's token for it, not the tokens of its characters.
SPECIAL = {"<|endoftext|>": 50256}
CAPACITY = 2048
END = 0
# Documents of one length are numbered in groups of about this many.
GROUP_ROWS = 1_000_000
# So many words keep their tokens from one batch of texts to the next.
KNOWN_WORDS = 50_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)


def encode(column: pa.Array, encoding: tiktoken.Encoding, known: dict[int, list[int]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a batch of texts, and where each text's ids start.

    Tokens never join a word with the white space after it, so each distinct
    word with the white space before it is encoded once per batch, or less
    often with a dictionary ``known`` that is passed from batch to batch.
    """
    known = {} if known is None else known
    texts = Texts.of(column)
    data = texts.data
    white = is_space(data)
    starts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    back = [data[np.maximum(starts - k, 0)] for k in (1, 2, 3)]
    # Other Unicode white space would join the run that follows it: no cut after it.
    wide = (back[1] == 0xC2) & ((back[0] == 0x85) | (back[0] == 0xA0))
    for lead, second in ((0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80)):
        wide |= (back[2] == lead) & (back[1] == second)
    full = texts.ends > texts.starts
    starts = np.unique(np.concatenate([starts[~wide], texts.starts[full]]))
    ends = np.append(starts[1:], len(data))[:len(starts)]
    hashes, first, which = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    special = any(token.encode() in raw for token in SPECIAL)
    encode_word = partial(encoding.encode, allowed_special="all") if special else encoding.encode_ordinary
    if len(known) > KNOWN_WORDS:
        known.clear()
    parts = []
    for word, a, b in zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist()):
        part = known.get(word)
        if part is None:
            part = encode_word(raw[a:b].decode())
            if b - a <= 64:
                known[word] = part
        parts.append(part)
    sizes = np.array([len(part) for part in parts], dtype=np.int64)
    flat = np.array([token for part in parts for token in part], dtype="<u4")
    begin = np.cumsum(sizes) - sizes
    counts = sizes[which] if len(which) else np.zeros(0, np.int64)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    ids = flat[np.arange(offsets[-1]) + np.repeat(begin[which] - offsets[:-1], counts)] if len(counts) else flat
    return ids, offsets[np.searchsorted(starts, np.append(texts.starts, len(data)))]


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, piece, start, length, ids_crc32``: each document's tokens and an end token, cut where they exceed the capacity.

    All pieces of a cut document but the first are full.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = _encoding(ranks), {}
        for batch in slices(batches, "text", 1024 * 1024):
            ids, first = encode(batch.column("text"), encoding, known)
            rows = []
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(END)).astype("<u4")
                cuts = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                rows += [(i, k, x, y - x, zlib.crc32(own[x:y])) for k, (x, y) in enumerate(zip(cuts, cuts[1:]))]
            owner, piece, start, length, crc = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                                             ["id", "piece", "start", "length", "ids_crc32"])

    return source.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for runs of equal lengths: rows ``length, first rank, first sequence, offset``, in order of length and rank.

    The documents of a row from its rank on go to sequences from its number on.
    """
    gaps: list[int] = []
    held: dict[int, list[tuple[int, int]]] = {}

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in held:
                insort(gaps, gap)
            held.setdefault(gap, []).append((first, count))

    places, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                opened = -(-left // (capacity // length))
                leave(capacity, sequences, opened)
                sequences += opened
                continue
            gap = gaps[at]
            first, count = held[gap].pop()
            if not held[gap]:
                del held[gap]
                gaps.pop(at)
            met = min(left, count)
            places.append((length, rank, first, capacity - gap))
            leave(gap, first + met, count - met)
            leave(gap - length, first, met)
            rank, left = rank + met, left - met
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``id, piece, length``; no sequence holds more than ``capacity``."""
    by_length = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most one row per length
    groups = np.ones(capacity + 1, dtype=np.int64)
    for length, count in by_length.items():
        groups[length] = -(-count // GROUP_ROWS)
    in_group = F.pmod(F.xxhash64("id", "piece", "start"), F.element_at(F.lit(groups.tolist()), (F.col("length") + 1).cast("int")))
    grouped = pieces.withColumn("group", in_group)
    sums, offset = {}, dict.fromkeys(by_length, 0)
    for row in sorted(grouped.groupBy("length", "group").count().collect()):
        sums[row.length, row.group] = offset[row.length]
        offset[row.length] += row["count"]
    group_keys = np.array([length << 32 | group for length, group in sums], dtype=np.int64)
    group_ranks = np.array(list(sums.values()), dtype=np.int64)
    places = best_fit_runs(by_length, capacity)
    place_keys = places[:, 0] << 44 | places[:, 1]
    schema = pieces.schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            length, group, number = (batch.column(c).to_numpy() for c in ("length", "group", "number"))
            rank = group_ranks[np.searchsorted(group_keys, length << 32 | group)] + number - 1
            at = np.searchsorted(place_keys, length << 44 | rank, side="right") - 1
            sequence = places[at, 2] + rank - places[at, 1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in schema.names), pa.array(sequence), pa.array(places[at, 3])],
                                             [*schema.names, "sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "group").orderBy("id", "piece", "start", "ids_crc32"))
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    return grouped.withColumn("number", number.cast("long")).mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of each document lies.

    ``tokenizer_dir`` holds the vocabulary file; it defaults to the environment
    variable TOKENIZER_DIR.  A null text is empty and gives one end token.
    Rows that repeat an id, or have none, are documents of their own.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    pieces = saved(token_pieces(docs, ranks, capacity, id_col, text_col), "pieces")
    return pack(pieces, capacity).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
