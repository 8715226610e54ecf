"""Near-duplicate lines: an exact set-similarity join that removes the later of two matching lines.

A line's tokens are its five-word windows (fewer words make one token), kept
in one order from rare to common for the whole corpus.  Lines with equal token
sets are folded first.  The others meet where they share a token of their
prefixes; sizes and the token's positions rule out most pairs, and the rest is
decided by the exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.frames import join_checked, saved, slices
from tidewater.llm.tiles import map_tile_batches, tile_pairs, tiled
from tidewater.llm.tokens import line_sets, meeting_rows, token_rarity

BLOCK = 512
NGRAM = 5
LINE = ["id", "line"]
# Rows that repeat an id can have different texts, so the set's signature tells their lines apart.
LINE_SET = [*LINE, "sig"]
# Bits of the bitmap that is kept for every line.
STORED_BITS = 512
# Tokens that are looked up at once.
TOKENS = 1 << 20


def _may_match(n: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs the sizes ``n`` of their sets and the places ``at`` of the shared token in them leave possible."""
    # Up to the shared token nothing else is shared, or the pair meets at an earlier token.
    most = np.minimum((n - at)[left], (n - at)[right])
    return 100 * most >= percent * (n[left] + n[right] - most)


def _shared(keys: np.ndarray, codes: np.ndarray, first: np.ndarray, span: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many tokens the sets of each pair share; ``keys`` are ``row * span + code`` of all sets, ascending."""
    sizes = np.diff(first)[left]
    ends = np.cumsum(sizes)
    wanted = codes[np.arange(ends[-1]) + np.repeat(first[left] - ends + sizes, sizes)] + np.repeat(right * span, sizes)
    found = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
    return np.add.reduceat(found, ends - sizes, dtype=np.int64)


def later_matches(table: pa.Table, cuts: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of a batch of tiles match a row of their tile that comes earlier by id and line."""
    ids, lines, at = (table.column(name).to_numpy().astype(np.int64) for name in (*LINE, "at"))
    sets = table.column("tokens").to_pylist()
    first = np.concatenate([[0], np.cumsum([len(tokens) // 8 for tokens in sets])])
    distinct, codes = np.unique(np.frombuffer(b"".join(sets), dtype=np.int64), return_inverse=True)
    n, span = np.diff(first), len(distinct)
    # Tokens ascend within a set, so their numbers do too.
    keys = np.repeat(np.arange(len(n)) * span, n) + codes
    removed = np.zeros(len(n), dtype=bool)
    for left, right in tile_pairs(table, cuts):
        fits = _may_match(n, at, left, right, percent) & ((ids[left] != ids[right]) | (lines[left] != lines[right]))
        left, right = left[fits], right[fits]
        swap = (ids[left] > ids[right]) | ((ids[left] == ids[right]) & (lines[left] > lines[right]))
        early, late = np.where(swap, right, left), np.where(swap, left, right)
        order = np.argsort(late, kind="stable")
        early, late = early[order], late[order]
        # A row is done with its first match, so its pairs are compared a few at a time, each time twice as many.
        turn, step = np.arange(len(late)) - np.searchsorted(late, late), 1
        while len(late):
            now = turn < step
            a, b = early[now], late[now]
            for some in np.array_split(np.arange(len(a)), 1 + int(n[a].sum()) // TOKENS):
                if len(some):
                    same = _shared(keys, codes, first, span, a[some], b[some])
                    removed[b[some][100 * same >= percent * (n[a[some]] + n[b[some]] - same)]] = True
            rest = ~now & ~removed[late]
            early, late, turn, step = early[rest], late[rest], turn[rest], 2 * step
    return removed


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, min_words: int = 1) -> DataFrame:
    """``<id>, lines``: the numbers (from 0) of each document's lines that match an earlier line.

    Lines of all documents are ordered by document id and place.  A line
    matches another when the Jaccard similarity of their token sets is at
    least ``percent`` / 100 (A-Z in lower case).  Lines of fewer than
    five words match only equal lines, and lines of fewer than ``min_words``
    words none, so blank lines stay.  Documents
    without such lines have no row.  Rows without an id are left out.  Of
    rows that repeat an id and a text, all keep the first place's line.
    """
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rarity = token_rarity(F.col("text"), source, NGRAM, by_line=True)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            lines, counts, found = line_sets(piece.column("text"), NGRAM, rarity)
            keep = np.flatnonzero(counts >= min_words)
            owner = lines.owners()
            numbers = (np.arange(len(owner)) - lines.first[:-1][owner])[keep].astype(np.int32)
            one, two = found.signatures()
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(owner[keep])), pa.array(numbers), pa.array(one[keep]), pa.array(two[keep]),
                 pa.array(found.sizes()[keep].astype(np.int32)), found.prefixes(percent).take(pa.array(keep)),
                 found.bitmaps(STORED_BITS).take(pa.array(keep))],
                [*LINE, "sig", "sig2", "n", "prefix", "bits"])

    # Rows of the table can repeat an id and a text, so each line has a number of its own too.
    rows = saved(source.mapInArrow(features, "id long, line int, sig long, sig2 long, n int, prefix array<long>, bits binary")
                 .withColumn("row", F.monotonically_increasing_id()), "lines")
    shared = saved(rows.groupBy("sig", "sig2").agg(F.count("*").alias("copies")).where("copies > 1").select("sig", "sig2"), "shared-sets")
    equal = saved(join_checked(rows.select(*LINE, "row", "sig", "sig2"), shared, ["sig", "sig2"], "inner", 32), "equal-lines")
    first = saved(equal.groupBy("sig", "sig2").agg(F.min(F.struct(*LINE, "row")).alias("first")), "first-lines")
    later = saved(join_checked(equal, first, ["sig", "sig2"], "inner", 64).where(F.struct(*LINE, "row") != F.col("first")), "later-lines")
    copies = later.where((F.col("id") != F.col("first.id")) | (F.col("line") != F.col("first.line"))).select(*LINE)

    # Lines with equal sets are represented by the first.
    heads = join_checked(rows.select(*LINE, "row", "sig", "n", "prefix"), later.select("row"), ["row"], "left_anti", 32)
    index = heads.select(*LINE_SET, "n", F.posexplode("prefix").alias("at", "token"))
    met = saved(meeting_rows(index, "sig", percent, BLOCK), "met")
    met_lines = saved(met.select(*LINE_SET).distinct(), "met-lines")
    stored = join_checked(rows.select(*LINE_SET, "bits"), met_lines, LINE_SET, "left_semi", 32).dropDuplicates(LINE_SET)

    def thin_out(table: pa.Table, cuts: np.ndarray) -> pa.Table:
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), dtype=np.uint64).reshape(len(table), -1)
        n, at = (table.column(name).to_numpy().astype(np.int64) for name in ("n", "at"))
        ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        near = np.zeros(len(table), dtype=bool)
        for left, right in tile_pairs(table, cuts):
            fits = _may_match(n, at, left, right, percent)
            left, right = left[fits], right[fits]
            both = np.bitwise_count(bits[left] & bits[right]).sum(axis=1, dtype=np.int64)
            # A bit that only one side sets stands for a token or more that only this side has.
            most = np.minimum(n[left] - ones[left], n[right] - ones[right]) + both
            fits = 100 * most >= percent * (n[left] + n[right] - most)
            near[left[fits]] = near[right[fits]] = True
        return table.filter(pa.array(near)).select([*LINE_SET, "at", "token", "tile_b", "tile_i", "tile_j"])

    # Small bitmaps rule out most rows that share a token, so few lines have to be read again for their whole sets.
    near = saved(map_tile_batches(tiled(met.drop("rows"), ["token"], "sig", BLOCK).join(stored, LINE_SET), ["token"], met.count(), thin_out,
                                  "id long, line int, sig long, at int, token long, tile_b int, tile_i int, tile_j int"), "near")
    wanted = saved(near.groupBy("id").agg(F.collect_set("line").alias("wanted")), "near-lines")

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            numbers, _, found = line_sets(piece.column("text"), NGRAM, rarity)
            lists = piece.column("wanted")
            owner, lines = np.repeat(np.arange(len(piece)), pc.list_value_length(lists)), lists.flatten().to_numpy()
            at = numbers.first[:-1][owner] + lines
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(owner)), pa.array(lines), pa.array(found.signatures()[0][at]), found.binaries(at)], [*LINE_SET, "tokens"])

    sets = join_checked(source, wanted, ["id"], "inner", 128).mapInArrow(arrays, "id long, line int, sig long, tokens binary").dropDuplicates(LINE_SET)

    def remove(table: pa.Table, cuts: np.ndarray) -> pa.Table:
        return table.select(LINE).filter(pa.array(later_matches(table, cuts, percent)))

    matched = map_tile_batches(near.join(sets, LINE_SET), ["token"], near.count(), remove, "id long, line int")
    return (copies.unionAll(matched).groupBy("id").agg(F.sort_array(F.collect_set("line")).alias("lines"))
            .withColumnRenamed("id", id_col))


def without_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that ``repeated_lines`` lists; all other columns and rows stay as they are.

    A document that loses every line keeps its row, with an empty text.
    """
    listed = saved(repeated.select(F.col(id_col), F.col("lines").alias("_repeated")), "repeated-lines")
    kept = F.filter(F.transform(F.split(F.col(text_col), "\n", -1), lambda line, i: F.struct(line.alias("line"), i.alias("i"))),
                    lambda row: ~F.array_contains("_repeated", row["i"]))
    text = F.when(F.col("_repeated").isNull(), F.col(text_col)).otherwise(F.array_join(F.transform(kept, lambda row: row["line"]), "\n"))
    return (join_checked(docs, listed, [id_col], "left", 128)
            .withColumn(text_col, text).select(*docs.columns))


def document_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of all documents that repeat an earlier line, exactly or nearly: ``doc_id, lines``."""
    return repeated_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
