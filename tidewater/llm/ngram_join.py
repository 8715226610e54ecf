"""Near-duplicate documents: an exact Jaccard join on word n-gram sets.

Documents with equal sets are folded into one class first.  Of each class's
set, the rarest tokens form a prefix that any set similar enough must share a
token with.  Classes that share such a token meet in a tile of similar sizes,
where hashed bitmaps bound each pair's overlap from above and sorted arrays
decide the pairs that are left.  A pair counts in the tile of the first token
that both sets hold, and in no other.  A tile reports how many links each class
has there and one class that these lead to, so a large group of near copies
yields a row per member instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.components import components
from tidewater.llm.frames import join_checked, saved, slices
from tidewater.llm.tiles import first_tokens, fitting_pairs, fitting_scaled, map_tiles, met_before, tiled
from tidewater.llm.tokens import meeting_rows, text_sets, token_rarity

# Rows of a hot token that one tile takes from each of its two blocks.
BLOCK = 512
# A bitmap has about this many bits per token, so few tokens share a bit.
BITS_PER_TOKEN = 16
_TILE_BITS = 1 << 27
# Bits of the bitmap that is kept for every document: at least, and at most for large sets.
STORED_BITS = (512, 65536)


def bitmap(tokens: np.ndarray, width: int) -> np.ndarray:
    """A hashed bitmap of a set, as 64-bit words."""
    flags = np.zeros(width, dtype=bool)
    flags[((tokens * 0x9E3779B97F4A7C1) >> 20) & (width - 1)] = True
    return np.packbits(flags).view(np.uint64)


def bitmap_width(sets: list[np.ndarray]) -> int:
    """A width for the bitmaps of a tile that follows its largest set."""
    most, width = max(map(len, sets)) * BITS_PER_TOKEN, 64
    while width < most and 2 * width * len(sets) <= _TILE_BITS:
        width *= 2
    return width


def tile_links(token: int, sets: list[np.ndarray], copies: np.ndarray, guest: np.ndarray, apart: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many documents each set of a tile links with, and the first set of the tile that its links lead to.

    ``token`` is the tile's own: pairs that share a token before it are left
    to that token's tile.  ``copies`` says how many documents have each set.
    Two guests are not compared; ``apart`` is as in ``fitting_pairs``.
    """
    count, width = len(sets), bitmap_width(sets)
    sizes = np.array(list(map(len, sets)))
    distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    # Tokens before the tile's own are counted in the upper half of a number, the others in the lower.
    unit = np.where(distinct < token, 1 << 32, 1)
    held = np.zeros(len(distinct), dtype=np.int64)
    linked, leader = np.zeros(count, dtype=np.int64), np.arange(count)
    for left, right in fitting_pairs(sizes, np.stack([bitmap(tokens, width) for tokens in sets]), apart, percent):
        compared = ~(guest[left] & guest[right])
        left, right = left[compared], right[compared]
        cuts = np.flatnonzero(np.diff(left, prepend=-1, append=count))
        for a, b in zip(cuts, cuts[1:]):
            i, others = left[a], right[a:b]
            own = places[starts[i]:starts[i] + sizes[i]]
            held[own] = unit[own]
            shared = np.add.reduceat(held[places], starts)[others]
            held[own] = 0
            before = shared >> 32
            same = before + (shared & 0xFFFFFFFF)
            near = others[(before == 0) & (100 * same >= percent * (sizes[i] + sizes[others] - same))]
            if len(near):
                linked[i] += copies[near].sum()
                linked[near] += copies[i]
                joined = np.unique(leader[np.append(near, i)])
                if len(joined) > 1:
                    leader[np.isin(leader, joined)] = joined[0]
    return linked, leader


def _apart(tile: pa.Table) -> np.ndarray:
    """Rows of a tile that another tile compares: those of one block where two blocks meet."""
    if tile.column("tile_i")[0].as_py() != tile.column("tile_j")[0].as_py():
        return tile.column("tile_b").to_numpy().astype(np.int64)
    return np.full(len(tile), -1)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``<id>, n_shingles, component_id, n_links`` for every document row.

    Two documents link when the Jaccard similarity of their sets of
    ``size``-word shingles (A-Z in lower case; fewer words count as one
    shingle) is at least ``percent`` / 100.  ``component_id`` is the smallest
    id that links lead to, ``n_links`` the number of other rows that a row
    links with, exact copies included.  Documents without words link with nothing.  Rows
    without an id link with nothing and have a null ``component_id``; rows
    that repeat an id are each judged by their own text.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rarity = token_rarity(F.col("text"), source, size)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            found = text_sets(piece.column("text"), size, rarity)
            one, two = found.signatures()
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(found.sizes()), pa.array(one), pa.array(two), found.prefixes(percent),
                 found.scaled_bitmaps(*STORED_BITS)],
                ["id", "n", "sig", "sig2", "prefix", "bits"])

    rows = saved(source.mapInArrow(features, "id long, n long, sig long, sig2 long, prefix array<long>, bits binary"), "shingles")
    known = rows.where("n > 0 and id is not null")
    classes = known.groupBy("sig", "sig2").agg(F.min("id").alias("head"), F.count("*").alias("copies"))
    copied = saved(classes.where("copies > 1"), "copied-texts")

    # Each class is represented by one row with its smallest id; the other copies leave the join here, also rows that repeat that id.
    classed = join_checked(known.select("id", "n", "sig", "sig2", "prefix"), copied, ["sig", "sig2"], "left", 64)
    heads = (classed.where("head is null").unionByName(classed.where("head = id").dropDuplicates(["sig", "sig2"]))
             .withColumn("copies", F.coalesce("copies", F.lit(1))))
    index = heads.select("id", "sig", "n", "copies", F.posexplode("prefix").alias("at", "token"))
    met = saved(meeting_rows(index, "sig", percent, BLOCK), "met")

    # Only hot tokens are cut by size.  Similar sets lie in one size band or in two that touch, so each of their rows
    # enters its own band and, as a guest, the next.
    own = F.when(F.col("rows") > BLOCK, F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent)) + 1e-9)).otherwise(-1)
    bands = F.when(F.col("rows") > BLOCK, F.array("own", F.col("own") + 1)).otherwise(F.array("own"))
    banded = met.withColumn("own", own).withColumn("band", F.explode(bands)).withColumn("guest", F.col("own") < F.col("band")).drop("rows", "at", "own")
    stored = first_tokens(met, ["id", "sig"]).join(rows.select("id", "sig", "bits").dropDuplicates(["id", "sig"]), ["id", "sig"])
    kept = ["id", "sig", "n", "copies", "token", "band", "guest", "tile_b", "tile_i", "tile_j"]

    def filter_rows(tile: pa.Table) -> pa.Table:
        bits = tile.column("bits").to_pylist()
        fits = np.zeros(len(tile), dtype=bool)
        first, guest = tile.column("first").combine_chunks(), tile.column("guest").to_numpy()
        for left, right in fitting_scaled(tile.column("n").to_numpy(), bits, _apart(tile), percent):
            if len(left):
                new = ~(guest[left] & guest[right]) & ~met_before(tile.column("token")[0].as_py(), first, left, right)
                fits[left[new]] = fits[right[new]] = True
        return tile.select(kept).filter(pa.array(fits))

    # The stored bitmaps thin the tiles out first, so that few documents have to be read again for their whole sets.
    # A pair counts in the first tile that it meets in, so near copies don't take their sets to every token they share.
    near = saved(map_tiles(tiled(banded, ["token", "band"], "sig", BLOCK).join(stored, ["id", "sig"]), ["token", "band"], met.count(), filter_rows,
                           "id long, sig long, n long, copies long, token long, band long, guest boolean, tile_b int, tile_i int, tile_j int"), "near")
    wanted = saved(near.select("id").distinct(), "near-ids")

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            found = text_sets(piece.column("text"), size, rarity)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(found.signatures()[0]), found.binaries()], ["id", "sig", "tokens"])

    sets = (join_checked(source, wanted, ["id"], "left_semi", 16)
            .mapInArrow(arrays, "id long, sig long, tokens binary").dropDuplicates(["id", "sig"]))

    def links(tile: pa.Table) -> pa.Table:
        sets_here = [np.frombuffer(value, dtype=np.int64) for value in tile.column("tokens").to_pylist()]
        linked, leader = tile_links(tile.column("token")[0].as_py(), sets_here, tile.column("copies").to_numpy(),
                                    tile.column("guest").to_numpy(), _apart(tile), percent)
        found = pa.table({"a": tile.column("id"), "sig": tile.column("sig"), "b": tile.column("id").take(pa.array(leader)), "links": pa.array(linked)})
        return found.filter(pa.array(linked > 0))

    found = saved(map_tiles(near.join(sets, ["id", "sig"]), ["token", "band"], near.count(), links, "a long, sig long, b long, links long"), "tile-links")
    counted = found.groupBy(F.col("a").alias("id"), "sig").agg(F.sum("links").alias("links"))
    reached = components(found)
    # A class of one document that links with nothing needs no label.
    labels = (copied.select("sig", "sig2", F.col("head").alias("id"), "copies")
              .unionByName(heads.join(reached.select("id"), "id", "left_semi").select("sig", "sig2", "id", "copies"))
              .distinct().join(reached, "id", "left").join(counted, ["id", "sig"], "left")
              .select("sig", "sig2", F.coalesce("component", "id").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    linkable = (F.col("n") > 0) & F.col("id").isNotNull()
    return (rows.join(labels, ["sig", "sig2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(linkable, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"),
                    F.when(linkable, F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links")))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are 90 % alike or more."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), size=3, percent=90)
