"""Exact ranked search of documents for given texts, by a search through two trees at once.

Texts are compared by their terms: runs of ASCII letters and digits and of all
other characters beyond ASCII, with A-Z in lower case.  A term scores by how
few documents hold it, how often the document does, and the document's length.
A document's score for an item is the sum over the item's terms, so it is a
product of two sparse vectors without negative entries.

Items stand in a tree whose nodes hold the largest value of each coordinate
among the items below, and so do the documents of each Arrow batch.  The product
of two nodes bounds the scores of all pairs below them.  Where it stays below
the weakest k-th best score of the node's items, all these pairs are passed
over; nothing else is, so the result is exact.  The first k-th best scores come
from a sample of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.frames import saved, slices
from tidewater.llm.words import Texts, words

# Nodes below a node, in both trees.
FAN = 16
# Items are searched together as long as they have about this many different terms each added up; a task holds them all.
ENTRIES_AT_ONCE = 1_000_000
# The share of documents that gives the first k-th best scores.
SAMPLE = 0.05
# Terms of documents are kept if a bitmap of this many bits says that an item may hold them.
BITMAP_BITS = 1 << 23
_BITMAP_ROW = 1 << 15  # bits in one of Spark's bitmaps

_LAST_ID = np.iinfo(np.int64).max  # stands for a null id


def _term_bytes() -> np.ndarray:
    """Each byte as it counts in a term, or a space."""
    out = np.full(256, 0x20, dtype=np.uint8)
    for low, high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        out[low:high + 1] = np.arange(low, high + 1)
    out[0x41:0x5B] += 0x20
    return out


def _terms(column: pa.Array, allowed: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """The number of terms of each text, and lists of its different terms and how often it has each."""
    texts = Texts.of(column)
    texts = Texts(_term_bytes()[texts.data], texts.starts, texts.ends)
    found = words(texts)
    terms, owner = found.hashes(texts).view(np.int64), found.owners()
    if allowed is not None:
        kept = allowed[terms & (BITMAP_BITS - 1)]
        terms, owner = terms[kept], owner[kept]
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(terms) != 0) | (np.diff(owner) != 0)])[:len(terms)])
    offsets = pa.array(np.searchsorted(owner[new], np.arange(len(column) + 1)), pa.int32())
    times = np.diff(np.append(new, len(terms)))
    return np.diff(found.first), pa.ListArray.from_arrays(offsets, pa.array(terms[new])), pa.ListArray.from_arrays(offsets, pa.array(times))


def _term_lists(rows: DataFrame, key: str, allowed: np.ndarray | None = None) -> DataFrame:
    """``<key>, size, terms, times`` for each row of ``<key>, text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            size, terms, times = _terms(batch.column("text"), allowed)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(size), terms, times], [key, "size", "terms", "times"])

    return (rows.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"{key} long, size long, terms array<long>, times array<long>"))


def _bitmap(item_terms: DataFrame) -> np.ndarray:
    """Which of ``BITMAP_BITS`` term hashes occur among the items; of a fixed size, whatever the number of items."""
    bit = F.col("term").bitwiseAND(F.lit(BITMAP_BITS - 1))
    rows = (item_terms.select(F.shiftright(bit, 15).alias("row"), bit.bitwiseAND(F.lit(_BITMAP_ROW - 1)).alias("bit"))
            .groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    out = np.zeros((BITMAP_BITS // _BITMAP_ROW, _BITMAP_ROW), dtype=bool)
    for row in rows:
        out[row.row] = np.unpackbits(np.frombuffer(row.bits, dtype=np.uint8), bitorder="little")
    return out.ravel()


@dataclass
class Level:
    """The coordinate maxima of the nodes of one level: node ``i`` has ``terms[first[i]:first[i + 1]]`` with ``most``."""

    first: np.ndarray
    terms: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, owner: np.ndarray, terms: np.ndarray, values: np.ndarray, nodes: int) -> Level:
        order = np.lexsort((terms, owner))
        owner, terms, values = owner[order], terms[order], values[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(terms) != 0) | (np.diff(owner) != 0)])[:len(terms)])
        most = np.maximum.reduceat(values, new) if len(new) else values
        return cls(np.searchsorted(owner[new], np.arange(nodes + 1)), terms[new], most)

    def above(self) -> Level:
        """The level whose nodes hold ``FAN`` nodes of this one each."""
        owner = np.repeat(np.arange(len(self)), np.diff(self.first)) // FAN
        return Level.of(owner, self.terms, self.most, -(-len(self) // FAN))

    def __len__(self) -> int:
        return len(self.first) - 1

    def entries(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the nodes' entries, and where each node's begin among them."""
        sizes = self.first[nodes + 1] - self.first[nodes]
        begin = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.first[nodes] - begin, sizes), begin


def _tree(leaves: Level) -> list[Level]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].above())
    return levels


@dataclass
class Items:
    """Items in an order that puts similar ones together: their ids, the terms they use (ascending), their tree, and first k-th best scores."""

    ids: pa.Array
    vocabulary: np.ndarray
    tree: list[Level]
    least: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Items:
        """From rows ``item_id, term, weight``."""
        terms, weights = table.column("term").to_numpy(), table.column("weight").to_numpy()
        coded = table.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
        owner, vocabulary = coded.indices.to_numpy(), np.unique(terms)
        terms = np.searchsorted(vocabulary, terms)
        # An item's commonest term tells much about its language, and the next ones about its style.
        by_weight = np.lexsort((terms, weights, owner))
        begin = np.searchsorted(owner[by_weight], np.arange(len(coded.dictionary)))
        ends = np.append(begin[1:], len(owner)) - 1
        order = np.lexsort([terms[by_weight][np.minimum(begin + i, ends)] for i in (2, 1, 0)])
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        return cls(coded.dictionary.take(pa.array(order)), vocabulary, _tree(Level.of(place[owner], terms, weights, len(order))), np.zeros(len(order), dtype=np.int64))


class _Search:
    """The best documents for each item so far."""

    def __init__(self, items: Items, k: int) -> None:
        self.items, self.k = items, k
        self.scores = np.zeros((len(items.ids), k), dtype=np.int64)
        self.docs = np.full((len(items.ids), k), _LAST_ID)
        self.weakest = []  # for each node of the items' tree, padded to whole groups
        values = items.least
        for level in items.tree:
            padded = np.full(-(-len(level) // FAN) * FAN, _LAST_ID)
            padded[:len(level)] = values
            self.weakest.append(padded)
            values = padded.reshape(-1, FAN).min(axis=1)
        self.dense = np.zeros(len(items.vocabulary), dtype=np.int64)

    def add(self, ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """Search documents given by their entries ``owner, terms, values``."""
        if not len(terms):
            return
        # Documents with the same strongest term stand together, since their maxima are alike.
        top = np.zeros(len(ids), dtype=np.int64)
        np.maximum.at(top, owner, values << 20 | terms & 0xFFFFF)
        order = np.argsort(top & 0xFFFFF, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        self.ids, self.tree = ids[order], _tree(Level.of(place[owner], terms, values, len(ids)))
        if len(self.tree) == 1:
            self.tree.append(self.tree[0].above())
        self._visit(len(self.tree) - 1, 0, len(self.items.tree) - 1, np.zeros(1, dtype=np.int64))

    def _visit(self, doc_level: int, node: int, item_level: int, items: np.ndarray) -> None:
        """Search the documents below a node for the items below some nodes of one level."""
        docs, level = self.tree[doc_level], self.items.tree[item_level]
        span = slice(docs.first[node], docs.first[node + 1])
        self.dense[docs.terms[span]] = docs.most[span]
        at, begin = level.entries(items)
        bound = np.add.reduceat(level.most[at] * self.dense[level.terms[at]], begin)
        self.dense[docs.terms[span]] = 0
        items = items[(bound > 0) & (bound >= self.weakest[item_level][items])]
        if not len(items):
            return
        if item_level:
            items = (items[:, None] * FAN + np.arange(FAN)).ravel()
            items = items[items < len(self.items.tree[item_level - 1])]
        if doc_level > 1:
            for child in range(node * FAN, min(len(self.tree[doc_level - 1]), (node + 1) * FAN)):
                self._visit(doc_level - 1, child, max(item_level - 1, 0), items)
        elif item_level:
            self._visit(doc_level, node, item_level - 1, items)
        else:
            self._score(node, items)

    def _score(self, node: int, items: np.ndarray) -> None:
        """Score the documents of a node of the lowest level but one for single items."""
        docs, level = self.tree[0], self.items.tree[0]
        rows = np.arange(node * FAN, min(len(docs), (node + 1) * FAN))
        at, _ = docs.entries(rows)
        terms, column = np.unique(docs.terms[at], return_inverse=True)
        values = np.zeros((len(terms) + 1, len(rows)), dtype=np.int64)
        values[column + 1, np.repeat(np.arange(len(rows)), docs.first[rows + 1] - docs.first[rows])] = docs.most[at]
        self.dense[terms] = np.arange(1, len(terms) + 1)
        at, begin = level.entries(items)
        scores = np.add.reduceat(level.most[at][:, None] * values[self.dense[level.terms[at]]], begin, axis=0)
        self.dense[terms] = 0
        better = ((scores > 0) & (scores >= self.weakest[0][items][:, None])).any(axis=1)
        items, scores = items[better], scores[better]
        if not len(items):
            return
        scores = np.concatenate([self.scores[items], scores], axis=1)
        found = np.concatenate([self.docs[items], np.broadcast_to(self.ids[rows], (len(items), len(rows)))], axis=1)
        best = np.lexsort((found, -scores), axis=-1)[:, :self.k]
        self.scores[items], self.docs[items] = np.take_along_axis(scores, best, axis=1), np.take_along_axis(found, best, axis=1)
        self.weakest[0][items] = np.maximum(self.weakest[0][items], self.scores[items, -1])
        for lower, upper in zip(self.weakest, self.weakest[1:]):
            items = np.unique(items // FAN)
            upper[items] = lower.reshape(-1, FAN)[items].min(axis=1)

    def results(self) -> pa.RecordBatch:
        item, rank = np.nonzero(self.scores)
        docs = self.docs[item, rank]
        return pa.RecordBatch.from_arrays([self.items.ids.take(pa.array(item)), pa.array(docs, mask=docs == _LAST_ID), pa.array(self.scores[item, rank])],
                                          ["item_id", "doc_id", "score"])


def _best_of_tasks(lists: DataFrame, items: Items, k: int, texts: int, terms: int) -> DataFrame:
    """``item_id, doc_id, score``: the ``k`` best documents of each task for each item; ``texts`` and ``terms`` count the whole corpus."""
    sent = lists.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(sent.value, k)
        vocabulary = sent.value.vocabulary
        for batch in batches:
            listed, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
            owner = np.repeat(np.arange(len(batch)), np.diff(listed.offsets.to_numpy()))
            hashes = listed.flatten().to_numpy()
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            length = 25 + 75 * batch.column("size").to_numpy() * texts // terms
            owner, at, times = owner[known], at[known], times[known]
            search.add(batch.column("doc_id").fill_null(_LAST_ID).to_numpy(), owner, at, 1_000_000_000 * times // (1000 * times + 8 * length[owner]))
        yield search.results()

    return lists.select("doc_id", "size", "terms", "times").mapInArrow(run, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents (``doc_id, text``) for each item (``item_id, text``), ranked from 1.

    With N documents that have terms, L terms in all of them, df documents
    holding a term and tf occurrences among a document's n terms, an occurrence
    in the item adds ``w * ((1000000000 * tf) div (1000 * tf + 8 * m))``, where
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
    ``m = 25 + (75 * n * N) div L``.  Documents without a score are not
    returned.  Equal scores rank by document id, null last; repeated documents
    rank each.  Null texts have no terms.  Of an item id's several texts, the
    first in order counts.
    """
    spark = docs.sparkSession
    once = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min(F.col("text").cast("string")).alias("text"))
    item_terms = saved(_term_lists(once, "item_id").select("item_id", F.explode(F.arrays_zip("terms", "times")).alias("entry"))
                       .select("item_id", F.col("entry.terms").alias("term"), F.col("entry.times").alias("times")), "item-terms")
    lists = saved(_term_lists(docs, "doc_id", _bitmap(item_terms)), "document-terms")
    texts, terms = lists.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = lists.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    weighted = saved(item_terms.join(held, "term").withColumn("weight", F.floor(1000 * F.log((2.0 * texts + 2) / (2 * F.col("held") + 1))).cast("long") * F.col("times"))
                     .where("weight > 0").select("item_id", "term", "weight"), "weighted-terms")
    parts = max(1, -(-weighted.count() // ENTRIES_AT_ONCE))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for part in range(parts):
        entries = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        if not len(entries):
            continue
        together = Items.of(entries)
        first = _best_of_tasks(lists.sample(SAMPLE, seed=1), together, k, texts, terms)
        ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score")))).where(F.col("rank") == k)
        least = {row.item_id: row.score for row in ranked.collect()}
        together.least = np.array([least.get(item, 0) for item in together.ids.to_pylist()], dtype=np.int64)
        found = found.unionAll(_best_of_tasks(lists, together, k, texts, terms))
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_documents(docs, items)
