import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.test_ngram_join import WORD, shingles
from tidewater.llm import line_dedup
from tidewater.llm.tiles import tile_pairs


def brute(rows, percent=80, min_words=1):
    """Line numbers per document that match any earlier line, by comparing all pairs."""
    lines = [(doc, i, shingles(line, 5)) for doc, text in sorted(rows) for i, line in enumerate((text or "").split("\n"))
             if len(WORD.findall(line)) >= min_words]
    out = {}
    for k, (doc, i, tokens) in enumerate(lines):
        if any(100 * len(tokens & other) >= percent * len(tokens | other) for _, _, other in lines[:k]):
            out.setdefault(doc, []).append(i)
    return out


def corpus():
    # Texts made up for the test: unrelated lines, lines copied with edits, short and empty ones.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(rng.randint(1, 7)))
    stock = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    texts = []
    for _ in range(70):
        lines = []
        for _ in range(rng.randint(1, 8)):
            line = rng.choice(stock).split(" ") if rng.random() < 0.4 else [word() for _ in range(rng.randint(1, 40))]
            if rng.random() < 0.5:
                line[rng.randrange(len(line))] = word()
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    texts += [None, "", "\n\n", "short line\nshort line", "w " * 4000 + "\n" + "w " * 4000]
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [4, 512])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    rows = corpus()
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: row.lines for row in got.collect()} == brute(rows)


def test_repeated_rows_change_no_line(spark):
    rows = corpus()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.repeated_lines(frame.unionAll(frame))
    assert {row.doc_id: row.lines for row in got.collect()} == brute(rows)


def test_texts_lose_exactly_those_lines(spark):
    rows = corpus() + [(None, "kept as it is")]
    docs = spark.createDataFrame([(doc, text, "a", 1) for doc, text in rows], "doc_id long, text string, lines string, _n int")
    gone = brute(rows[:-1])
    got = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    assert got.columns == docs.columns
    want = {doc: text if doc not in gone else "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone[doc]) for doc, text in rows}
    assert {row.doc_id: row.text for row in got.collect()} == want


def test_empty_table(spark):
    assert line_dedup.repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_tiles_are_compared_at_once():
    # Two thousand tiles of three rows, then one of two blocks, whose own rows do not meet.
    cuts = np.array([*range(0, 6001, 3), 6004])
    split = np.arange(6004) >= 6000
    table = pa.table({"tile_i": np.zeros(6004, int), "tile_j": split.astype(int), "tile_b": np.where(split, np.arange(6004) % 2, 0)})
    steps = list(tile_pairs(table, cuts))
    assert len(steps) == 1
    pairs = {(int(i), int(j)) for i, j in zip(*steps[0])}
    assert pairs == ({(i + a, i + b) for i in range(0, 6000, 3) for a, b in ((0, 1), (0, 2), (1, 2))}
                     | {(6000, 6001), (6000, 6003), (6001, 6002), (6002, 6003)})
