import random

import pytest

from tidewater.llm import mixing


def water_level(sizes, weights, share):
    """Targets found by resharing the excess again and again."""
    targets, full, left = dict.fromkeys(sizes, 0.0), set(), share * sum(sizes.values())
    while left > 1e-9 and len(full) < len(sizes):
        total = sum(weights[s] for s in sizes if s not in full)
        for s in sizes:
            if s not in full:
                targets[s] += left * weights[s] / total
        left = 0.0
        for s in sizes:
            if targets[s] > 2 * sizes[s]:
                left += targets[s] - 2 * sizes[s]
                targets[s] = 2.0 * sizes[s]
            if targets[s] >= 2 * sizes[s]:
                full.add(s)
    return targets


def corpus():
    # Documents made up for the test: a hot source, small ones, one without words, a null one, repeated rows.
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.paretovariate(1.1) * 20), rng.choice(["hot", "hot", "hot", "b", "é", "Z", None])) for i in range(900)]
    return rows + [(900, None, "void"), (901, "", "void"), (902, "one", "tiny"), (5, "two words", "b"), (5, "two words", "b"), (None, "a b c", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 7) for row in corpus()], "doc_id long, text string, source string, size int")


def test_targets_and_words_taken(spark, docs):
    rows = mixing.mix_sources(docs, [3, 1, 2], 1.5).collect()
    assert len(rows) == len(corpus())
    sizes = {}
    for _, text, source in corpus():
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = water_level(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5)
    taken = dict.fromkeys(sizes, 0)
    for row in rows:
        assert row.target == pytest.approx(want[row.source], abs=1e-6)
        assert row.source_size == sizes[row.source] and row.taken == row.copies * row["size"] and 0 <= row.copies <= 2
        taken[row.source] += row.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(3, 0.01 * target), source


def test_a_long_document_or_repeated_ids_do_not_miss_the_target(spark):
    # Documents made up for the test: one holds 30 % of its source's words, and 500 rows of another source share one id.
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(5, 15), "long") for i in range(700)] + [(700, "w " * 3000, "long")]
    rows += [(-1 if i % 2 else None, "w " * rng.randint(1, 3), "same") for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        got = mixing.mix_sources(frame, [1, 1], 0.5, seed=seed).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
        for source, *values in map(tuple, got):
            assert abs(values[0] - values[1]) <= 8, (source, seed, values)


def test_reruns_agree_and_seeds_differ(docs):
    runs = [sorted(map(str, mixing.mix_sources(docs, [3, 1, 2], 1.5, seed=seed).collect())) for seed in (1, 1, 2)]
    assert runs[0] == runs[1] != runs[2]


def test_odds_steer_the_choice(spark):
    rows = [(i, "one two", "a", 20.0 if i % 2 else None) for i in range(1000)] + [(i, "x y", "b", 1.0) for i in range(1000, 2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, odds double")
    taken = {row.doc_id: row.copies for row in mixing.mix_sources(frame, [1], 0.5, odds_col="odds").collect()}
    odd, even = (sum(taken[i] for i in range(k, 1000, 2)) for k in (1, 0))
    assert odd + even == 500 and odd > 2 * even


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"), [1], 1.0).count() == 0
