import random
import re
from collections import Counter

from tidewater.llm import ngram_join, tiles
from tidewater.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = WORD.findall(text)
    if len(found) < size:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)}


def brute(rows, size, percent):
    """Smallest reachable id and number of links of each row, by comparing all pairs."""
    sets = [shingles(text, size) for _, text in rows]
    label = {doc: doc for doc, _ in rows}
    changed = True
    links = [(rows[i][0], rows[j][0]) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    count = Counter(doc for link in links for doc in link)
    return [(doc, len(s), label[doc], count[doc]) for (doc, _), s in zip(rows, sets)]


def corpus():
    # Texts made up for the test: unrelated ones, copies with edits, a shared passage, short and empty ones.
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(rng.randint(1, 150))) for _ in range(60)]
    base = [word() for _ in range(120)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [passage + " " + word() for _ in range(5)] + [text.upper() for text in texts[:5]] + texts[:10]
    long = [word() + str(i) for i in range(4400)]
    texts += [" ".join([*long[:size], *(word() for _ in range(20))]) for size in (1950, 2040, 2100, 4000, 4090, 4200)]
    texts += [None, "", "  \n", "one two", "One  two", "one", "x" * 5000, "w " * 3000, "one two three"]
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    rows = corpus()
    for size, percent in ((3, 90), (5, 80)):
        got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=size, percent=percent)
        assert sorted(map(tuple, got.collect())) == sorted(brute(rows, size, percent))


def test_repeated_rows_change_no_component(spark):
    rows = corpus()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.near_duplicates(frame.unionAll(frame))
    # A row also links with its own copy.
    want = [(doc, size, component, 2 * links + (size > 0)) for doc, size, component, links in brute(rows, 5, 80)]
    assert sorted(map(tuple, got.collect())) == sorted(want * 2)


def test_odd_rows(spark):
    frame = spark.createDataFrame([(None, "a b c d e f", 1), (4, "a b c d e f", 1), (4, "a b c d e f", 1), (9, "A b c d e f", 2), (5, None, 0)],
                                  "doc_id long, text string, n long")
    got = sorted(map(str, map(tuple, ngram_join.near_duplicates(frame).collect())))
    assert got == ["(4, 2, 4, 2)", "(4, 2, 4, 2)", "(5, 0, 5, 0)", "(9, 2, 4, 2)", "(None, 2, None, 0)"]
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30, 50)] + [(7, i) for i in range(8, 20)] + [(3, 3), (60, 59)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 30 for i in range(30, 51)} | {i: 7 for i in range(7, 20)} | {59: 59, 60: 59}


def test_tiles_hold_every_pair(spark):
    rows = spark.createDataFrame([("k", i) for i in range(40)] + [("single", 1), ("pair", 1), ("pair", 2)], "key string, row long")
    groups = {}
    for row in tiles.tiled(rows, ["key"], "row", 10).collect():
        groups.setdefault((row.key, row.tile_i, row.tile_j), []).append(row.row)
    pairs = {(key, a, b) for (key, _, _), members in groups.items() for a in members for b in members if a < b}
    assert pairs == {("k", a, b) for a in range(40) for b in range(a + 1, 40)} | {("pair", 1, 2)}
    assert max(map(len, groups.values())) < 40
