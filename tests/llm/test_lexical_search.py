import math
import random
import re
from collections import Counter

from tidewater.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    """Every score of every pair, ranked."""
    counted = [(doc, Counter(terms_of(text))) for doc, text in docs]
    texts, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            length = 100 - 75 + (75 * c.total() * texts) // total
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[term] + 1))) * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * length))
                        for term in terms_of(text) if c[term])
            if score:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k], start=1)]
    return out


def search(spark, docs, items, k=10):
    got = lexical_search.search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted(map(tuple, got.collect()), key=str)


def test_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(11)
    word = lambda: rng.choice("the of and".split()) if rng.random() < 0.4 else "".join(rng.choice("abcdÉ9") for _ in range(rng.randint(1, 3)))
    docs = [(i, rng.choice(" -\n").join(word() for _ in range(rng.randint(0, 60)))) for i in range(700)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(100)]  # ties that go far beyond the k best
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 20)))) for i in range(60)]
    items += [(100, docs[3][1] * 2), (101, "nowhere"), (102, None)]
    assert search(spark, docs, items) == sorted(brute(docs, items, 10), key=str)
    monkeypatch.setattr(lexical_search, "ENTRIES_AT_ONCE", 100)
    assert search(spark, docs, items, 3) == sorted(brute(docs, items, 3), key=str)


def test_odd_rows(spark):
    docs = [(None, "b a"), (5, "A b"), (5, "A b"), (2, None), (3, "   "), (4, "x " * 50_000), (6, "c"), (7, "c"), (8, "d")]
    items = [(None, "a"), (1, "a b b"), (1, "a b b"), (2, "x")]
    assert search(spark, docs, items, 4) == sorted(brute(docs, [(None, "a"), (1, "a b b"), (2, "x")], 4), key=str)
    assert search(spark, [], items) == search(spark, docs, []) == []
