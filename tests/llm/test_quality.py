import re

import pytest

from tidewater.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")

TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e f", "x x x x x x", "Zeile eins\nZeile eins\n\n\nZeile zwei",
    "## ** $$ <b> |", "süß über alles " * 3, "word " * 30, "k " * 9 + "\n" + "k " * 9, "é" * 700 + " " + "é" * 700,
    "one two three four five six seven eight nine ten eleven twelve", "the same\nthe same \nthe same",
]


def brute(text):
    text = text or ""
    found = WORD.findall(text)
    rows = [row for row in text.split("\n") if WORD.search(row)]
    grams = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    covered = {i + k for i, gram in enumerate(grams) if grams.count(gram) > 1 for k in range(5)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(rows) - len(set(rows)),
            len(covered), sum(a == b for a, b in zip(found, found[1:])), len(rows))


@pytest.fixture(scope="module")
def ledger(spark):
    # Texts made up for the test.
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id here", "x"), (3, "one", "x")]
    return quality.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, failed string"))


def test_measurements_equal_plain_python(ledger):
    rows = {row.doc_id: row for row in ledger.collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i][m] for m in quality.MEASURES) == brute(text), text


def test_policies_and_ablations(ledger):
    rows = ledger.select("*", quality.passes("base").alias("base"), quality.passes("v1").alias("v1")).collect()
    for row in rows:
        failed = row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        assert row.base == (not failed)
        assert row.base or not row.v1
    found = {row.rule: row for row in quality.ablations(ledger).collect()}
    for rule, (bit, _) in quality.RULES.items():
        assert found[rule].failed_docs == sum(row.failed >> bit & 1 for row in rows)
        assert found[rule].only_docs == sum(row.failed == 1 << bit for row in rows)


def test_empty_table(spark):
    assert quality.rule_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passing_rows_keep_their_columns(spark):
    # Texts made up for the test.
    good = " ".join(f"word{i}" for i in range(40))
    frame = spark.createDataFrame([(1, good, 5), (2, "too short", 6), (None, good, None), (3, None, 1)], "doc_id long, text string, n_words int")
    assert sorted(map(str, map(tuple, quality.passing_documents(frame).collect()))) == sorted(map(str, [(1, good, 5), (None, good, None)]))
