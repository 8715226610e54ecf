import random

import pyarrow as pa
import pytest

from tidewater.llm import secrets

NAMES = ["token", "key", "password", "secret"]


def findings(seed, count):
    """Labelled findings made up for the test: random values behind telling words, and look-alikes."""
    rng = random.Random(seed)
    value = lambda n, chars="0123456789abcdef": "".join(rng.choice(chars) for _ in range(n))
    rows = []
    for _ in range(count):
        rows.append(("src/config", value(40), [rng.choice(NAMES), "the", "of"], 1))
        rows.append(("src/config", value(24, "abcdefghijkABCDEFGHIJK0123456789"), [rng.choice(NAMES), "and"], 1))
        rows.append(("docs/log", value(40), [rng.choice(["commit", "checksum"]), "see"], 0))
        rows.append(("docs/log", f"{rng.choice(['release', 'window', 'number'])}-{rng.choice(['release', 'window'])}-{rng.randrange(100)}", ["the", "a"], 0))
    return rows


def test_held_out_accuracy(spark):
    schema = "path string, value string, before array<string>, secret int"
    docs = spark.createDataFrame([(i, "the release window number of the and " * 3, "a") for i in range(50)], "doc_id long, text string, source string").coalesce(1)
    known = secrets.dictionary(docs)
    model = secrets.train(spark.createDataFrame(findings(1, 150), schema), known)
    judged = model.transform(secrets.with_features(spark.createDataFrame(findings(2, 100), schema), known)).select("secret", "prediction").collect()
    assert sum(row.secret == row.prediction for row in judged) >= 0.95 * len(judged)


def test_findings_in_texts(spark):
    token = "3f9a0c1b2d4e5f60718293a4b5c6d7e8f9012345"
    texts = [(1, f'é set token = "{token}" now', "src/config"), (2, f"see commit {token}.", None), (3, None, "x"), (4, "", "x"), (5, "nothing here but plainlongwords", "x"), (None, f"key={token}", "src/config")]
    docs = spark.createDataFrame([(*row, 0) for row in texts], "doc_id long, text string, source string, length int")
    labelled = spark.createDataFrame(findings(3, 100), "path string, value string, before array<string>, secret int")
    got = {row.doc_id: row for row in secrets.find_secrets(docs, labelled).collect()}
    assert set(got) == {1, 2, None} and all(row.value == token for row in got.values())
    assert (got[1].start, got[1].length) == (texts[0][1].index(token), 40)
    assert got[1].secret and not got[2].secret and got[None].secret


# Credentials made up for the test.
@pytest.mark.parametrize("text, value", [
    ("AccountKey=QUJDREVGR0hJSktMTU5PUFFSU1RVVg==", "QUJDREVGR0hJSktMTU5PUFFSU1RVVg=="),
    ("storage=QUJDREVGR0hJSktMTU5PUFFSU1RVVg==.", "QUJDREVGR0hJSktMTU5PUFFSU1RVVg=="),
    ("AccountKey=QUJDREVGR0hJSktM==;Suffix=core", "QUJDREVGR0hJSktM=="),
    ("a1b2c3d4e5f6=a1b2c3d4e5f6", "a1b2c3d4e5f6"), ("password: p@ss!1#x", "p@ss!1#x"), ("DB_PASSWORD='two words'", "two words"), ("the password is hunter.", "hunter"),
    ('{"pwd":"x!9"}', "x!9"), ("?token=ab12&user=me", "ab12"), ("<password>s3#t</password>", "s3#t"), ("password token qwerty", "qwerty"),
])
def test_candidates(text, value):
    assert (text.rindex(value), len(value), value) in [found[:3] for found in secrets.candidates(text)]


def test_short_values_behind_telling_words_are_found(spark):
    # The password is made up for the test.
    docs = spark.createDataFrame([(1, "password: p@s!1", "src/config"), (2, "none of it", "src/config")], "doc_id long, text string, source string")
    assert [tuple(row)[:4] for row in secrets.find_candidates(docs).select("doc_id", "start", "length", "value").collect()] == [(1, 10, 5, "p@s!1")]


def test_dictionary_is_the_same_for_any_partitioning(spark):
    docs = spark.createDataFrame([(i, f"release window w{i % 40}") for i in range(120)], "doc_id long, text string")
    one, many = (secrets.dictionary(docs.repartition(count)).tolist() for count in (1, 60))
    assert one == many and len(one) == 42


@pytest.mark.parametrize("value, share", [("releasewindow", 1.0), ("xqzvjkwp1234", 0.0), ("", 0.0)])
def test_dictionary_coverage(spark, value, share):
    docs = spark.createDataFrame([(i, "release window") for i in range(9)], "doc_id long, text string").coalesce(1)
    assert secrets.coverage(pa.array(["xq", value, None]), secrets.dictionary(docs)).tolist() == [0.0, share, 0.0]


def test_long_values_and_empty_tables(spark):
    # A secret made up for the test, longer than usual, and one in a long text without spaces.
    long = "".join(chr(97 + i * 7 % 26) + str(i % 10) for i in range(3000))
    assert (10, 6000, long, ["password"]) in secrets.candidates(f'password="{long}"')
    assert (6, 6000, long) in [row[:3] for row in secrets.candidates(f"token={long} and more")]
    docs = spark.createDataFrame([(1, "password=hunter22x", "a")], "doc_id long, text string, source string")
    labelled = spark.createDataFrame([], "path string, value string, before array<string>, secret int")
    assert [tuple(row)[-2:] for row in secrets.find_secrets(docs, labelled).collect()] == [(0.5, True)]
    assert secrets.find_secrets(docs.limit(0), labelled).count() == 0
