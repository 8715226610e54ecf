import random

from tidewater.llm import compression


def texts(rng, count, good):
    # Texts made up for the test: good ones are plain sentences, bad ones shout or repeat a word.
    word = lambda: "".join(rng.choice(("ba", "do", "mi", "ler", "ton", "as")) for _ in range(rng.randint(1, 4)))
    for _ in range(count):
        words = [word() for _ in range(rng.randint(20, 600))]
        if good:
            yield " ".join(words) + "."
        elif rng.random() < 0.5:
            yield " ".join(w.upper() + "!!" for w in words)
        else:
            yield " ".join([words[0]] * len(words))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(5)
    rows = [(i, text, quality) for i, (text, quality) in enumerate((text, quality) for quality in (1, 0) for text in texts(rng, 200, quality))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = dict(map(tuple, compression.quality_scores(frame.select("doc_id", "text"), frame.where("doc_id % 4 <> 0").select("doc_id", "quality")).collect()))
    held_out = [(scores[i], quality) for i, _, quality in rows if i % 4 == 0]
    assert all(0 <= score <= 1 for score in scores.values())
    assert sum((score >= 0.5) == bool(quality) for score, quality in held_out) >= 0.97 * len(held_out)


def test_real_labels(spark, sf_mid):
    got = compression.document_scores(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id", "left").toPandas()
    assert len(got) == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    judged = got[got.held_out & got.quality.notna()]
    assert (judged.predicted == judged.quality).mean() > 0.95


def test_lines_of_both_kinds_are_left_out(spark):
    shared = "all rights reserved to the authors of this text"
    docs = spark.createDataFrame([(i, f"{shared}\n{'good' if i % 2 else 'bad'} line {i}") for i in range(40)], "doc_id long, text string")
    built = compression.build_dictionaries(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as quality"))
    assert all(built.values())
    assert not any(shared.encode() in dictionary for dictionary in built.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (4, None, 1), (4, "", 2), (5, "x" * 300_000, 0), (6, "é\n\n", 0), (6, "é\n\n", 0)], "doc_id long, text string, quality long")
    labels = spark.createDataFrame([(4, 0), (4, 1), (5, None), (6, 7), (None, 1), (9, 1)], "doc_id long, quality int")
    got = compression.quality_scores(docs, labels).collect()
    assert sorted(str(row.doc_id) for row in got) == ["4", "4", "5", "6", "6", "None"]
    assert all(0 <= row.score <= 1 for row in got)
    assert {row.score for row in compression.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert compression.quality_scores(docs.limit(0), labels).count() == 0
