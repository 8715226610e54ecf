import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.plans import files

CASES = [
    (files.word_count_files, files.WORD_COUNT_FILES_SQL),
    (files.word_count_running, files.WORD_COUNT_RUNNING_SQL),
    (files.word_clock_tumble_counts, files.WORD_CLOCK_TUMBLE_COUNTS_SQL),
    (files.word_clock_sliding_counts, files.WORD_CLOCK_SLIDING_COUNTS_SQL),
    (files.water_lines_parse, files.WATER_LINES_PARSE_SQL),
    (files.water_lines_key_sum, files.WATER_LINES_KEY_SUM_SQL),
    (files.water_csv_range_export, files.WATER_CSV_RANGE_EXPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, fn, sql):
    assert_same(fn(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_upper_function_matches_python_full_case_rules(spark, sf_mid):
    rows = files.word_upper_function(spark, sf_mid).collect()
    assert rows
    for r in rows:
        assert r["upper_word"] == r["word"].upper()
    assert spark.sql("SELECT to_upper('straße') AS u").first()["u"] == "STRASSE"


def test_split_words_edge_cases(spark):
    from tidewater.functions.text import words_of_lines
    # Made-up lines: leading, doubled and trailing spaces, a tab, blank lines.
    lines = spark.createDataFrame([(1, " a  b "), (2, ""), (3, "   "), (4, "x\ty z")], "line_id long, value string")
    got = sorted(tuple(r) for r in words_of_lines(lines).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (4, 1, "x\ty"), (4, 2, "z")]


def test_export_writes_exact_lines(spark, sf_mid, tmp_path):
    from tidewater.sinks.files import write_lines
    rows = files.water_csv_range_export(spark, sf_mid)
    out = str(tmp_path / "export")
    write_lines(rows, "out_line", out)
    written = sorted(r["value"] for r in spark.read.text(out).collect())
    assert written == sorted(r["out_line"] for r in rows.collect())
    assert all("|" in w and "," not in w for w in written)


def test_words_table_function_in_sql(spark, sf_small):
    from tidewater.functions.text import register_words_table_function
    from tidewater.sources import read_table
    name = register_words_table_function(spark)
    lines = read_table(spark, sf_small, "file_lines").where(F.col("path").startswith("landing/words/"))
    got = spark.sql(f"SELECT l.line_id, w.pos, w.word FROM {{lines}} l, LATERAL {name}(l.value) w", lines=lines)
    want = files.word_occurrences(spark, sf_small).select("line_id", "pos", "word")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_word_count_split_by_time_matches_plain(spark, sf_mid):
    """Frequent words split into arrival-time ranges give the plain window's counts."""
    from pyspark.sql import Window
    from tidewater.operators.sequence import SplitOptions, running_aggregates
    occ = files.word_occurrences(spark, sf_mid)
    top = [(r["word"],) for r in occ.groupBy("word").count().orderBy(F.desc("count")).limit(3).collect()]
    order = ["arrived_at", "line_id", "pos"]
    split = running_aggregates(occ, ["word"], order, {"n": ("count", F.lit(1))},
                               opts=SplitOptions(hot_keys=top, sample_fraction=1.0))
    plain = occ.select("line_id", "pos", "word", F.count(F.lit(1)).over(
        Window.partitionBy("word").orderBy(*order)).alias("n"))
    got = split.select("line_id", "pos", "word", "n")
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
