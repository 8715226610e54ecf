"""Visits, visitors, items bought together, and the history of keyed messages."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.test_streaming import _land_in_pieces, _same, _stream
from tidewater.plans import topics, visits
from tidewater.schemas import TRAFFIC_LOG
from tidewater.sinks.history import MESSAGES, KeyHistory
from tidewater.streaming.runner import run_available

CASES = [
    (visits.shop_visits, visits.SHOP_VISITS_SQL),
    (visits.traffic_daily_visitors, visits.TRAFFIC_DAILY_VISITORS_SQL),
    (visits.items_bought_together, visits.ITEMS_BOUGHT_TOGETHER_SQL),
    (topics.topic_key_history, topics.TOPIC_KEY_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(request, spark, fn, sql, folder):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), base, sql)


@pytest.mark.parametrize("pieces", [2, 3])
def test_streams_equal_batches_across_a_restart(spark, sf_small, tmp_path, pieces):
    landing = str(tmp_path / "landing")
    last = spark.read.parquet(f"{sf_small}/traffic_log.parquet").agg(F.max("ts")).first()[0]
    for piece in range(pieces + 1):
        if piece < pieces:
            _land_in_pieces(spark, sf_small, "traffic_log", "seq", landing, pieces, which=[piece])
        else:  # a row of a far day, made up for the test, ends the last visits
            spark.createDataFrame([(2 ** 62, "end", -1, None, None, None, None, last + 10 ** 9)], TRAFFIC_LOG).coalesce(1).write.parquet(os.path.join(landing, "piece-end"))
        log = _stream(spark, landing, TRAFFIC_LOG)
        run_available(visits.shop_visits_stream(log, "20 minutes"), str(tmp_path / "visits"), str(tmp_path / "ck-visits"))
        run_available(visits.traffic_daily_visitors_stream(log), str(tmp_path / "visitors"), str(tmp_path / "ck-visitors"))
    _same(spark.read.parquet(str(tmp_path / "visits")).where("user_id <> -1"), visits.shop_visits(spark, sf_small))
    _same(spark.read.parquet(str(tmp_path / "visitors")), visits.traffic_daily_visitors(spark, sf_small))


def test_history_of_keys(spark, tmp_path):
    # Messages made up for the test: a value sent twice, a deletion, a late message between two equal ones, and one without a key.
    at = lambda second: datetime(2026, 1, 1, 0, 0, second)
    first = [("t", 0, 0, "a", "x", at(1)), ("t", 0, 1, "a", "x", at(5)), ("t", 0, 2, "a", None, at(9)), ("t", 0, 3, "b", "y", at(2)), ("t", 0, 4, None, "z", at(2))]
    late = [("t", 1, 0, "a", "v", at(3))]
    history = KeyHistory(str(tmp_path / "history"))

    def periods():
        return sorted((row.msg_key, row.value, row.valid_from.second, row.valid_to and row.valid_to.second) for row in history.periods(spark).collect())

    history.add(spark.createDataFrame(first, MESSAGES), 0)
    assert periods() == [("a", "x", 1, 9), ("b", "y", 2, None)]
    history.compact(spark)
    history.add(spark.createDataFrame(late, MESSAGES), 1)
    history.add(spark.createDataFrame(late + first, MESSAGES), 2)  # sent again
    want = [("a", "v", 3, 5), ("a", "x", 1, 3), ("a", "x", 5, 9), ("b", "y", 2, None)]
    assert periods() == want
    history.compact(spark, settled=at(30))
    history.compact(spark)
    assert periods() == want
    assert [tuple(row) for row in history.current(spark).collect()] == [("t", "b", "y")]
