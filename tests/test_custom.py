"""General patterns and keyed user functions against brute-force models."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.patterns import Stage, Within, match_pattern
from tidewater.operators.usercode import keyed_process
from tidewater.plans import custom


def brute_relaxed(rows, conds, within):
    """Pure-Python model: for every row meeting stage 0, take the first later
    row meeting each next stage; keep the match if it completes in time."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r["k"], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r["ts"], r["seq"]))
        for i, r in enumerate(rs):
            if not conds[0](r):
                continue
            chain, pos = [r], i
            for c in conds[1:]:
                nxt = next((j for j in range(pos + 1, len(rs)) if c(rs[j])), None)
                if nxt is None:
                    chain = None
                    break
                chain.append(rs[nxt])
                pos = nxt
            if chain and chain[-1]["ts"] - chain[0]["ts"] < within:
                out.append(tuple(x["seq"] for x in chain))
    return sorted(out)


def brute_strict(rows, conds):
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r["k"], []).append(r)
    for rs in by_key.values():
        rs.sort(key=lambda r: (r["ts"], r["seq"]))
        for i in range(len(rs) - len(conds) + 1):
            if all(c(rs[i + j]) for j, c in enumerate(conds)):
                out.append(tuple(rs[i + j]["seq"] for j in range(len(conds))))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_patterns_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up readings: few keys, repeated timestamps, null levels.
    rows = [{"k": rnd.choice("abc"), "seq": i, "ts": rnd.randint(0, 40), "v": rnd.choice([None, *range(10)])}
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, seq long, ts long, v int")
    conds_py = [lambda r: r["v"] is not None and r["v"] >= 6, lambda r: r["v"] is not None and r["v"] < 3,
                lambda r: r["v"] is not None and r["v"] >= 6]
    stages = [Stage("a", F.col("v") >= 6), Stage("b", F.col("v") < 3), Stage("c", F.col("v") >= 6)]
    got = match_pattern(df, ["k"], ["ts", "seq"], stages, ["seq", "ts"], "relaxed", Within("ts", 15))
    got = sorted(tuple(r) for r in got.select("a.seq", "b.seq", "c.seq").collect())
    assert got == brute_relaxed(rows, conds_py, 15)
    got2 = match_pattern(df, ["k"], ["ts", "seq"], stages, ["seq", "ts"], "strict")
    got2 = sorted(tuple(r) for r in got2.select("a.seq", "b.seq", "c.seq").collect())
    assert got2 == brute_strict(rows, conds_py)


def test_keyed_timers(spark):
    # Made-up readings of one sensor: a rise that lasts, then one cut short.
    rows = [("s", 1, 0, 10), ("s", 2, 1, 11), ("s", 3, 3, 12), ("s", 4, 7, 13),
            ("s", 5, 20, 5), ("s", 6, 21, 9), ("s", 7, 22, 3), ("t", 8, 0, 1), ("t", 9, 1, 2)]
    df = spark.createDataFrame(rows, "id string, seq long, ts long, vc int")
    got = keyed_process(df, ["id"], ["ts", "seq"], custom.RisingLevel(), custom.ALERT_SCHEMA, "ts").collect()
    got = sorted((r["key"], r["started_ts"], r["fired_ts"]) for r in got)
    # s: the rise from ts 1 fires at 6, before the row at 7; that row rises
    # again and its timer (12) fires before the drop at 20; the rise at 21 is
    # cut at 22.  t: the rise at ts 1 is still pending at the end of input.
    assert got == [("s", 1, 6), ("s", 7, 12), ("t", 1, 6)]


def test_custom_queries_run(spark, sf_small):
    p = custom.pattern_custom_select(spark, sf_small)
    assert p.columns == custom.PATTERN_OUT
    assert p.where("last_ts - first_ts < 0").count() == 0
    k = custom.keyed_user_function(spark, sf_small)
    assert k.where("fired_ts < started_ts").count() == 0
    assert k.count() > 0
