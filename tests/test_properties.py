"""Property tests: split scans, count windows and lateness against pure Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.lateness import classify_lateness
from tidewater.operators.running import count_windows
from tidewater.operators.sequence import SplitOptions, running_aggregates, with_neighbors

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30),
                          st.one_of(st.none(), st.integers(-5, 50))), min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(k, i + 1, t, v) for i, (k, t, v) in enumerate(rows)]
    return data, spark.createDataFrame(data, "k string, seq long, ts long, v int")


def _split(pieces):
    # Every key is split into many small ranges, so most rows sit near a border.
    return SplitOptions(hot_keys=[("a",), ("b",), ("c",)], sample_fraction=1.0, pieces_per_partition=pieces)


@SETTINGS
@given(rows=ROWS, pieces=st.integers(1, 4))
def test_split_prefix_and_neighbours(spark, rows, pieces):
    data, df = _frame(spark, rows)
    opts = _split(pieces)
    got = {r["seq"]: (r["s"], r["n"], r["m"]) for r in running_aggregates(
        df, ["k"], ["ts", "seq"], {"s": ("sum", F.col("v")), "n": ("count", F.col("v")), "m": ("max", F.col("v"))},
        opts=opts).collect()}
    nb = {r["seq"]: (r["next1_seq"], r["next2_seq"], r["prev1_seq"]) for r in with_neighbors(
        df, ["k"], ["ts", "seq"], ["seq"], [1, 2, -1], opts=opts).collect()}
    for key in "abc":
        ordered = sorted((r for r in data if r[0] == key), key=lambda r: (r[2], r[1]))
        s = n = 0
        m = None
        for i, (_, seq, _, v) in enumerate(ordered):
            if v is not None:
                s, n, m = s + v, n + 1, v if m is None else max(m, v)
            assert got[seq] == (s if n else None, n, m)
            nxt = [ordered[j][1] if j < len(ordered) else None for j in (i + 1, i + 2)]
            prev = ordered[i - 1][1] if i > 0 else None
            assert nb[seq] == (nxt[0], nxt[1], prev)


@SETTINGS
@given(rows=ROWS, size=st.integers(1, 4), slide=st.one_of(st.none(), st.integers(1, 3)))
def test_count_windows_model(spark, rows, size, slide):
    data, df = _frame(spark, rows)
    got = sorted(tuple(r) for r in count_windows(df, ["k"], "seq", "v", size, slide, opts=_split(2)).collect())
    want = []
    for key in "abc":
        vals = [(seq, v or 0) for k, seq, _, v in data if k == key]
        if slide is None:
            for g in range(len(vals) // size):
                chunk = vals[g * size:(g + 1) * size]
                want.append((key, chunk[-1][0], size, sum(v for _, v in chunk)))
        else:
            for end in range(slide, len(vals) + 1, slide):
                chunk = vals[max(0, end - size):end]
                want.append((key, chunk[-1][0], len(chunk), sum(v for _, v in chunk)))
    assert got == sorted(want)


@SETTINGS
@given(ts=st.lists(st.integers(0, 40), min_size=1, max_size=50), size=st.integers(1, 6),
       delay=st.integers(0, 4), lateness=st.integers(0, 4))
def test_lateness_model(spark, ts, size, delay, lateness):
    data, df = _frame(spark, [("a", t, None) for t in ts])
    got = {r["seq"]: r["status"] for r in classify_lateness(
        df, "seq", "ts", size, delay, lateness, opts=SplitOptions(hot_keys=[], sample_fraction=1.0)).collect()}
    seen = None
    for _, seq, t, _ in data:
        end = t - t % size + size
        if seen is None or end > seen - delay:
            want = "on_time"
        elif seen - delay < end + lateness:
            want = "late_ok"
        else:
            want = "too_late"
        assert got[seq] == want
        seen = t if seen is None else max(seen, t)
