"""SCD type 1 and 2 on a hand-made change feed, properties, and the events table."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.operators.scd import ChangeFeed, rejected_changes, scd_type1, scd_type2
from tests.helpers import rows

# batch, key, name, city, seq, op: late rows, a delete undone only by a newer row,
# a change to NULL and a re-insert after a delete.
FEED = """1,1,Ann,Oslo,10,U
1,1,Ann,Oslo,30,U
2,1,Ann,Rome,20,U
1,2,Bo,Lima,10,U
2,2,,,30,D
3,2,Bo,Kyiv,20,U
1,3,Cy,Bern,10,U
2,3,Cyr,Bern,20,U
3,3,Cyr,,30,U
1,4,Di,Riga,10,U
2,4,,,20,D
3,4,Di,Riga,30,U"""

SPEC = ChangeFeed(keys=("k",), sequence="seq", stored=("k", "name", "city"), tie_breakers=("batch",),
                  delete_when="op = 'D'")


def feed(spark, text=FEED):
    data = []
    for line in text.splitlines():
        b, k, n, c, s, op = line.split(",")
        data.append((int(b), int(k), n or None, c or None, int(s), op))
    return spark.createDataFrame(data, "batch INT, k INT, name STRING, city STRING, seq INT, op STRING")


def test_type1(spark):
    assert rows(scd_type1(feed(spark), SPEC)) == [(1, "Ann", "Oslo"), (3, "Cyr", None), (4, "Di", "Riga")]


def _sorted(xs):
    return sorted(xs, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_type2_all_tracked(spark):
    assert rows(scd_type2(feed(spark), SPEC)) == _sorted([
        (1, "Ann", "Oslo", 10, 20), (1, "Ann", "Rome", 20, 30), (1, "Ann", "Oslo", 30, None),
        (2, "Bo", "Lima", 10, 20), (2, "Bo", "Kyiv", 20, 30),
        (3, "Cy", "Bern", 10, 20), (3, "Cyr", "Bern", 20, 30), (3, "Cyr", None, 30, None),
        (4, "Di", "Riga", 10, 20), (4, "Di", "Riga", 30, None)])


def test_type2_untracked_column_merges_versions(spark):
    spec = ChangeFeed(**{**SPEC.__dict__, "tracked": ("city",)})
    out = rows(scd_type2(feed(spark), spec).where("k = 3"))
    assert out == _sorted([(3, "Cyr", "Bern", 10, 30), (3, "Cyr", None, 30, None)])


def test_null_key_or_sequence_rejected(spark):
    df = spark.createDataFrame([(1, None, "a", "x", 5, "U"), (1, 9, "a", "x", None, "U"), (1, 9, "a", "x", 6, "U")],
                               "batch INT, k INT, name STRING, city STRING, seq INT, op STRING")
    assert rows(scd_type1(df, SPEC)) == [(9, "a", "x")]
    assert sorted(r.reason for r in rejected_changes(df, SPEC).collect()) == ["null_key", "null_sequence"]


def _random_feed(seed, n=60):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        out.append((rnd.randint(1, 6), rnd.randint(1, 4), rnd.choice(["a", "b", None]), rnd.choice(["x", "y"]),
                    rnd.randint(1, 15), rnd.choice(["U", "U", "U", "D"]), i))
    return out


def _brute_type2(data, tracked_idx=(2, 3)):
    """Reference: replay each key's rows in sequence order, in plain Python."""
    best = {}
    for b, k, n, c, s, op, i in data:
        cur = best.get((k, s))
        if cur is None or (b, i) > (cur[0], cur[6]):
            best[(k, s)] = (b, k, n, c, s, op, i)
    out = []
    for k in sorted({k for k, _ in best}):
        seq = sorted((v for (kk, _), v in best.items() if kk == k), key=lambda r: r[4])
        versions, prev = [], None
        for r in seq:
            is_del = r[5] == "D"
            if prev is None or is_del != (prev[5] == "D") or (
                    not is_del and tuple(r[j] for j in tracked_idx) != tuple(prev[j] for j in tracked_idx)):
                versions.append([r[4], r, is_del])
            else:
                versions[-1][1] = r
            prev = r
        for j, (start, last, is_del) in enumerate(versions):
            end = versions[j + 1][0] if j + 1 < len(versions) else None
            if not is_del:
                out.append((k, last[2], last[3], start, end))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_type2_equals_brute_force_replay(spark, seed):
    data = _random_feed(seed)
    df = spark.createDataFrame(data, "batch INT, k INT, name STRING, city STRING, seq INT, op STRING, i INT")
    spec = ChangeFeed(keys=("k",), sequence="seq", stored=("k", "name", "city"), tie_breakers=("batch", "i"),
                      delete_when="op = 'D'")
    assert rows(scd_type2(df, spec)) == _brute_type2(data)


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_versions_never_overlap_and_open_version_equals_type1(spark, seed):
    data = _random_feed(seed)
    df = spark.createDataFrame(data, "batch INT, k INT, name STRING, city STRING, seq INT, op STRING, i INT")
    spec = ChangeFeed(keys=("k",), sequence="seq", stored=("k", "name", "city"), tie_breakers=("batch", "i"),
                      delete_when="op = 'D'")
    hist = rows(scd_type2(df, spec))
    by_key = {}
    for k, n, c, a, b in hist:
        by_key.setdefault(k, []).append((a, b))
    for spans in by_key.values():
        spans.sort()
        for (a1, b1), (a2, _) in zip(spans, spans[1:]):
            assert b1 is not None and b1 <= a2
    open_rows = sorted((k, n, c) for k, n, c, a, b in hist if b is None)
    assert open_rows == rows(scd_type1(df, spec))


@pytest.mark.parametrize("expected1,expected2", [(15, 802)])
def test_events_table_counts(spark, sf0001, expected1, expected2):
    events = spark.read.parquet(f"{sf0001}/events.parquet")
    spec = ChangeFeed(keys=("user_id",), sequence="ts", stored=("user_id", "event_type"),
                      tie_breakers=("event_id",))
    assert scd_type1(events, spec).count() == expected1
    assert scd_type2(events, spec).count() == expected2


def test_type2_plans_one_shuffle_and_no_python(spark):
    plan = scd_type2(feed(spark), SPEC)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@settings(max_examples=2, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_segmented_type2_equals_plain(spark, seed):
    import datetime as dt
    data = _random_feed(seed, n=80)
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows_ts = [(b, k, n, c, t0 + dt.timedelta(hours=7 * s), op, i) for b, k, n, c, s, op, i in data]
    df = spark.createDataFrame(rows_ts, "batch INT, k INT, name STRING, city STRING, seq TIMESTAMP, op STRING, i INT")
    plain = ChangeFeed(keys=("k",), sequence="seq", stored=("k", "name", "city"), tie_breakers=("batch", "i"),
                       delete_when="op = 'D'")
    split = ChangeFeed(**{**plain.__dict__, "segment": "DAY"})
    assert rows(scd_type2(df, split)) == rows(scd_type2(df, plain))
