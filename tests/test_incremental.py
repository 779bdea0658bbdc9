"""Incremental SCD maintenance equals the batch result after every refresh."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.scd import ChangeFeed, scd_type1, scd_type2
from strata.streaming import scd_incremental
from strata.streaming.scd_incremental import ScdMaintainer, Type1Table, Type2Table
from tests.helpers import rows
from tests.test_scd import FEED, feed

SPEC = ChangeFeed(keys=("k",), sequence="seq", stored=("k", "name", "city"), tie_breakers=("batch",),
                  delete_when="op = 'D'")


def test_each_refresh_equals_batch_over_rows_so_far(spark, scratch):
    df = feed(spark)
    m = ScdMaintainer(spark, SPEC, df.schema, scratch, "kv", buckets=4)
    for b in (1, 2, 3):
        m.process(df.where(F.col("batch") == b))
        so_far = df.where(F.col("batch") <= b)
        assert rows(m.type1.table()) == rows(scd_type1(so_far, SPEC))
        assert rows(m.type2.table()) == rows(scd_type2(so_far, SPEC))


def test_replayed_batch_changes_nothing(spark, scratch):
    df = feed(spark)
    m = ScdMaintainer(spark, SPEC, df.schema, scratch, "kv", buckets=4)
    for b in (1, 2, 3, 2, 3):
        m.process(df.where(F.col("batch") == b))
    assert rows(m.type1.table()) == rows(scd_type1(df, SPEC))
    assert rows(m.type2.table()) == rows(scd_type2(df, SPEC))


def test_late_rows_cannot_undo_a_delete(spark, scratch):
    df = feed(spark, FEED)
    m = ScdMaintainer(spark, SPEC, df.schema, scratch, "kv", buckets=2)
    m.process(df.where("batch IN (1, 2)"))
    m.process(df.where("batch = 3"))
    assert [r for r in rows(m.type1.table()) if r[0] == 2] == []


def test_streaming_refreshes_resume_from_checkpoint(spark, scratch):
    df = feed(spark)
    src = f"{scratch}/feed"
    m = ScdMaintainer(spark, SPEC, df.schema, scratch, "kv", buckets=4)
    for b in (1, 2, 3):
        df.where(F.col("batch") == b).write.parquet(f"{src}/run={b}")
        m.refresh(spark.readStream.schema(df.schema).parquet(src))
    m.refresh(spark.readStream.schema(df.schema).parquet(src))
    assert rows(m.type2.table()) == rows(scd_type2(df, SPEC))


def test_hot_key_refreshes_equal_batch(spark, scratch):
    import datetime as dt
    from strata.operators.scd import scd_type2 as batch_type2
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # One key with rows over several days and a few ordinary keys, made up for the test.
    data = [(1 + s // 20, 1, "a", "x" if s % 4 else "y", t0 + dt.timedelta(hours=5 * s), "U") for s in range(60)]
    data += [(1, k, "b", "z", t0 + dt.timedelta(hours=k), "U") for k in range(2, 5)]
    df = spark.createDataFrame(data, "batch INT, k INT, name STRING, city STRING, seq TIMESTAMP, op STRING")
    by_day = replace(SPEC, segment="DAY")
    m = ScdMaintainer(spark, by_day, df.schema, scratch, "hot", buckets=4, type1=False)
    for b in (1, 2, 3):
        m.process(df.where(F.col("batch") == b))
        assert rows(m.type2.table()) == rows(batch_type2(df.where(F.col("batch") <= b), SPEC))


def test_one_bucket_is_written_by_several_tasks(spark, scratch):
    df = feed(spark, "\n".join(f"{b},{k},n{b},x,{b},U" for b in (1, 2) for k in range(40)))
    # Adaptive execution would join the few rows of this test into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    m = ScdMaintainer(spark, SPEC, df.schema, scratch, "wide", buckets=2)
    try:
        for b in (1, 2):
            m.process(df.where(F.col("batch") == b))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert rows(m.type1.table()) == rows(scd_type1(df, SPEC))
    assert rows(m.type2.table()) == rows(scd_type2(df, SPEC))
    for path in (m.type1.path, m.type2.path, m.type2.log_path):
        files = spark.read.parquet(path).select("__bucket", "_metadata.file_path").distinct()
        assert min(r["count"] for r in files.groupBy("__bucket").count().collect()) > 1


def test_a_small_refresh_writes_few_files(spark, scratch):
    df = feed(spark, "\n".join(f"{b},{k},n{b},x,{b},U" for b in (1, 2) for k in range(200)))
    m = ScdMaintainer(spark, SPEC, df.schema, scratch, "small", buckets=64)
    for b in (1, 2):
        df.where(F.col("batch") == b).write.parquet(f"{scratch}/feed/run={b}")
        m.refresh(spark.readStream.schema(df.schema).parquet(f"{scratch}/feed"))
    assert rows(m.type1.table()) == rows(scd_type1(df, SPEC))
    assert rows(m.type2.table()) == rows(scd_type2(df, SPEC))
    for path in (m.type1.path, m.type2.path, m.type2.log_path):
        assert spark.read.parquet(path).select("_metadata.file_path").distinct().count() <= 4


def test_growing_tables_get_more_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(scd_incremental, "ROWS_PER_BUCKET", 10)
    df = feed(spark, "\n".join(f"{b},{k},n{b % 2},x,{b},{'D' if k == b else 'U'}" for b in (1, 2, 3, 4) for k in range(4 * b)))
    m = ScdMaintainer(spark, SPEC, df.schema, scratch, "growing", buckets=6)
    numbers = []
    for b in (1, 2, 3, 3, 4):
        m.process(df.where(F.col("batch") == b))
        so_far = df.where(F.col("batch") <= b)
        assert rows(m.type1.table()) == rows(scd_type1(so_far, SPEC))
        assert rows(m.type2.table()) == rows(scd_type2(so_far, SPEC))
        numbers.append(len(m.type2.slots_in_use()))
    assert numbers == [1, 2, 3, 6, 6]


@settings(max_examples=2, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_any_grouping_of_runs_gives_the_same_tables(spark, seed):
    import random
    from strata.session import new_workspace
    from tests.test_scd import _random_feed
    data = _random_feed(seed, n=50)
    df = spark.createDataFrame(data, "batch INT, k INT, name STRING, city STRING, seq INT, op STRING, i INT")
    spec = ChangeFeed(keys=("k",), sequence="seq", stored=("k", "name", "city"), tie_breakers=("batch", "i"),
                      delete_when="op = 'D'")
    runs = sorted({r[0] for r in data})
    rnd = random.Random(seed)
    groups, current = [], []
    for r in runs:
        current.append(r)
        if rnd.random() < 0.5:
            groups.append(current)
            current = []
    if current:
        groups.append(current)
    m = ScdMaintainer(spark, spec, df.schema, new_workspace(spark, "grouping"), "g", buckets=3)
    for g in groups:
        m.process(df.where(F.col("batch").isin(g)))
    assert rows(m.type1.table()) == rows(scd_type1(df, spec))
    assert rows(m.type2.table()) == rows(scd_type2(df, spec))


@pytest.mark.parametrize("stop_at", ["_write", "_switch"])
def test_a_refresh_stopped_while_replacing_buckets_keeps_the_table(spark, scratch, monkeypatch, stop_at):
    spec = ChangeFeed(keys=("k",), sequence="t", stored=("k", "v"), tie_breakers=("n",))
    schema = "k long, v string, t long, n long"
    first = spark.createDataFrame([(k, "old", 1, 0) for k in range(40)], schema)
    second = spark.createDataFrame([(k, "new", 2, 0) for k in range(0, 60, 2)], schema)
    for table in (Type1Table(spark, spec, f"{scratch}/one", 4, first.schema),
                  Type2Table(spark, spec, f"{scratch}/two", 4, first.schema)):
        table.process(first)
        before = rows(table.table())
        whole = getattr(type(table), stop_at)

        def stopped(*args):
            if stop_at == "_write":
                whole(table, *args)          # all new files are there, but nothing uses them yet
            raise KeyboardInterrupt

        monkeypatch.setattr(table, stop_at, stopped)
        with pytest.raises(KeyboardInterrupt):
            table.process(second)
        monkeypatch.undo()
        assert rows(table.table()) == before and len(before) == 40
        for _ in range(2):                   # the retry, and a repeat after it
            table.process(second)
            current = table.table()
            current = current.where("valid_to IS NULL") if "valid_to" in current.columns else current
            assert rows(current.select("k", "v")) == rows(spark.createDataFrame(
                [(k, "new" if k % 2 == 0 else "old") for k in range(60) if k < 40 or k % 2 == 0], "k long, v string"))


def test_a_history_that_vanishes_leaves_no_older_rows(spark, scratch):
    schema = "k long, v string, t long, tie long"
    spec = ChangeFeed(keys=("k",), sequence="t", stored=("k", "v"), tie_breakers=("tie",), delete_when="v = 'gone'")
    df = lambda *r: spark.createDataFrame([*r], schema)
    table = Type2Table(spark, spec, f"{scratch}/two", 1, df().schema)
    for tie, value, versions in ((1, "a", 1), (2, "b", 1), (3, "gone", 0), (4, "c", 1)):
        table.process(df((1, value, 5, tie)))
        assert table.table().count() == versions
