"""Split windows give exactly the unsplit window's answers."""

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import within_horizon
from strata.operators.segmented import split_lag
from tests.helpers import rows


@pytest.mark.parametrize("seed", [3, 4])
def test_split_lag_equals_plain_lag(spark, seed):
    rnd = random.Random(seed)
    data = [(rnd.choice([1, 2, None]), rnd.randint(0, 100), i) for i in range(120)]
    df = spark.createDataFrame(data, "k INT, t INT, i INT")
    got = rows(split_lag(df, ["k"], ["t", "i"], "t", "prev", F.floor(F.col("t") / 9)))
    expected = []
    for k in {r[0] for r in data}:
        seq = sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))
        prev = None
        for r in seq:
            expected.append((r[0], r[1], r[2], prev))
            prev = r[1]
    assert got == sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_within_horizon_keeps_redeliveries_after_a_day(spark):
    # Arrival times made up for the test: id 1 at 0h, 20h and 40h; id 2 at 0h and 30h; NULL ids.
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    data = [(1, t0), (1, t0 + dt.timedelta(hours=20)), (1, t0 + dt.timedelta(hours=40)),
            (2, t0), (2, t0 + dt.timedelta(hours=30)), (None, t0), (None, t0 + dt.timedelta(hours=25))]
    df = spark.createDataFrame([(k, t, "f", i) for i, (k, t) in enumerate(data)],
                               "id INT, landed_at TIMESTAMP, file_path STRING, line_no INT")
    kept = rows(within_horizon(df, ["id"], ["landed_at", "file_path", "line_no"], "landed_at", 86400)
                .select("id", "line_no"))
    assert kept == sorted([(1, 0), (2, 3), (2, 4), (None, 5), (None, 6)],
                          key=lambda r: tuple((x is None, str(x)) for x in r))
