"""Reports on order history, against rows worked out by hand."""

import datetime as dt
import random
import statistics

from strata.operators.medians import exact_median
from strata.plans.shop_feeds import status_durations
from tests.helpers import rows

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_status_durations(spark):
    def at(seconds):
        return None if seconds is None else T0 + dt.timedelta(seconds=seconds)
    # Order a has a price correction while pending; order c has no status at first.
    history = [("a", "Pending", 0, 10), ("a", "Pending", 10, 30), ("a", "Completed", 30, None),
               ("b", "Pending", 0, 10.5), ("b", "Completed", 10.5, None),
               ("c", None, 5, 6), ("c", "Pending", 6, None)]
    df = spark.createDataFrame([(o, s, at(f), at(t)) for o, s, f, t in history],
                               "order_id STRING, order_status STRING, valid_from TIMESTAMP, valid_to TIMESTAMP")
    assert rows(status_durations(df)) == rows(spark.createDataFrame([
        ("Pending", True, "Completed", 2, 20.25, 20.25, 30.0), (None, True, "Pending", 1, 1.0, 1.0, 1.0),
        ("Completed", False, None, 2, None, None, None), ("Pending", False, None, 1, None, None, None)],
        "a STRING, b BOOLEAN, c STRING, d BIGINT, e DOUBLE, f DOUBLE, g DOUBLE"))


def test_exact_median_equals_sorting_every_group(spark):
    rnd = random.Random(3)
    groups = {k: [rnd.randrange(-50, 50) * rnd.choice((1, 40)) for _ in range(n)]
              for k, n in ((None, 4), ("one", 1), ("odd", 31), ("even", 60))}
    groups["ties"] = [7] * 9 + [8] * 9
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in [*vs, None]], "k STRING, v BIGINT")
    for width in (1, 10, 10_000):
        found = {r.k: r.median for r in exact_median(df, ["k"], "v", width).collect()}
        assert found == {k: statistics.median(vs) for k, vs in groups.items()}
