"""Changes of the gold view per run, against the view recomputed after every run. All rows are made up."""

import datetime as dt
import random

import pytest

from strata.entities import CUSTOMERS, ORDERS, PRODUCTS
from strata.operators.scd import feed_for
from strata.operators.view_changes import replay
from strata.plans.feeds import ChangeFeedJob, FeedSource
from tests.helpers import rows

ENTITIES = {e.name: e for e in (ORDERS, CUSTOMERS, PRODUCTS)}
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
GOLD = "customer_id, customer_name, order_id, product_id, quantity, price, brand"
SCHEMAS = {
    "orders": "id long, order_id string, customer_id long, product_id long, quantity int, price double, "
              "order_status string, timestamp timestamp, batch_id long",
    "customers": "id long, customer_id long, customer_name string, email string, phone_number string, "
                 "address string, timestamp timestamp, batch_id long",
    "products": "id long, product_id long, product_name string, category string, price double, brand string, "
                "timestamp timestamp, batch_id long",
}


def feeds(seed, runs):
    """Late rows, ties, replays, null keys and statuses, and orders ahead of their customer."""
    rng = random.Random(seed)
    out = {n: [] for n in ENTITIES}
    when = lambda run: None if rng.random() < 0.03 else T0 + dt.timedelta(hours=run - rng.choice([0, 0, 0, 1, 5]))
    for run in range(1, runs + 1):
        for i in range(6):
            out["orders"].append((i, rng.choice([None, *"abcdefghij"]), rng.choice([None, 1, 2, 3]), rng.choice([1, 2]),
                                  rng.choice([1, 2]), rng.choice([None, 1.0]),
                                  rng.choice(["Pending", "Completed", "Cancelled", None]), when(run), run))
        for name, key in (("customers", rng.choice([1, 2, 3])), ("products", rng.choice([1, 2]))):
            text = rng.choice([None, "A", "B"])
            row = (0, key, text, "e", "p", "a") if name == "customers" else (0, key, "n", "c", 1.0, text)
            if rng.random() < 0.6:
                out[name].append((*row, when(run), run))
        for rows_ in out.values():
            if rows_ and rng.random() < 0.3:
                rows_.append(rng.choice([r for r in rows_ if r[-1] == rows_[-1][-1]]))
    return out


def gold_after(data, run):
    best = {}
    for name, rows_ in data.items():
        for r in rows_:
            key = r[1]
            if r[-1] <= run and key is not None and r[-2] is not None:
                rank = (r[-2], r[-1], r[0])
                if (name, key) not in best or best[name, key][0] < rank:
                    best[name, key] = (rank, r)
    out = {}
    for (name, key), (_, r) in best.items():
        customer, product = best.get(("customers", r[2])), best.get(("products", r[3]))
        if name == "orders" and customer and product and r[6] not in (None, "Pending"):
            out[key] = (r[2], customer[1][2], key, r[3], r[4], r[5], product[1][5])
    return out


def expected_changes(data, runs):
    before, out = {}, []
    for run in range(1, runs + 1):
        after = gold_after(data, run)
        for key in before.keys() | after.keys():
            if before.get(key) != after.get(key):
                change = "insert" if key not in before else "delete" if key not in after else "update"
                out.append((run, change, *(after.get(key) or before[key])))
        before = after
    return out


@pytest.mark.parametrize("seed, cuts", [(1, [30]), (2, [4, 11, 30])])
def test_changes_equal_comparing_the_view_after_every_run(spark, scratch, seed, cuts):
    data = feeds(seed, cuts[-1])
    land = f"{scratch}/land"
    start = 0
    for stop in cuts:
        for name, rows_ in data.items():
            (spark.createDataFrame([r for r in rows_ if start < r[-1] <= stop], SCHEMAS[name])
             .write.mode("append").parquet(f"{land}/{name}"))
        start = stop
        job = ChangeFeedJob(spark, f"{scratch}/job", {n: FeedSource(f"{land}/{n}") for n in ENTITIES}, ENTITIES,
                            {n: feed_for(e) for n, e in ENTITIES.items()}, type2=False, buckets=4, publish_changes=True)
        job.run()
    job.run()                                                    # nothing new: adds no changes
    for name, rows_ in data.items():                             # a repeated run adds none either
        spark.createDataFrame([r for r in rows_ if r[-1] == 3], SCHEMAS[name]).write.mode("append").parquet(f"{land}/{name}")
    job.run()
    changes = job.gold_changes()
    assert rows(changes.selectExpr("batch_id", "change", *GOLD.split(", "))) == sorted(
        expected_changes(data, cuts[-1]), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert rows(replay(changes)) == rows(job.gold())


def test_a_crash_between_publishing_and_the_tables_loses_no_change(spark, scratch, monkeypatch):
    data = feeds(5, 12)
    land = f"{scratch}/land"
    job = None
    for start, stop in ((0, 6), (6, 9), (9, 12)):
        for name, rows_ in data.items():
            (spark.createDataFrame([r for r in rows_ if start < r[-1] <= stop], SCHEMAS[name])
             .write.mode("append").parquet(f"{land}/{name}"))
        job = ChangeFeedJob(spark, f"{scratch}/job", {n: FeedSource(f"{land}/{n}") for n in ENTITIES}, ENTITIES,
                            {n: feed_for(e) for n, e in ENTITIES.items()}, type2=False, buckets=4, publish_changes=True)
        if stop == 9:                                            # customers are applied, the rest is not
            whole = job.maintain
            monkeypatch.setattr(job, "maintain", lambda n: whole(n) if n == "customers" else 1 / 0)
            with pytest.raises(ZeroDivisionError):
                job.run()
        else:
            job.run()
    found = job.gold_changes().selectExpr("batch_id", "change", *GOLD.split(", "))
    assert rows(found) == sorted(expected_changes(data, 12), key=lambda r: tuple((x is None, str(x)) for x in r))
