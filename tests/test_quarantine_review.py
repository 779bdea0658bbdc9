"""Repair and release of quarantined rows. All landed lines are made up for the test."""

import datetime as dt
import json

import pytest

from strata.operators.repair import repair_rescued
from strata.plans import quarantine_review
from strata.plans.layers import LandingSource, LayerJob
from strata.plans.quarantine_review import QuarantineReview
from tests.helpers import rows
from tests.test_layers import specs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("rescued, quantity, price, left", [
    (None, None, None, None),
    ('{"quantity":" 5\\t","price":"-1.5e1"}', 5, -15.0, None),
    ('{"quantity":"5.5","price":"12,50"}', None, None, '{"price":"12,50","quantity":"5.5"}'),
    ('{"quantity":"99999999999","price":"n/a","coupon":"X"}', None, None, '{"price":"n/a","quantity":"99999999999"}'),
    ('{"quantity":5.5,"price":"+1"}', None, None, '{"price":"+1","quantity":5.5}'),
    ('{"price":"1 2"}', None, None, '{"price":"1 2"}'),
    ('{"price":"","quantity":"007"}', None, None, '{"price":"","quantity":"007"}'),
    ('{"id":"7","gift":{"a":1}}', None, None, '{"id":"7"}'),
    ('{"coupon":null}', None, None, None),
    ('{"id":1,"pri', None, None, '{"id":1,"pri'),
])
def test_repair(spark, rescued, quantity, price, left):
    df = spark.createDataFrame([(1, None, None, rescued)], "id long, quantity int, price double, _rescued_data string")
    schema = (("id", "BIGINT"), ("quantity", "INT"), ("price", "DOUBLE"))
    found = repair_rescued(df, schema, ("quantity", "price")).first()
    assert (found.quantity, found.price) == (quantity, price)
    assert found._rescued_data == left or json.loads(found._rescued_data) == json.loads(left)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [None, 0, 1, 2, 3, 4])
def test_release_happens_once_whatever_write_is_interrupted(spark, scratch, monkeypatch, writes):
    job = LayerJob(spark, specs(), f"{scratch}/job", {f"raw/{e}": LandingSource(f"{scratch}/land/{e}") for e in
                                                     ("orders", "customers", "products")},
                   write_quarantine=True, exclude_quarantined=True)
    order = {"order_id": "o", "customer_id": 1, "quantity": 1, "order_status": "Completed",
             "timestamp": "2026-03-01T00:00:00Z"}
    records = [{"id": 1, **order, "price": 2.0}, {"id": 2, **order, "price": " 3.5"}, {"id": 3, **order, "price": "n/a"},
               {"id": 4, **order, "price": 1.0, "order_status": "Pending", "coupon": "X"}, {"id": 5, **order, "price": "-1"}]

    def land(records):
        (spark.createDataFrame([(f"f{r['id']}", 1, T0 + dt.timedelta(minutes=r["id"]), json.dumps(r)) for r in records],
                               "file_path STRING, line_no INT, landed_at TIMESTAMP, body STRING")
         .write.mode("append").parquet(f"{scratch}/land/orders"))

    land(records)
    job.refresh_with_upstream(["orders_silver"])
    spec = next(s for s in job.specs if s.table_name == "orders_silver")
    review = QuarantineReview(job, spec, ("quantity", "price"))
    if writes is not None:
        done, write = [], quarantine_review.store_run

        def stop_after(*args):
            if len(done) == writes:
                raise Stopped
            done.append(write(*args))

        monkeypatch.setattr(quarantine_review, "store_run", stop_after)
        if writes < 4:
            with pytest.raises(Stopped):
                review.review()
        else:
            review.review()
        monkeypatch.undo()
    else:
        assert rows(review.review().select("id", "outcome", "price")) == [
            (2, "released", 3.5), (3, "held", None), (4, "dropped", 1.0), (5, "held", -1.0)]
    review.review()
    assert rows(job.read("orders_silver").select("id", "price")) == [(1, 2.0), (2, 3.5)]
    assert rows(job.read("orders_quarantine").select("id")) == [(3,), (5,)]
    assert spark.table("strata.orders_quarantine").count() == 2
    if writes is None:
        land([{"id": 6, **order, "price": "4"}])
        job.refresh_with_upstream(["orders_silver"])
        assert rows(review.review().select("id", "outcome")) == [(3, "held"), (5, "held"), (6, "released")]
        assert rows(job.read("orders_silver").select("id")) == [(1,), (2,), (6,)]
        with pytest.raises(ValueError):
            QuarantineReview(LayerJob(spark, specs(), f"{scratch}/other", {}), spec)
