"""Raw tables that take in new fields. All landed lines are made up for the test."""

import datetime as dt
import json
from dataclasses import replace

import pytest

from strata.plans.layers import LandingSource, LayerJob
from strata.streaming.ingest import RawIngest
from strata.streaming.schema_growth import GrowingSchema
from strata.streaming.tables import read_stored
from tests.helpers import rows
from tests.test_layers import specs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DECLARED = (("id", "BIGINT"), ("price", "DOUBLE"))
RECORDS = [
    {"id": 1, "price": 1.5},
    {"id": 2, "price": "n/a", "note": None, "coupon": "A \"1\""},
    {"id": 1, "only_in_a_repeat": 1},
    {"id": 3, "Coupon": "other case", "it's": 1, "": 2, "price": 2},
    "not json {",
    {"id": 4, "months": 24, "note": {"a": [1, None]}, "coupon": None, "year": 7},
    {"id": 5, "months": "two", "größe": True},
]


def lines(records, first=0):
    body = lambda r: r if isinstance(r, str) else json.dumps(r, ensure_ascii=False)
    return [(f"f{k:02d}", 1, T0 + dt.timedelta(minutes=k), body(r)) for k, r in enumerate(records, first)]


@pytest.mark.parametrize("cuts", [[7], [1, 2, 3, 4, 5, 6, 7], [4, 7]])
def test_any_split_gives_the_same_table(spark, scratch, cuts):
    growing = lambda: GrowingSchema(spark, DECLARED, f"{scratch}/added", reserved=["year"])
    start = 0
    for run, stop in enumerate(cuts):
        batch = spark.createDataFrame(lines(RECORDS[start:stop], start),
                                      "file_path STRING, line_no INT, landed_at TIMESTAMP, body STRING")
        for _ in range(2):        # a micro-batch repeated after a crash, by a job started anew
            RawIngest(spark, (), f"{scratch}/raw", f"{scratch}/ck", growing=growing()).process(batch, run)
        start = stop
    fields = growing().fields()
    assert fields == (*DECLARED, *((n, "TEXT") for n in ("coupon", "months", "note", "größe")))
    table = spark.read.schema("id BIGINT, price DOUBLE, coupon STRING, months STRING, note STRING, `größe` STRING, "
                              "_rescued_data STRING").parquet(f"{scratch}/raw").drop("ingest_run")
    found = {r[0]: tuple(r)[1:-1] + (r[-1] if r[0] is None else r[-1] and json.loads(r[-1]),) for r in table.collect()}
    assert found == {
        1: (1.5, None, None, None, None, None),
        2: (None, 'A "1"', None, None, None, {"price": "n/a"}),
        3: (2.0, None, None, None, None, {"Coupon": "other case", "it's": 1, "": 2}),
        None: (None, None, None, None, None, "not json {"),
        4: (None, None, "24", '{"a":[1,null]}', None, {"year": 7}),
        5: (None, None, "two", None, "true", None),
    }


def test_added_columns_flow_through_the_layers(spark, scratch):
    job = LayerJob(spark, specs(), f"{scratch}/job", {f"raw/{e}": LandingSource(f"{scratch}/land/{e}") for e in
                                                     ("orders", "customers", "products")}, grow_schemas=True)

    def land(entity, number, records):
        (spark.createDataFrame(lines(records, number), "file_path STRING, line_no INT, landed_at TIMESTAMP, body STRING")
         .write.mode("append").parquet(f"{scratch}/land/{entity}"))

    order = {"order_id": "o", "customer_id": 1, "product_id": 1, "quantity": 1, "price": 2.0,
             "order_status": "Completed", "timestamp": "2026-03-01T00:00:00Z"}
    land("orders", 0, [{"id": 1, **order}])
    land("customers", 0, [{"id": 1, "customer_id": 1, "address": "x", "email": "y"}])
    land("products", 0, [{"id": 1, "product_id": 1, "price": 1.0, "brand": "Acme"}])
    job.run()
    assert "coupon" not in job.read("orders_silver").columns
    land("orders", 1, [{"id": 2, **order, "coupon": "X"}])
    land("products", 1, [{"id": 2, "product_id": 2, "price": 1.0, "brand": "Acme", "warranty_months": 24}])
    job = replace(job)
    job.run()
    for table in ("orders_raw_view", "orders_bronze", "orders_silver"):
        assert rows(job.read(table).select("id", "coupon")) == [(1, None), (2, "X")]
    assert rows(job.read("products_silver").select("id", "warranty_months")) == [(1, None), (2, "24")]
    assert spark.table("strata.orders_silver").where("coupon = 'X'").count() == 1
    assert read_stored(spark, job.path("gold_view")).count() == 2
