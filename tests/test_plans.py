"""Plan shape: no Python evaluation, no window without a partition key, filters pushed to scans."""

import re

import pytest

from strata.entities import CUSTOMERS, ORDERS
from strata.operators.asof import asof_lookup
from strata.operators.audits import infer_fields, repeated_ids
from strata.operators.dedup import first_arrival, within_horizon
from strata.operators.joins import latest_per_key, star_join
from strata.operators.scd import feed_for, scd_type1, scd_type2
from strata.sources.landing import read_lines, typed_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plans(spark, d):
    lines = read_lines(spark, d, "order_drops.parquet")
    typed = typed_lines(lines, ORDERS.record_schema).drop("__is_object")
    orders = spark.read.parquet(f"{d}/order_feed.parquet")
    customers = spark.read.parquet(f"{d}/customer_feed.parquet")
    products = spark.read.parquet(f"{d}/product_feed.parquet")
    history = scd_type2(customers, feed_for(CUSTOMERS))
    return {
        "typed": typed,
        "first_arrival": first_arrival(typed, ["id"], ["landed_at", "file_path", "line_no"]),
        "within_horizon": within_horizon(typed, ["id"], ["landed_at", "file_path", "line_no"], "landed_at", 86400),
        "infer": infer_fields(lines),
        "repeated": repeated_ids(typed),
        "type1": scd_type1(orders, feed_for(ORDERS)),
        "type2": history,
        "gold": star_join(orders, customers, products),
        "latest": latest_per_key(customers, "customer_id"),
        "asof": asof_lookup(orders, "customer_id", "timestamp", history, "customer_id", ["customer_name"]),
    }


@pytest.fixture(scope="module")
def built(spark, sf0001):
    return {k: plan_of(v) for k, v in plans(spark, sf0001).items()}


def test_no_python_evaluation(built):
    for name, plan in built.items():
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_every_window_has_a_partition_key(built):
    for name, plan in built.items():
        assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), name


def test_scans_read_only_needed_columns(built):
    gold = built["gold"]
    assert "ReadSchema: struct<order_id:string,customer_id:bigint,product_id:bigint,quantity:int,price:double" in gold
    assert "ReadSchema: struct<customer_id:bigint,customer_name:string>" in gold
    assert "ReadSchema: struct<product_id:bigint,brand:string>" in gold
    assert "batch_id" not in gold
