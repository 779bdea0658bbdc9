"""Generated tables: reproducible for any partitioning, keys that resolve, JSON round trip."""

from pyspark.sql import functions as F

from strata.entities import ORDERS
from strata.sources import generate as G
from strata.sources.landing import read_json_files, typed_lines
from tests.helpers import rows


def test_same_rows_for_any_partitioning(spark):
    a = G.orders(spark, 500, run=3, customers=50, products=20)
    b = G.orders(spark, 500, run=3, customers=50, products=20).repartition(7)
    assert rows(a) == rows(b)
    assert rows(G.customers(spark, 40, run=2)) == rows(G.customers(spark, 40, run=2).coalesce(1))


def test_value_ranges_and_keys_resolve(spark):
    o = G.orders(spark, 2000, customers=50, products=20)
    c = G.customers(spark, 50)
    p = G.products(spark, 20)
    assert o.join(c, "customer_id", "left_anti").count() == 0
    assert o.join(p, "product_id", "left_anti").count() == 0
    r = o.agg(F.min("quantity"), F.max("quantity"), F.min("price"), F.max("price")).first()
    assert r[0] == 1 and r[1] == 10 and r[2] >= 10 and r[3] <= 500
    assert {x.order_status for x in o.select("order_status").distinct().collect()} == {"Completed", "Pending"}
    email = c.first()
    assert email.email == email.customer_name.lower().replace(" ", ".") + "@example.com"


def test_feed_runs_change_values_but_keep_keys(spark):
    r1 = G.feed_run(spark, 1, orders_per_run=10, customers_n=5, products_n=3)
    r2 = G.feed_run(spark, 2, orders_per_run=10, customers_n=5, products_n=3)
    assert {x.id for x in r1["orders"].collect()}.isdisjoint({x.id for x in r2["orders"].collect()})
    assert rows(r1["customers"].select("customer_id")) == rows(r2["customers"].select("customer_id"))
    assert rows(r1["customers"].select("address")) != rows(r2["customers"].select("address"))


def test_json_drop_round_trip(spark, scratch):
    df = G.orders(spark, 30, customers=5, products=5, at="2026-03-01T10:00:00.123456Z")
    G.write_json_drop(df.coalesce(2), f"{scratch}/raw/orders", "orders", "2026-03-01T10:15:00Z")
    lines = read_json_files(spark, f"{scratch}/raw/orders")
    assert lines.count() == 30
    typed = typed_lines(lines, ORDERS.record_schema)
    assert typed.where("_rescued_data IS NOT NULL").count() == 0
    assert rows(typed.select(*ORDERS.columns)) == rows(df)


def test_streaming_ingest_of_json_drops_dedups_across_restarts(spark, scratch):
    from strata.sources.landing import stream_json_files
    from strata.streaming.ingest import RawIngest
    landing = f"{scratch}/raw/orders"
    first = G.orders(spark, 20, customers=5, products=5)
    G.write_json_drop(first.coalesce(1), landing, "orders", "2026-03-01T10:15:00Z")
    ingest = RawIngest(spark, ORDERS.record_schema, f"{scratch}/orders_raw", f"{scratch}/ck/orders_raw")
    ingest.refresh(stream_json_files(spark, landing))
    assert ingest.table().count() == 20
    # The same records land again in a new drop, together with ten new ones.
    again = first.unionByName(G.orders(spark, 10, start_id=20, customers=5, products=5))
    G.write_json_drop(again.coalesce(1), landing, "orders", "2026-03-01T10:30:00Z")
    ingest.refresh(stream_json_files(spark, landing))
    ingest.refresh(stream_json_files(spark, landing))
    out = ingest.table()
    assert out.count() == 30 and out.select("id").distinct().count() == 30
    assert rows(out.where("id < 20").select(*ORDERS.columns)) == rows(first)


def test_publish_run_appends_and_registers_views(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS gen_test LOCATION '{scratch}/gen_test.db'")
    for run in (1, 2):
        G.publish_run(G.feed_run(spark, run, orders_per_run=5, customers_n=3, products_n=2, at=None),
                      table_prefix="gen_test.")
    assert spark.table("gen_test.orders_source").count() == 10
    assert spark.table("gen_test.customers_source").select("batch_id").distinct().count() == 2
    assert spark.table("customers_source_run").count() == 3
    phone = spark.table("customers_source_run").first().phone_number
    assert len(phone) == 15 and phone.startswith("+1-")


def test_overwriting_one_drop_keeps_the_others(spark, scratch):
    folder = f"{scratch}/raw/customers"
    G.write_json_drop(G.customers(spark, 5), folder, "customer", "2026-03-01T00:15:00Z")
    G.write_json_drop(G.customers(spark, 7, run=1), folder, "customer", "2026-03-01T00:30:00Z")
    G.write_json_drop(G.customers(spark, 3, run=2), folder, "customer", "2026-03-01T00:30:00Z", mode="overwrite")
    lines = read_json_files(spark, folder)
    drop = F.regexp_extract("file_path", r"(customer_data_[0-9]+[.]json)/", 1)
    per_drop = {r.d: r["count"] for r in lines.groupBy(drop.alias("d")).count().collect()}
    assert per_drop == {"customer_data_20260301001500.json": 5, "customer_data_20260301003000.json": 3}
