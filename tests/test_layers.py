"""The configured layer job end to end on small hand-made landing files.

The landing lines below are made up for the test: a dirty first drop of
orders, a second drop that lands after the first refresh (re-using id 0), and
one drop each of customers and products.
"""

import datetime as dt
import json

import pytest

from strata.config import Rule, TableSpec
from strata.operators.quality import InvalidRuleError, violation_counts
from strata.plans.layers import LandingSource, LayerJob

ORDERS_1 = [
    '{"id":0,"order_id":"o0","customer_id":0,"product_id":0,"quantity":2,"price":19.99,"order_status":"Completed","timestamp":"2024-01-31T23:59:59.999Z"}',
    '{"id":1,"order_id":"o1","customer_id":0,"product_id":0,"quantity":1,"price":5.0,"order_status":"Pending","timestamp":"2024-02-01T00:00:00Z"}',
    '{"id":2,"order_id":"o2","customer_id":0,"product_id":0,"quantity":1,"price":-0.5,"order_status":"Completed","timestamp":"2024-02-01T00:00:00Z"}',
    '{"id":3,"customer_id":0,"product_id":0,"quantity":1,"price":5.0,"order_status":"Completed","timestamp":"2024-02-01T00:00:00Z"}',
    '{"id":4,"order_id":"o4","product_id":0,"quantity":1,"price":5.0,"order_status":"Completed","timestamp":"2024-02-01T00:00:00Z"}',
    '{"id":5,"order_id":"o5","customer_id":0,"product_id":0,"quantity":1,"price":"n/a","order_status":"Completed","timestamp":"2024-02-01T00:00:00Z"}',
    '{"id":6,"order_id":"o6","customer_id":0,"product_id":0,"quantity":3,"price":7.5,"order_status":"Completed","timestamp":"2024-02-01T00:00:00Z","coupon":"X"}',
    '{"id":7,"order_id":"o7","customer_id":0,"product_id":0,"quantity":1,"price":5.0,"order_status":"Cancelled","timestamp":"2024-02-01T00:00:00Z"}',
    '{"id":8,"order_id":"o8","customer_id":1,"product_id":0,"quantity":1,"price":0.0,"order_status":"Completed","timestamp":"2024-02-01T00:00:00Z"}',
    '{"id":9,"order_id":"o9","customer_id":0,"product_id":1,"quantity":1,"price":5.0,"order_status":"Completed","timestamp":"2024-02-01T00:00:00Z"}',
]
ORDERS_2 = [
    '{"id":0,"order_id":"o0-again","customer_id":0,"product_id":0,"quantity":9,"price":1.0,"order_status":"Completed","timestamp":"2024-02-01T01:00:00Z"}',
    '{"id":10,"order_id":"o10","customer_id":0,"product_id":0,"quantity":4,"price":12.25,"order_status":"Completed","timestamp":"2024-02-01T01:00:00Z"}',
]
CUSTOMERS = [
    '{"id":0,"customer_id":0,"customer_name":"Ann Lee","email":"ann.lee@example.com","address":"1 High St","timestamp":"2024-01-01T00:00:00Z"}',
    '{"id":1,"customer_id":1,"customer_name":"Bo Ray","address":"2 Low St","timestamp":"2024-01-01T00:00:00Z"}',
]
PRODUCTS = ['{"id":0,"product_id":0,"price":100.0,"brand":"Acme"}', '{"id":1,"product_id":1,"brand":"Zeta"}']

HOURLY = ("*", "year(timestamp) AS year", "month(timestamp) AS month", "day(timestamp) AS day",
          "hour(timestamp) AS hour")
RULES = [
    Rule(1, "orders_silver", "drop", "valid_order_id", "order_id IS NOT NULL", True),
    Rule(2, "orders_silver", "drop", "valid_customer_id", "customer_id IS NOT NULL", True),
    Rule(3, "orders_silver", "drop", "valid_price", "price >= 0", True),
    Rule(4, "orders_silver", "drop", "valid_orders", "order_status == 'Completed'", True),
    Rule(5, "orders_silver", "quarantine", "quarantine_rule",
         "_rescued_data IS NOT NULL OR order_id IS NULL OR price IS NULL OR price < 0", True),
    Rule(6, "customers_silver", "drop", "valid_customer_id", "customer_id IS NOT NULL", True),
    Rule(7, "customers_silver", "drop", "valid_address", "address IS NOT NULL", True),
    Rule(8, "customers_silver", "drop", "valid_email", "email IS NOT NULL", True),
    Rule(10, "products_silver", "drop", "valid_product_id", "product_id IS NOT NULL", True),
    Rule(11, "products_silver", "drop", "valid_brand", "brand IS NOT NULL", True),
    Rule(12, "products_silver", "drop", "valid_price", "price >= 0", True),
    Rule(13, "products_silver", "quarantine", "quarantine_rule",
         "_rescued_data IS NOT NULL OR product_id IS NULL OR brand IS NULL OR price < 0", True),
    Rule(15, "orders_bronze", "drop", "valid_customer_id", "valid_customer_id IS NOT NULL", False),
]


def specs(rules=RULES):
    def own(name):
        return tuple(r for r in rules if r.target_table == name)
    out = []
    for e in ("orders", "customers", "products"):
        out.append(TableSpec(f"{e}_raw_view", "raw", f"raw/{e}", ("*",), (), ("id",), f"{e} drops"))
        out.append(TableSpec(f"{e}_bronze", "bronze", f"{e}_raw_view", ("*",), (), (), f"{e} typed",
                             own(f"{e}_bronze")))
    out.append(TableSpec("orders_silver", "silver", "orders_bronze", HOURLY, ("year", "month", "day", "hour"),
                         (), "orders by hour", own("orders_silver")))
    out.append(TableSpec("customers_silver", "silver", "customers_bronze", HOURLY,
                         ("year", "month", "day", "hour"), (), "customers by hour", own("customers_silver")))
    out.append(TableSpec("products_silver", "silver", "products_bronze", ("*",), ("brand",), (),
                         "products by brand", own("products_silver")))
    return out


def land(spark, folder, entity, drop, lines, landed_at):
    path = f"raw/{entity}/{entity}_data_{drop}.json/part-00000.json"
    rows = [(path, i + 1, landed_at, body) for i, body in enumerate(lines)]
    (spark.createDataFrame(rows, "file_path STRING, line_no INT, landed_at TIMESTAMP, body STRING")
     .write.parquet(f"{folder}/{entity}/drop={drop}"))


@pytest.fixture(scope="module")
def job(spark):
    from strata.session import new_workspace
    scratch = new_workspace(spark, "layers")
    landing = f"{scratch}/landing"
    t0 = dt.datetime(2024, 2, 1, 2, 0, tzinfo=dt.timezone.utc)
    land(spark, landing, "orders", 1, ORDERS_1, t0)
    land(spark, landing, "customers", 1, CUSTOMERS, t0)
    land(spark, landing, "products", 1, PRODUCTS, t0)
    sources = {f"raw/{e}": LandingSource(f"{landing}/{e}") for e in ("orders", "customers", "products")}
    j = LayerJob(spark, sorted(specs(), key=lambda s: ("raw", "bronze", "silver").index(s.layer)), scratch,
                 sources, write_quarantine=True)
    j.run()
    land(spark, landing, "orders", 2, ORDERS_2, t0 + dt.timedelta(hours=1))
    j.run()
    return j


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_raw_keeps_first_arrival_per_id(job):
    raw = job.read("orders_raw_view")
    assert ids(raw) == list(range(11))
    assert raw.where("id = 0").first().order_id == "o0"
    assert ids(job.read("orders_bronze")) == list(range(11))


def test_rescued_data(job):
    rescued = {r.id: json.loads(r._rescued_data) for r in
               job.read("orders_raw_view").where("_rescued_data IS NOT NULL").collect()}
    assert rescued == {5: {"price": "n/a"}, 6: {"coupon": "X"}}


def test_silver_drop_rules_and_partitions(job, spark):
    silver = job.read("orders_silver")
    assert ids(silver) == [0, 6, 8, 9, 10]
    parts = sorted(tuple(r) for r in silver.select("year", "month", "day", "hour").distinct().collect())
    assert parts == [(2024, 1, 31, 23), (2024, 2, 1, 0), (2024, 2, 1, 1)]
    assert ids(job.read("customers_silver")) == [0] and ids(job.read("products_silver")) == [0]


def test_quarantine_is_independent_of_drop_rules(job):
    assert ids(job.read("orders_quarantine")) == [2, 3, 5, 6]
    assert ids(job.read("products_quarantine")) == []


def test_violation_counts(job):
    spec = next(s for s in job.specs if s.table_name == "orders_silver")
    bronze = job.read("orders_bronze").selectExpr(*spec.select_columns)
    counts = {r.rule_name: r.rows for r in violation_counts(bronze, spec.rules).collect()}
    assert counts == {"valid_order_id": 1, "valid_customer_id": 1, "valid_price": 2, "valid_orders": 2,
                      "quarantine_rule": 4}


def test_gold_view(job):
    gold = [tuple(r) for r in job.read("gold_view").select("order_id", "customer_name", "brand").collect()]
    assert sorted(gold) == [("o0", "Ann Lee", "Acme"), ("o10", "Ann Lee", "Acme"), ("o6", "Ann Lee", "Acme")]


def test_refresh_without_new_files_changes_nothing(job):
    before = {n: job.read(n).count() for n in ("orders_raw_view", "orders_bronze", "orders_silver")}
    job.run()
    assert {n: job.read(n).count() for n in before} == before


def test_layer_tags_and_comments(job, spark):
    props = dict(spark.sql("SHOW TBLPROPERTIES strata.orders_silver").collect())
    assert props.get("quality") == "silver"
    comment = [r for r in spark.sql("DESCRIBE TABLE EXTENDED strata.orders_silver").collect()
               if r.col_name == "Comment"]
    assert comment and comment[0].data_type == "orders by hour"


def test_enabled_invalid_rule_fails_before_running(spark, scratch):
    bad = RULES + [Rule(99, "orders_silver", "drop", "typo", "no_such_column > 0", True)]
    j = LayerJob(spark, sorted(specs(bad), key=lambda s: ("raw", "bronze", "silver").index(s.layer)), scratch,
                 {})
    with pytest.raises(InvalidRuleError, match="typo"):
        j.run()


def test_published_metrics_equal_a_single_pass(job):
    spec = next(s for s in job.specs if s.table_name == "orders_silver")
    bronze = job.read("orders_bronze").selectExpr(*spec.select_columns)
    single = {r.rule_id: r.rows for r in violation_counts(bronze, spec.rules).collect()}
    published = {r.rule_id: r.rows for r in job.quality_metrics().where("table_name = 'orders_silver'").collect()}
    assert published == single


def test_each_bronze_row_has_exactly_one_outcome(job):
    from strata.operators.quality import outcome
    for name in ("orders_silver", "customers_silver", "products_silver"):
        spec = next(s for s in job.specs if s.table_name == name)
        bronze = job.read(spec.source).selectExpr(*spec.select_columns)
        counts = {r.o: r["count"] for r in bronze.select(outcome(spec.rules).alias("o")).groupBy("o").count().collect()}
        assert sum(counts.values()) == bronze.count()
        assert set(counts) <= {"kept", "quarantined", "dropped"}
    # With quarantine on, kept rows are exactly silver minus the quarantined ones.
    spec = next(s for s in job.specs if s.table_name == "orders_silver")
    bronze = job.read("orders_bronze").selectExpr(*spec.select_columns)
    kept = sorted(r.id for r in bronze.where(outcome(spec.rules) == "kept").collect())
    silver = {r.id for r in job.read("orders_silver").collect()}
    quarantined = {r.id for r in job.read("orders_quarantine").collect()}
    assert kept == sorted(silver - quarantined)


def ordered(rules):
    return sorted(specs(rules), key=lambda s: ("raw", "bronze", "silver").index(s.layer))


def test_enabled_rules_need_a_target_and_a_row_predicate(spark, scratch):
    lost = RULES + [Rule(98, "orders_silvr", "drop", "lost", "price > 0", True)]
    with pytest.raises(InvalidRuleError, match="lost"):
        LayerJob(spark, ordered(lost), scratch, {}, rules=lost).validate()
    summed = RULES + [Rule(97, "orders_silver", "drop", "summed", "sum(price) >= 0", True)]
    with pytest.raises(InvalidRuleError, match="summed"):
        LayerJob(spark, ordered(summed), scratch, {}).validate()


def test_quarantine_tables_of_two_layers_have_their_own_names():
    from strata.plans.layers import quarantine_name
    names = [quarantine_name(s) for s in specs() if s.layer != "raw"]
    assert len(set(names)) == len(names) and "orders_quarantine" in names


def test_sizes_with_units():
    from strata.streaming.refresh import byte_count
    assert [byte_count(x) for x in ("8g", "512MB", "7", 1000)] == [8 << 30, 512 << 20, 7, 1000]


def test_json_folders_and_an_entity_without_files(spark, scratch):
    import os
    for entity in ("orders", "customers", "products"):
        os.makedirs(f"{scratch}/landing/{entity}")
    for n, lines in enumerate((ORDERS_1, ORDERS_2)):
        os.makedirs(f"{scratch}/landing/orders/drop_{n}.json")
        with open(f"{scratch}/landing/orders/drop_{n}.json/part-0.json", "w") as out:
            out.write("\n".join(lines) + "\n")
    sources = {f"raw/{e}": LandingSource(f"{scratch}/landing/{e}", format="json")
               for e in ("orders", "customers", "products")}
    j = LayerJob(spark, ordered(RULES), scratch, sources, namespace="json_folders", write_quarantine=True,
                 max_files_per_trigger=1)
    j.run()
    assert ids(j.read("orders_raw_view")) == list(range(11))
    assert ids(j.read("orders_silver")) == [0, 6, 8, 9, 10] and ids(j.read("orders_quarantine")) == [2, 3, 5, 6]
    assert all(j.read(n).count() == 0 for n in ("customers_raw_view", "customers_silver", "gold_view"))


def test_rule_counts_survive_many_micro_batches_and_a_repeated_one(spark, scratch):
    from strata.streaming.refresh import refresh_layer
    rules = [Rule(1, "t", "drop", "positive", "price > 0", True)]
    schema = spark.createDataFrame([], "id INT, price DOUBLE").schema
    for n in range(5):
        spark.createDataFrame([(n, -1.0), (n, None), (n, 2.0)], schema).coalesce(1).write.parquet(f"{scratch}/in/drop={n}")

    def refresh(checkpoint):
        refresh_layer(spark, f"{scratch}/in", schema, f"{scratch}/out", checkpoint, ("*",), rules,
                      max_bytes_per_trigger=1, metrics_path=f"{scratch}/counts")

    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        # The second run starts without stored progress, as after a stop before any commit.
        for checkpoint in ("first", "again"):
            refresh(f"{scratch}/{checkpoint}")
            counts = spark.read.parquet(f"{scratch}/counts").collect()
            assert [(r.rows, r.input_rows) for r in counts] == [(2, 3)] * 5
            assert spark.read.parquet(f"{scratch}/out").count() == 5
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_a_hot_partition_is_written_by_several_tasks(spark, scratch):
    from strata.streaming.refresh import cluster_for_partitions, store_run
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 40_000, 1, 8).selectExpr("id", "sha2(CAST(id AS STRING), 256) AS text", "'Acme' AS brand")
    spark.conf.set(size, "300KB")
    try:
        store_run(cluster_for_partitions(rows, ["brand"]), f"{scratch}/hot", 0, ["brand"])
    finally:
        spark.conf.unset(size)
    assert spark.read.parquet(f"{scratch}/hot").select("_metadata.file_path").distinct().count() > 1
