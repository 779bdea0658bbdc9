"""As-of lookups against brute force, and the landing and feed audits against reference SQL."""

import pytest

from strata.operators.asof import asof_lookup
from strata.plans import shop_feeds, shop_layers
from tests.helpers import bag, duck, rows


def _json_values(row):
    """Rescued JSON compared as JSON: key order and number spelling do not matter."""
    import json
    out = []
    for v in row:
        if isinstance(v, str) and v.startswith("{"):
            try:
                v = json.dumps(json.loads(v), sort_keys=True)
            except ValueError:
                pass
        out.append(v)
    return tuple(out)


def test_asof_lookup_matches_brute_force(spark):
    # Events and versions made up for the test, including a gap after a delete.
    events = [(1, 1, 5), (2, 1, 10), (3, 1, 25), (4, 1, 40), (5, 2, 7), (6, None, 3), (7, 3, 1)]
    versions = [(1, "a", 5, 20), (1, "b", 20, 30), (1, "c", 35, None), (2, "z", 8, None)]
    ev = spark.createDataFrame(events, "eid INT, k INT, t INT")
    ve = spark.createDataFrame(versions, "k INT, v STRING, valid_from INT, valid_to INT")
    got = rows(asof_lookup(ev, "k", "t", ve, "k", ["v"], segment=10))
    expected = []
    for eid, k, t in events:
        for vk, v, a, b in versions:
            if k is not None and vk == k and a <= t and (b is None or t < b):
                expected.append((eid, k, t, v))
    assert got == sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_asof_lookup_random_against_brute_force(spark, seed):
    import random
    rnd = random.Random(seed)
    versions = []
    for k in range(1, 4):
        t = rnd.randint(0, 5)
        while t < 60:
            end = t + rnd.randint(1, 15)
            gap = rnd.random() < 0.2
            versions.append((k, f"v{k}-{t}", t, None if end >= 60 else end))
            t = end + (rnd.randint(1, 5) if gap else 0)
    events = [(i, rnd.choice([1, 2, 3, 4, None]), rnd.randint(0, 70)) for i in range(80)]
    ev = spark.createDataFrame(events, "eid INT, k INT, t INT")
    ve = spark.createDataFrame(versions, "k INT, v STRING, valid_from INT, valid_to INT")
    got = rows(asof_lookup(ev, "k", "t", ve, "k", ["v"], segment=7))
    expected = [(eid, k, t, v) for eid, k, t in events for vk, v, a, b in versions
                if k is not None and vk == k and a <= t and (b is None or t < b)]
    assert got == sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", ["landing_rescued_fields", "landing_late_records", "landing_file_audit",
                                  "products_fixed_schema_ingest", "landing_schema_inference"])
def test_landing_audits_match_reference_sql(spark, sf0001, name):
    out = getattr(shop_layers, name)(spark, sf0001)
    ref = duck(sf0001, getattr(shop_layers, name.upper() + "_SQL"))
    assert bag(map(_json_values, out.collect())) == bag(map(_json_values, ref))


@pytest.mark.parametrize("name", ["feed_late_arrivals", "feed_replay_audit", "feed_rejected_rows"])
def test_feed_audits_match_reference_sql(spark, sf0001, name):
    out = getattr(shop_feeds, name)(spark, sf0001)
    assert bag(out.collect()) == bag(duck(sf0001, getattr(shop_feeds, name.upper() + "_SQL")))


def test_gold_join_filters_reach_the_scan_and_stay_in_the_jvm(spark, sf0001):
    from strata.operators.joins import star_join
    o = spark.read.parquet(f"{sf0001}/order_feed.parquet")
    c = spark.read.parquet(f"{sf0001}/customer_feed.parquet")
    p = spark.read.parquet(f"{sf0001}/product_feed.parquet")
    plan = star_join(o, c, p)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), Not(EqualTo(order_status,Pending))" in plan
    assert "EvalPython" not in plan


def test_inferred_schema_is_stored_and_types_the_raw_table(spark, sf0001):
    from strata.plans.shop_layers import RAW, layer_job
    job = layer_job(spark, sf0001, "inferred", infer_schemas=True)
    schema = dict(job._record_schemas[RAW["orders"]])
    assert schema["id"] == "BIGINT" and schema["price"] == "STRING" and schema["timestamp"] == "TIMESTAMP"
    job.refresh_with_upstream([RAW["orders"]])
    raw = job.read(RAW["orders"])
    assert "coupon" in raw.columns and raw.schema["quantity"].dataType.simpleString() == "string"
    # A later run of the job finds the stored schema; it needs no landing folder to infer it again.
    from strata.plans.layers import LayerJob
    later = LayerJob(spark, job.specs, job.workspace, {}, infer_schemas=True)
    assert later._record_schemas[RAW["orders"]] == job._record_schemas[RAW["orders"]]


def test_layer_table_catalog_reports_configured_tags_and_comments(spark, sf0001):
    specs = {r.table_name: r for r in spark.read.parquet(f"{sf0001}/layer_specs.parquet").collect()}
    report = {r.table_name: r for r in shop_layers.layer_table_catalog(spark, sf0001).collect()}
    for name, spec in specs.items():
        assert report[name].quality == spec.layer and report[name].comment == spec.comment
        assert report[name].partition_cols == ",".join(spec.partition_cols)
    assert report["gold_view"].quality == "gold"
    assert report["orders_raw_view"].rows == shop_layers.orders_raw_ingest(spark, sf0001).count()
