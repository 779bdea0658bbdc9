"""The shop's change-feed jobs over ``order_feed``, ``customer_feed`` and ``product_feed``.

Every function takes a Spark session and the folder holding the input tables,
runs its job in a fresh workspace under the session's checkpoint folder and
returns the resulting table. Feeds are staged incrementally, then applied to
the SCD tables, exactly as a scheduled hourly refresh would do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, Entity
from strata.operators.asof import asof_lookup
from strata.operators.joins import GOLD_COLUMNS
from strata.operators.medians import exact_median
from strata.operators.scd import as_of, feed_for, rejected_changes
from strata.plans.feeds import ChangeFeedJob, FeedSource
from strata.session import new_workspace, prepare, read_table, table_source

# The delete condition declared for the customer feed: rows numbered below 5 in their run.
CUSTOMER_DELETE_WHEN = "id < 5"
# The instant at which customers_as_of reconstructs the customer table.
AS_OF_INSTANT = "2026-03-15T00:00:00Z"


def feed_job(spark: SparkSession, tables_dir: str, name: str, entities=ENTITIES, specs=None,
             **options) -> ChangeFeedJob:
    prepare(spark)
    sources = {e.name: FeedSource(table_source(tables_dir, e.feed_table)) for e in entities}
    specs = {e.name: feed_for(e) for e in entities} | (specs or {})
    return ChangeFeedJob(spark, new_workspace(spark, name), sources, {e.name: e for e in entities},
                         specs, **options)


# -- staging ---------------------------------------------------------------------------------
def _staging(spark, tables_dir, entity: Entity) -> DataFrame:
    job = feed_job(spark, tables_dir, f"{entity.name}_feed_staging", entities=(entity,))
    job.stage(entity.name)
    return job.staged(entity.name)


def orders_feed_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly-once copy of the order feed into its staging table."""
    return _staging(spark, tables_dir, ORDERS)


def customers_feed_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly-once copy of the customer feed into its staging table."""
    return _staging(spark, tables_dir, CUSTOMERS)


def products_feed_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly-once copy of the product feed into its staging table."""
    return _staging(spark, tables_dir, PRODUCTS)


# -- SCD type 1 and 2 ----------------------------------------------------------------------------
def _scd(spark, tables_dir, entity: Entity, kind: int, job_name: str, spec=None) -> DataFrame:
    job = feed_job(spark, tables_dir, job_name, entities=(entity,),
                   specs={entity.name: spec} if spec else None, type1=kind == 1, type2=kind == 2)
    job.stage(entity.name)
    job.maintain(entity.name)
    return job.type1_table(entity.name) if kind == 1 else job.type2_table(entity.name)


def orders_scd1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every order, sequenced by timestamp (ties: batch_id, then id)."""
    return _scd(spark, tables_dir, ORDERS, 1, "orders_scd1")


def customers_scd1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every customer, sequenced by timestamp (ties: batch_id, then id)."""
    return _scd(spark, tables_dir, CUSTOMERS, 1, "customers_scd1")


def products_scd1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every product, sequenced by timestamp (ties: batch_id, then id)."""
    return _scd(spark, tables_dir, PRODUCTS, 1, "products_scd1")


def orders_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every order with validity intervals."""
    return _scd(spark, tables_dir, ORDERS, 2, "orders_scd2")


def customers_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every customer with validity intervals."""
    return _scd(spark, tables_dir, CUSTOMERS, 2, "customers_scd2")


def products_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every product with validity intervals."""
    return _scd(spark, tables_dir, PRODUCTS, 2, "products_scd2")


def customers_scd2_address_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history where only an address change opens a version."""
    return _scd(spark, tables_dir, CUSTOMERS, 2, "customers_scd2_address_only",
                spec=feed_for(CUSTOMERS, tracked=("address",)))


def customers_scd1_with_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer state where delete rows remove the customer."""
    return _scd(spark, tables_dir, CUSTOMERS, 1, "customers_scd1_with_deletes",
                spec=feed_for(CUSTOMERS, delete_when=CUSTOMER_DELETE_WHEN))


def customers_scd2_with_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history where delete rows close the open version."""
    return _scd(spark, tables_dir, CUSTOMERS, 2, "customers_scd2_with_deletes",
                spec=feed_for(CUSTOMERS, delete_when=CUSTOMER_DELETE_WHEN))


def customers_as_of(spark: SparkSession, tables_dir: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    """Every customer's state at ``instant``, from the type 2 history."""
    history = _scd(spark, tables_dir, CUSTOMERS, 2, "customers_as_of")
    at = F.to_timestamp(F.lit(instant))
    return as_of(history, at).select("id", "customer_id", "customer_name", "email", "phone_number",
                                     "address", "valid_from")


# -- gold ------------------------------------------------------------------------------------------
def gold_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-pending orders with current customer name and brand, from the type 1 tables."""
    job = feed_job(spark, tables_dir, "gold_current_orders", type2=False)
    job.run()
    return job.gold()


def scd_layers_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole change-feed job: staging, type 1 and type 2 tables, then the gold view."""
    job = feed_job(spark, tables_dir, "scd_layers_full_run")
    job.run()
    return job.gold()


def feed_first_load(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: str | int = "8g") -> DataFrame:
    """First load of the whole job in micro-batches of bounded size, with the rows and keys of every table."""
    job = feed_job(spark, tables_dir, "feed_first_load", max_bytes_per_trigger=max_bytes_per_trigger)
    job.run()
    return load_report(job)


def load_report(job: ChangeFeedJob) -> DataFrame:
    """Per table of a change-feed job its rows, distinct keys and, for type 2, current versions."""
    tables = [(job.gold_name, job.gold(), ORDERS.key, False)]
    for name, entity in job.entities.items():
        tables += [(f"{name}_source_view", job.staged(name), entity.key, False),
                   (f"{name}_type1", job.type1_table(name), entity.key, False),
                   (f"{name}_type2", job.type2_table(name), entity.key, True)]
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys"),
               (F.count_if(F.col("valid_to").isNull()) if versions else F.lit(None).cast("bigint"))
               .alias("current_rows"))
        .select(F.lit(table).alias("table_name"), "rows", "keys", "current_rows")
        for table, df, key, versions in tables])


def order_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long orders stay in each status, by the status that follows."""
    return status_durations(_scd(spark, tables_dir, ORDERS, 2, "order_status_durations"))


def status_durations(history: DataFrame) -> DataFrame:
    """Stays per status and following status, with median, mean and longest length in seconds.

    Neighbouring versions with the same status form one stay. An order's last
    stay has not ended: it counts, without lengths and without a next status.
    """
    versions = Window.partitionBy("order_id").orderBy("valid_from")
    status = F.col("order_status")
    opens = F.lag(F.lit(True)).over(versions).isNull() | ~status.eqNullSafe(F.lag(status).over(versions))
    stays = (history.select("order_id", status, "valid_from", opens.alias("__opens")).where("__opens")
             .select(status, F.lead(F.lit(True)).over(versions).isNotNull().alias("ended"),
                     F.lead(status).over(versions).alias("next_status"),
                     (F.unix_micros(F.lead("valid_from").over(versions)) - F.unix_micros("valid_from"))
                     .alias("micros")))
    keys = ["order_status", "ended", "next_status"]
    summary = stays.groupBy(*keys).agg(F.count(F.lit(1)).alias("stays"), F.avg("micros").alias("mean"),
                                       F.max("micros").alias("longest")).alias("s")
    medians = exact_median(stays, keys, "micros", width=60_000_000).alias("m")
    same = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys])
    return summary.join(medians, same, "left").select(
        *[f"s.{k}" for k in keys], "stays", (F.col("median") / 1e6).alias("median_seconds"),
        (F.col("mean") / 1e6).alias("mean_seconds"), (F.col("longest") / 1e6).alias("max_seconds"))


def gold_orders_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-pending orders with the customer name and brand valid when the order last changed."""
    job = feed_job(spark, tables_dir, "gold_orders_point_in_time", type1={"orders"},
                   type2={"customers", "products"})
    job.run(gold=False)
    orders = job.type1_table("orders", keep_sequence="order_ts").where(
        F.col("order_status").isNotNull() & (F.col("order_status") != "Pending"))
    with_customer = asof_lookup(orders, "customer_id", "order_ts", job.type2_table("customers"),
                                "customer_id", ["customer_name"])
    with_product = asof_lookup(with_customer, "product_id", "order_ts", job.type2_table("products"),
                               "product_id", ["brand"])
    return with_product.select(*GOLD_COLUMNS, "order_ts")


# -- feed audits --------------------------------------------------------------------------------
def _feeds(spark, tables_dir):
    for e in ENTITIES:
        yield e, read_table(spark, tables_dir, e.feed_table)


def feed_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that arrived after a newer change of the same key (out-of-order rows).

    Per key and run the newest timestamp is aggregated first, so the window that
    carries "newest in an earlier run" runs over at most one row per key and run
    (bounded by the number of runs, whatever the key's row count); the result is
    joined back on (key, run).
    """
    parts = []
    for e, feed in _feeds(spark, tables_dir):
        rows = feed.where(F.col(e.key).isNotNull() & F.col("timestamp").isNotNull()).select(
            F.col(e.key).cast("string").alias("key_text"), "batch_id", "id", "timestamp")
        per_run = rows.groupBy("key_text", "batch_id").agg(F.max("timestamp").alias("__newest"))
        w = Window.partitionBy("key_text").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        prior = per_run.select("key_text", "batch_id", F.max("__newest").over(w).alias("newest_earlier"))
        late = rows.join(prior, ["key_text", "batch_id"]).where(F.col("newest_earlier") > F.col("timestamp"))
        parts.append(late.select(F.lit(e.name).alias("entity"), "key_text", "batch_id", "id", "timestamp",
                                 "newest_earlier"))
    return reduce(DataFrame.unionByName, parts)


def feed_replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and run: rows, distinct rows (NULL equal to NULL) and exact repeats."""
    parts = []
    for e, feed in _feeds(spark, tables_dir):
        copies = feed.groupBy(*feed.columns).count()
        per_run = copies.groupBy("batch_id").agg(F.sum("count").alias("rows"), F.count("*").alias("distinct_rows"))
        parts.append(per_run.select(F.lit(e.name).alias("entity"), "batch_id", F.col("rows").cast("bigint"),
                                    F.col("distinct_rows").cast("bigint"),
                                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated")))
    return reduce(DataFrame.unionByName, parts)


def feed_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows the SCD refreshes reject (NULL key or NULL sequence timestamp).

    The rows are the ones each SCD refresh writes to its side table while it
    maintains the type 1 tables.
    """
    job = feed_job(spark, tables_dir, "feed_rejected_rows", type2=False)
    job.run(gold=False)
    parts = []
    for e in ENTITIES:
        rejected = job.maintainers[e.name].rejected()
        if rejected is None:
            rejected = rejected_changes(job.staged(e.name).limit(0), feed_for(e))
        parts.append(rejected.select(F.lit(e.name).alias("entity"), "batch_id", "id", "reason"))
    return reduce(DataFrame.unionByName, parts)


# -- reference SQL (DuckDB dialect) stating what the queries above return -------------------------
def _scd1_sql(e: Entity, feed: str, delete_when: str | None = None) -> str:
    cols = ", ".join(e.stored)
    keep = f"WHERE rn = 1 AND NOT ({delete_when})" if delete_when else "WHERE rn = 1"
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {e.key} "
            f"ORDER BY timestamp DESC, batch_id DESC, id DESC) AS rn FROM {feed} "
            f"WHERE {e.key} IS NOT NULL AND timestamp IS NOT NULL) {keep}")


def _scd2_sql(e: Entity, feed: str, tracked=None, delete_when: str | None = None) -> str:
    tracked = list(tracked or e.tracked)
    values = [c for c in e.stored if c != e.key]
    tup = "row(" + ", ".join(tracked) + ")"
    dele = f"coalesce({delete_when}, false)" if delete_when else "false"
    return f"""
WITH s AS (
  SELECT *, {dele} AS del FROM (
    SELECT *, row_number() OVER (PARTITION BY {e.key}, timestamp ORDER BY batch_id DESC, id DESC) AS rn
    FROM {feed} WHERE {e.key} IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT *, CASE WHEN lag(del) OVER w IS NULL OR del <> lag(del) OVER w
                   OR (NOT del AND {tup} IS DISTINCT FROM lag({tup}) OVER w) THEN 1 ELSE 0 END AS opens
  FROM s WINDOW w AS (PARTITION BY {e.key} ORDER BY timestamp)),
r AS (SELECT *, sum(opens) OVER (PARTITION BY {e.key} ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS run FROM f),
g AS (
  SELECT *, min(timestamp) OVER (PARTITION BY {e.key}, run) AS valid_from,
         row_number() OVER (PARTITION BY {e.key}, run ORDER BY timestamp DESC) AS last_in_run
  FROM r),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY {e.key} ORDER BY run) AS valid_to FROM g WHERE last_in_run = 1)
SELECT {", ".join(e.stored)}, valid_from, valid_to FROM v WHERE NOT del"""


def _gold_sql(o: str, c: str, p: str) -> str:
    return (f"SELECT o.customer_id, c.customer_name, o.order_id, o.product_id, o.quantity, o.price, p.brand "
            f"FROM ({o}) o JOIN ({c}) c ON o.customer_id = c.customer_id "
            f"JOIN ({p}) p ON o.product_id = p.product_id WHERE o.order_status <> 'Pending'")


def _staging_sql(feed: str) -> str:
    return f"SELECT * FROM {feed}"


_FEED_AUDIT_PARTS = [(e.name, e.feed_table, e.key) for e in ENTITIES]

FEED_LATE_ARRIVALS_SQL = " UNION ALL ".join(f"""
SELECT '{n}' AS entity, CAST({k} AS VARCHAR) AS key_text, batch_id, id, timestamp, newest_earlier FROM (
  SELECT f.*, (SELECT max(g.timestamp) FROM {t} g WHERE g.{k} = f.{k} AND g.batch_id < f.batch_id
               AND g.timestamp IS NOT NULL) AS newest_earlier
  FROM {t} f WHERE f.{k} IS NOT NULL AND f.timestamp IS NOT NULL) WHERE newest_earlier > timestamp"""
                                           for n, t, k in _FEED_AUDIT_PARTS)

FEED_REPLAY_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{n}' AS entity, batch_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated
FROM (SELECT *, count(*) AS copies FROM {t} GROUP BY ALL) GROUP BY batch_id"""
                                          for n, t, k in _FEED_AUDIT_PARTS)

FEED_REJECTED_ROWS_SQL = " UNION ALL ".join(f"""
SELECT '{n}' AS entity, batch_id, id, CASE WHEN {k} IS NULL THEN 'null_key' ELSE 'null_sequence' END AS reason
FROM {t} WHERE {k} IS NULL OR timestamp IS NULL""" for n, t, k in _FEED_AUDIT_PARTS)

ORDERS_SCD1_SQL = _scd1_sql(ORDERS, "order_feed")
CUSTOMERS_SCD1_SQL = _scd1_sql(CUSTOMERS, "customer_feed")
PRODUCTS_SCD1_SQL = _scd1_sql(PRODUCTS, "product_feed")
ORDERS_SCD2_SQL = _scd2_sql(ORDERS, "order_feed")
CUSTOMERS_SCD2_SQL = _scd2_sql(CUSTOMERS, "customer_feed")
PRODUCTS_SCD2_SQL = _scd2_sql(PRODUCTS, "product_feed")
CUSTOMERS_SCD2_ADDRESS_ONLY_SQL = _scd2_sql(CUSTOMERS, "customer_feed", tracked=("address",))
CUSTOMERS_SCD1_WITH_DELETES_SQL = _scd1_sql(CUSTOMERS, "customer_feed", CUSTOMER_DELETE_WHEN)
CUSTOMERS_SCD2_WITH_DELETES_SQL = _scd2_sql(CUSTOMERS, "customer_feed", delete_when=CUSTOMER_DELETE_WHEN)
CUSTOMERS_AS_OF_SQL = (f"SELECT id, customer_id, customer_name, email, phone_number, address, valid_from "
                       f"FROM ({CUSTOMERS_SCD2_SQL}) WHERE valid_from <= TIMESTAMPTZ '{AS_OF_INSTANT}' "
                       f"AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '{AS_OF_INSTANT}')")
GOLD_CURRENT_ORDERS_SQL = _gold_sql(ORDERS_SCD1_SQL, CUSTOMERS_SCD1_SQL, PRODUCTS_SCD1_SQL)
ORDERS_FEED_STAGING_SQL = _staging_sql("order_feed")
CUSTOMERS_FEED_STAGING_SQL = _staging_sql("customer_feed")
PRODUCTS_FEED_STAGING_SQL = _staging_sql("product_feed")
GOLD_ORDERS_POINT_IN_TIME_SQL = f"""
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY timestamp DESC, batch_id DESC, id DESC) AS rn FROM order_feed
             WHERE order_id IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1),
c AS ({CUSTOMERS_SCD2_SQL}), p AS ({PRODUCTS_SCD2_SQL})
SELECT o.customer_id, c.customer_name, o.order_id, o.product_id, o.quantity, o.price, p.brand,
       o.timestamp AS order_ts
FROM o JOIN c ON o.customer_id = c.customer_id AND c.valid_from <= o.timestamp
                 AND (c.valid_to IS NULL OR o.timestamp < c.valid_to)
       JOIN p ON o.product_id = p.product_id AND p.valid_from <= o.timestamp
                 AND (p.valid_to IS NULL OR o.timestamp < p.valid_to)
WHERE o.order_status <> 'Pending'"""
SCD_LAYERS_FULL_RUN_SQL = GOLD_CURRENT_ORDERS_SQL

ORDER_STATUS_DURATIONS_SQL = f"""
WITH v AS (SELECT order_id, order_status, valid_from,
                  row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w AS opens
           FROM ({ORDERS_SCD2_SQL}) WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)),
     s AS (SELECT order_status, lead(1) OVER w IS NOT NULL AS ended, lead(order_status) OVER w AS next_status,
                  epoch_us(lead(valid_from) OVER w) - epoch_us(valid_from) AS micros
           FROM v WHERE opens WINDOW w AS (PARTITION BY order_id ORDER BY valid_from))
SELECT order_status, ended, next_status, count(*) AS stays, median(micros) / 1e6 AS median_seconds,
       avg(micros) / 1e6 AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM s GROUP BY ALL"""

FEED_FIRST_LOAD_SQL = " UNION ALL ".join(
    [f"SELECT 'gold_materialized_view' AS table_name, count(*) AS rows, count(DISTINCT order_id) AS keys, "
     f"CAST(NULL AS BIGINT) AS current_rows FROM ({GOLD_CURRENT_ORDERS_SQL})"]
    + [f"SELECT '{e.name}_{kind}', count(*), count(DISTINCT {e.key}), {current} FROM ({sql})"
       for e, t1, t2 in ((ORDERS, ORDERS_SCD1_SQL, ORDERS_SCD2_SQL), (CUSTOMERS, CUSTOMERS_SCD1_SQL, CUSTOMERS_SCD2_SQL),
                         (PRODUCTS, PRODUCTS_SCD1_SQL, PRODUCTS_SCD2_SQL))
       for kind, sql, current in (("source_view", f"SELECT * FROM {e.feed_table}", "NULL"), ("type1", t1, "NULL"),
                                  ("type2", t2, "count(*) FILTER (WHERE valid_to IS NULL)"))])
