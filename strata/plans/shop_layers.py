"""The shop's configuration-driven jobs over its landing and configuration tables.

Every function takes a Spark session and the folder that holds the input
tables (``<folder>/<name>.parquet``), runs its job in a fresh workspace under
the session's checkpoint folder and returns the resulting table as a
DataFrame. Landing tables are streamed incrementally from that folder; the
configuration tables decide which tables exist, their select lists,
partitioning, comments and rules.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import load_rules, load_specs
from strata.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCT_FIXED_SCHEMA, PRODUCTS
from strata.operators.audits import delay_seconds, repeated_ids
from strata.operators.joins import latest_per_key, star_join
from strata.operators.quality import DROPPED, KEPT, QUARANTINED, check_rules, outcome
from strata.operators.scd import ChangeFeed, scd_type2
from strata.plans.layers import LandingSource, LayerJob, entity_of_source, quarantine_name
from strata.plans.quarantine_review import QuarantineReview
from strata.session import new_workspace, prepare, read_table, table_source
from strata.sources.landing import read_lines, typed_lines
from strata.streaming.tables import RUN_COLUMN

SILVER = {"orders": "orders_silver", "customers": "customers_silver", "products": "products_silver"}
BRONZE = {"orders": "orders_bronze", "customers": "customers_bronze", "products": "products_bronze"}
RAW = {"orders": "orders_raw_view", "customers": "customers_raw_view", "products": "products_raw_view"}


def layer_job(spark: SparkSession, tables_dir: str, name: str, **options) -> LayerJob:
    """A layer job configured from ``layer_specs`` and ``quality_rules`` in ``tables_dir``."""
    prepare(spark)
    rules = load_rules(read_table(spark, tables_dir, "quality_rules"))
    specs = load_specs(read_table(spark, tables_dir, "layer_specs"), rules)
    landing = {s.source: LandingSource(table_source(tables_dir, entity_of_source(s.source).landing_table))
               for s in specs if s.layer == "raw"}
    return LayerJob(spark, specs, new_workspace(spark, name), landing, rules=rules, **options)


# -- raw and bronze ------------------------------------------------------------------------
def _raw(spark, tables_dir, entity: str) -> DataFrame:
    job = layer_job(spark, tables_dir, f"{entity}_raw_ingest")
    job.refresh_with_upstream([RAW[entity]])
    return job.read(RAW[entity])


def orders_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated raw orders: one row per record id, first arrival wins."""
    return _raw(spark, tables_dir, "orders")


def customers_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated raw customers: one row per record id, first arrival wins."""
    return _raw(spark, tables_dir, "customers")


def products_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated raw products: one row per record id, first arrival wins."""
    return _raw(spark, tables_dir, "products")


def orders_raw_dedup_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders whose id memory expires after 24 hours of arrival time."""
    job = layer_job(spark, tables_dir, "orders_raw_dedup_24h", dedup_horizon_seconds=24 * 3600)
    job.refresh_with_upstream([RAW["orders"]])
    return job.read(RAW["orders"])


#: Fields that order producers began to send after the order schema was declared.
ADDED_ORDER_FIELDS = ("coupon", "gift_note")


def orders_with_added_fields(job: LayerJob) -> DataFrame:
    """The raw orders of a job with growing schemas: declared columns, then the added ones, NULL if none came."""
    raw = job.read(RAW["orders"])
    added = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in ADDED_ORDER_FIELDS]
    return raw.select(*ORDERS.columns, *added, "_rescued_data")


def _bronze(spark, tables_dir, entity: str) -> DataFrame:
    job = layer_job(spark, tables_dir, f"{entity}_bronze")
    job.refresh_with_upstream([BRONZE[entity]])
    return job.read(BRONZE[entity])


def orders_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders: the raw rows projected by the configured select list and rules."""
    return _bronze(spark, tables_dir, "orders")


def customers_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze customers: the raw rows projected by the configured select list and rules."""
    return _bronze(spark, tables_dir, "customers")


def products_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze products: the raw rows projected by the configured select list and rules."""
    return _bronze(spark, tables_dir, "products")


# -- silver and quarantine ---------------------------------------------------------------
def _silver(spark, tables_dir, entity: str, **options) -> DataFrame:
    job = layer_job(spark, tables_dir, f"{entity}_silver", **options)
    job.refresh_with_upstream([SILVER[entity]])
    return job.read(SILVER[entity])


def orders_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders: rows passing every enabled drop rule, with calendar parts, by hour."""
    return _silver(spark, tables_dir, "orders")


def customers_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers: rows with key, address and email, with calendar parts, by hour."""
    return _silver(spark, tables_dir, "customers")


def products_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver products: rows with key, brand and a non-negative price, by brand."""
    return _silver(spark, tables_dir, "products")


def _quarantine(spark, tables_dir, entity: str) -> DataFrame:
    job = layer_job(spark, tables_dir, f"{entity}_quarantine", write_quarantine=True)
    job.refresh_with_upstream([SILVER[entity]])
    return job.read(f"{entity}_quarantine")


def orders_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders set aside by the silver quarantine rule."""
    return _quarantine(spark, tables_dir, "orders")


def customers_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze customers set aside by the silver quarantine rule."""
    return _quarantine(spark, tables_dir, "customers")


def products_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze products set aside by the silver quarantine rule."""
    return _quarantine(spark, tables_dir, "products")


def orders_silver_quarantine_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders with quarantine on: quarantined rows go only to orders_quarantine."""
    return _silver(spark, tables_dir, "orders", write_quarantine=True, exclude_quarantined=True)


def quarantine_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarantined record after repair: released to silver, dropped by its rules, or held."""
    job = layer_job(spark, tables_dir, "quarantine_release", write_quarantine=True, exclude_quarantined=True)
    job.refresh_with_upstream(list(SILVER.values()))
    parts = []
    for entity, silver in SILVER.items():
        spec = next(s for s in job.specs if s.table_name == silver)
        reviewed = QuarantineReview(job, spec, numbers=("quantity", "price")).review()
        number = lambda c, kind: (F.col(c) if c in reviewed.columns else F.lit(None)).cast(kind).alias(c)
        parts.append(reviewed.select(F.lit(entity).alias("entity"), "id", "outcome", number("quantity", "int"),
                                     number("price", "double")))
    return reduce(DataFrame.unionByName, parts)


def silver_row_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver table, bronze rows kept, quarantined or dropped (all nine counts)."""
    job = layer_job(spark, tables_dir, "silver_row_outcomes")
    job.refresh_with_upstream(list(BRONZE.values()))
    parts = []
    for entity, silver in SILVER.items():
        spec = next(s for s in job.specs if s.table_name == silver)
        bronze = job.read(BRONZE[entity]).selectExpr(*spec.select_columns)
        parts.append(bronze.select(F.lit(silver).alias("table_name"), outcome(spec.rules).alias("outcome")))
    counted = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("table_name", "outcome").count()
    grid = spark.createDataFrame([(t, o) for t in SILVER.values() for o in (KEPT, QUARANTINED, DROPPED)],
                                 "table_name STRING, outcome STRING")
    return (grid.join(counted, ["table_name", "outcome"], "left")
            .select("table_name", "outcome", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows")))


def silver_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enabled rule, the bronze rows violating it (drop) or matching it (quarantine).

    The counts are the metrics each silver refresh publishes: observed on the
    streaming input of the refresh, stored per micro-batch and summed.
    """
    job = layer_job(spark, tables_dir, "silver_rule_violations")
    job.refresh_with_upstream(list(SILVER.values()))
    m = job.quality_metrics()
    return m.select("rule_id", F.col("table_name").alias("target_table"), "rule_name", "action",
                    F.col("rows").cast("bigint"))


def refresh_metrics(job: LayerJob) -> DataFrame:
    """Rule counts per refresh of a job whose refreshes are labelled with their date.

    ``batch_rows`` lists the count of every micro-batch in processing order.
    """
    batches = F.sort_array(F.collect_list(F.struct(RUN_COLUMN, "rows")))
    return (job.batch_metrics().where("input_rows > 0")
            .groupBy(F.to_date("refresh").alias("refresh_date"), "rule_id", F.col("table_name").alias("target_table"),
                     "rule_name", "action")
            .agg(F.sum("input_rows").alias("input_rows"), F.sum("rows").alias("rows"),
                 F.transform(batches, lambda b: b["rows"]).alias("batch_rows")))


def silver_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored partitions of the silver tables with their row counts."""
    job = layer_job(spark, tables_dir, "silver_partition_inventory")
    job.refresh_with_upstream(list(SILVER.values()))
    parts = []
    for silver in SILVER.values():
        spec = next(s for s in job.specs if s.table_name == silver)
        df = job.read(silver)   # partition values typed as declared, never re-inferred
        cols = {c: (F.col(c).cast("int") if c in spec.partition_cols else F.lit(None).cast("int"))
                for c in ("year", "month", "day", "hour")}
        brand = F.col("brand").cast("string") if "brand" in spec.partition_cols else F.lit(None).cast("string")
        parts.append(df.select(F.lit(silver).alias("table_name"), *[v.alias(k) for k, v in cols.items()],
                               brand.alias("brand")))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (u.groupBy("table_name", "year", "month", "day", "hour", "brand").count()
            .withColumnRenamed("count", "rows"))


# -- gold ------------------------------------------------------------------------------------
def gold_completed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed silver orders joined to every silver row of their customer and product."""
    job = layer_job(spark, tables_dir, "gold_completed_orders")
    job.refresh_with_upstream(list(SILVER.values()), gold=True)
    return job.read("gold_view")


def _with_latest_dims(job: LayerJob, extra: tuple[str, ...]) -> DataFrame:
    customers = latest_per_key(job.read("customers_silver"), "customer_id")
    products = latest_per_key(job.read("products_silver"), "product_id")
    return star_join(job.read("orders_silver"), customers, products, extra=extra)


def gold_completed_orders_latest_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed silver orders joined to the latest silver row of customer and product."""
    job = layer_job(spark, tables_dir, "gold_completed_orders_latest_dims")
    job.refresh_with_upstream(list(SILVER.values()))
    return _with_latest_dims(job, ("id",)).select(
        "id", "customer_id", "customer_name", "order_id", "product_id", "quantity", "price", "brand")


def brand_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per day of the order and current brand.

    A late-landing order counts on its own day; orders without a timestamp form
    a group without a date, and an empty brand is reported as NULL.
    """
    job = layer_job(spark, tables_dir, "brand_sales_daily")
    job.refresh_with_upstream(list(SILVER.values()))
    sales = _with_latest_dims(job, ("timestamp",))
    return (sales.groupBy(F.to_date("timestamp").alias("sale_date"), F.nullif("brand", F.lit("")).alias("brand"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0.0)).alias("revenue")))


def config_layers_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole configured job: raw, bronze and silver for all entities, then the gold view."""
    job = layer_job(spark, tables_dir, "config_layers_full_run")
    job.run()
    return job.read("gold_view")


def customers_silver_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer version history built from silver customers, one landed line per state."""
    job = layer_job(spark, tables_dir, "customers_silver_scd2")
    job.refresh_with_upstream([SILVER["customers"]])
    spec = ChangeFeed(keys=("customer_id",), sequence="timestamp",
                      stored=("id", "customer_id", "customer_name", "email", "phone_number", "address"),
                      tie_breakers=("id",), tracked=CUSTOMERS.tracked)
    return scd_type2(job.read(SILVER["customers"]), spec)


# -- configuration checks ------------------------------------------------------------------
def quality_rule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured rule checked against its target's resolved schema."""
    job = layer_job(spark, tables_dir, "quality_rule_validation")
    rules = load_rules(read_table(spark, tables_dir, "quality_rules"))
    checked = check_rules(rules, job.schemas(), spark)
    rows = [(r.rule_id, r.target_table, r.rule_name, p is None, p) for r, p in checked]
    return spark.createDataFrame(
        rows, "rule_id INT, target_table STRING, rule_name STRING, valid BOOLEAN, problem STRING")


def layer_spec_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configured table's output columns, SQL types and partition flags, in order."""
    job = layer_job(spark, tables_dir, "layer_spec_resolution")
    rows = []
    for spec in job.specs:
        for i, f in enumerate(job.schema(spec.table_name).fields, start=1):
            rows.append((spec.table_name, i, f.name, _sql_type(f.dataType), f.name in spec.partition_cols))
    return spark.createDataFrame(
        rows, "table_name STRING, position INT, column_name STRING, data_type STRING, is_partition BOOLEAN")


def _sql_type(dt) -> str:
    name = dt.simpleString().upper()
    return {"INTEGER": "INT", "LONG": "BIGINT"}.get(name, name)





# -- landed files ----------------------------------------------------------------------------------
def landed_file_accounts(job: LayerJob) -> DataFrame:
    """What became of every landed file of a job that tracks them: its lines, and its rows in raw and silver.

    ``file_path`` starts with the landing folder's name in the configuration.
    """
    parts = []
    for entity, raw in RAW.items():
        source = next(s.source for s in job.specs if s.table_name == raw)
        files = job.landed_files(raw)
        for column, table in (("raw_rows", raw), ("silver_rows", SILVER[entity])):
            files = files.join(job.rows_per_file(table).withColumnRenamed("rows", column), "file_path", "left")
        path = F.regexp_extract("file_path", f"(?:^|/)({source}/.*)$", 1)
        parts.append(files.select(F.lit(entity).alias("entity"), path.alias("file_path"), "lines",
                                  *[F.coalesce(c, F.lit(0)).alias(c) for c in ("raw_rows", "silver_rows")]))
    return reduce(DataFrame.unionByName, parts)


# -- landing audits ------------------------------------------------------------------------------
def _typed_landing(spark, tables_dir):
    for e in ENTITIES:
        lines = read_lines(spark, table_source(tables_dir, e.landing_table))
        yield e, typed_lines(lines, e.record_schema)


def landing_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing folder's inferred JSON schema, saved beside its ingest progress.

    The schema is inferred once from every landed line and stored under the raw
    table's checkpoint folder; a layer job built with ``infer_schemas=True``
    types its raw tables with it on every later run.
    """
    job = layer_job(spark, tables_dir, "landing_schema_inference", infer_schemas=True)
    parts = []
    for e in ENTITIES:
        stored = spark.read.parquet(job.inferred_schema_path(RAW[e.name]))
        parts.append(stored.select(F.lit(e.name).alias("entity"), "field", "data_type", "lines_with_value"))
    return reduce(DataFrame.unionByName, parts)


def products_fixed_schema_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed product line read with the declared schema (32-bit ids), misfits rescued."""
    lines = read_lines(spark, table_source(tables_dir, PRODUCTS.landing_table))
    typed = typed_lines(lines, PRODUCT_FIXED_SCHEMA, keep=("file_path", "line_no"))
    return typed.drop("__is_object")


def landing_rescued_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line that cannot be stored cleanly, with its rescued fields or text."""
    parts = []
    for e, typed in _typed_landing(spark, tables_dir):
        parts.append(typed.where(F.col("_rescued_data").isNotNull()).select(
            F.lit(e.name).alias("entity"), "file_path", "line_no", "id",
            F.when(F.col("__is_object"), "rescued").otherwise("unparsable").alias("reason"), "_rescued_data"))
    return reduce(DataFrame.unionByName, parts)


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, unparsable lines, rescued lines and re-delivered record ids."""
    parts = []
    for e, typed in _typed_landing(spark, tables_dir):
        flagged = repeated_ids(typed)
        per_file = flagged.groupBy("file_path").agg(
            F.min("landed_at").alias("landed_at"), F.count("*").alias("lines"),
            F.count_if(~F.col("__is_object")).alias("unparsable_lines"),
            F.count_if(F.col("__is_object") & F.col("_rescued_data").isNotNull()).alias("rescued_lines"),
            F.count_if(F.col("__repeated")).alias("repeated_id_lines"))
        parts.append(per_file.select(F.lit(e.name).alias("entity"), "file_path", "landed_at",
                                     *[F.col(c).cast("bigint").alias(c) for c in
                                       ("lines", "unparsable_lines", "rescued_lines", "repeated_id_lines")]))
    return reduce(DataFrame.unionByName, parts)


def landing_late_records(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Landed lines whose own timestamp is more than ``lateness_seconds`` before landing."""
    parts = []
    for e, typed in _typed_landing(spark, tables_dir):
        late = typed.where(F.col("timestamp").isNotNull()
                           & (F.col("timestamp") < F.col("landed_at") - F.expr(f"INTERVAL {lateness_seconds} SECONDS")))
        parts.append(late.select(F.lit(e.name).alias("entity"), "file_path", "line_no", "id", "timestamp",
                                 "landed_at", delay_seconds("landed_at", "timestamp").alias("delay_seconds")))
    return reduce(DataFrame.unionByName, parts)


# -- reference SQL (DuckDB dialect) stating what the queries above return --------------------------
_DUCK_ISO = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def _duck_value(x: str, t: str) -> str:
    kind = f"json_type({x})"
    s = f"({x} ->> '$')"
    if t in ("BIGINT", "INT"):
        cast = "BIGINT" if t == "BIGINT" else "INTEGER"
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS {cast}) END"
    if t == "DOUBLE":
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST({s} AS DOUBLE) END"
    if t == "STRING":
        return f"CASE WHEN {kind} = 'VARCHAR' THEN {s} END"
    if t == "TIMESTAMP":
        return (f"CASE WHEN {kind} = 'VARCHAR' AND regexp_full_match({s}, '{_DUCK_ISO}') "
                f"THEN TRY_CAST({s} AS TIMESTAMPTZ) END")
    raise ValueError(t)


def _typed_lines_sql(schema, table: str, keep: str = "file_path, line_no, landed_at",
                     rescue_unknown: bool = True) -> str:
    cols = ",\n  ".join(f"{_duck_value(f'json_extract(j, {chr(39)}$.{n}{chr(39)})', t)} AS {n}" for n, t in schema)
    misfit = " ".join(
        f"WHEN '{n}' THEN NOT (json_type(json_extract(j, '$.\"' || k || '\"')) = 'NULL' OR "
        f"({_duck_value(chr(106) + '_v', t)}) IS NOT NULL)".replace("j_v", "json_extract(j, '$.\"' || k || '\"')")
        for n, t in schema)
    return f"""(SELECT {keep}, j IS NOT NULL AS is_object,
  {cols},
  CASE WHEN j IS NULL THEN body ELSE (
    SELECT nullif(CAST(json_group_object(k, json_extract(j, '$."' || k || '"')) AS VARCHAR), '{{}}')
    FROM (SELECT unnest(json_keys(j)) AS k) WHERE CASE k {misfit} ELSE {rescue_unknown} END) END AS _rescued_data
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS j
      FROM {table}))"""


def _raw_sql(e, *arrival: str, rescue_unknown: bool = True) -> str:
    cols = ", ".join([n for n, _ in e.record_schema] + ["_rescued_data", *arrival])
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY id "
            f"ORDER BY landed_at, file_path, line_no) AS rn FROM "
            f"{_typed_lines_sql(e.record_schema, e.landing_table, rescue_unknown=rescue_unknown)}) WHERE rn = 1")


def _parts(ts: str = "timestamp") -> str:
    utc = f"timezone('UTC', {ts})"
    return (f"CAST(year({utc}) AS INTEGER) AS year, CAST(month({utc}) AS INTEGER) AS month, "
            f"CAST(day({utc}) AS INTEGER) AS day, CAST(hour({utc}) AS INTEGER) AS hour")


# The enabled silver rules, as configured: rows kept, and rows quarantined.
_SILVER_KEEP = {
    "orders": "order_id IS NOT NULL AND customer_id IS NOT NULL AND price >= 0 AND order_status = 'Completed'",
    "customers": "customer_id IS NOT NULL AND address IS NOT NULL AND email IS NOT NULL",
    "products": "product_id IS NOT NULL AND brand IS NOT NULL AND price >= 0",
}
_SILVER_QUARANTINE = {
    "orders": "_rescued_data IS NOT NULL OR order_id IS NULL OR price IS NULL OR price < 0",
    "customers": "_rescued_data IS NOT NULL OR customer_id IS NULL OR address IS NULL OR email IS NULL",
    "products": "_rescued_data IS NOT NULL OR product_id IS NULL OR brand IS NULL OR price < 0",
}
_HOURLY = {"orders": True, "customers": True, "products": False}


def _silver_select(entity: str) -> str:
    return f"*, {_parts()}" if _HOURLY[entity] else "*"


def _silver_sql(entity: str, quarantine_on: bool = False) -> str:
    e = BY_NAME_ENTITY[entity]
    keep = f"coalesce({_SILVER_KEEP[entity]}, false)"
    if quarantine_on:
        keep = f"NOT coalesce({_SILVER_QUARANTINE[entity]}, false) AND {keep}"
    return f"SELECT {_silver_select(entity)} FROM ({_raw_sql(e)}) WHERE {keep}"


def _quarantine_sql(entity: str) -> str:
    e = BY_NAME_ENTITY[entity]
    return (f"SELECT {_silver_select(entity)} FROM ({_raw_sql(e)}) "
            f"WHERE coalesce({_SILVER_QUARANTINE[entity]}, false)")


BY_NAME_ENTITY = {e.name: e for e in ENTITIES}

ORDERS_RAW_INGEST_SQL = _raw_sql(ORDERS)
RAW_SCHEMA_EVOLUTION_SQL = _raw_sql(
    replace(ORDERS, record_schema=(*ORDERS.record_schema, *((c, "STRING") for c in ADDED_ORDER_FIELDS))),
    rescue_unknown=False)
CUSTOMERS_RAW_INGEST_SQL = _raw_sql(CUSTOMERS)
PRODUCTS_RAW_INGEST_SQL = _raw_sql(PRODUCTS)
ORDERS_BRONZE_SQL = ORDERS_RAW_INGEST_SQL
CUSTOMERS_BRONZE_SQL = CUSTOMERS_RAW_INGEST_SQL
PRODUCTS_BRONZE_SQL = PRODUCTS_RAW_INGEST_SQL
ORDERS_SILVER_SQL = _silver_sql("orders")
CUSTOMERS_SILVER_SQL = _silver_sql("customers")
PRODUCTS_SILVER_SQL = _silver_sql("products")
ORDERS_SILVER_QUARANTINE_ON_SQL = _silver_sql("orders", quarantine_on=True)
ORDERS_QUARANTINE_SQL = _quarantine_sql("orders")
CUSTOMERS_QUARANTINE_SQL = _quarantine_sql("customers")
PRODUCTS_QUARANTINE_SQL = _quarantine_sql("products")

def _release_sql(entity: str) -> str:
    e = BY_NAME_ENTITY[entity]
    numbers = {n: t for n, t in e.record_schema if n in ("quantity", "price")}
    form = {"INT": "^-?(0|[1-9][0-9]*)$", "DOUBLE": "^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"}
    text = {n: f"trim(r ->> '$.{n}', E' \\t\\n\\r')" for n in numbers}
    fixed = "".join(f""", CASE WHEN json_type(r, '$.{n}') = 'VARCHAR' AND regexp_full_match({text[n]}, '{form[t]}')
      THEN TRY_CAST({text[n]} AS {'INTEGER' if t == 'INT' else t}) END AS fixed_{n}""" for n, t in numbers.items())
    known = ", ".join(f"'{n}'" for n, _ in e.record_schema)
    left = " ".join(f"WHEN '{n}' THEN fixed_{n} IS NULL" for n in numbers)
    misfit = f"CASE k {left} ELSE true END" if numbers else "true"
    values = ", ".join(f"coalesce(fixed_{n}, {n}) AS {n}" for n in numbers)
    null = lambda n, t: n if n in numbers else f"CAST(NULL AS {t})"
    return f"""SELECT '{entity}' AS entity, id,
  CASE WHEN coalesce({_SILVER_QUARANTINE[entity]}, false) THEN 'held'
       WHEN coalesce({_SILVER_KEEP[entity]}, false) THEN 'released' ELSE 'dropped' END AS outcome,
  {null('quantity', 'INTEGER')} AS quantity, {null('price', 'DOUBLE')} AS price
FROM (SELECT * REPLACE ({values + ',' if numbers else ''} CASE WHEN r IS NULL THEN _rescued_data WHEN EXISTS (
        SELECT 1 FROM (SELECT unnest(json_keys(r)) AS k) WHERE k IN ({known}) AND {misfit}) THEN '{{}}' END AS _rescued_data)
      FROM (SELECT *{fixed} FROM (SELECT *, CASE WHEN json_type(TRY_CAST(_rescued_data AS JSON)) = 'OBJECT'
            THEN TRY_CAST(_rescued_data AS JSON) END AS r FROM ({_quarantine_sql(entity)}))))"""


LANDED_FILE_ACCOUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{n}' AS entity, file_path, lines, coalesce(raw_rows, 0) AS raw_rows, coalesce(silver_rows, 0) AS silver_rows
FROM (SELECT file_path, count(*) AS lines FROM {BY_NAME_ENTITY[n].landing_table} GROUP BY ALL)
LEFT JOIN (SELECT file_path, count(*) AS raw_rows, count(*) FILTER ({_SILVER_KEEP[n]}) AS silver_rows
           FROM ({_raw_sql(BY_NAME_ENTITY[n], 'file_path')}) GROUP BY ALL) USING (file_path)""" for n in SILVER)

QUARANTINE_RELEASE_SQL = " UNION ALL ".join(_release_sql(n) for n in SILVER)

ORDERS_RAW_DEDUP_24H_SQL = f"""
SELECT id, order_id, customer_id, product_id, quantity, price, order_status, timestamp, _rescued_data FROM (
  SELECT *, lag(landed_at) OVER (PARTITION BY id ORDER BY landed_at, file_path, line_no) AS prev
  FROM {_typed_lines_sql(ORDERS.record_schema, ORDERS.landing_table)})
WHERE prev IS NULL OR prev < landed_at - INTERVAL 24 HOUR"""

GOLD_COMPLETED_ORDERS_SQL = f"""
SELECT o.customer_id, c.customer_name, o.order_id, o.product_id, o.quantity, o.price, p.brand
FROM ({ORDERS_SILVER_SQL}) o JOIN ({CUSTOMERS_SILVER_SQL}) c ON o.customer_id = c.customer_id
     JOIN ({PRODUCTS_SILVER_SQL}) p ON o.product_id = p.product_id
WHERE o.order_status <> 'Pending'"""
CONFIG_LAYERS_FULL_RUN_SQL = GOLD_COMPLETED_ORDERS_SQL

_LATEST_DIMS_SQL = f"""
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn FROM ({CUSTOMERS_SILVER_SQL})
             WHERE customer_id IS NOT NULL) WHERE rn = 1),
     p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
             ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn FROM ({PRODUCTS_SILVER_SQL})
             WHERE product_id IS NOT NULL) WHERE rn = 1)
SELECT o.id, o.customer_id, c.customer_name, o.order_id, o.product_id, o.quantity, o.price, p.brand, o.timestamp
FROM ({ORDERS_SILVER_SQL}) o JOIN c ON o.customer_id = c.customer_id JOIN p ON o.product_id = p.product_id
WHERE o.order_status <> 'Pending'"""
GOLD_COMPLETED_ORDERS_LATEST_DIMS_SQL = f"SELECT * EXCLUDE (timestamp) FROM ({_LATEST_DIMS_SQL})"

BRAND_SALES_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS sale_date, nullif(brand, '') AS brand, count(*) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(quantity * price), 0) AS revenue
FROM ({_LATEST_DIMS_SQL}) GROUP BY ALL"""

SILVER_ROW_OUTCOMES_SQL = " UNION ALL ".join(f"""
SELECT '{SILVER[n]}' AS table_name, o.outcome, CAST(count(r.outcome) AS BIGINT) AS rows
FROM (SELECT unnest(['kept', 'quarantined', 'dropped']) AS outcome) o LEFT JOIN (
  SELECT CASE WHEN coalesce({_SILVER_QUARANTINE[n]}, false) THEN 'quarantined'
              WHEN coalesce({_SILVER_KEEP[n]}, false) THEN 'kept' ELSE 'dropped' END AS outcome
  FROM ({_raw_sql(BY_NAME_ENTITY[n])})) r ON o.outcome = r.outcome GROUP BY o.outcome""" for n in SILVER)

SILVER_PARTITION_INVENTORY_SQL = " UNION ALL ".join(
    [f"""SELECT '{SILVER[n]}' AS table_name, year, month, day, hour, CAST(NULL AS VARCHAR) AS brand,
       count(*) AS rows FROM ({_silver_sql(n)}) GROUP BY ALL""" for n in ("orders", "customers")]
    + [f"""SELECT 'products_silver' AS table_name, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month,
       CAST(NULL AS INTEGER) AS day, CAST(NULL AS INTEGER) AS hour, brand, count(*) AS rows
       FROM ({_silver_sql('products')}) GROUP BY ALL"""])

CUSTOMERS_SILVER_SCD2_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, timestamp ORDER BY id DESC) AS rn
           FROM ({CUSTOMERS_SILVER_SQL}) WHERE timestamp IS NOT NULL AND customer_id IS NOT NULL) WHERE rn = 1),
f AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                  OR row(customer_name, email, phone_number, address)
                     IS DISTINCT FROM lag(row(customer_name, email, phone_number, address)) OVER w
                THEN 1 ELSE 0 END AS opens
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp)),
r AS (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS run FROM f),
g AS (SELECT *, min(timestamp) OVER (PARTITION BY customer_id, run) AS valid_from,
             row_number() OVER (PARTITION BY customer_id, run ORDER BY timestamp DESC) AS last_in_run FROM r)
SELECT id, customer_id, customer_name, email, phone_number, address, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY run) AS valid_to
FROM g WHERE last_in_run = 1"""

PRODUCTS_FIXED_SCHEMA_INGEST_SQL = (
    "SELECT file_path, line_no, " + ", ".join(n for n, _ in PRODUCT_FIXED_SCHEMA)
    + f", _rescued_data FROM {_typed_lines_sql(PRODUCT_FIXED_SCHEMA, PRODUCTS.landing_table, 'file_path, line_no')}")

LANDING_RESCUED_FIELDS_SQL = " UNION ALL ".join(f"""
SELECT '{e.name}' AS entity, file_path, line_no, id,
       CASE WHEN is_object THEN 'rescued' ELSE 'unparsable' END AS reason, _rescued_data
FROM {_typed_lines_sql(e.record_schema, e.landing_table)} WHERE _rescued_data IS NOT NULL""" for e in ENTITIES)

LANDING_LATE_RECORDS_SQL = " UNION ALL ".join(f"""
SELECT '{e.name}' AS entity, file_path, line_no, id, timestamp, landed_at,
       CAST(floor(epoch_us(landed_at) / 1000000.0 - epoch_us(timestamp) / 1000000.0) AS BIGINT) AS delay_seconds
FROM {_typed_lines_sql(e.record_schema, e.landing_table)}
WHERE timestamp IS NOT NULL AND timestamp < landed_at - INTERVAL 1 HOUR""" for e in ENTITIES)

LANDING_FILE_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{e.name}' AS entity, file_path, min(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE NOT is_object) AS unparsable_lines,
       count(*) FILTER (WHERE is_object AND _rescued_data IS NOT NULL) AS rescued_lines,
       count(*) FILTER (WHERE id IS NOT NULL AND rn > 1) AS repeated_id_lines
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, file_path, line_no) AS rn
      FROM {_typed_lines_sql(e.record_schema, e.landing_table)}) GROUP BY file_path""" for e in ENTITIES)

ORDERS_RAW_RESUME_AFTER_STOP_SQL = ORDERS_RAW_INGEST_SQL

# Enabled silver rules as (rule_id, target, name, action, predicate), as configured.
_SILVER_RULES = [
    (1, "orders_silver", "valid_order_id", "drop", "order_id IS NOT NULL"),
    (2, "orders_silver", "valid_customer_id", "drop", "customer_id IS NOT NULL"),
    (3, "orders_silver", "valid_price", "drop", "price >= 0"),
    (4, "orders_silver", "valid_orders", "drop", "order_status = 'Completed'"),
    (5, "orders_silver", "quarantine_rule", "quarantine", _SILVER_QUARANTINE["orders"]),
    (6, "customers_silver", "valid_customer_id", "drop", "customer_id IS NOT NULL"),
    (7, "customers_silver", "valid_address", "drop", "address IS NOT NULL"),
    (8, "customers_silver", "valid_email", "drop", "email IS NOT NULL"),
    (9, "customers_silver", "quarantine_rule", "quarantine", _SILVER_QUARANTINE["customers"]),
    (10, "products_silver", "valid_product_id", "drop", "product_id IS NOT NULL"),
    (11, "products_silver", "valid_brand", "drop", "brand IS NOT NULL"),
    (12, "products_silver", "valid_price", "drop", "price >= 0"),
    (13, "products_silver", "quarantine_rule", "quarantine", _SILVER_QUARANTINE["products"]),
]

SILVER_RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS rule_id, '{t}' AS target_table, '{n}' AS rule_name, '{a}' AS action, "
    f"count(*) FILTER (WHERE {'NOT ' if a == 'drop' else ''}coalesce({p}, false)) AS rows "
    f"FROM ({_raw_sql(BY_NAME_ENTITY[t.removesuffix('_silver')])})"
    for i, t, n, a, p in _SILVER_RULES)

# Rule counts when every UTC day of landed lines is one refresh of the silver tables.
SILVER_VIOLATIONS_BY_LANDING_DATE_SQL = " UNION ALL ".join(
    f"SELECT CAST(timezone('UTC', landed_at) AS DATE) AS refresh_date, CAST({i} AS INTEGER) AS rule_id, "
    f"'{t}' AS target_table, '{n}' AS rule_name, '{a}' AS action, count(*) AS input_rows, "
    f"count(*) FILTER (WHERE {'NOT ' if a == 'drop' else ''}coalesce({p}, false)) AS rows "
    f"FROM ({_raw_sql(BY_NAME_ENTITY[t.removesuffix('_silver')], 'landed_at')}) GROUP BY ALL"
    for i, t, n, a, p in _SILVER_RULES)

LANDING_SCHEMA_INFERENCE_SQL = " UNION ALL ".join(f"""
SELECT '{e.name}' AS entity, field,
  CASE WHEN count(kind) = 0 THEN 'STRING'
       WHEN count(*) FILTER (WHERE kind = 'integer') = count(kind) THEN 'BIGINT'
       WHEN count(*) FILTER (WHERE kind IN ('integer', 'number')) = count(kind) THEN 'DOUBLE'
       WHEN count(*) FILTER (WHERE kind = 'boolean') = count(kind) THEN 'BOOLEAN'
       WHEN count(*) FILTER (WHERE kind = 'timestamp') = count(kind) THEN 'TIMESTAMP'
       ELSE 'STRING' END AS data_type,
  count(kind) AS lines_with_value
FROM (
  SELECT field, CASE
      WHEN t = 'NULL' THEN NULL
      WHEN t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v ->> '$' AS BIGINT) IS NOT NULL THEN 'integer'
      WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
      WHEN t = 'BOOLEAN' THEN 'boolean'
      WHEN t = 'VARCHAR' AND regexp_full_match(v ->> '$',
        '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$')
        AND TRY_CAST(v ->> '$' AS TIMESTAMPTZ) IS NOT NULL THEN 'timestamp'
      WHEN t = 'VARCHAR' THEN 'string'
      ELSE 'other' END AS kind
  FROM (SELECT field, json_extract(j, '$."' || field || '"') AS v,
               json_type(json_extract(j, '$."' || field || '"')) AS t
        FROM (SELECT j, unnest(json_keys(j)) AS field
              FROM (SELECT CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                                THEN TRY_CAST(body AS JSON) END AS j FROM {e.landing_table})
              WHERE j IS NOT NULL)))
GROUP BY field""" for e in ENTITIES)


def layer_table_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table the configured job writes, with the tag, comment and partitioning it registered.

    Tag, comment and partition columns are read back from the session catalog, so the
    report shows what a catalog user sees; row counts come from one union of
    per-table counts.
    """
    job = layer_job(spark, tables_dir, "layer_table_catalog", write_quarantine=True)
    job.run()
    names = [s.table_name for s in job.specs] + [job.gold_name] + \
        [quarantine_name(s) for s in job.specs if s.layer == "silver" and s.quarantine_rules]
    meta = []
    for name in names:
        full = f"`{job.namespace}`.`{name}`"
        props = dict((r[0], r[1]) for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect())
        info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
        parts = ",".join(c.name for c in spark.catalog.listColumns(full)
                         if c.isPartition and c.name != RUN_COLUMN)
        meta.append((name, props.get("quality"), info.get("Comment"), parts))
    counts = reduce(DataFrame.unionByName, [job.read(n).select(F.lit(n).alias("table_name")) for n in names])
    counted = counts.groupBy("table_name").count()
    described = spark.createDataFrame(meta, "table_name STRING, quality STRING, comment STRING, partition_cols STRING")
    return (described.join(counted, "table_name", "left")
            .select("table_name", "quality", "comment", "partition_cols",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows")))

# Raw columns per landing folder, in order (the entities' record schemas plus the rescue column),
# and the calendar parts that the configured silver select lists add.
_RAW_COLUMNS_VALUES = ", ".join(
    f"('raw/{e.name}', {i}, '{n}', '{t}')"
    for e in ENTITIES for i, (n, t) in enumerate(list(e.record_schema) + [("_rescued_data", "STRING")], start=1))
_CALENDAR_VALUES = "('year', 1), ('month', 2), ('day', 3), ('hour', 4)"

LAYER_SPEC_RESOLUTION_SQL = f"""
WITH raw_cols(source, position, column_name, data_type) AS (VALUES {_RAW_COLUMNS_VALUES}),
calendar(column_name, k) AS (VALUES {_CALENDAR_VALUES}),
raw AS (SELECT s.table_name, c.position, c.column_name, c.data_type, s.partition_cols
        FROM layer_specs s JOIN raw_cols c ON s.source = c.source WHERE s.layer = 'raw'),
bronze AS (SELECT s.table_name, r.position, r.column_name, r.data_type, s.partition_cols
           FROM layer_specs s JOIN raw r ON s.source = r.table_name WHERE s.layer = 'bronze'),
silver_star AS (SELECT s.table_name, b.position, b.column_name, b.data_type, s.partition_cols
                FROM layer_specs s JOIN bronze b ON s.source = b.table_name WHERE s.layer = 'silver'),
silver_parts AS (SELECT s.table_name,
                        (SELECT max(position) FROM bronze b WHERE b.table_name = s.source) + c.k AS position,
                        c.column_name, 'INT' AS data_type, s.partition_cols
                 FROM layer_specs s JOIN calendar c
                   ON list_contains(s.select_columns, c.column_name || '(timestamp) AS ' || c.column_name)
                 WHERE s.layer = 'silver')
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type,
       list_contains(partition_cols, column_name) AS is_partition
FROM (SELECT * FROM raw UNION ALL SELECT * FROM bronze UNION ALL SELECT * FROM silver_star
      UNION ALL SELECT * FROM silver_parts)"""
