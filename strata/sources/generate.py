"""Reproducible sample tables of any size, generated on the executors.

Every generated value is a function of (seed, run, row id, column name) through
``md5``, so the output is identical for any partitioning and any cluster size;
``spark.range`` supplies the row ids, so the work is split across tasks like any
other scan. Nothing is built on the driver.

The word lists are this library's own sample vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sample vocabulary for generated people, places and products.
FIRST_NAMES = ["Alba", "Bruno", "Chiara", "Dmitri", "Elif", "Farid", "Greta", "Hugo", "Ines", "Jonas"]
LAST_NAMES = ["Abara", "Berg", "Castillo", "Dubois", "Eriksen", "Fontaine", "Gallo", "Horvat", "Ishii", "Jensen"]
STREETS = ["Alder Way", "Birch Lane", "Cedar Court", "Dune Road", "Elm Row", "Fern Walk", "Granite Street",
           "Harbour View", "Ivy Close", "Juniper Drive"]
CITIES = ["Ashford", "Brookvale", "Coldwater", "Dunmore", "Eastwick", "Fairhaven", "Glenrock", "Highmoor",
          "Ironbridge", "Juniper Falls"]
ZIPS = ["10115", "20095", "30159", "40210", "50667", "60311", "70173", "80331", "90402", "01067"]
PRODUCT_NOUNS = ["Lamp", "Kettle", "Backpack", "Headset", "Blender", "Tent", "Drill", "Monitor", "Chair", "Speaker"]
CATEGORIES = ["Home", "Outdoor", "Electronics", "Tools"]
BRANDS = ["Arcadia", "Borealis", "Cobalt", "Driftwood", "Ember", "Fjord", "Granite", "Helix", "Ion", "Juno"]


def draw(seed: int, run: int | Column, row: Column, column: str) -> Column:
    """A uniform draw in [0, 1) from the hash of (seed, run, row id, column)."""
    key = F.concat_ws("|", F.lit(str(seed)), F.lit(run).cast("string") if not isinstance(run, Column)
                      else run.cast("string"), row.cast("string"), F.lit(column))
    return F.conv(F.substring(F.md5(key), 1, 12), 16, 10).cast("double") / F.lit(float(16 ** 12))


def pick(words: Sequence[str], u: Column) -> Column:
    """One of ``words``, chosen by the draw ``u``."""
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.floor(u * len(words)) + 1).cast("int"))


def written_at(at: str | None) -> Column:
    """The write time stamped on generated rows: the given instant, or now."""
    return F.current_timestamp() if at is None else F.to_timestamp(F.lit(at))


def between(u: Column, low: int, high: int) -> Column:
    """An integer in [low, high] from the draw ``u``."""
    return (F.floor(u * (high - low + 1)) + low).cast("int")


def uuid_from(seed: int, run: int, row: Column, column: str) -> Column:
    """A UUID-formatted identifier derived from the hash, stable across runs of the generator."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(str(run)), row.cast("string"), F.lit(column)))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def orders(spark: SparkSession, n: int, *, run: int = 0, start_id: int = 0, customers: int = 1000,
           products: int = 100, seed: int = 7, at: str | None = "2026-03-01T00:00:00Z") -> DataFrame:
    """``n`` orders whose customer and product keys always resolve (``id`` modulo the key counts)."""
    rows = spark.range(start_id, start_id + n)
    i = F.col("id")
    q = draw(seed, run, i, "quantity")
    return rows.select(
        i.alias("id"), uuid_from(seed, run, i, "order_id").alias("order_id"),
        (i % customers).alias("customer_id"), (i % products).alias("product_id"),
        (F.round(q * 9) + 1).cast("int").alias("quantity"),
        F.round(F.lit(10.0) + draw(seed, run, i, "price") * 490, 2).alias("price"),
        F.when(draw(seed, run, i, "status") < 0.9, "Completed").otherwise("Pending").alias("order_status"),
        written_at(at).alias("timestamp"))


def customers(spark: SparkSession, n: int, *, run: int = 0, start_id: int = 0, seed: int = 7,
              domain: str = "example.com", at: str | None = "2026-03-01T00:00:00Z") -> DataFrame:
    """``n`` customers (``customer_id`` = row id) with name, derived email, phone and address."""
    rows = spark.range(start_id, start_id + n)
    i = F.col("id")
    first = pick(FIRST_NAMES, draw(seed, run, i, "first"))
    last = pick(LAST_NAMES, draw(seed, run, i, "last"))
    name = F.concat_ws(" ", first, last)
    phone = F.concat(F.lit("+1-"), between(draw(seed, run, i, "p1"), 200, 999).cast("string"), F.lit("-"),
                     F.lpad(between(draw(seed, run, i, "p2"), 0, 999).cast("string"), 3, "0"), F.lit("-"),
                     F.lpad(between(draw(seed, run, i, "p3"), 0, 9999).cast("string"), 4, "0"))
    address = F.format_string("%d %s, %s, %s", between(draw(seed, run, i, "number"), 100, 9999),
                              pick(STREETS, draw(seed, run, i, "street")), pick(CITIES, draw(seed, run, i, "city")),
                              pick(ZIPS, draw(seed, run, i, "zip")))
    return rows.select(
        i.alias("id"), i.alias("customer_id"), name.alias("customer_name"),
        F.lower(F.concat(F.get(F.split(name, " "), 0), F.lit("."), F.get(F.split(name, " "), 1),
                         F.lit("@" + domain))).alias("email"),
        phone.alias("phone_number"), address.alias("address"), written_at(at).alias("timestamp"))


def products(spark: SparkSession, n: int, *, run: int = 0, start_id: int = 0, seed: int = 7,
             at: str | None = "2026-03-01T00:00:00Z") -> DataFrame:
    """``n`` products (``product_id`` = row id) with name, category, price and brand."""
    rows = spark.range(start_id, start_id + n)
    i = F.col("id")
    name = F.concat(pick(PRODUCT_NOUNS, draw(seed, run, i, "noun")), F.lit(" Model "),
                    between(draw(seed, run, i, "model"), 100, 999).cast("string"))
    return rows.select(
        i.alias("id"), i.alias("product_id"), name.alias("product_name"),
        pick(CATEGORIES, draw(seed, run, i, "category")).alias("category"),
        F.round(F.lit(50.0) + draw(seed, run, i, "price") * 950, 2).alias("price"),
        pick(BRANDS, draw(seed, run, i, "brand")).alias("brand"), written_at(at).alias("timestamp"))


def feed_run(spark: SparkSession, run: int, *, orders_per_run: int, customers_n: int, products_n: int,
             seed: int = 7, at: str | None = "2026-03-01T00:00:00Z") -> dict[str, DataFrame]:
    """One run of the change feeds: new orders, and a new version of every customer and product.

    Order ids continue from earlier runs, so runs never collide; customers and
    products keep their keys and change their values from run to run.
    """
    tag = F.lit(run).cast("bigint").alias("batch_id")
    return {
        "orders": orders(spark, orders_per_run, run=run, start_id=run * orders_per_run, customers=customers_n,
                         products=products_n, seed=seed, at=at).select("*", tag),
        "customers": customers(spark, customers_n, run=run, seed=seed, at=at).select("*", tag),
        "products": products(spark, products_n, run=run, seed=seed, at=at).select("*", tag),
    }


def append_to_table(df: DataFrame, name: str) -> None:
    """Append to a catalog table, creating it (Parquet) if absent."""
    df.write.mode("append").format("parquet").saveAsTable(name)


def publish_run(frames: dict[str, DataFrame], table_prefix: str = "", suffix: str = "_source") -> list[str]:
    """Append one generated run to its source tables and expose each as a temporary view.

    Returns the table names; the views carry the same names without a database.
    """
    names = []
    for entity, df in frames.items():
        table = f"{table_prefix}{entity}{suffix}"
        append_to_table(df, table)
        df.createOrReplaceTempView(f"{entity}{suffix}_run")
        names.append(table)
    return names


MICROS_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_drop(df: DataFrame, folder: str, prefix: str, at: str, mode: str = "append") -> str:
    """Write one timestamp-named JSON drop (a folder of part files); earlier drops stay.

    Timestamps keep microseconds and every field is written, NULLs included.
    """
    stamp = at.replace("-", "").replace(":", "").replace("T", "").replace("Z", "")[:14]
    path = f"{folder.rstrip('/')}/{prefix}_data_{stamp}.json"
    (df.write.mode(mode).option("timestampFormat", MICROS_ISO).option("ignoreNullFields", "false").json(path))
    return path
