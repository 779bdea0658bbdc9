"""Gold views: a fact joined to two dimensions (a star join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOLD_COLUMNS = ("customer_id", "customer_name", "order_id", "product_id", "quantity", "price", "brand")


def star_join(orders: DataFrame, customers: DataFrame, products: DataFrame,
              status_col: str = "order_status", excluded_status: str = "Pending",
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Non-excluded orders with their customer's name and product's brand.

    Inner equi-joins: unmatched or NULL keys give no row, and repeated
    dimension keys multiply the order. ``price`` is the order's. The filter
    ``status <> excluded`` also removes NULL statuses. The dimensions are
    pruned to the two columns used, so whichever join strategy Spark picks
    (broadcast below its size threshold, otherwise sort-merge with adaptive
    skew splitting for a hot customer) moves as little as possible.
    """
    o = orders.where(F.col(status_col) != F.lit(excluded_status)).alias("o")
    c = customers.select("customer_id", "customer_name").alias("c")
    p = products.select("product_id", "brand").alias("p")
    joined = (o.join(c, F.col("o.customer_id") == F.col("c.customer_id"), "inner")
              .join(p, F.col("o.product_id") == F.col("p.product_id"), "inner"))
    return joined.select(F.col("o.customer_id").alias("customer_id"), F.col("c.customer_name"),
                         F.col("o.order_id"), F.col("o.product_id").alias("product_id"),
                         F.col("o.quantity"), F.col("o.price"), F.col("p.brand"),
                         *[F.col(f"o.{x}") for x in extra])


def latest_per_key(df: DataFrame, key: str, order: tuple[str, ...] = ("timestamp", "id")) -> DataFrame:
    """One row per non-NULL key: the greatest by ``order`` (NULLs lose to any value).

    A ``max_by`` aggregation, partially aggregated on every task before the
    shuffle, so a key with many rows costs one row per task.
    """
    cols = df.columns
    rest = [c for c in cols if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("__row"))
            .select(*[F.col(key) if c == key else F.col(f"__row.{c}").alias(c) for c in cols]))
