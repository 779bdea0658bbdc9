"""What each run of the change feeds inserts, changes or deletes in the joined gold view.

Every key of a type 1 table has one state between two runs that change it. Orders,
customers and products are turned into such states, each with the runs ``[since, until)``
it lasts. An order's gold row lasts where its state meets those of its customer and its
product, so joining the three by key and overlap gives the whole history of the view over
the new runs at once. Where one gold row of an order ends and another begins, the order
changed; where only one of the two exists, it was inserted or deleted.

Only orders that can change are looked at: those with new rows, and those whose customer or
product changed in a column that the view shows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import GOLD_COLUMNS
from strata.operators.scd import DELETE, ChangeFeed, delete_flag, valid_changes

#: Bounds of states that began before the new runs, or still last after them.
BEFORE, OPEN = -(1 << 62), 1 << 62
SINCE, UNTIL = "__since", "__until"
INSERT, UPDATE, DELETED = "insert", "update", "delete"


def states(stored: DataFrame | None, fresh: DataFrame, spec: ChangeFeed, columns: Sequence[str],
           run: str = "batch_id") -> DataFrame:
    """``(keys, columns, __since, __until)``: the states of every key with rows in ``fresh``, and of all others.

    ``stored`` holds the winning rows before the new runs, with their sequence,
    tie-breakers and delete flag; ``fresh`` the new feed rows. States that differ only
    outside ``columns`` are one. Deleted keys have no state.
    """
    keys, order = list(spec.keys), [spec.sequence, *spec.tie_breakers]
    shown = [c for c in columns if c not in keys]
    rank = F.struct(*order).alias("rank")
    value = F.struct(*shown, DELETE).alias("value")
    new = valid_changes(fresh, spec).withColumn(DELETE, delete_flag(spec))
    # One row per key and run first: a key's share of a run never travels whole.
    rows = (new.select(*keys, F.col(run).alias(SINCE), rank, value).groupBy(*keys, SINCE)
            .agg(F.max(F.struct("rank", "value")).alias("row")))
    rest = None
    if stored is not None:
        touched = new.select(*keys).distinct()
        old = stored.select(*keys, F.lit(BEFORE).cast("long").alias(SINCE), F.struct(rank, value).alias("row"))
        rows = rows.unionByName(old.join(touched, keys, "left_semi"))
        rest = (old.join(touched, keys, "left_anti").where(~F.col(f"row.value.{DELETE}"))
                .select(*keys, *[F.col(f"row.value.{c}").alias(c) for c in shown], SINCE,
                        F.lit(OPEN).cast("long").alias(UNTIL)))
    by_run = Window.partitionBy(*keys).orderBy(SINCE)
    so_far = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    winner = rows.withColumn("value", F.max("row").over(so_far)["value"])
    changed = winner.withColumn("last", F.lag("value").over(by_run)).where("last IS NULL OR NOT value <=> last")
    lasting = changed.withColumn(UNTIL, F.coalesce(F.lead(SINCE).over(by_run), F.lit(OPEN)))
    found = (lasting.where(~F.col(f"value.{DELETE}"))
             .select(*keys, *[F.col(f"value.{c}").alias(c) for c in shown], SINCE, UNTIL))
    return found if rest is None else found.unionByName(rest)


def _moved(dimension: DataFrame, key: str) -> DataFrame:
    """Keys whose state begins or ends within the new runs."""
    return dimension.where((F.col(SINCE) > BEFORE) | (F.col(UNTIL) < OPEN)).select(key).distinct()


def gold_changes(stored: dict[str, DataFrame | None], fresh: dict[str, DataFrame], specs: dict[str, ChangeFeed],
                 excluded_status: str = "Pending") -> DataFrame:
    """``(batch_id, change, gold columns)``: one row per new run and order whose gold row it changed.

    The dictionaries name 'orders', 'customers' and 'products'. Deletes show the old
    values, inserts and updates the new ones. Replayed rows change nothing.
    """
    customers = states(stored["customers"], fresh["customers"], specs["customers"], ["customer_id", "customer_name"])
    products = states(stored["products"], fresh["products"], specs["products"], ["product_id", "brand"])
    columns = ["order_id", "customer_id", "product_id", "quantity", "price", "order_status"]
    before = stored["orders"]
    if before is not None:
        touched = valid_changes(fresh["orders"], specs["orders"]).select("order_id").distinct()
        affected = [before.join(keys, keys.columns, "left_semi").select("order_id") for keys in
                    (_moved(customers, "customer_id"), _moved(products, "product_id"))]
        before = before.join(reduce(DataFrame.union, affected, touched).distinct(), "order_id", "left_semi")
    orders = states(before, fresh["orders"], specs["orders"], columns).where(F.col("order_status") != excluded_status)

    def meet(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        right = right.withColumnsRenamed({SINCE: "since", UNTIL: "until"})
        both = left.join(right, key).where((F.col(SINCE) < F.col("until")) & (F.col("since") < F.col(UNTIL)))
        return (both.withColumn(SINCE, F.greatest(SINCE, "since")).withColumn(UNTIL, F.least(UNTIL, "until"))
                .drop("since", "until"))

    gold = meet(meet(orders, customers, "customer_id"), products, "product_id").select(
        "order_id", SINCE, UNTIL, F.struct(*GOLD_COLUMNS).alias("row"))
    in_order = Window.partitionBy("order_id").orderBy(SINCE)
    around = (gold.withColumn("last", F.lag(F.struct(UNTIL, "row")).over(in_order))
              .withColumn("next", F.lead(SINCE).over(in_order)))
    follows = F.coalesce(F.col(f"last.{UNTIL}") == F.col(SINCE), F.lit(False))
    event = lambda run, change: F.struct(F.col(run).alias("batch_id"), F.lit(change).alias("change"), "row")
    begins = (F.when(F.col(SINCE) == BEFORE, None).when(~follows, event(SINCE, INSERT))
              .when(~F.col("last.row").eqNullSafe(F.col("row")), event(SINCE, UPDATE)))
    ends = F.when((F.col(UNTIL) < OPEN) & ~F.coalesce(F.col("next") == F.col(UNTIL), F.lit(False)),
                  event(UNTIL, DELETED))
    return (around.select(F.explode(F.array_compact(F.array(begins, ends))).alias("e"))
            .select("e.batch_id", "e.change", "e.row.*"))


def replay(changes: DataFrame) -> DataFrame:
    """The gold view that results from applying all ``changes`` in order to an empty table."""
    last = F.max_by(F.struct("change", *GOLD_COLUMNS), "batch_id").alias("last")
    return changes.groupBy("order_id").agg(last).where(f"last.change <> '{DELETED}'").select(
        *[F.col(f"last.{c}") for c in GOLD_COLUMNS])
