"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_median(df: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """The median of the integer column ``value`` per ``keys``, as ``median``.

    An even number of values gives the mean of the middle two; NULL values do
    not count; NULL keys form groups. No task holds a whole group: counts per
    bin of ``width`` show which bins hold the middle ranks, and only the
    distinct values of those bins are put in order.
    """
    binned = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("__value"), F.floor(F.col(value) / width).alias("__bin"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    lower, upper = F.floor((F.col("__all") + 1) / 2), F.floor((F.col("__all") + 2) / 2)
    middle = (binned.groupBy(*keys, "__bin").agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
              .withColumn("__all", F.sum("__n").over(group))
              .where((F.col("__before") < upper) & (F.col("__before") + F.col("__n") >= lower)))
    same = reduce(lambda a, b: a & b, [F.col(f"v.{c}").eqNullSafe(F.col(f"m.{c}")) for c in [*keys, "__bin"]])
    counted = (binned.groupBy(*keys, "__bin", "__value").agg(F.count(F.lit(1)).alias("__copies")).alias("v")
               .join(middle.alias("m"), same).select("v.*", "m.__before", "m.__all"))
    up_to = Window.partitionBy(*keys, "__bin").orderBy("__value")
    ranked = counted.withColumn("__last", F.col("__before") + F.sum("__copies").over(up_to))
    # The value at a rank is the smallest one whose last copy reaches it.
    low, high = (F.min(F.when(F.col("__last") >= rank, F.col("__value"))) for rank in (lower, upper))
    return ranked.groupBy(*keys).agg(((low + high) / 2).alias("median"))
