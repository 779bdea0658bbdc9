"""A raw table's record schema that takes in new fields when producers start to send them.

A field that the schema does not know lands in ``_rescued_data`` first. From the rows
that a micro-batch is about to store, new field names are read back, recorded under the
micro-batch's number and lifted into columns of their own. The record is written before
the rows: a micro-batch repeated after a crash finds its fields known and stores the same
rows. Earlier files lack the new columns, which read as NULL there.

New columns hold text: a JSON string as landed, any other value as its JSON text. Their type
thus never depends on which value arrived first, and every value fits. A field that is only
ever JSON null adds no column. A name stays in ``_rescued_data`` when it equals another
column but for upper and lower case, when it is no plain identifier, or when the table has
taken in ``MOST_ADDED`` fields already.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.entities import ARRIVAL_ORDER
from strata.functions.json_typing import FIELDS, RESCUED, fields_map, sql_text, typed_value_sql
from strata.streaming.refresh import store_run
from strata.streaming.tables import RUN_COLUMN, read_parquet_or_none

ADDED_TYPE = "TEXT"
#: Fields that a table takes in at most, so that ids used as field names cannot widen it without end.
MOST_ADDED = 500
IDENTIFIER = re.compile(r"[^\W\d]\w{0,127}")
BOOKKEEPING = (RESCUED, RUN_COLUMN, "_source_file", *ARRIVAL_ORDER)


class GrowingSchema:
    """The declared fields of a raw table and those it has taken in, kept at ``path``."""

    def __init__(self, spark: SparkSession, declared: Sequence[tuple[str, str]], path: str,
                 reserved: Iterable[str] = ()):
        self.spark, self.path = spark, path
        self.declared = tuple(declared)
        self.taken = {n.lower() for n in (*BOOKKEEPING, *reserved, *(n for n, _ in declared))}

    def added(self) -> list[str]:
        stored = read_parquet_or_none(self.spark, self.path)
        return [] if stored is None else [r.field for r in stored.orderBy(RUN_COLUMN, "position").collect()]

    def fields(self) -> tuple[tuple[str, str], ...]:
        """``(name, SQL type)`` of every column, in the order in which the table gained them."""
        return (*self.declared, *((name, ADDED_TYPE) for name in self.added()))

    def _new_fields(self, rows: DataFrame) -> list[str]:
        """Unknown fields with a value in ``rows``, by first arrival."""
        added = self.added()
        taken = self.taken | {n.lower() for n in added}
        names = F.explode(F.expr(f"map_keys(map_filter({FIELDS}, (k, v) -> NOT is_variant_null(v)))"))
        first = F.min(F.struct(*ARRIVAL_ORDER))
        seen = (rows.select(names.alias("name"), *ARRIVAL_ORDER)
                .where(F.col("name").rlike(r"^[\p{L}_][\p{L}\p{M}\p{N}_]*$") & ~F.lower("name").isin(*sorted(taken)))
                .groupBy("name").agg(first.alias("first")).orderBy("first", "name").limit(MOST_ADDED - len(added)))
        new = []
        for (name,) in seen.select("name").collect():
            if IDENTIFIER.fullmatch(name) and name.lower() not in taken:
                taken.add(name.lower())
                new.append(name)
        return new

    def take_in(self, rows: DataFrame, run: int) -> DataFrame:
        """``rows`` of micro-batch ``run`` with their new fields as columns.

        ``rows`` were typed with ``fields()``; they carry their arrival and ``__is_object``.
        """
        parsed = rows.withColumn(FIELDS, F.when(F.col("__is_object") & F.col(RESCUED).isNotNull(), fields_map(RESCUED)))
        new = self._new_fields(parsed)
        if new:
            added = self.spark.createDataFrame(list(enumerate(new)), "position INT, field STRING")
            store_run(added.coalesce(1), self.path, run)
        values = [F.expr(typed_value_sql(f"try_element_at({FIELDS}, {sql_text(n)})", ADDED_TYPE)).alias(n) for n in new]
        declared = ", ".join(sql_text(n) for n, _ in self.declared)
        lifted = f"k IN ({', '.join(map(sql_text, new))})" if new else "FALSE"
        # A null says nothing that a missing column does not; declared fields are here because they misfit.
        rest = f"map_filter({FIELDS}, (k, v) -> k IN ({declared}) OR NOT ({lifted} OR is_variant_null(v)))"
        left = F.expr(f"CASE WHEN {FIELDS} IS NULL THEN {RESCUED} ELSE nullif(to_json({rest}), '{{}}') END")
        return parsed.select(*[F.col(c) for c in rows.columns if c != RESCUED], *values, left.alias(RESCUED))
