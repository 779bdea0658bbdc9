"""Audits over landed lines: schema inference, rescued fields, per-file counts, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.entities import ARRIVAL_ORDER
from strata.functions.json_typing import FIELDS, ISO_DATE_TIME_WITH_ZONE, fields_map

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def value_kinds(lines: DataFrame, body: str = "body") -> DataFrame:
    """One row per (line, top-level field) of JSON-object lines: ``field`` and ``kind``.

    ``kind`` is 'integer' (fits 64 bits), 'number', 'boolean', 'timestamp'
    (a string in ISO-8601 date-time form with a zone), 'string', 'other'
    (object or array) or NULL for a JSON null.
    """
    parsed = lines.select(fields_map(body).alias(FIELDS)).where(F.col(FIELDS).isNotNull())
    entries = parsed.select(F.explode(FIELDS).alias("field", "v"))
    s = F.expr("schema_of_variant(v)")
    text = F.expr("variant_get(v, '$', 'string')")
    kind = (F.when(F.expr("is_variant_null(v)"), F.lit(None))
            .when((s.isin(*INTEGER_KINDS) | s.rlike(r"^DECIMAL\([0-9]+,0\)$"))
                  & F.expr("try_variant_get(v, '$', 'bigint')").isNotNull(), F.lit("integer"))
            .when(s.isin(*INTEGER_KINDS) | s.isin("DOUBLE", "FLOAT") | s.startswith("DECIMAL"), F.lit("number"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when((s == "STRING") & text.rlike(ISO_DATE_TIME_WITH_ZONE)
                  & F.expr("try_to_timestamp(variant_get(v, '$', 'string'))").isNotNull(), F.lit("timestamp"))
            .when(s == "STRING", F.lit("string"))
            .otherwise(F.lit("other")))
    return entries.select("field", kind.alias("kind"))


def infer_fields(lines: DataFrame, body: str = "body") -> DataFrame:
    """Narrowest SQL type per top-level field, with the count of lines holding a value.

    One aggregation with tiny output (one row per field name), pre-aggregated on
    every task, so a field present on every line costs one row per task.
    """
    k = value_kinds(lines, body)
    agg = k.groupBy("field").agg(
        F.count("kind").alias("lines_with_value"),
        *[F.count_if(F.col("kind") == x).alias(x) for x in
          ("integer", "number", "boolean", "timestamp", "string", "other")])
    n = F.col("lines_with_value")
    data_type = (F.when(n == 0, "STRING")
                 .when(F.col("integer") == n, "BIGINT")
                 .when(F.col("integer") + F.col("number") == n, "DOUBLE")
                 .when(F.col("boolean") == n, "BOOLEAN")
                 .when(F.col("timestamp") == n, "TIMESTAMP")
                 .otherwise("STRING"))
    return agg.select("field", data_type.alias("data_type"), n.cast("bigint").alias("lines_with_value"))


def repeated_ids(typed: DataFrame, key: str = "id", order=ARRIVAL_ORDER) -> DataFrame:
    """Add ``__repeated``: the line's non-NULL key already occurs on an earlier-arriving line.

    The earliest arrival per key is a partially pre-aggregated ``min``; each line
    is then compared with it after a join on the key.
    """
    arrival = F.struct(*[F.col(c) for c in order])
    keyed = typed.where(F.col(key).isNotNull())
    firsts = keyed.groupBy(key).agg(F.min(arrival).alias("__first"))
    flagged = (keyed.join(firsts, key, "inner")
               .withColumn("__repeated", arrival > F.col("__first")).drop("__first"))
    # Lines without a key are never repeats; they skip the join, so they are
    # not all hashed to the one partition of the NULL key.
    return flagged.unionByName(typed.where(F.col(key).isNull()).withColumn("__repeated", F.lit(False)))


def delay_seconds(later: str, earlier: str):
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
