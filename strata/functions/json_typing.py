"""Type JSON text lines against a declared schema, rescuing what does not fit.

Each landed line is parsed once with ``try_parse_json`` into a VARIANT and
viewed as ``map<string, variant>``. A declared field keeps its value when the
JSON value is null or fits the column type; otherwise the column is NULL and
the field, with its original JSON value, goes to ``_rescued_data``. Unknown
field names (case-sensitive) are rescued too. A line that is not a JSON object
gives NULL columns and its whole text as ``_rescued_data``.

Fitting rules:

* BIGINT / INT: a JSON integer within the column's range;
* DOUBLE: any JSON number;
* STRING: a JSON string;
* BOOLEAN: a JSON boolean;
* TIMESTAMP: a JSON string in ISO-8601 date-time form, with or without a zone
  offset (no offset means UTC), read as an instant;
* TEXT: anything, a JSON string as its text and other values as JSON text.

All of it is plain Spark SQL, so it stays inside the JVM and works the same in
batch and streaming plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESCUED = "_rescued_data"

INTEGER_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"

# ISO-8601 calendar date and time of day, optional fraction and zone offset.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
ISO_DATE_TIME_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

SQL_TYPE_NAMES = {"BIGINT", "INT", "DOUBLE", "STRING", "BOOLEAN", "TIMESTAMP", "TEXT"}


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _integer_kind(v: str) -> str:
    # The VARIANT parser stores integral literals too long for 64 bits, and
    # numbers written with a zero fraction, as DECIMAL(p, 0).
    return (f"(schema_of_variant({v}) IN {INTEGER_KINDS} "
            f"OR schema_of_variant({v}) RLIKE '^DECIMAL\\\\([0-9]+,0\\\\)$')")


def _number_kind(v: str) -> str:
    return (f"(schema_of_variant({v}) IN {INTEGER_KINDS} OR schema_of_variant({v}) IN ('DOUBLE', 'FLOAT') "
            f"OR schema_of_variant({v}) LIKE 'DECIMAL%')")


def typed_value_sql(v: str, sql_type: str) -> str:
    """SQL for the typed value of variant ``v``; NULL when it does not fit."""
    t = sql_type.upper()
    if t in ("BIGINT", "INT"):
        return f"CASE WHEN {_integer_kind(v)} THEN try_variant_get({v}, '$', '{t.lower()}') END"
    if t == "DOUBLE":
        return f"CASE WHEN {_number_kind(v)} THEN try_variant_get({v}, '$', 'double') END"
    if t == "STRING":
        return f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') END"
    if t == "BOOLEAN":
        return f"CASE WHEN schema_of_variant({v}) = 'BOOLEAN' THEN variant_get({v}, '$', 'boolean') END"
    if t == "TIMESTAMP":
        s = f"variant_get({v}, '$', 'string')"
        return (f"CASE WHEN schema_of_variant({v}) = 'STRING' AND {s} RLIKE '{ISO_DATE_TIME}' "
                f"THEN try_to_timestamp({s}) END")
    if t == "TEXT":
        return (f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') "
                f"WHEN NOT is_variant_null({v}) THEN to_json({v}) END")
    raise ValueError(f"unsupported column type {sql_type!r}; use one of {sorted(SQL_TYPE_NAMES)}")


def fits_sql(v: str, sql_type: str) -> str:
    """SQL that is TRUE when variant ``v`` is JSON null or fits ``sql_type``."""
    return f"(is_variant_null({v}) OR ({typed_value_sql(v, sql_type)}) IS NOT NULL)"


FIELDS = "__fields"


def fields_map(body: str) -> Column:
    """The JSON object in text column ``body`` as ``map<string, variant>``; NULL if it is not one.

    Spark's parser stops after the first JSON value and ignores what follows. Set
    in brackets, a line with further text or a second object no longer parses to
    an array of one. Only text that closes the bracket itself could still hide,
    so lines with a ``]`` must parse inside an object as well.
    """
    alone = f"try_parse_json('[' || {body} || ']')"
    inside = f"(NOT contains({body}, ']') OR try_parse_json('{{\"v\":' || {body} || '}}') IS NOT NULL)"
    one = f"try_variant_get(CASE WHEN {inside} THEN {alone} END, '$', 'array<map<string, variant>>')"
    return F.expr(f"get(get(filter(array({one}), a -> size(a) = 1), 0), 0)")


def typed_record_columns(body: str, schema: Sequence[tuple[str, str]], fields: str = FIELDS,
                         rescued_name: str = RESCUED) -> list[Column]:
    """Columns for each declared field, plus the rescue column.

    ``fields`` names a column holding ``fields_map(body)``; computing it once in
    an earlier projection keeps the JSON parse to one per line. ``schema`` is a
    sequence of ``(field name, SQL type)`` pairs, in output order.
    """
    cols: list[Column] = []
    for name, sql_type in schema:
        v = f"try_element_at({fields}, {sql_text(name)})"
        cols.append(F.expr(typed_value_sql(v, sql_type)).cast(spark_type(sql_type)).alias(name))
    keep_rules = " ".join(f"WHEN {sql_text(name)} THEN NOT {fits_sql('x', t)}" for name, t in schema)
    misfits = f"map_filter({fields}, (k, x) -> CASE k {keep_rules} ELSE TRUE END)"
    rescued = f"CASE WHEN {fields} IS NULL THEN {body} ELSE nullif(to_json({misfits}), '{{}}') END"
    cols.append(F.expr(rescued).alias(rescued_name))
    return cols


def type_records(df: DataFrame, body: str, schema: Sequence[tuple[str, str]],
                 keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns of ``df`` followed by the typed fields of ``body`` and ``_rescued_data``."""
    parsed = df.select(*keep, body, fields_map(body).alias(FIELDS))
    return parsed.select(*keep, *typed_record_columns(body, schema), fields_map_is_object())


def fields_map_is_object(fields: str = FIELDS) -> Column:
    """TRUE when the line was a JSON object (kept as ``__is_object`` for audits)."""
    return F.expr(f"{fields} IS NOT NULL").alias("__is_object")


def spark_type(sql_type: str) -> str:
    return {"BIGINT": "bigint", "INT": "int", "DOUBLE": "double", "STRING": "string",
            "BOOLEAN": "boolean", "TIMESTAMP": "timestamp", "TEXT": "string"}[sql_type.upper()]
