"""Repair rescued fields: numbers that producers sent as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.json_typing import FIELDS, RESCUED, fields_map, sql_text, typed_value_sql

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"
AROUND = r"(?U)^\s+|\s+$"


def repair_rescued(df: DataFrame, schema: Sequence[tuple[str, str]], numbers: Sequence[str]) -> DataFrame:
    """``df`` with the columns ``numbers`` filled from rescued text that spells a number.

    ``schema`` declares the records' fields. A rescued string that is a JSON number but for
    white space around it, and fits its column, becomes the column's value and leaves
    ``_rescued_data``. So do fields that ``schema`` does not know. Misfits of other columns
    stay, as does a whole line that was no JSON object; with nothing left it is NULL.
    """
    types = {n: t for n, t in schema if n in numbers}
    parsed = df.withColumn(FIELDS, fields_map(RESCUED))
    for name, sql_type in types.items():
        v = f"try_element_at({FIELDS}, {sql_text(name)})"
        text = F.expr(f"regexp_replace(CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') END, "
                      f"{sql_text(AROUND)}, '')")
        parsed = (parsed.withColumn("__text", text)
                  .withColumn("__number", F.expr(f"CASE WHEN __text RLIKE {sql_text(JSON_NUMBER)} THEN try_parse_json(__text) END"))
                  .withColumn(f"__fixed_{name}", F.expr(typed_value_sql("__number", sql_type))))
    fixed = " ".join(f"WHEN {sql_text(n)} THEN `__fixed_{n}` IS NULL" for n in types)
    known = ", ".join(sql_text(n) for n, _ in schema)
    misfit = f"CASE k {fixed} ELSE TRUE END" if types else "TRUE"
    rest = f"map_filter({FIELDS}, (k, v) -> k IN ({known}) AND {misfit})"
    left = F.expr(f"CASE WHEN {FIELDS} IS NULL THEN {RESCUED} ELSE nullif(to_json({rest}), '{{}}') END")
    value = lambda c: (left if c == RESCUED else F.coalesce(F.col(f"__fixed_{c}"), F.col(c)) if c in types
                       else F.col(f"`{c}`")).alias(c)
    return parsed.select(*map(value, df.columns))
