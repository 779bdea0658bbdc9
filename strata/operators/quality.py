"""Named data-quality rules: drop, quarantine, violation counts and validation.

A drop rule describes a good row: a row is kept only when every drop predicate
is TRUE (NULL counts as a violation). A quarantine rule describes a bad row: a
row is set aside when the predicate is TRUE (NULL is not a match). The two are
independent; with both on, quarantine is checked first, so each row has exactly
one outcome: quarantined, kept or dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.config import Rule

KEPT, QUARANTINED, DROPPED = "kept", "quarantined", "dropped"


def all_true(predicates: Sequence[str]) -> Column:
    """Conjunction of predicates that is TRUE only when each one is TRUE."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & F.coalesce(F.expr(p), F.lit(False))
    return cond


def any_true(predicates: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in predicates:
        cond = cond | F.coalesce(F.expr(p), F.lit(False))
    return cond


def apply_drop_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows for which every enabled drop rule is TRUE.

    The predicates are applied as a bare conjunction so the filter can reach a
    Parquet scan; a NULL conjunct makes the WHERE clause drop the row, which is
    the intended semantics.
    """
    preds = [r.predicate for r in rules if r.enabled and r.action == "drop"]
    if not preds:
        return df
    return df.where(" AND ".join(f"({p})" for p in preds))


def quarantine_match(rules: Sequence[Rule]) -> Column:
    preds = [r.predicate for r in rules if r.enabled and r.action == "quarantine"]
    return any_true(preds)


def outcome(rules: Sequence[Rule], quarantine: bool = True) -> Column:
    """The single outcome of a row: 'quarantined', 'kept' or 'dropped'."""
    drops = [r.predicate for r in rules if r.enabled and r.action == "drop"]
    kept = F.when(all_true(drops), F.lit(KEPT)).otherwise(F.lit(DROPPED))
    if not quarantine:
        return kept
    return F.when(quarantine_match(rules), F.lit(QUARANTINED)).otherwise(kept)


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per enabled rule with the number of rows that violate it, and of all rows.

    A drop rule is violated where its predicate is not TRUE; a quarantine rule
    counts the rows it matches. All rules are counted in one aggregation pass
    (partial aggregation on every task, then a single-row merge).
    """
    enabled = [r for r in rules if r.enabled]
    if not enabled:
        return df.sparkSession.createDataFrame(
            [], "rule_id INT, target_table STRING, rule_name STRING, action STRING, rows BIGINT, input_rows BIGINT")
    aggs = [F.count(F.lit(1)).alias("input_rows")]
    for r in enabled:
        hit = F.coalesce(F.expr(r.predicate), F.lit(False))
        cond = ~hit if r.action == "drop" else hit
        aggs.append(F.count_if(cond).alias(f"r{r.rule_id}"))
    counts = df.agg(*aggs)
    stack = ", ".join(f"{r.rule_id}, '{_q(r.target_table)}', '{_q(r.rule_name)}', '{_q(r.action)}', r{r.rule_id}"
                      for r in enabled)
    return counts.selectExpr(
        f"stack({len(enabled)}, {stack}) AS (rule_id, target_table, rule_name, action, rows)", "input_rows"
    ).select(F.col("rule_id").cast("int"), "target_table", "rule_name", "action",
             F.col("rows").cast("bigint"), "input_rows")


def _q(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


@contextmanager
def _expected_analysis_errors() -> Iterator[None]:
    """Keep PySpark from logging the analysis errors that validation provokes on purpose."""
    from pyspark.logger import PySparkLogger
    loggers = [PySparkLogger.getLogger(n) for n in ("SQLQueryContextLogger", "DataFrameQueryContextLogger")]
    before = [lg.disabled for lg in loggers]
    for lg in loggers:
        lg.disabled = True
    try:
        yield
    finally:
        for lg, was in zip(loggers, before):
            lg.disabled = was


def validate_rule(rule: Rule, schema: StructType | None, spark) -> str | None:
    """Why ``rule`` cannot be evaluated against ``schema``, or None when it can.

    The predicate is resolved by Spark's own analyzer against an empty relation
    with the target's columns, so parsing, column names (case-insensitive) and
    the boolean result type are all checked exactly as a run would check them.
    """
    if schema is None:
        return f"target table {rule.target_table!r} is not a configured table"
    probe = spark.createDataFrame([], schema)
    try:
        with _expected_analysis_errors():
            resolved = probe.select(F.expr(rule.predicate).alias("p"))
            dtype = resolved.schema["p"].dataType.simpleString()
            if dtype in ("boolean", "void"):
                probe.where(F.expr(rule.predicate)).schema  # a filter takes no aggregates or windows
    except Exception as exc:  # analysis and parse errors carry Spark's message
        return f"{type(exc).__name__}: {str(exc).splitlines()[0][:300]}"
    if dtype not in ("boolean", "void"):
        return f"predicate has type {dtype}, not boolean"
    return None


def check_rules(rules: Sequence[Rule], schemas: dict[str, StructType], spark) -> list[tuple[Rule, str | None]]:
    """Validate every rule; the result pairs each rule with its problem (None if valid)."""
    lowered = {k.lower(): v for k, v in schemas.items()}
    return [(r, validate_rule(r, lowered.get(r.target_table.lower()), spark)) for r in rules]


class InvalidRuleError(ValueError):
    pass


def require_valid(rules: Sequence[Rule], schemas: dict[str, StructType], spark) -> None:
    """Fail before a run when an enabled rule cannot be evaluated, naming it."""
    bad = [(r, p) for r, p in check_rules([r for r in rules if r.enabled], schemas, spark) if p]
    if bad:
        names = "; ".join(f"{r.target_table}.{r.rule_name} (rule {r.rule_id}): {p}" for r, p in bad)
        raise InvalidRuleError(f"invalid enabled quality rules: {names}")
