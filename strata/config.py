"""Layer configuration: table specifications and named quality rules.

Both come from small configuration tables (``layer_specs`` and
``quality_rules``) that are collected to the driver once per job: they hold a
few rows per configured table, never data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Rule:
    rule_id: int
    target_table: str
    action: str          # 'drop': keep rows where the predicate is TRUE; 'quarantine': set aside rows where it is TRUE
    rule_name: str
    predicate: str       # SQL boolean expression over the target's columns
    enabled: bool


@dataclass(frozen=True)
class TableSpec:
    table_name: str
    layer: str                          # 'raw', 'bronze', 'silver'
    source: str                         # landing folder (raw) or upstream table
    select_columns: tuple[str, ...] = ("*",)
    partition_cols: tuple[str, ...] = ()
    dedup_keys: tuple[str, ...] = ()
    comment: str = ""
    rules: tuple[Rule, ...] = field(default=())

    @property
    def drop_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.enabled and r.action == "drop"]

    @property
    def quarantine_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.enabled and r.action == "quarantine"]


LAYER_ORDER = ("raw", "bronze", "silver")


def load_rules(rules_df: DataFrame) -> list[Rule]:
    rows = rules_df.select("rule_id", "target_table", "action", "rule_name", "predicate",
                           "enabled").collect()
    return sorted((Rule(int(r.rule_id), r.target_table, r.action, r.rule_name, r.predicate,
                        bool(r.enabled)) for r in rows), key=lambda r: r.rule_id)


def load_specs(specs_df: DataFrame, rules: list[Rule] | None = None) -> list[TableSpec]:
    """Table specifications in layer order, each with the rules that target it.

    Table names are matched case-insensitively, as SQL identifiers are.
    """
    rules = rules or []
    specs = []
    for r in specs_df.collect():
        own = tuple(x for x in rules if x.target_table.lower() == r.table_name.lower())
        specs.append(TableSpec(r.table_name, r.layer, r.source, tuple(r.select_columns or ["*"]),
                               tuple(r.partition_cols or []), tuple(r.dedup_keys or []),
                               r.comment or "", own))
    return sorted(specs, key=lambda s: (LAYER_ORDER.index(s.layer), s.table_name))
