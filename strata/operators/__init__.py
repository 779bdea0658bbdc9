"""DataFrame -> DataFrame operators: quality rules, dedup, SCD, joins, audits."""
