"""The configuration-driven layer job: landing -> raw -> bronze -> silver -> gold.

Tables, select lists, partitioning, dedup keys, comments and rules all come
from the configuration (``layer_specs`` and ``quality_rules``). Layers run in
order; within a layer each table is its own triggered, checkpointed streaming
query, so a re-run resumes from stored progress and processes only new input.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.config import LAYER_ORDER, Rule, TableSpec
from strata.entities import ENTITIES, Entity
from strata.functions.json_typing import spark_type
from strata.operators.audits import infer_fields
from strata.operators.joins import star_join
from strata.operators.quality import require_valid
from strata.sources.landing import read_json_files, read_lines, stream_json_files, stream_lines
from strata.streaming.ingest import SOURCE_FILE, RawIngest
from strata.streaming.refresh import output_schema, read_layer, refresh_layer, refresh_quarantine
from strata.streaming.schema_growth import GrowingSchema
from strata.streaming.tables import RUN_COLUMN, ensure_folder, path_exists, register_table

METRICS_SCHEMA = ("rule_id INT, target_table STRING, rule_name STRING, action STRING, rows BIGINT, "
                  f"input_rows BIGINT, refresh STRING, {RUN_COLUMN} BIGINT")


@dataclass(frozen=True)
class LandingSource:
    """Where an entity's records land.

    ``lines``: a folder of Parquet files whose rows are landed lines, optionally
    narrowed by a file glob. ``json``: a folder of JSON files, as producers drop them.
    """
    folder: str
    glob: str | None = None
    format: str = "lines"

    def __post_init__(self):
        if self.format not in ("lines", "json"):
            raise ValueError(f"unknown landing format {self.format!r}")

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format == "json":
            return read_json_files(spark, self.folder, self.glob)
        return read_lines(spark, self.folder, self.glob)

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        read = stream_json_files if self.format == "json" else stream_lines
        return read(spark, self.folder, self.glob, max_files_per_trigger)


def load_record_schema(spark: SparkSession, path: str) -> tuple[tuple[str, str], ...]:
    """A stored inferred schema as (field, SQL type) pairs, ``id`` first, then by name."""
    rows = spark.read.parquet(path).select("field", "data_type").collect()
    fields = sorted(((r.field, r.data_type) for r in rows), key=lambda f: (f[0] != "id", f[0]))
    return tuple(fields)


def entity_of_source(source: str) -> Entity:
    """The entity whose records land in a landing folder such as ``raw/orders``."""
    leaf = source.rstrip("/").rsplit("/", 1)[-1].lower()
    for e in ENTITIES:
        if leaf in (e.name, e.name.rstrip("s")):
            return e
    raise KeyError(f"no entity for landing folder {source!r}")


def restore_empty_partition_text(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Give back empty text that a partition value could not keep.

    An empty string partition value is stored as the default partition and
    reads back as NULL. When an enabled drop rule of the table guarantees the
    column is never NULL, such a NULL can only have been empty text.
    """
    never_null = {r.predicate.strip().lower() for r in spec.drop_rules}
    for c in spec.partition_cols:
        if df.schema[c].dataType.typeName() == "string" and f"{c.lower()} is not null" in never_null:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    return df


def quarantine_name(spec: TableSpec) -> str:
    """Name of the quarantine table beside a layer table.

    ``orders_silver`` -> ``orders_quarantine``; tables of other layers keep their
    whole name (``orders_bronze_quarantine``), so no two tables share one.
    """
    if spec.layer != "silver":
        return f"{spec.table_name}_quarantine"
    suffix = f"_{spec.layer}"
    base = spec.table_name[: -len(suffix)] if spec.table_name.endswith(suffix) else spec.table_name
    return f"{base}_quarantine"


@dataclass
class LayerJob:
    """Refreshes every configured table of the layers, in order, from its landing folders.

    ``specs`` come from the configuration (with their rules attached),
    ``workspace`` holds the tables and checkpoints, ``landing`` maps each raw
    table's source name to where its lines land.
    """
    spark: SparkSession
    specs: list[TableSpec]
    workspace: str
    landing: dict[str, LandingSource]
    namespace: str = "strata"
    write_quarantine: bool = False       # also write <entity>_quarantine tables
    exclude_quarantined: bool = False    # silver keeps only rows the quarantine rule does not match
    dedup_horizon_seconds: int | None = None
    infer_schemas: bool = False          # raw columns from the landed lines' inferred schema, stored once
    track_files: bool = False            # rows name the landed file they come from, from raw to silver
    grow_schemas: bool = False           # fields that producers add become columns, from raw to silver
    max_bytes_per_trigger: str | int | None = None   # bound on a micro-batch read from an upstream table
    max_files_per_trigger: int | None = None         # bound on a micro-batch read from a landing folder
    refresh_label: str | None = None     # marks the rule counts of the coming refreshes, e.g. with their date
    rules: Sequence[Rule] = ()           # all configured rules, also those that target no configured table
    parallel_tables: int = 4             # tables of one layer refreshed at the same time
    gold_name: str = "gold_view"

    def __post_init__(self):
        self._schemas: dict[str, StructType] = {}
        self._record_schemas: dict[str, tuple[tuple[str, str], ...]] = {}
        self._growing: dict[str, GrowingSchema] = {}
        for spec in self.specs:
            if spec.layer == "raw":
                self._record_schemas[spec.table_name] = self._record_schema(spec)
        self._resolve_schemas()
        if self.grow_schemas:
            # No new field may take the name of a column that another table of the job computes.
            reserved = {n for schema in self._schemas.values() for n in schema.fieldNames()}
            for name, declared in self._record_schemas.items():
                self._growing[name] = GrowingSchema(self.spark, declared, f"{self.checkpoint(name)}/added_fields",
                                                    reserved)
            self._resolve_schemas()

    def _resolve_schemas(self) -> None:
        """Derive every table's schema from the records' fields, layer by layer."""
        for spec in self.specs:
            if spec.layer == "raw":
                self._resolve_raw(spec.table_name)
            else:
                up = self._schemas[self._spec(spec.source).table_name]
                self._schemas[spec.table_name] = output_schema(self.spark, up, spec.select_columns)

    def _resolve_raw(self, name: str) -> None:
        if name in self._growing:
            self._record_schemas[name] = self._growing[name].fields()
        self._schemas[name] = StructType.fromDDL(", ".join(
            [*(f"`{n}` {spark_type(t)}" for n, t in self._record_schemas[name]), "_rescued_data STRING",
             *[f"{SOURCE_FILE} STRING"] * self.track_files]))

    def inferred_schema_path(self, raw_table: str) -> str:
        return f"{self.checkpoint(raw_table)}/inferred_schema"

    def _record_schema(self, spec: TableSpec) -> tuple[tuple[str, str], ...]:
        """The declared record schema, or the inferred one kept beside the ingest progress."""
        if not self.infer_schemas:
            return entity_of_source(spec.source).record_schema
        path = self.inferred_schema_path(spec.table_name)
        if not path_exists(self.spark, path) and spec.source in self.landing:
            src = self.landing[spec.source]
            infer_fields(src.read(self.spark)).write.mode("overwrite").parquet(path)
        return load_record_schema(self.spark, path)

    # -- names and places --------------------------------------------------------------
    def _spec(self, name: str) -> TableSpec:
        for s in self.specs:
            if s.table_name.lower() == name.lower():
                return s
        raise KeyError(f"no configured table named {name!r}")

    def path(self, name: str) -> str:
        return f"{self.workspace}/tables/{name.lower()}"

    def checkpoint(self, name: str) -> str:
        return f"{self.workspace}/checkpoints/{name.lower()}"

    def schema(self, name: str) -> StructType:
        return self._schemas[self._spec(name).table_name]

    def schemas(self) -> dict[str, StructType]:
        return dict(self._schemas)

    def record_schema(self, spec: TableSpec) -> tuple[tuple[str, str], ...]:
        """``(field, SQL type)`` of the landed records that a table's rows come from."""
        while spec.layer != "raw":
            spec = self._spec(spec.source)
        return self._record_schemas[spec.table_name]

    # -- running ------------------------------------------------------------------------
    def validate(self) -> None:
        """Fail when an enabled rule cannot be evaluated or targets no configured table, naming it."""
        rules = list(dict.fromkeys([*self.rules, *(r for s in self.specs for r in s.rules)]))
        require_valid(rules, self._schemas, self.spark)

    def run(self, layers: tuple[str, ...] = ("raw", "bronze", "silver"), gold: bool = True) -> None:
        """One triggered refresh of every configured table, layer by layer, then gold."""
        self.validate()
        self._refresh_in_layers([s for s in self.specs if s.layer in layers])
        if gold:
            self.refresh_gold()

    def _refresh_in_layers(self, specs: list[TableSpec]) -> None:
        """Refresh ``specs`` layer by layer; the tables of one layer run side by side.

        Each table is its own streaming query on its own driver thread, so small
        refreshes share the cluster instead of queueing. A layer starts only
        when every table of the previous layer has finished.
        """
        for layer in LAYER_ORDER:
            batch = [s for s in specs if s.layer == layer]
            if len(batch) <= 1 or self.parallel_tables <= 1:
                for spec in batch:
                    self.refresh_table(spec)
            else:
                with ThreadPoolExecutor(max_workers=min(self.parallel_tables, len(batch))) as pool:
                    for done in [pool.submit(self.refresh_table, spec) for spec in batch]:
                        done.result()
            if layer == "raw" and self._growing:
                self._resolve_schemas()      # the later layers carry the columns that raw tables have gained

    def refresh_with_upstream(self, names: list[str], gold: bool = False) -> None:
        """Refresh the named tables and every table they read from, in layer order."""
        self.validate()
        needed: set[str] = set()
        todo = [self._spec(n).table_name for n in names]
        while todo:
            n = todo.pop()
            if n in needed:
                continue
            needed.add(n)
            spec = self._spec(n)
            if spec.layer != "raw":
                todo.append(self._spec(spec.source).table_name)
        self._refresh_in_layers([s for s in self.specs if s.table_name in needed])
        if gold:
            self.refresh_gold()

    def refresh_table(self, spec: TableSpec) -> None:
        name = spec.table_name
        if spec.layer == "raw":
            ingest = RawIngest(self.spark, self._record_schemas[name], self.path(name),
                               self.checkpoint(name), spec.dedup_keys or ("id",), self.dedup_horizon_seconds,
                               self._growing.get(name), self.track_files)
            ingest.refresh(self.landing[spec.source].stream(self.spark, self.max_files_per_trigger), query_name=name)
            if name in self._growing:
                self._resolve_raw(name)
            self.register(spec)
            return
        up = self._spec(spec.source).table_name
        refresh_layer(self.spark, self.path(up), self._schemas[up], self.path(name), self.checkpoint(name),
                      spec.select_columns, spec.rules, spec.partition_cols,
                      quarantine=self.exclude_quarantined and bool(spec.quarantine_rules), query_name=name,
                      max_bytes_per_trigger=self.max_bytes_per_trigger,
                      metrics_path=f"{self.metrics_path()}/table={name}", refresh_label=self.refresh_label)
        if self.write_quarantine and spec.quarantine_rules:
            qname = quarantine_name(spec)
            refresh_quarantine(self.spark, self.path(up), self._schemas[up], self.path(qname),
                               self.checkpoint(qname), spec.select_columns, spec.rules, query_name=qname,
                               max_bytes_per_trigger=self.max_bytes_per_trigger)
        self.register(spec)

    def register(self, spec: TableSpec) -> None:
        """Name a stored table, and its quarantine table if there is one, in the catalog."""
        name = spec.table_name
        self._register(name, spec, spec.comment, spec.layer, () if spec.layer == "raw" else spec.partition_cols)
        if self.write_quarantine and spec.quarantine_rules:
            self._register(quarantine_name(spec), spec,
                           f"Rows of {spec.source} set aside by the quarantine rule of {name}", "quarantine")

    def _register(self, name: str, spec: TableSpec, comment: str, quality: str,
                  partition_cols: Sequence[str] = ()) -> None:
        """Name a refreshed table in the catalog; one without rows so far becomes an empty table."""
        schema = StructType([*self._schemas[spec.table_name].fields, StructField(RUN_COLUMN, LongType())])
        register_table(self.spark, self.namespace, name, self.path(name), comment=comment,
                       properties={"quality": quality}, partition_cols=(RUN_COLUMN, *partition_cols), schema=schema)

    def metrics_path(self) -> str:
        return f"{self.workspace}/tables/quality_metrics"

    def batch_metrics(self) -> DataFrame:
        """Violation counts per rule and micro-batch (``ingest_run``), with the label of its refresh."""
        ensure_folder(self.spark, self.metrics_path())
        return (self.spark.read.schema(METRICS_SCHEMA).parquet(self.metrics_path())
                .withColumnRenamed("target_table", "table_name"))

    def quality_metrics(self) -> DataFrame:
        """Violation counts per rule, accumulated over every refresh so far."""
        return (self.batch_metrics().groupBy("rule_id", "table_name", "rule_name", "action")
                .agg(F.sum("rows").alias("rows")))

    def refresh_gold(self) -> None:
        """Recompute the gold view from silver snapshots and overwrite it."""
        names = ("orders_silver", "customers_silver", "products_silver")
        configured = {s.table_name.lower() for s in self.specs}
        if not all(n in configured for n in names):
            return
        o, c, p = (self.read(n) for n in names)
        (star_join(o, c, p).write.mode("overwrite").parquet(self.path(self.gold_name)))
        register_table(self.spark, self.namespace, self.gold_name, self.path(self.gold_name),
                       comment="Completed orders with customer name and brand", properties={"quality": "gold"})

    # -- landed files -------------------------------------------------------------------
    def landed_files(self, raw_table: str) -> DataFrame:
        """``(file_path, landed_at, lines)`` of every file that a raw table has taken in."""
        path = f"{self.checkpoint(raw_table)}/files"
        ensure_folder(self.spark, path)
        return self.spark.read.schema("file_path STRING, landed_at TIMESTAMP, lines BIGINT").parquet(path).drop(RUN_COLUMN)

    def rows_per_file(self, name: str) -> DataFrame:
        """``(file_path, rows)``: how many rows of a table come from each landed file."""
        return self.read(name).groupBy(F.col(SOURCE_FILE).alias("file_path")).agg(F.count("*").alias("rows"))

    # -- reading ------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """Batch snapshot of a refreshed table (configured, quarantine or gold)."""
        try:
            spec = self._spec(name)
        except KeyError:
            if name == self.gold_name:
                return self.spark.read.parquet(self.path(name))
            for s in self.specs:
                if quarantine_name(s) == name and s.quarantine_rules:
                    return read_layer(self.spark, self.path(name), self._schemas[s.table_name])
            raise
        df = read_layer(self.spark, self.path(spec.table_name), self._schemas[spec.table_name])
        return restore_empty_partition_text(df, spec)
