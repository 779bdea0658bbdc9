"""Stored tables: existence checks, catalog registration with comment and layer tag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.session import state_root

RUN_COLUMN = "ingest_run"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the folder of a table that has no files yet, so that readers find an empty table."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def finished_runs(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the runs whose partition below ``path`` was written to its end."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(hpath)]
    return sorted(int(n.partition("=")[2]) for n in names
                  if n.startswith(f"{RUN_COLUMN}=") and path_exists(spark, f"{path}/{n}/_SUCCESS"))


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":   # the folder holds no files yet
            return None
        raise


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Batch snapshot of a stored table, without the refresh bookkeeping column."""
    df = spark.read.parquet(path)
    return df.drop(RUN_COLUMN) if RUN_COLUMN in df.columns else df


def register_table(spark: SparkSession, namespace: str, name: str, path: str, *,
                   comment: str = "", properties: dict | None = None,
                   partition_cols: Sequence[str] = (), schema: StructType | None = None,
                   partitions: Sequence[dict[str, int]] | None = None) -> str:
    """Name a stored Parquet folder in the session catalog, with its comment and tags.

    The table is external: dropping the name never removes the data. With a
    declared ``schema`` (partition columns included) the folder may be empty. The table
    has all partitions found in the folder, or the given ``partitions`` only.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{_q(state_root(spark))}/catalog/{namespace}.db'")
    full = f"`{namespace}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    props = ", ".join(f"'{k}' = '{_q(str(v))}'" for k, v in (properties or {}).items())
    columns = partitioned = ""
    if schema is not None:
        ensure_folder(spark, path)
        columns = " (" + ", ".join(f"{_name(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ")"
        if partition_cols:
            partitioned = f" PARTITIONED BY ({', '.join(_name(c) for c in partition_cols)})"
    spark.sql(f"CREATE TABLE {full}{columns} USING parquet{partitioned} LOCATION '{_q(path)}'"
              + (f" COMMENT '{_q(comment)}'" if comment else "")
              + (f" TBLPROPERTIES ({props})" if props else ""))
    if partitions:
        named = (", ".join(f"{_name(c)} = {v}" for c, v in p.items()) for p in partitions)
        spark.sql(f"ALTER TABLE {full} ADD " + " ".join(f"PARTITION ({p})" for p in named))
    elif partition_cols:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    return f"{namespace}.{name}"


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _q(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")
