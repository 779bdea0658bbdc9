"""Session settings and the shared folder that holds job state.

Jobs keep their tables and streaming checkpoints under the folder that the
cluster names in ``spark.checkpoint.dir``. Every job run takes a fresh
sub-folder, so nothing written by another run is ever touched.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job needs for correct results whatever the caller's defaults are:
# calendar parts and timestamp text are defined in UTC.
REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that keep plans adaptive; safe to apply to any session.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**REQUIRED_SQL_CONF, **RECOMMENDED_SQL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings a job relies on to an existing session."""
    for key, value in {**REQUIRED_SQL_CONF, **RECOMMENDED_SQL_CONF}.items():
        spark.conf.set(key, value)
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a private folder is created and registered as the checkpoint folder. On a
    cluster the setting is required, since a machine-local folder would not be
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="strata-state-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the state root for one run of ``job``."""
    path = f"{state_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_source(tables_dir: str, name: str) -> str:
    """The path under which a file stream finds an input table, stored as one file or as a folder of files.

    Streams take a single file only through a pattern; this one matches the table and nothing else.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
