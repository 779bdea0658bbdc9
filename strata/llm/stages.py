"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest list of ids that is sent to every executor; longer ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, workspace: str, name: str) -> DataFrame:
    """Write ``df`` into the job's shared workspace and read it back.

    Later steps then start from files that outlive any executor, and a
    nondeterministic or costly step runs once.
    """
    path = f"{workspace}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(keys: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table of plain columns for broadcast when it is measured to be small enough.

    A row counts as 8 bytes a column, the bytes of its strings and 24 of the hash table.
    """
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in keys.dtypes if kind == "string"]
    size = keys.agg(F.sum(sum(text, F.lit(8 * len(keys.columns) + 24)))).first()[0] or 0
    return F.broadcast(keys) if size <= limit else keys
