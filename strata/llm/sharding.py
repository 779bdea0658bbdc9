"""Shuffle a corpus of any size into shards in two passes.

The first pass scatters the documents over buckets that fit in memory, by a
seeded hash of their id. The second gives every bucket a random order of its own
(Spark's ``shuffle`` of an array is a Fisher-Yates shuffle) and writes it. Bucket
after bucket, the documents are dealt to the shards in turn, so the shards' row
counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.stages import sized, stored
from strata.session import new_workspace, read_table

SHARDS = 8
SEED = 23
#: Text bytes that a bucket is meant to hold; a task sorts and shuffles one bucket at a time.
BUCKET_BYTES = 16 << 20


def record_size(text):
    """UTF-8 bytes of a text and one for its end; a null text is empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("long")


def shuffled(documents: DataFrame, *, shards: int = SHARDS, seed: int = SEED,
             bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All columns of ``documents`` with ``shard`` and ``slot`` (gapless from 0 in each shard).

    Every row is kept, also repeated ones and rows with nulls. Columns named
    ``shard`` or ``slot`` in the input are replaced. The order within a bucket
    comes from the seed, and also changes with the session's number of shuffle partitions.
    """
    workspace = new_workspace(documents.sparkSession, "sharding")
    columns = [c for c in documents.columns if c not in ("shard", "slot")]
    total = documents.agg(F.sum(record_size("text"))).first()[0] or 0
    buckets = -(-total // bucket_bytes) or 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)).alias("_bucket")
    sizes = documents.select(bucket).groupBy("_bucket").agg(F.count("*").alias("_rows"))
    before = (F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")).alias("_before")
    offsets = stored(sizes.select("_bucket", before), workspace, "offsets")
    record = F.struct(F.col("doc_id").alias("_key"), F.struct(*columns).alias("_record"))
    ordered = (documents.select(bucket, record.alias("_row")).groupBy("_bucket")
               .agg(F.shuffle(F.array_sort(F.collect_list("_row")), F.lit(seed)).alias("_rows")))
    place = F.col("_before") + F.col("_place")
    return (ordered.join(sized(offsets), "_bucket")
            .select("_before", F.posexplode("_rows").alias("_place", "_row"))
            .select("_row._record.*", (place % shards).cast("int").alias("shard"),
                    F.floor(place / shards).cast("long").alias("slot")))


def write_shards(documents: DataFrame, path: str, **options) -> DataFrame:
    """Write the shuffled documents below ``path``, one folder a shard, and read them back."""
    out = shuffled(documents, **options)
    out.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(out.schema).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a written, shuffled corpus of eight shards."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    shards = write_shards(documents, new_workspace(spark, "sharding") + "/shards")
    return shards.select(
        "doc_id", record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
