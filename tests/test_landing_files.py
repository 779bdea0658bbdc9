"""JSON landing files: split reading, line numbers and the account of every file. All lines are made up."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from strata.plans.layers import LandingSource, LayerJob
from strata.sources.landing import BLOCK, read_json_files, stream_json_files
from strata.streaming.ingest import SOURCE_FILE, RawIngest
from tests.helpers import rows
from tests.test_layers import specs


def write(path, text, landed):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    os.utime(path, (landed, landed))


def test_a_large_file_is_numbered_across_its_blocks(spark, scratch):
    lines = [f"line {k} " + "é\r" * (k % 90) for k in range(3000)]
    lines[7] = ""
    write(f"{scratch}/in/big.json", "\n".join(lines), 1_800_000_000)         # no newline at the end
    write(f"{scratch}/in/drop/small.json", "a\nb\n", 1_800_000_001)
    write(f"{scratch}/in/empty.json", "", 1_800_000_001)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_json_files(spark, f"{scratch}/in")
        got = {(os.path.basename(r.file_path), r.line_no): r.body for r in found.collect()}
        seen = []
        query = (stream_json_files(spark, f"{scratch}/in").writeStream.trigger(availableNow=True)
                 .option("checkpointLocation", f"{scratch}/ck")
                 .foreachBatch(lambda df, _: seen.append(df.rdd.getNumPartitions())).start())
        query.awaitTermination()
        ingest = RawIngest(spark, [("id", "BIGINT")], f"{scratch}/raw", f"{scratch}/ck_raw", ("_rescued_data",), track_files=True)
        ingest.refresh(stream_json_files(spark, f"{scratch}/in"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {("big.json", k): line for k, line in enumerate(lines, 1)} | {("small.json", 1): "a", ("small.json", 2): "b"}
    assert max(seen) > 3
    assert ingest.table().groupBy(SOURCE_FILE).count().count() == 2
    assert sorted(r["lines"] for r in spark.read.parquet(ingest.files).collect()) == [2, 3000]


def test_files_are_accounted_for_up_to_silver(spark, scratch):
    sources = {f"raw/{e}": LandingSource(f"{scratch}/land/{e}", format="json") for e in ("orders", "customers", "products")}
    for source in sources.values():
        os.makedirs(source.folder)
    product = lambda i, brand: f'{{"id":{i},"product_id":{i},"price":1.0,"brand":{brand}}}\n'
    write(f"{scratch}/land/products/d1/p.json", product(1, '"Acme"') + product(2, "null"), 1_800_000_000)
    write(f"{scratch}/land/products/d2/p.json", product(1, '"Late"'), 1_800_000_100)
    job = LayerJob(spark, specs(), f"{scratch}/job", sources, track_files=True, max_files_per_trigger=1)
    job.run()
    write(f"{scratch}/land/products/d3/p.json", product(3, '"New"'), 1_800_000_200)
    job = replace(job)
    job.run()
    name = lambda df: rows(df.selectExpr("regexp_extract(file_path, '/(d[0-9])/', 1) AS f", df.columns[-1]))
    assert name(job.landed_files("products_raw_view")) == [("d1", 2), ("d2", 1), ("d3", 1)]
    assert name(job.rows_per_file("products_raw_view")) == [("d1", 2), ("d3", 1)]
    assert name(job.rows_per_file("products_silver")) == [("d1", 1), ("d3", 1)]
    assert job.read("orders_silver").count() == 0 and job.read("gold_view").count() == 0


def test_a_micro_batch_reads_its_landed_lines_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def path(_):
        reads.add(1)
        return "drop.json"

    lines = spark.range(0, 20, 1, 1).select(
        path("id").alias("file_path"), F.lit(0).alias(BLOCK), F.lit("2026-03-01").cast("timestamp").alias("landed_at"),
        F.format_string('{"id":%d}', "id").alias("body"))
    ingest = RawIngest(spark, (("id", "BIGINT"),), f"{scratch}/raw", f"{scratch}/progress", track_files=True)
    ingest.process(lines, 0)
    assert reads.value == 20
    assert sorted(r.id for r in ingest.table().collect()) == list(range(20))
