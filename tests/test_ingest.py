"""Raw ingest: the same table whatever the split of deliveries into refreshes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.entities import ORDERS
from strata.sources.landing import stream_lines
from strata.streaming.ingest import RawIngest
from tests.helpers import rows

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _lines():
    # Landed order lines made up for the test: re-deliveries after 5, 20, 30 and 50 hours,
    # lines without an id and one line that is not JSON.
    out = []
    for n, (rid, hours) in enumerate([(1, 0), (2, 0), (1, 5), (3, 10), (2, 30), (1, 20), (None, 1), (None, 40),
                                      (1, 50), (4, 60)]):
        body = '{"price":1.5}' if rid is None else f'{{"id":{rid},"order_id":"o{rid}","price":{n}.5}}'
        out.append((f"raw/orders/drop_{hours:03d}.json/part-0.json", n + 1, T0 + dt.timedelta(hours=hours), body))
    out.append(("raw/orders/drop_041.json/part-0.json", 1, T0 + dt.timedelta(hours=41), '{"id":9,'))
    return out


def _land(spark, folder, lines):
    (spark.createDataFrame(lines, "file_path STRING, line_no INT, landed_at TIMESTAMP, body STRING")
     .write.mode("append").parquet(folder))


@pytest.mark.parametrize("horizon", [None, 24 * 3600])
def test_two_refreshes_equal_one(spark, scratch, horizon):
    lines = _lines()
    single = RawIngest(spark, ORDERS.record_schema, f"{scratch}/one", f"{scratch}/ck_one",
                       dedup_horizon_seconds=horizon)
    _land(spark, f"{scratch}/land_one", lines)
    single.refresh(stream_lines(spark, f"{scratch}/land_one"))

    split = RawIngest(spark, ORDERS.record_schema, f"{scratch}/two", f"{scratch}/ck_two",
                      dedup_horizon_seconds=horizon)
    cut = T0 + dt.timedelta(hours=25)
    _land(spark, f"{scratch}/land_two", [x for x in lines if x[2] < cut])
    split.refresh(stream_lines(spark, f"{scratch}/land_two"))
    _land(spark, f"{scratch}/land_two", [x for x in lines if x[2] >= cut])
    split.refresh(stream_lines(spark, f"{scratch}/land_two"))
    split.refresh(stream_lines(spark, f"{scratch}/land_two"))

    assert rows(split.table()) == rows(single.table())
    ids = sorted((r.id is None, r.id or 0) for r in single.table().collect())
    if horizon is None:
        assert ids == [(False, 1), (False, 2), (False, 3), (False, 4), (True, 0)]
    else:
        # id 1: kept at 0h, dropped at 5h and 20h (each within a day of the previous), kept at 50h;
        # id 2: kept again at 30h; NULL id: kept at 1h and 40h; the unparsable line has a NULL id too.
        assert ids == [(False, 1), (False, 1), (False, 2), (False, 2), (False, 3), (False, 4),
                       (True, 0), (True, 0)]


def test_an_old_id_delivered_again_reads_only_the_runs_around_it(spark, scratch):
    ingest = RawIngest(spark, ORDERS.record_schema, f"{scratch}/raw", f"{scratch}/ck")

    def batch(ids):
        # Order lines made up for the test; a missing id stands for lines without one.
        return spark.createDataFrame([("f", n, T0, "{}" if i is None else f'{{"id":{i}}}') for n, i in enumerate(ids)],
                                     "file_path STRING, line_no INT, landed_at TIMESTAMP, body STRING")

    def runs_read(ids, run):
        stored, keys = spark.read.parquet(ingest.target), spark.createDataFrame([(i,) for i in ids], "id LONG")
        earlier = ingest._earlier_keys(stored, keys, run)
        files = [] if earlier is None else [f for (f,) in earlier.select(F.input_file_name()).distinct().collect()]
        return sorted({f.split("ingest_run=")[1].split("/")[0] for f in files})

    for run in range(4):
        ingest.process(batch([*range(run * 10, run * 10 + 10), *([None] if run == 1 else [])]), run)
    assert runs_read([40, 41], 4) == []
    assert runs_read([3, 40, 41], 4) == ["0"]
    assert runs_read([None, 25], 4) == ["1", "2"]
    ingest.process(batch([25, 25, 40, None, 3]), 4)
    ingest.process(batch([25, 40]), 5)
    assert rows(ingest.table().groupBy("id").count().where("count > 1")) == []
    assert ingest.table().count() == 42
