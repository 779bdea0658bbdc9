"""Review quarantined rows: repair, release to the silver table, or hold.

A review is stored before anything moves: every quarantined row as repaired, with its
outcome. The silver and quarantine tables are then brought in line with it, each write
into a partition that belongs to this review alone or is emptied by it. A review that
was interrupted is carried out again from its stored rows before a new one starts, so no
row is released twice and none is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.config import TableSpec
from strata.operators.quality import DROPPED, KEPT, QUARANTINED, outcome
from strata.operators.repair import repair_rescued
from strata.plans.layers import LayerJob, quarantine_name
from strata.streaming.refresh import cluster_for_partitions, store_run
from strata.streaming.tables import RUN_COLUMN, ensure_folder, finished_runs, path_exists

HELD, RELEASED = "held", "released"
OUTCOME, FROM_RUN = "outcome", "quarantine_run"


class QuarantineReview:
    """Reviews of the quarantine table of one silver table.

    The job must keep quarantined rows out of its silver tables. Reviews run between
    refreshes, as the tables have one writer at a time.
    """

    def __init__(self, job: LayerJob, spec: TableSpec, numbers: Sequence[str] = ()):
        """``numbers`` names the columns whose rescued text may be read as a number."""
        if not (job.write_quarantine and job.exclude_quarantined):
            raise ValueError("only rows that quarantine keeps out of a silver table can be released to it")
        self.job, self.spec, self.numbers = job, spec, numbers
        self.table = quarantine_name(spec)
        self.reviews = f"{job.path(self.table)}_reviews"

    def _carried_out(self, number: int) -> str:
        return f"{self.job.checkpoint(self.table)}/review-{number}"

    def _schema(self, *more: StructField) -> StructType:
        return StructType([*self.job.schema(self.spec.table_name).fields, *more])

    def review(self) -> DataFrame:
        """Review every quarantined row; returns them as repaired, with their ``outcome``."""
        spark = self.job.spark
        done = finished_runs(spark, self.reviews)
        if done and not path_exists(spark, self._carried_out(done[-1])):
            self.carry_out(done[-1])
        number = done[-1] + 1 if done else 1
        rows = spark.read.schema(self._schema(StructField(RUN_COLUMN, LongType()))).parquet(self.job.path(self.table))
        repaired = repair_rescued(rows, self.job.record_schema(self.spec), self.numbers)
        names = F.create_map(*[F.lit(x) for x in (QUARANTINED, HELD, KEPT, RELEASED, DROPPED, DROPPED)])
        judged = repaired.withColumn(OUTCOME, names[outcome(self.spec.rules)]).withColumnRenamed(RUN_COLUMN, FROM_RUN)
        store_run(judged, self.reviews, number)
        self.carry_out(number)
        return self.stored(number)

    def stored(self, number: int) -> DataFrame:
        schema = self._schema(StructField(FROM_RUN, LongType()), StructField(OUTCOME, StringType()))
        return self.job.spark.read.schema(schema).parquet(f"{self.reviews}/{RUN_COLUMN}={number}")

    def carry_out(self, number: int) -> None:
        """Bring the tables in line with a stored review; doing it again changes nothing."""
        found = self.stored(number)
        of = lambda kind: found.where(F.col(OUTCOME) == kind).drop(OUTCOME, FROM_RUN)
        released = cluster_for_partitions(of(RELEASED), self.spec.partition_cols)
        store_run(released, self.job.path(self.spec.table_name), -number, self.spec.partition_cols)
        # Held rows are stored anew before their old partitions are emptied: at no time are they gone.
        store_run(of(HELD), self.job.path(self.table), -number)
        for (run,) in found.select(FROM_RUN).distinct().collect():
            store_run(of(HELD).limit(0), self.job.path(self.table), run)
        self.job.register(self.spec)
        ensure_folder(self.job.spark, self._carried_out(number))
