"""Mix sources towards even weights and lay the mixture out in blocks.

A source with share p of all tokens gets a weight proportional to p to the power
of an exponent between 0 (all sources equal) and 1 (as they come). The exponent
is bisected: as far down as it takes to reach a target entropy, but never so far
that a source repeats more often than allowed. The mixture is as long as it must
be for the source with the fewest repetitions to be read exactly once, so no
document is lost.

Every block then holds each source's share of tokens, in an order of its own.
Documents of a source are drawn in a seeded random order; where a document falls
in it is read off a small table of token sums by source and hash cell, so one
pass counts, one shuffle lays out, and a source of any size is spread over all
tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.stages import sized, stored
from strata.session import new_workspace, read_table

#: Share of the greatest possible entropy (all sources equal) that the weights aim at.
TARGET_EVENNESS = 0.95
#: Times that any document may be repeated relative to the least repeated one.
REPETITIONS = 2.0
BLOCK_TOKENS = 1_000_000
#: Parts into which the random order of a source is cut for summing tokens.
CELLS = 1024
SEED = 17
_HALVINGS_AT_ONCE = 5


def n_tokens(text: Column) -> Column:
    """Blank-separated words and one end token; a null text has the end token only."""
    return F.coalesce(F.size(F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")), F.lit(0)) + F.lit(1)


def entropy_exponent(shares: DataFrame, target: float) -> float:
    """The greatest exponent in [0, 1] at which the weights reach this entropy (in nats).

    Each aggregation over ``shares(share)`` answers several halvings at once, so
    the number of sources does not matter.
    """
    low, high = 0.0, 1.0
    points = 2**_HALVINGS_AT_ONCE
    for _ in range(4):
        tried = [low + (high - low) * i / points for i in range(points + 1)]
        logs = F.log("share")
        row = shares.agg(*[F.sum(F.exp(a * logs)).alias(f"z{i}") for i, a in enumerate(tried)],
                         *[F.sum(F.exp(a * logs) * a * logs).alias(f"m{i}") for i, a in enumerate(tried)]).first()
        reached = [i for i in range(points + 1)
                   if math.log(row[f"z{i}"]) - row[f"m{i}"] / row[f"z{i}"] >= target - 1e-12]
        best = max(reached, default=0)
        low, high = tried[best], tried[min(best + 1, points)]
    return low


def exponent(shares: DataFrame, evenness: float, repetitions: float) -> float:
    """The exponent that meets the evenness target within the repetition limit."""
    n, least, most = shares.agg(F.count("*"), F.min("share"), F.max("share")).first()
    if not n or least == most:
        return 1.0
    allowed = 1 - math.log(repetitions) / math.log(most / least)
    return min(1.0, max(entropy_exponent(shares, evenness * math.log(n)), allowed, 0.0))


def reading_order(seed: int = SEED) -> list[Column]:
    """Columns of a mixture by which its rows are read: block by block, shuffled within each."""
    return [F.col("mix_block"), F.xxhash64(F.lit(seed + 1), "doc_id", "mix_epoch")]


def mix(documents: DataFrame, *, source: str = "source", evenness: float = TARGET_EVENNESS,
        repetitions: float = REPETITIONS, block_tokens: int = BLOCK_TOKENS, seed: int = SEED) -> DataFrame:
    """The mixture in reading order: the documents' columns, ``mix_block`` and ``mix_epoch``.

    Documents of well supplied sources come once, those of small sources up to
    ``repetitions`` times, as far apart as possible; ``mix_epoch`` counts from 0.
    Rows without a source form a source of their own. Columns of these two names
    in the input are replaced. An empty table gives an empty one.
    """
    spark = documents.sparkSession
    workspace = new_workspace(spark, "mixing")
    columns = [c for c in documents.columns if c not in ("mix_block", "mix_epoch")]
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.octet_length("text")), F.lit(CELLS << 20))
    placed = documents.select(*columns, F.col(source).alias("_source"), place.alias("_place"),
                              F.floor(place / (1 << 20)).alias("_cell"))
    cells = stored(placed.groupBy("_source", "_cell").agg(F.sum(n_tokens(F.col("text"))).alias("tokens")),
                   workspace, "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    shares = cells.groupBy("_source").agg((F.sum("tokens") / F.lit(max(total, 1))).alias("share"))
    power = exponent(shares, evenness, repetitions)
    # Reading each source share**(power - 1) times, scaled so that the rarest reading is once.
    most = shares.agg(F.max("share")).first()[0] or 1.0
    times = F.pow(F.col("share") / F.lit(most), F.lit(power - 1))
    length = shares.agg(F.sum(F.col("share") * times)).first()[0] or 1.0
    blocks = max(1, round(length * total / block_tokens))
    before = F.sum("tokens").over(Window.partitionBy("_source").orderBy("_cell")) - F.col("tokens")
    plan = stored(
        cells.withColumn("before", before).join(shares.withColumnRenamed("_source", "_of"),
                                                F.col("_source").eqNullSafe(F.col("_of")))
        .select(F.col("_source").alias("_of"), F.col("_cell").alias("_in"), times.alias("_times"),
                (F.col("before") / (F.col("share") * total)).alias("_from"),
                (F.col("tokens") / (F.col("share") * total)).alias("_width")), workspace, "plan")
    joined = placed.join(sized(plan), F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_cell") == F.col("_in")))
    within = F.col("_from") + F.col("_width") * (F.pmod("_place", F.lit(1 << 20)) / (1 << 20))
    last = F.greatest(F.ceil(F.col("_times") - within - 1e-9) - 1, F.lit(0))
    read = joined.select(*columns, "_times", within.alias("_at"),
                         F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("mix_epoch"))
    block = F.least(F.floor((F.col("mix_epoch") + F.col("_at")) / F.col("_times") * blocks), F.lit(blocks - 1))
    order = reading_order(seed)
    return (read.select(*columns, block.cast("long").alias("mix_block"), "mix_epoch")
            .repartitionByRange(*order).sortWithinPartitions(*order))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mixed corpus reads in which block, how often, and from which source."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(documents).select("doc_id", "source", "mix_block", "mix_epoch")
