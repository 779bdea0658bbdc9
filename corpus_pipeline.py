"""From raw documents to a packed training corpus, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps. ``run``
writes every stage's result to the shared folder and hands the stored table to
the next one, so a failed run can be taken up from the last stage written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, line_quality, mixing, near_duplicates, token_ids
from strata.llm.stages import stored
from strata.session import new_workspace, read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose lines the quality model finds good enough."""
    model = line_quality.train(docs, read_table(spark, tables_dir, "labels"))
    scored = line_quality.score(docs, model, column="line_quality")
    return scored.where(scored.line_quality >= line_quality.KEEP_SCORE).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, those of small sources more often, with its block in the mixture."""
    return mixing.mix(docs)


def packed_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the mixture in its reading order, in packed blocks; returns where each document stands."""
    return token_ids.write_and_check(docs, token_ids.default_tokenizer(), order=mixing.reading_order())


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed_sources),
    ("token-ID / binary output", packed_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    workspace = new_workspace(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, tables_dir), workspace, f"stage-{number}")
    return docs
