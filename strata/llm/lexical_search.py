"""Rank all documents for every query by the terms they share.

One pass over the documents keeps, for each, its number of terms and how often it uses
the queries' terms. From these counts follow the corpus-wide weights. A second pass goes
through the counts block by block and inverts each block into a list of documents per
term. A query's short lists are summed into accumulators first. These then stand beside
the long lists as one more list, with the greatest sum as its bound. Lists whose bounds
together cannot reach the query's lowest ranked score so far are never walked: they are
only looked up for documents of the other lists that can still reach it. Every task
returns its own best documents, from which the overall ranking is taken.

Scores are whole numbers, so that they do not depend on the order of additions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stages import stored
from strata.llm.text_arrays import slices
from strata.session import new_workspace, read_table

TOP = 50
#: Bytes of query texts ranked at once; more queries are ranked in several such blocks.
BLOCK_BYTES = 8 << 20
#: A list is short when it holds at most this share of a block's documents.
SHORT_LIST = 1 / 32
#: Letters and digits of ASCII and everything beyond it, as bytes of UTF-8.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

COUNTS = "doc_id long, n_terms long, terms array<int>, uses array<int>"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, A-Z lower-cased."""
    return TERM.findall((text or b"").lower())


def term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """How often each document uses the numbered terms, and how many terms it has in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in slices(batches):
            totals, terms, uses = [], [], []
            for text in rows.column("text").cast(pa.binary()):
                found = terms_of(text.as_py())
                used = Counter(map(numbers.get, found))
                used.pop(None, None)
                totals.append(len(found))
                terms.append(list(used))
                uses.append(list(used.values()))
            yield pa.record_batch([rows.column("doc_id"), pa.array(totals, pa.int64()),
                                   pa.array(terms, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.int32()))],
                                  names=["doc_id", "n_terms", "terms", "uses"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COUNTS)


class Ranking:
    """The best documents of one query so far."""

    def __init__(self, size: int):
        self.size = size
        self.scores = np.zeros(0, np.int64)
        self.docs = np.zeros(0, np.int64)
        self.lowest = 1                      #: score that a further document must reach

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.lowest
        scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[good])
        best = np.lexsort((docs, -scores))[:self.size]
        self.scores, self.docs = scores[best], docs[best]
        if len(best) == self.size:
            self.lowest = max(1, int(self.scores[-1]))


def rank_block(ranking: Ranking, lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray) -> None:
    """Add a block's documents to a query's ranking.

    Each list has the places of its term's documents in the block, ascending, and what
    the term adds to their scores.
    """
    sums = np.zeros(len(doc_ids), np.int64)
    long_lists = []
    for docs, parts in lists:
        if len(docs) > SHORT_LIST * len(doc_ids):
            long_lists.append((docs, parts))
        else:
            sums[docs] += parts
    summed = np.flatnonzero(sums)
    lists = sorted([(summed, sums[summed]), *long_lists], key=lambda x: x[1].max(initial=0))
    reach = np.cumsum([parts.max(initial=0) for _, parts in lists])     # of each list with all lower ones
    looked_up = int(np.searchsorted(reach, ranking.lowest))             # these alone stay below the lowest score
    scores = np.zeros(len(doc_ids), np.int64)
    for docs, parts in lists[looked_up:]:
        scores[docs] += parts
    docs = np.flatnonzero(scores)
    for k in range(looked_up - 1, -1, -1):
        docs = docs[scores[docs] + reach[k] >= ranking.lowest]
        if not len(docs):
            return
        places, parts = lists[k]
        at = np.minimum(np.searchsorted(places, docs), len(places) - 1)
        held = places[at] == docs if len(places) else np.zeros(len(docs), bool)
        scores[docs[held]] += parts[at[held]]
    ranking.add(scores[docs], doc_ids[docs])


def best_documents(counts: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int,
                   top: int) -> DataFrame:
    """``(query, doc_id, score)``: the ``top`` documents of every query in every task's part of ``counts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(top) for _ in queries]
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_ids, length = (batch.column(c).to_numpy() for c in ("doc_id", "n_terms"))
            terms, uses = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "uses"))
            doc = np.repeat(np.arange(len(doc_ids)), batch.column("terms").value_lengths().to_numpy())
            share = 50 + 50 * length * n_docs // n_terms
            parts = weights[terms] * (1_000_000_000 * uses // (1000 * uses + 20 * share[doc]))
            order = np.argsort(terms, kind="stable")
            doc, parts = doc[order], parts[order]
            first = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            for ranking, query in zip(rankings, queries):
                lists = [(doc[first[t]:first[t + 1]], parts[first[t]:first[t + 1]])
                         for t in query if first[t] < first[t + 1]]
                rank_block(ranking, lists, doc_ids)
        for number, r in enumerate(rankings):
            if len(r.docs):
                yield pa.record_batch({"query": np.full(len(r.docs), number, np.int32), "doc_id": r.docs,
                                       "score": r.scores})

    return counts.where("doc_id is not null and size(terms) > 0").mapInArrow(
        run, "query int, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, *, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of every item with a score above 0.

    Equal scores are ranked by ascending ``doc_id``. Rows of ``items`` with the same id, a
    null one included, are one query with the terms of all their texts; a term counts once.
    Null and empty texts have no terms: such items find nothing, such documents are not
    found. A document without an id counts in the weights but is not ranked; repeated rows
    of ``documents`` are ranked each. Other columns are ignored.
    """
    spark = documents.sparkSession
    workspace = new_workspace(spark, "search")
    size = items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    ranked = [_search_block(documents, items.where(block == b).select("item_id", F.col("text").cast("binary")),
                            f"{workspace}/{b}", top) for b in range(blocks)]
    return reduce(DataFrame.union, ranked)


def _search_block(documents: DataFrame, items: DataFrame, workspace: str, top: int) -> DataFrame:
    spark = documents.sparkSession
    texts: dict = {}
    for item_id, text in items.collect():                # at most a block of query texts
        texts.setdefault(item_id, set()).update(terms_of(None if text is None else bytes(text)))
    numbers = {term: k for k, term in enumerate(sorted(set().union(*texts.values())))}
    counts = stored(term_counts(documents, numbers), workspace, "counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    held = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1)))
                        for t in range(len(numbers))], np.int64)
    queries = [np.array(sorted(numbers[t] for t in terms), np.int64) for terms in texts.values()]
    found = best_documents(counts, queries, weights, n_docs, n_terms or 1, top)
    names = spark.createDataFrame(list(enumerate(texts)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to every benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
