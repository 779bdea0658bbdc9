"""Find passages that repeat with a period inside a document, and collapse them to one period.

A run is a stretch of words in which words ``period`` apart are equal, for the smallest
such period, that repeats at least ``REPEATS`` times and cannot be made longer. In a run
of period q, equal words face each other at distance q over three periods or more. That
guaranteed overlap holds a whole k-gram for some power of two k between q and 2q (four at
least). So the k-grams of every such size are indexed, each occurrence is paired with the
next one in the same document, and the pairs are extended in both directions. For every
distance, a table keeps how far its last stretch reached: pairs inside it are not extended
again. A k-gram of twice the size repeats only where both of its halves do, which leaves
hardly anything to index after the first size, except in repetitive texts.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text_arrays import slices

#: A run is at least this many periods long,
REPEATS = 4
#: and at least this many words.
LEAST_WORDS = 6
#: Size of the smallest k-grams; they serve all periods up to their own size.
FIRST_GRAM = 4

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def next_occurrences(grams: Iterable[tuple[int, Hashable]]) -> tuple[list[tuple[int, int]], dict[int, int]]:
    """``(place, distance to the next equal gram)`` of repeated grams, and a number for each of their places.

    Equal grams get equal numbers. ``grams`` come in ascending order of their places.
    """
    last: dict[Hashable, int] = {}
    pairs: list[tuple[int, int]] = []
    number: dict[int, int] = {}
    for place, gram in grams:
        before = last.get(gram)
        if before is not None:
            pairs.append((before, place - before))
            number[place] = number.setdefault(before, before)
        last[gram] = place
    return pairs, number


def find_runs(words: Sequence[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and then period."""
    found = []
    size = FIRST_GRAM
    grams = list(zip(*(words[k:] for k in range(size))))
    if len(set(grams)) == len(grams):
        return found
    pairs, number = next_occurrences(enumerate(grams))
    while pairs:
        reached: dict[int, int] = {}
        for place, period in pairs:
            served = period <= size and (period > size // 2 or size == FIRST_GRAM)
            if not served or place < reached.get(period, 0):
                continue
            start, stop = place, place + size
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            reached[period] = stop
            length = stop - start + period
            if length >= max(LEAST_WORDS, REPEATS * period):
                found.append((start, length, period))
        halves = [(i, (number[i], number[i + size])) for i in sorted(number) if i + size in number]
        pairs, number = next_occurrences(halves)
        size *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    """The words, one space apart, without those that only repeat the first period of a run."""
    repeated = bytearray(len(words))
    for start, length, period in runs:
        repeated[start + period:start + length] = b"\1" * (length - period)
    return " ".join(w for w, r in zip(words, repeated) if not r) if runs else " ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``, the text without the repetitions.

    Words are parted by blanks and numbered from 0. Null, empty and blank texts have no
    runs and an empty ``collapsed``. Repeated rows are treated alike; columns that have
    one of the two names are replaced, all others stay.
    """
    rest = documents.drop("runs", "collapsed")
    schema = rest.withColumn("runs", F.array().cast(RUNS)).withColumn("collapsed", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in slices(batches):
            found, texts = [], []
            for text in rows.column("text"):
                words = WORD.findall(text.as_py() or "")
                runs = find_runs(words)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(collapse(words, runs))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, _RUNS), pa.array(texts, pa.string())],
                                             names=[*rows.schema.names, "runs", "collapsed"])

    return rest.mapInArrow(run, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))).alias("longest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("longest.before"), F.col("longest.length"), -F.col("longest.shorter")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest,
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
