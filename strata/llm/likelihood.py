"""Score documents by a language model over the pieces of an existing vocabulary.

The vocabulary's own scores give each piece a first probability; two rounds of
expectation-maximisation fit them to the words of the training documents. A
document's probability is that of its words and one end, each word summed over
all its segmentations (``lattice``). A word seen in training is also a piece of
its own, with its discounted share of all tokens; what the discount sets free
weights the segmentations into vocabulary pieces.

What depends on a word alone is computed once per distinct word of the corpus. To
bring it back, texts are cut into slices that fit in memory; each slice lists its
distinct words by falling frequency, and its documents refer to that list in numbers
of one to four bytes. Only these lists are shuffled and joined with the corpus-wide word table, never every word of every
document, and no task needs the whole table.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_codes
from strata.llm.lattice import Lattice
from strata.llm.line_quality import held_out
from strata.llm.stages import stored
from strata.llm.text_arrays import LOWER, slices, string_buffer, words
from strata.session import new_workspace, read_table

#: Text of a slice in bytes; a longer document is a slice of its own.
SLICE_BYTES = 8 << 20
ROUNDS = 2
#: Weight of the vocabulary's own scores, in pieces, against what training documents show.
PRIOR_PIECES = 10_000.0
#: Share of the first probabilities given to single bytes, so that any text can be spelled.
BYTE_SHARE = 0.01

SLICES = ("slice long, docs binary, doc_words binary, code_lengths binary, codes binary, "
          "code int, word string, uses long")


def vocabulary(path: str, ranked: bool = True) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a sentencepiece model and their first log probabilities.

    Scores of a unigram model are log probabilities. With ``ranked`` the scores
    are the negative ranks that merge-based models have; a piece of rank r then
    weighs 1 / (r + 1). All single bytes are added.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weights = {bytes([b]): BYTE_SHARE / 256 for b in range(256)}
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in usable])
    first = 1 / (1 - scores) if ranked else np.exp(scores)
    for i, w in zip(usable, first / first.sum() * (1 - BYTE_SHARE), strict=True):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if b" " not in piece[1:]:  # a word has one blank, at its start
            weights[piece] = weights.get(piece, 0.0) + w
    logs = np.log(np.array(list(weights.values())))
    return list(weights), logs


def word_slices(documents: DataFrame) -> DataFrame:
    """Slices of ``documents(doc_id, text, learn)``: one row of packed documents, then one per distinct word."""
    names = [c.split()[0] for c in SLICES.split(", ")]
    kinds = [pa.int64(), *[pa.binary()] * 4, pa.int32(), pa.string(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, data, offsets in slices(batches, slice_bytes=SLICE_BYTES):
            firsts, lengths, hashes, counts = [], [], [], []
            step = max(1, batch.num_rows // 4)  # the arrays for a quarter of the texts at a time
            for at in range(0, batch.num_rows, step):
                part = offsets[at:at + step + 1]
                found = words(data[part[0]:part[-1]], part - part[0])
                firsts.append(found.starts + part[0])
                lengths.append(found.lengths)
                hashes.append(found.hashes)
                counts.append(np.diff(found.first))
            starts, sizes, counts = np.concatenate(firsts), np.concatenate(lengths), np.concatenate(counts)
            _, first, codes = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            order = np.argsort(-np.bincount(codes), kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            first, codes = first[order], rank[codes]
            learn = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False).astype(float), counts)
            uses = np.bincount(codes, learn, minlength=len(first)).astype(np.int64)
            begin, size = starts[first], sizes[first]
            ends = np.concatenate(([0], np.cumsum(size)))
            letters = LOWER[data[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]]
            spelled = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters))
            owners = pa.record_batch({"doc_id": batch.column("doc_id"), "learn": batch.column("learn")})
            packed = [number, owners.serialize().to_pybytes(), counts.astype("<u4").tobytes(),
                      *byte_codes.encode(codes), None, None, None]
            yield pa.record_batch([pa.array([v], k) for v, k in zip(packed, kinds, strict=True)], names=names)
            n = len(first)
            yield pa.record_batch([pa.array([number] * n, pa.int64()), *[pa.nulls(n, pa.binary())] * 4,
                                   pa.array(np.arange(n, dtype=np.int32)), spelled, pa.array(uses)], names=names)
            number += 1

    return documents.mapInArrow(cut, SLICES)


def fit(word_uses: DataFrame, pieces: list[bytes], logs: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Piece log probabilities after some rounds over the distinct training words of ``word_uses(word, uses)``.

    A word counts once however often it occurs: frequent words are pieces of their
    own, and the vocabulary has to spell the others. Tasks return expected uses by
    piece; their sums are as many as the vocabulary has pieces.
    """
    prior = np.exp(logs) * PRIOR_PIECES
    for _ in range(rounds):
        lattice = Lattice(pieces, logs)

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(lattice.pieces))
            for batch in batches:
                total += lattice.expected_uses(*string_buffer(batch.column("word")), np.ones(batch.num_rows))
            used = np.flatnonzero(total)
            yield pa.record_batch({"piece": pa.array(used.astype(np.int32)), "uses": pa.array(total[used])})

        uses = prior.copy()
        sums = (word_uses.where("uses > 0").select("word").mapInArrow(expect, "piece int, uses double")
                .groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow())
        uses[sums["piece"].to_numpy()] += sums["uses"].to_numpy()
        logs = np.log(uses / uses.sum())
    return logs


def document_scores(documents: DataFrame, pieces: list[bytes], logs: np.ndarray, *, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probabilities of ``documents(doc_id, text, learn)`` under the fitted model and a word model.

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score``.
    Rows with ``learn`` are what both models are fitted on. The word model
    (``base_score``) gives a token seen c times the share (c + 0.5) / (N + 0.5 (V + 1)).
    A null or empty text consists of its end.
    """
    workspace = new_workspace(documents.sparkSession, "likelihood")
    sliced = stored(word_slices(documents.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))),
                    workspace, "slices")
    lists = sliced.where("code is not null").select("slice", "code", "word", "uses")
    table = stored(lists.groupBy("word").agg(F.sum("uses").alias("uses")), workspace, "words")
    tokens, distinct, once, twice = table.where("uses > 0").agg(
        F.coalesce(F.sum("uses"), F.lit(0)), F.count("*"), F.count_if(F.col("uses") == 1),
        F.count_if(F.col("uses") == 2)).first()
    ends = documents.where("learn").count()
    discount = (once + 0.5) / (once + 2 * twice + 1)
    spelled = discount * distinct + 0.5
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    end_own = math.log10((ends + 0.5) / (tokens + 1))
    below = math.log10(tokens + 0.5 * (distinct + 1))
    end_base = math.log10(ends + 0.5) - below
    lattice = Lattice(pieces, fit(table, pieces, logs, rounds))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = lattice.word_logs(*string_buffer(batch.column("word"))) + math.log(spelled)
            uses = batch.column("uses").to_numpy()
            seen = np.log(np.where(uses > 0, uses - discount, 1e-300))
            own = (np.logaddexp(cut, seen) - math.log(tokens + 1)) / math.log(10)
            yield pa.record_batch({"word": batch.column("word"), "uses": batch.column("uses"), "own": pa.array(own)})

    weighed = table.mapInArrow(weigh, "word string, uses long, own double")
    values = (lists.select(F.col("slice").alias("of_slice"), "code", "word").join(weighed, "word")
              .select("of_slice", "code", "uses", "own"))

    def total(texts: pa.Table, values: pa.Table) -> pa.Table:
        size = values.num_rows
        uses, own = np.zeros(size), np.zeros(size)
        code = values.column("code").to_numpy()
        uses[code], own[code] = values.column("uses").to_numpy(), values.column("own").to_numpy()
        base = np.log10(uses + 0.5) - below
        out = []
        for row in texts.to_pylist():
            owners = pa.ipc.read_record_batch(pa.py_buffer(row["docs"]), pa.schema(
                {"doc_id": pa.int64(), "learn": pa.bool_()}))
            counts = np.frombuffer(row["doc_words"], "<u4").astype(np.int64)
            codes = byte_codes.decode(row["code_lengths"], row["codes"], int(counts.sum()))
            filled = np.flatnonzero(counts)
            at = (np.cumsum(counts) - counts)[filled]

            def sums(each: np.ndarray, start: float, filled=filled, at=at, codes=codes, n=len(counts)) -> np.ndarray:
                result = np.full(n, start)
                if len(at):
                    result[filled] += np.add.reduceat(each[codes], at)
                return result

            known = sums((uses > 0).astype(float), float(ends > 0)).astype(np.int64)
            out.append(pa.table({
                "doc_id": owners.column(0), "learn": owners.column(1), "n_tokens": pa.array(counts + 1),
                "n_known": pa.array(known), "train_tokens": pa.array(np.full(len(counts), tokens, np.int64)),
                "base_score": pa.array(sums(base, end_base)), "score": pa.array(sums(own, end_own))}))
        return pa.concat_tables(out)

    return (sliced.where("code is null").select("slice", "docs", "doc_words", "code_lengths", "codes").groupBy("slice")
            .cogroup(values.groupBy("of_slice")).applyInArrow(
                total, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, "
                       "base_score double, score double"))


def default_vocabulary() -> str:
    """The vocabulary with scores in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, from models that never see the held-out fifth."""
    out = held_out("doc_id", fold=1)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~out).alias("learn"))
    return document_scores(documents, *vocabulary(default_vocabulary())).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
