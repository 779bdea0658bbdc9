"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad. A line is described by shares of
its characters and words (capitals, symbols, separators, repeated words, ...)
together with those of the lines before and after it; neighbouring labels are
tied by learned transition weights. Forward-backward gives each line's
probability of being good, and a document's quality is their mean, weighted by
line length.

Training labels mark whole documents, so every line of a training document
carries its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text_arrays import slices, words
from strata.session import read_table

#: Labelled documents the model is fitted on, chosen by the hash of their id.
TRAINING_DOCUMENTS = 8_000
#: Training documents with more lines than this are left out of the fit (never out of scoring).
TRAINING_LINES = 2_000
#: A document is kept when its quality reaches this.
KEEP_SCORE = 0.3

_CLASSES = ("lower", "upper", "digit", "blank", "stop", "bang", "bar", "symbol", "high")
_CLASS_OF = np.full(256, _CLASSES.index("symbol"), np.uint8)
for _name, _bytes in {
    "lower": range(ord("a"), ord("z") + 1), "upper": range(ord("A"), ord("Z") + 1),
    "digit": range(ord("0"), ord("9") + 1), "blank": b" \t\n\v\f\r", "stop": b".,;:?'\"()-",
    "bang": b"!", "bar": b"|", "high": range(0x80, 0x100),
}.items():
    _CLASS_OF[list(_bytes)] = _CLASSES.index(_name)

LINE_FEATURES = len(_CLASSES) + 8
#: A line's own features, those of the line before and of the line after, and a constant.
FEATURES = 3 * LINE_FEATURES + 1


@dataclass
class LineCrf:
    """Weights of the label "good" against "bad"."""

    weights: np.ndarray  #: FEATURES
    transitions: np.ndarray  #: [from][to] over (bad, good)


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and the boundaries of the texts among them.

    Lines end at a newline; an empty text is one empty line.
    """
    breaks = np.flatnonzero(data == 0x0A) + 1
    texts = np.searchsorted(breaks, offsets[:-1], side="right")
    # A newline that ends one text must not open a line of the next one twice.
    owner = np.searchsorted(offsets, breaks - 1, side="right") - 1
    inner = breaks < offsets[owner + 1]
    breaks, owner = breaks[inner], owner[inner]
    starts = np.concatenate((offsets[:-1], breaks))
    texts = np.concatenate((np.arange(len(offsets) - 1), owner))
    order = np.lexsort((starts, texts))
    starts, texts = starts[order], texts[order]
    first = np.searchsorted(texts, np.arange(len(offsets)))
    sizes = np.diff(np.append(starts, len(data)))
    n = len(starts)
    line_of = np.repeat(np.arange(n), sizes)
    counts = np.bincount(line_of * len(_CLASSES) + _CLASS_OF[data], minlength=n * len(_CLASSES))
    counts = counts.reshape(n, len(_CLASSES)).astype(np.float64)
    found = words(data, offsets)
    line_of_word = line_of[found.starts] if len(found.starts) else np.zeros(0, np.int64)
    n_words = np.bincount(line_of_word, minlength=n)
    same = np.zeros(len(found.hashes), bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    repeated = np.bincount(line_of_word[same], minlength=n)
    shares = counts / np.maximum(sizes, 1)[:, None]
    letters = counts[:, 0] + counts[:, 1] + counts[:, 8]
    marks = np.minimum(counts[:, 5:8] / np.maximum(n_words, 1)[:, None], 1)  # bangs, bars, symbols per word
    out = np.column_stack([
        shares,
        counts[:, 1] / np.maximum(letters, 1),
        marks,
        repeated / np.maximum(n_words, 1),
        np.minimum(letters / np.maximum(n_words, 1), 30) / 30,
        np.minimum(np.log1p(sizes), 10) / 10,
        sizes == 0,
    ])
    return out, sizes + 1.0, first


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Put the features of the lines before and after beside each line's own."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))])


def forward_backward(good: np.ndarray, first: np.ndarray, transitions: np.ndarray):
    """Log-partition of each chain, each line's label probabilities and summed transition probabilities.

    ``good`` scores the label good at each line (bad scores 0). All chains advance
    together, longest first, so that the chains still running are a prefix.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0])
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")
    score = np.column_stack([np.zeros(len(good)), good])
    ahead, behind = np.zeros_like(score), np.zeros_like(score)
    ahead[begin] = score[begin]
    for t in range(1, longest):
        at = begin[:running[t]] + t
        last = ahead[at - 1]
        ahead[at] = score[at] + np.logaddexp(last[:, :1] + transitions[0], last[:, 1:] + transitions[1])
    for t in range(longest - 1, 0, -1):
        at = begin[:running[t]] + t
        here = behind[at] + score[at]
        behind[at - 1] = np.logaddexp(here[:, :1] + transitions[:, 0], here[:, 1:] + transitions[:, 1])
    total = np.zeros(len(lengths))
    ends = begin + lengths - 1
    total[order] = np.logaddexp(ahead[ends, 0], ahead[ends, 1])
    each = np.repeat(total, np.diff(first))
    marginals = np.exp(ahead + behind - each[:, None])
    inner = np.ones(len(good), bool)
    inner[first[:-1]] = False
    inner = np.flatnonzero(inner)
    pairs = np.exp(ahead[inner - 1][:, :, None] + transitions + (score + behind)[inner][:, None, :]
                   - each[inner][:, None, None]).sum(axis=0)
    return total, marginals, pairs


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 300,
        rate: float = 0.2, decay: float = 1e-4) -> LineCrf:
    """Maximise the conditional likelihood of the line labels by Adam over the whole sample.

    ``labels`` has one entry per text. Without texts every score is one half.
    """
    params = np.zeros(FEATURES + 4)
    if not len(labels):
        return LineCrf(params[:FEATURES], params[FEATURES:].reshape(2, 2))
    lines = np.repeat(labels, np.diff(first)).astype(float)
    stays = np.diff(first) - 1
    seen_pairs = np.array([[stays[labels == 0].sum(), 0], [0, stays[labels == 1].sum()]], float)
    observed = features.T @ lines
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        _, marginals, pairs = forward_backward(features @ params[:FEATURES], first,
                                               params[FEATURES:].reshape(2, 2))
        slope = np.concatenate((observed - features.T @ marginals[:, 1], (seen_pairs - pairs).ravel()))
        slope = slope / len(labels) - decay * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params = params + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return LineCrf(params[:FEATURES], params[FEATURES:].reshape(2, 2))


def document_scores(data: np.ndarray, offsets: np.ndarray, model: LineCrf) -> np.ndarray:
    """Length-weighted mean probability of good lines for each text."""
    own, sizes, first = line_features(data, offsets)
    _, marginals, _ = forward_backward(with_neighbours(own, first) @ model.weights, first, model.transitions)
    weighted = np.add.reduceat(marginals[:, 1] * sizes, first[:-1]) / np.add.reduceat(sizes, first[:-1])
    return np.clip(weighted, 0.0, 1.0)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", *,
          max_documents: int = TRAINING_DOCUMENTS, max_lines: int = TRAINING_LINES) -> LineCrf:
    """Fit the model on at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; rows with a null in
    either are skipped. The sample is the labels with the smallest id hashes, a
    list bounded by ``max_documents`` and hence safe to broadcast. Only line
    features travel to the driver, where the few dozen weights are fitted.
    """
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(max_documents))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("_label", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            own, _, first = line_features(data, offsets)
            own = own.astype(np.float32)
            keep = np.flatnonzero(np.diff(first) <= max_lines)
            yield pa.record_batch({
                "label": batch.column("_label").take(pa.array(keep)),
                "lines": pa.array([own[first[i]:first[i + 1]].tobytes() for i in keep], pa.binary())})

    rows = texts.mapInArrow(describe, "label int, lines binary").toArrow()
    blocks = [np.frombuffer(x, np.float32).reshape(-1, LINE_FEATURES) for x in rows["lines"].to_pylist()]
    first = np.concatenate(([0], np.cumsum([len(b) for b in blocks]))).astype(np.int64)
    own = np.concatenate(blocks).astype(float) if blocks else np.zeros((0, LINE_FEATURES))
    features = with_neighbours(own, first) if blocks else np.zeros((0, FEATURES))
    return fit(features, first, np.array(rows["label"].to_pylist(), dtype=int))


def score(documents: DataFrame, model: LineCrf, keep: list[str] | None = None,
          column: str = "score") -> DataFrame:
    """Add each document's quality in ``column``, replacing a column of that name.

    ``keep`` names the columns to return beside it; by default all. Every row is
    scored on its whole text; null and empty texts are one empty line.
    """
    keep = [c for c in (documents.columns if keep is None else keep) if c != column]
    schema = T.StructType([documents.schema[c] for c in keep] + [T.StructField(column, T.DoubleType())])
    source = documents.select(*dict.fromkeys([*keep, "text"]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            values = pa.array(document_scores(data, offsets, model))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [values], names=[*keep, column])

    return source.mapInArrow(apply, schema)


def held_out(doc_id, folds: int = 5, fold: int = 0):
    """Whether a document belongs to the fold that the model never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from labels outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = train(documents, labels.where(~held_out("doc_id")))
    return score(documents, model, ["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
