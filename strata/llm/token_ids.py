"""Documents as token ids, packed by frequency rank and stored in a chosen order.

Within a block of documents the most frequent id gets rank 0 and so on; ranks are
written by ``byte_codes``, mostly in one byte. A block carries its own rank table,
so it can be written and read without the others. Blocks are rows of a Parquet
table, which any storage holds and whose commit survives lost executors.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import byte_codes
from strata.llm.stages import sized
from strata.llm.text_arrays import give_back_memory, slices
from strata.session import new_workspace, read_table

END_ID = 2
#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 2_000_000
#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

BLOCKS = ("part int, seq int, n_ids long, doc_ids binary, lengths binary, ids_by_rank binary, "
          "control binary, data binary")

# The characters that the byte-level pattern treats as white space (Unicode White_Space).
_WHITE = "\t-\r \x85\xa0  -     　"
# Texts in which a blank, full stop or comma does not simply follow a letter or digit are cut by _PIECES.
_UNEVEN = f"[{_WHITE}][{_WHITE}]|[^\\pL\\pN][.,]|\\x00"
# Pieces that give the same ids alone and as a line of a longer text.
_LINE = f"^ ?[^{_WHITE}]+$"
#: Lines that are encoded as one text.
_LINES = 200
_PIECES = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


class PieceEncoder:
    """Token ids of texts under a byte-level tokenizer, each distinct piece encoded once.

    Byte-level tokenizers cut a text before every space that precedes a word and
    encode what lies between on its own. The ids of such a piece are therefore
    looked up once and reused. A text with one of the tokenizer's special strings
    is encoded whole.
    """

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(tokenizer_json)
        pre = described.get("pre_tokenizer") or {}
        self.by_piece = (pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
                         and pre.get("use_regex", True) and not described.get("normalizer"))
        self.special = [t["content"] for t in described.get("added_tokens", [])]
        # A line break is a piece of its own; its id ends a line unless other text may give that id, too.
        self.line_end = self.tokenizer.token_to_id("\u010a")
        self.by_line = self._whole(["\n"]) == [[self.line_end]] and not any("\n" in s for s in self.special)
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> None:
        """Encode pieces not met before, most of them as lines of longer texts."""
        line = pc.match_substring_regex(pieces, _LINE).to_numpy(zero_copy_only=False) & self.by_line
        lines = pieces.filter(pa.array(line)).to_numpy(zero_copy_only=False).tolist()
        texts = ["\n".join([*lines[at:at + _LINES], ""]) for at in range(0, len(lines), _LINES)]
        found = [np.array(ids, np.uint32) for at in range(0, len(texts), 50) for ids in self._whole(texts[at:at + 50])]
        found = np.concatenate([np.zeros(0, np.uint32), *found])
        others = self._whole(pieces.filter(pa.array(~line)).to_pylist())
        sizes = np.array([len(ids) for ids in others], np.int64)
        ends = np.flatnonzero(found == self.line_end) if len(lines) else np.zeros(0, np.int64)
        starts, lengths = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        lengths[line], lengths[~line] = np.diff(ends, prepend=-1) - 1, sizes
        starts[line], starts[~line] = ends - lengths[line], len(found) + np.cumsum(sizes) - sizes
        self.starts = np.concatenate((self.starts, len(self.ids) + starts))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, found, np.array([i for ids in others for i in ids], np.uint32)))

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece, in the order in which distinct pieces were first met."""
        known = len(self.pieces)
        found = pa.concat_arrays([self.pieces, pieces]).dictionary_encode()
        self.pieces = found.dictionary
        self._learn(self.pieces.slice(known))
        return found.indices.to_numpy()[known:]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; nulls are empty."""
        texts = texts.fill_null("")
        if len(self.pieces) > self.remembered:
            self._forget()
        whole = np.full(len(texts), not self.by_piece)
        for special in self.special:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        uneven = ~whole & pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
        even = ~whole & ~uneven
        cut = texts.filter(pa.array(even))
        for mark, parts in ((" ", "\0 "), (".", "\0."), (",", "\0,"), ("\n", "\0\n\0")):
            cut = pc.replace_substring(cut, mark, parts)
        cut = pc.split_pattern(cut, "\0")
        matched = [pa.array(_PIECES.findall(t.as_py()), pa.string()) for t in texts.filter(pa.array(uneven))]
        counts = np.append(pc.list_value_length(cut).to_numpy(zero_copy_only=False), [len(m) for m in matched])
        numbers = self._numbers(pa.concat_arrays([cut.flatten().cast(pa.string()), *matched]))
        del cut, matched
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[numbers] - ends + lengths, lengths)
        at += np.arange(len(at))
        found = self.ids[at]
        stops = np.append(0, ends)[np.cumsum(counts.astype(np.int64))]
        ids: list = [None] * len(texts)
        rows = np.append(np.flatnonzero(even), np.flatnonzero(uneven)).tolist()
        for row, start, stop in zip(rows, [0, *stops[:-1].tolist()], stops.tolist(), strict=False):
            ids[row] = found[start:stop]
        rows = np.flatnonzero(whole).tolist()
        for row, own in zip(rows, self._whole([texts[i].as_py() for i in rows]) if rows else [], strict=True):
            ids[row] = np.array(own, np.uint32)
        return np.concatenate([*ids, np.zeros(0, np.uint32)]), np.array([len(i) for i in ids], np.int64)


_encoders: dict[int, PieceEncoder] = {}


def encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer, kept between tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json)
    return _encoders[key]


def pack(documents: DataFrame, tokenizer: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS,
         order: Sequence[Column] = ()) -> DataFrame:
    """Blocks of ids in ascending ``order``, then by ``doc_id``; each document is closed by ``end_id``.

    ``order`` has columns of ``documents``. Rows that share a place and an id stand in
    the order of their texts' hashes; null ids come first, null texts are empty.
    ``tokenizer`` is the path of a tokenizer's JSON file.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq = TaskContext.get().partitionId(), 0
        encode = encoder(description).encode
        doc_ids: list = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            every = np.concatenate(ids)
            uses = np.bincount(every)
            by_rank = np.argsort(-uses, kind="stable")[:np.count_nonzero(uses)].astype("<u4")
            rank = np.zeros(int(by_rank.max()) + 1, np.uint32)
            rank[by_rank] = np.arange(len(by_rank))
            control, data = byte_codes.encode(rank[every])
            owners = pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64())}).serialize().to_pybytes()
            row = [part, seq, len(every), owners, np.concatenate(lengths).astype("<u4").tobytes(),
                   by_rank.tobytes(), control, data]
            names = [c.split()[0] for c in BLOCKS.split(", ")]
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 5]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

        for batch, _, _ in slices(batches, slice_bytes=6 << 20):
            found, sizes = encode(batch.column("text"))
            closed = np.insert(found, np.cumsum(sizes), end_id).astype(np.uint32)
            doc_ids += batch.column("doc_id").to_pylist()
            lengths.append(sizes + 1)
            ids.append(closed)
            held += len(closed)
            if held >= block_ids:
                yield block()
                seq, held, doc_ids, lengths, ids = seq + 1, 0, [], [], []
            give_back_memory()
        if held:
            yield block()

    keys = [f"_order{i}" for i in range(len(order))]
    placed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                              *[c.alias(k) for c, k in zip(order, keys, strict=True)])
    ordered = (placed.repartitionByRange(*keys, "doc_id").sortWithinPartitions(*keys, "doc_id", F.xxhash64("text"))
               .select("doc_id", "text"))
    return ordered.mapInArrow(write, BLOCKS)


def unpack(block: dict) -> tuple[list, np.ndarray, np.ndarray]:
    """Document ids, numbers of ids and the ids themselves of one block row."""
    by_rank = np.frombuffer(block["ids_by_rank"], "<u4")
    schema = pa.schema({"doc_id": pa.int64()})
    owners = pa.ipc.read_record_batch(pa.py_buffer(block["doc_ids"]), schema).column(0).to_pylist()
    ids = by_rank[byte_codes.decode(block["control"], block["data"], block["n_ids"])]
    return owners, np.frombuffer(block["lengths"], "<u4").astype(np.int64), ids


def digests(blocks: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in stored blocks.

    ``start`` counts the ids of all documents before it. Only the blocks' sizes
    are summed up across blocks: within a part first, then over the parts.
    """
    sizes = blocks.select("part", "seq", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    earlier = F.sum("n_ids").over(Window.partitionBy("part").orderBy("seq")) - F.col("n_ids")
    starts = sizes.join(parts.select("part", before.alias("before")), "part").select(
        "part", "seq", (F.col("before") + earlier).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                owners, lengths, ids = unpack(block)
                ends = np.cumsum(lengths)
                raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.record_batch({
                    "part": pa.array([block["part"]] * len(owners), pa.int32()),
                    "seq": pa.array([block["seq"]] * len(owners), pa.int32()),
                    "doc_id": pa.array(owners, pa.int64()), "inner": pa.array(ends - lengths),
                    "n_tokens": pa.array(lengths), "ids_crc32": pa.array(sums, pa.int64())})

    found = blocks.mapInArrow(read, "part int, seq int, doc_id long, inner long, n_tokens long, ids_crc32 long")
    return found.join(sized(starts), ["part", "seq"]).select(
        "doc_id", (F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def write_and_check(documents: DataFrame, tokenizer: str, order: Sequence[Column] = ()) -> DataFrame:
    """Write all documents as id blocks into the shared folder, and return what reading them gives."""
    path = new_workspace(documents.sparkSession, "token-ids") + "/blocks"
    pack(documents, tokenizer, order=order).write.option("compression", "none").parquet(path)
    return digests(documents.sparkSession.read.schema(BLOCKS).parquet(path))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids stand in the written corpus, how many they are, and their checksum."""
    return write_and_check(read_table(spark, tables_dir, "documents"), default_tokenizer())
