"""Near-duplicate embeddings by randomly rotated binary codes.

Every vector is brought to unit length, rotated at random and encoded once: the
signs of its coordinates, one bit each, with a correction factor, the inner product
of the vector and its own code. Divided by that factor, the inner product of a code
with another vector estimates the vectors' cosine without bias, and the factor also
bounds the error. For that other vector four bits a coordinate do, rounded up or
down at random, so that an estimate takes a few counts of common bits.

Which vectors are compared at all is decided by several hash tables: in each, a
vector goes to the bucket named by the largest coordinates of further random
rotations. The number of tables follows from the wanted recall for pairs right at
the threshold; closer pairs are found more surely. A bucket too large for one
task is cut into parts that are compared pair by pair of parts, so none is capped.

Only codes travel to the buckets. Pairs whose upper bound lies below the threshold
are done with. For the others the vectors themselves are fetched, into the first
bucket that a pair shares, and compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.stages import sized, stored
from strata.llm.text_arrays import whole_runs
from strata.session import new_workspace, read_table

COSINE = 0.95
RECALL = 0.9999
SEED = 29
#: Vectors that a bucket should hold on average, and those compared at once at most.
BUCKET_VECTORS = 32
PART_VECTORS = 1024
#: Pairs whose codes or vectors are compared at once.
PAIRS = 1 << 18
#: Bits of a coordinate of the vector that a code is compared with.
LEVEL_BITS = 4
#: Half-width of the confidence interval in units of the estimate's deviation.
CONFIDENCE = 5.0


class Codes:
    """The seeded rotations for vectors of one length, and what is derived from them."""

    def __init__(self, dims: int, vectors: int, cosine: float, recall: float, seed: int):
        self.dims, self.cosine, self.seed = dims, cosine, seed
        self.depth = max(1, round(math.log(max(vectors / BUCKET_VECTORS, 1)) / math.log(2 * dims)))
        rng = np.random.default_rng(seed)
        x, y = rng.standard_normal((2, 20_000, dims))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(axis=1, keepdims=True) * x
        y = cosine * x + math.sqrt(1 - cosine**2) * y / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-300)
        together = min(float((self._corner(x) == self._corner(y)).mean()) ** self.depth, 1 - 1e-9)
        self.tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))

    def rotation(self, number: int) -> np.ndarray:
        q, r = np.linalg.qr(np.random.default_rng((self.seed, number)).standard_normal((self.dims, self.dims)))
        return q * np.sign(np.diag(r))

    @staticmethod
    def _corner(rotated: np.ndarray) -> np.ndarray:
        """The largest coordinate by size, with its sign: the nearest axis."""
        at = np.abs(rotated).argmax(axis=1)
        return 2 * at + (rotated[np.arange(len(at)), at] > 0)

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """The bucket of every vector in every table, numbered within the table."""
        out = np.zeros((len(units), self.tables), np.int64)
        for t in range(self.tables):
            for k in range(self.depth):
                out[:, t] = out[:, t] * (2 * self.dims) + self._corner(units @ self.rotation(1 + t * self.depth + k))
        return out

    @property
    def layout(self) -> np.dtype:
        """What is stored of a vector besides its id."""
        words = -(-self.dims // 64)
        return np.dtype([("signs", "<u8", (words,)), ("levels", "<u8", (LEVEL_BITS, words)), ("factor", "<f4"),
                         ("low", "<f4"), ("step", "<f4"), ("total", "<f4"),
                         ("buckets", np.min_scalar_type((2 * self.dims) ** self.depth), (self.tables,))])

    @staticmethod
    def first_met(buckets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The first table in which rows ``a`` and ``b`` share a bucket."""
        return (buckets[a] == buckets[b]).argmax(axis=1)

    def encode(self, units: np.ndarray) -> np.ndarray:
        """The code of every unit vector, as records of ``layout``."""
        turned = units @ self.rotation(0)
        out = np.zeros(len(units), self.layout)
        out["signs"] = self._packed(turned >= 0)
        out["factor"] = np.abs(turned).sum(axis=1) / math.sqrt(self.dims)
        low = turned.min(axis=1)
        step = np.maximum(turned.max(axis=1) - low, 1e-9) / (2**LEVEL_BITS - 1)
        dither = np.random.default_rng((self.seed, 0)).random(self.dims)  # rounds up as often as the rest asks for
        levels = np.floor((turned - low[:, None]) / step[:, None] + dither).astype(np.int64)
        levels = np.clip(levels, 0, 2**LEVEL_BITS - 1)
        for k in range(LEVEL_BITS):
            out["levels"][:, k] = self._packed(levels >> k & 1 > 0)
        out["low"], out["step"], out["total"] = low, step, turned.sum(axis=1)
        out["buckets"] = self.buckets(units)
        return out

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits, axis=1, bitorder="little")
        return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view("<u8")

    def bounds(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosines of encoded vectors, row by row, and how far off they may be."""
        signs = left["signs"]
        shared = sum(np.bitwise_count(signs & right["levels"][:, k]).sum(axis=1, dtype=np.int64) << k
                     for k in range(LEVEL_BITS))
        positive = right["low"] * np.bitwise_count(signs).sum(axis=1, dtype=np.int64) + right["step"] * shared
        factor = left["factor"].astype(float)
        estimate = (2 * positive - right["total"]) / (math.sqrt(self.dims) * factor)
        spread = np.maximum(1 - factor**2, 0) / max(self.dims - 1, 1) + right["step"].astype(float) ** 2 / 4
        return estimate, CONFIDENCE * np.sqrt(spread) / factor


def row_pairs(block: np.ndarray, part: np.ndarray, low: np.ndarray, high: np.ndarray,
              limit: int = PAIRS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs to compare, about ``limit`` at a time.

    Rows are sorted by block and part. A block holds one part, whose rows are paired
    with each other, or two, whose rows are paired across.
    """
    n = len(block)
    edges = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True])))
    stop = np.repeat(edges[1:], np.diff(edges))
    across = low != high
    lower = np.add.reduceat((part == low).astype(np.int64), edges[:-1])
    begin = np.where(across, np.repeat(edges[:-1] + lower, np.diff(edges)), np.arange(1, n + 1))
    count = np.where(across & (part == high), 0, stop - begin)
    done = np.concatenate(([0], np.cumsum(count)))
    row = 0
    while row < n:
        last = max(int(np.searchsorted(done, done[row] + limit, side="right")) - 1, row + 1)
        a = np.repeat(np.arange(row, last), count[row:last])
        if len(a):
            yield a, begin[a] + np.arange(done[row], done[last]) - done[a]
        row = last


def roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """Smallest member of each of n points' component."""
    root, (a, b) = np.arange(n), pairs.T
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if (root == before).all():
            return root


def _units(column: pa.Array, dims: int) -> np.ndarray:
    values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, dims)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _records(column: pa.ChunkedArray, layout: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), layout)


def encoded(vectors: DataFrame, codes: Codes) -> DataFrame:
    """``(vec_id, code, buckets)``: one row per vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                found = codes.encode(_units(batch.column("embedding"), codes.dims))
                named = found["buckets"].astype(np.int64) * codes.tables + np.arange(codes.tables)
                ends = np.arange(0, named.size + 1, codes.tables, dtype=np.int32)
                yield pa.record_batch({"vec_id": batch.column("vec_id"),
                                       "code": pa.array([r.tobytes() for r in found], pa.binary()),
                                       "buckets": pa.ListArray.from_arrays(ends, named.ravel())})

    return vectors.select("vec_id", "embedding").mapInArrow(encode, "vec_id long, code binary, buckets array<long>")


def in_blocks(coded: DataFrame) -> DataFrame:
    """Every code in each of its buckets: ``(block, part, low, high, hash_table, vec_id, code)``.

    A block is a bucket, or two parts (``low``, ``high``) of a large one.
    """
    placed = coded.select("vec_id", "code", F.posexplode("buckets").alias("hash_table", "bucket"))
    large = (coded.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"))
             .where(F.col("n") > PART_VECTORS)
             .select("bucket", F.ceil(F.col("n") / PART_VECTORS).cast("int").alias("parts")))
    large = stored(large, new_workspace(coded.sparkSession, "vectors"), "large")
    cut = placed.join(sized(large), "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    return (cut.withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .select(F.xxhash64("bucket", "low", "high").alias("block"), "part", "low", "high", "hash_table",
                    "vec_id", "code"))


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block", "part", "vec_id")


def left_open(blocks: DataFrame, codes: Codes) -> DataFrame:
    """The rows of ``blocks`` whose vectors have a pair there that the codes leave open.

    A pair that shares several buckets counts in the one with the lowest table number.
    """

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "block"):
            block, part, low, high, own = (table.column(c).to_numpy() for c in (
                "block", "part", "low", "high", "hash_table"))
            records = _records(table.column("code"), codes.layout)
            wanted = np.zeros(len(block), bool)
            for a, b in row_pairs(block, part, low, high):
                cosine, error = codes.bounds(records[a], records[b])
                near = cosine + error >= codes.cosine
                a, b = a[near], b[near]
                first = codes.first_met(records["buckets"], a, b) == own[a]
                wanted[a[first]] = wanted[b[first]] = True
            yield from table.filter(pa.array(wanted)).to_batches()

    return _by_block(blocks).mapInArrow(estimate, blocks.schema)


def compared(rows: DataFrame, codes: Codes) -> DataFrame:
    """``(vec_id, links, root)`` per vector and block in which it has links.

    ``rows`` are those of ``left_open`` with ``embedding`` and ``copies``. ``links``
    counts the linked vectors that are met here for the first time.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "block"):
            block, part, low, high, own, ids, copies = (table.column(c).to_numpy() for c in (
                "block", "part", "low", "high", "hash_table", "vec_id", "copies"))
            buckets = _records(table.column("code"), codes.layout)["buckets"]
            units = _units(table.column("embedding").combine_chunks(), codes.dims)
            edges = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True])))
            found = [np.zeros((0, 2), np.int64)]
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                if low[start] == high[start]:
                    pairs = np.argwhere(np.triu(units[start:stop] @ units[start:stop].T >= codes.cosine - 1e-9, 1)) + start
                else:
                    middle = start + int((part[start:stop] == low[start]).sum())
                    pairs = np.argwhere(units[start:middle] @ units[middle:stop].T >= codes.cosine - 1e-9)
                    pairs += [start, middle]
                found.append(pairs)
            a, b = np.concatenate(found).T
            exact = np.concatenate([np.zeros(0, bool)] + [
                np.einsum("ij,ij->i", units[a[i:i + PAIRS]], units[b[i:i + PAIRS]]) >= codes.cosine
                for i in range(0, len(a), PAIRS)])
            a, b = a[exact], b[exact]
            first = codes.first_met(buckets, a, b) == own[a]
            a, b = a[first], b[first]
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            root = roots(len(ids), np.column_stack([a, b]))
            linked = np.flatnonzero(links)
            yield pa.record_batch({"vec_id": pa.array(ids[linked]), "links": pa.array(links[linked].astype(np.int64)),
                                   "root": pa.array(ids[root[linked]])})

    return _by_block(rows).mapInArrow(compare, "vec_id long, links long, root long")


def linked_vectors(embeddings: DataFrame, *, cosine: float = COSINE, recall: float = RECALL,
                   seed: int = SEED) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``embeddings(vec_id, embedding)``.

    Equal vectors are compared once and counted as often as they occur. Vectors are
    compared with those of their own length; null and zero ones, and those not finite
    in every component, link with nothing. Other columns are ignored.
    """
    workspace = new_workspace(embeddings.sparkSession, "vectors")
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd
                        & F.exists("embedding", lambda x: x != 0))
    lengths = fit.groupBy(F.size("embedding").alias("dims")).count().orderBy("dims").collect()
    if not lengths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    distinct = fit.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    kept = stored(distinct, workspace, "distinct")
    several = kept.where("copies > 1").select(F.col("vec_id").alias("first"), "embedding")
    copies = stored(fit.join(several, "embedding").select("vec_id", "first"), workspace, "copies")
    found = kept.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("root")).where("false")
    for dims, count in lengths:
        if count > 1:
            codes = Codes(dims, count, cosine, recall, seed)
            alike = kept.where(F.size("embedding") == dims)
            coded = stored(encoded(alike, codes), workspace, f"codes-{dims}")
            near = stored(left_open(in_blocks(coded), codes), workspace, f"open-{dims}")
            found = found.union(stored(compared(near.join(alike, "vec_id"), codes), workspace, f"found-{dims}"))
    parts = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    each = (kept.select("vec_id", "copies").join(links, "vec_id", "left")
            .join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select(F.col("vec_id").alias("first"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                    "component"))
    return (vectors.select("vec_id").join(copies, "vec_id", "left")
            .withColumn("first", F.coalesce("first", "vec_id")).join(each, "first", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "first").alias("component_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding; the first of a group is kept."""
    found = linked_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select("*", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
