"""Near-duplicate documents: Jaccard similarity of word shingles, joined through count-vector trees.

The join is exact: two documents are linked when the sets of their word shingles
have at least the given Jaccard similarity, and no such link between different
texts is lost.

1. Documents with equal sets form a class; one of them stands for it.
2. Similar sets share one of their first few shingles in any common order
   (the longer the required overlap, the fewer), so classes meet under those
   shingles only. The order puts shingles that many documents hold last: a
   passage copied everywhere brings nobody together. They show by repeating among
   a few thousand neighbouring documents, so no count of every shingle is needed.
3. Under each shingle every class is first compared with the smallest one there,
   then, where a large group is still in several components, with a few more:
   that links most near copies in two passes.
4. Where classes of different components still meet, an R-tree over their count
   vectors (``count_tree``) finds the pairs that can be similar.
5. All found pairs are verified on the whole sets; components follow.

Many classes can meet under one shingle without being similar, such as pages that
are mostly one shared passage. Such groups are merged where they overlap, then cut
into parts, and every pair of parts is a task's work of bounded size: the tree's
pairs are verified where they are found, and only as many links leave as it takes
to connect the linked classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import count_tree
from strata.llm.components import components
from strata.llm.stages import sized, stored
from strata.llm.text_arrays import shingles, slices, whole_runs, words
from strata.llm.vector_duplicates import roots
from strata.session import new_workspace, read_table

WORDS = 5
PERCENT = 75
#: Shingles of neighbouring documents among which repeated ones are counted, to tell common ones from rare ones.
STRETCH = 1 << 22
#: Repeats from which a shingle is known as common, and how many of those are kept, the most frequent first.
#: Both change the work done, not the result.
COMMON_REPEATS = 4
MOST_COMMON = 1 << 18
#: Holders above which a shingle gets further hubs. It changes the work done, not the result.
LARGE_GROUP = 8
FURTHER_HUBS = 4
#: Holders above which a shingle's group is compared in parts, with whole sets at hand.
WHOLE_GROUP = 64
#: Documents and shingles that a part holds on average at most.
PART_ROWS = 1024
PART_MEMBERS = 1 << 19
#: Holders among the compared sets up to which a shingle's pairs are counted one by one, and columns of a matrix.
FEW_HOLDERS = 8
COLUMNS = 2048


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch, data, offsets in slices(batches):
        hashes, first = shingles(words(data, offsets), size)
        yield batch, [np.unique(hashes[first[i]:first[i + 1]]) for i in range(batch.num_rows)]


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def set_summaries(documents: DataFrame, size: int) -> DataFrame:
    """Per document the size and a 128-bit signature of its shingle set; per stretch the repeated shingles."""

    def repeated(stretch: list[np.ndarray]) -> pa.RecordBatch:
        shingle = np.concatenate([*stretch, np.zeros(0, np.uint64)])
        shingle.sort()
        first = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1]))[:len(shingle)])
        held = np.diff(np.append(first, len(shingle)))
        none = pa.nulls(int((held > 1).sum()), pa.int64())
        return pa.record_batch({"doc_id": none, "n": none, "s1": none, "s2": none,
                                "shingle": _signed(shingle[first[held > 1]]), "held": pa.array(held[held > 1])})

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, length = [], 0
        for batch, sets in _sets(batches, size):
            one = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            two = np.array([((s ^ (s >> np.uint64(23))) * (s | np.uint64(1))).sum(dtype=np.uint64) for s in sets],
                           np.uint64)
            none = pa.nulls(len(sets), pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                                   "s1": _signed(one), "s2": _signed(two), "shingle": none, "held": none})
            stretch += sets
            length += sum(len(s) for s in sets)
            if length >= STRETCH:
                yield repeated(stretch)
                stretch, length = [], 0
        yield repeated(stretch)

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(summarise, "doc_id long, n long, s1 long, s2 long, shingle long, held long"))


def common_shingles(summaries: DataFrame) -> np.ndarray:
    """The hashes of the most frequent shingles, from the rarest to the most common."""
    most = (summaries.where("shingle is not null").groupBy("shingle").agg(F.sum("held").alias("held"))
            .where(F.col("held") >= COMMON_REPEATS).orderBy(F.desc("held"), "shingle").limit(MOST_COMMON))
    return most.select("shingle").toPandas()["shingle"].to_numpy(np.int64)[::-1].astype(np.uint64)


def first_shingles(documents: DataFrame, common: np.ndarray, size: int, percent: int) -> DataFrame:
    """``(shingle, doc_id, n)`` for the shingles under which a document can meet a similar one.

    Shingles come in the order of their hashes, those in ``common`` after all others and in its order.
    """
    by_hash = np.argsort(common)
    # The last entry answers for shingles beyond all known ones; its place says that they are not common.
    known, place = np.append(common[by_hash], np.uint64(0)), np.append(by_hash + 1, 0)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, size):
            kept = []
            for s in sets:
                count = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                at = np.searchsorted(known[:-1], s)
                kept.append(s[np.argsort(np.where(known[at] == s, place[at], 0), kind="stable")[:count]])
            lengths = np.array([len(k) for k in kept])
            yield pa.record_batch({
                "shingle": _signed(np.concatenate(kept)),
                "doc_id": pa.array(np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), lengths)),
                "n": pa.array(np.repeat([len(s) for s in sets], lengths))})

    return documents.mapInArrow(emit, "shingle long, doc_id long, n long")


def meetings(emitted: DataFrame) -> DataFrame:
    """Rows of shingles that several documents hold, with the smallest set there as ``hub`` (of ``hub_n``).

    One shuffle and sort by shingle; a run of equal shingles is followed across
    batches by remembering its first row, so its length does not matter.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = hub = None  # the last row so far, and the first of its run
        waiting = False  # whether that row is still alone
        for batch in batches:
            if not batch.num_rows:
                continue
            s, d, n = (batch.column(i).to_numpy() for i in range(3))
            if last is not None:
                s, d, n = (np.concatenate(([x], y)) for x, y in zip(last, (s, d, n), strict=True))
            opens = np.concatenate(([True], s[1:] != s[:-1]))
            head = np.maximum.accumulate(np.where(opens, np.arange(len(s)), 0))
            hubs, hub_n = d[head], n[head]
            if last is not None:
                carried = np.argmax(opens[1:]) + 1 if opens[1:].any() else len(s)
                hubs[:carried], hub_n[:carried] = hub
            keep = ~opens
            keep[:-1] |= ~opens[1:]
            if last is not None:
                keep[0] &= waiting
            last, hub = (s[-1], d[-1], n[-1]), (hubs[-1], hub_n[-1])
            waiting = not keep[-1]
            yield pa.record_batch({"shingle": pa.array(s[keep]), "doc_id": pa.array(d[keep]),
                                   "n": pa.array(n[keep]), "hub": pa.array(hubs[keep]), "hub_n": pa.array(hub_n[keep])})

    return (emitted.repartition("shingle").sortWithinPartitions("shingle", "n", "doc_id")
            .mapInArrow(mark, "shingle long, doc_id long, n long, hub long, hub_n long"))


def _sized_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct ``(a, b)`` of documents and hubs whose set sizes allow a link."""
    return (pairs.where((F.col("doc_id") != F.col("hub"))
                        & (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")))
            .select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b")).distinct())


def still_apart(met: DataFrame, links: DataFrame) -> DataFrame:
    """``(shingle, doc_id, n, component)`` of shingles whose holders lie in several components.

    Shingles with the same holders would repeat the same comparisons: one of them stays.
    """
    parts = components(links).withColumnRenamed("node", "doc_id")
    placed = met.join(sized(parts), "doc_id", "left").select(
        "shingle", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
    mixed = (placed.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("holders"),
        F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who")).where("low != high")
        .groupBy("holders", "who").agg(F.min("shingle").alias("shingle")).select("shingle"))
    return placed.join(mixed, "shingle", "left_semi")


def further_hub_pairs(apart: DataFrame, percent: int) -> DataFrame:
    """Documents of large groups with more hubs, chosen by id hashes, of other components."""
    ranks = [F.xxhash64(F.lit(k), "doc_id") for k in range(FURTHER_HUBS)]
    hubs = (apart.groupBy("shingle").agg(F.count("*").alias("holders"), F.array(
        *[F.min(F.struct(r.alias("r"), F.col("doc_id").alias("hub"), F.col("n").alias("hub_n"),
                         F.col("component").alias("hub_component"))) for r in ranks]).alias("hubs"))
        .where(F.col("holders") > LARGE_GROUP).select("shingle", F.explode("hubs").alias("h")).select("shingle", "h.*"))
    return _sized_pairs(apart.join(hubs, "shingle").where("component != hub_component"), percent)


def per_set(documents: DataFrame, size: int, column: str, pack: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``(doc_id, column)``: what ``pack`` makes of each document's sorted shingle hashes, as bytes."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, size):
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   column: pa.array([pack(s).tobytes() for s in sets], pa.binary())})

    return documents.mapInArrow(each, f"doc_id long, {column} binary")


def _beside(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``(a, b, left, right)``: a column of ``values`` for both documents of each pair."""
    return (pairs.join(values.withColumnsRenamed({"doc_id": "b", column: "right"}), "b")
            .join(values.withColumnsRenamed({"doc_id": "a", column: "left"}), "a").select("a", "b", "left", "right"))


def possible(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs whose count vectors allow enough shared shingles; the whole sets are not read."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int32).reshape(batch.num_rows, -1)
                    for c in ("left", "right"))
            enough = np.minimum(x, y).sum(axis=1) >= count_tree.needed(x.sum(axis=1), y.sum(axis=1), percent)
            yield batch.select(["a", "b"]).filter(pa.array(enough))

    return _beside(pairs, points, "point").mapInArrow(bound, "a long, b long")


def verified(pairs: DataFrame, documents: DataFrame, size: int, percent: int, workspace: str) -> DataFrame:
    """The stored ``pairs(a, b)`` whose whole sets are similar enough; only their documents are read.

    Vectors of many groups screen the pairs first, so that few whole sets have to travel.
    """

    def both_sides(pairs: DataFrame, step: str) -> DataFrame:
        ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), workspace, step)
        return documents.join(sized(ids), "doc_id", "left_semi")

    fine = stored(per_set(both_sides(pairs, "screened"), size, "point",
                          lambda s: count_tree.point(s, count_tree.FINE_GROUPS)), workspace, "fine")
    pairs = stored(possible(pairs, fine, percent), workspace, "left_over")
    members = stored(per_set(both_sides(pairs, "wanted"), size, "members", lambda s: s), workspace, "members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                merged = np.concatenate((x, y))
                merged.sort(kind="stable")
                shared = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * shared >= percent * (len(merged) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _beside(pairs, members, "members").mapInArrow(compare, "a long, b long")


def tree_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components under a common shingle that the count-vector tree lets through.

    ``rows`` has ``shingle, doc_id, n, component, point``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "shingle"):
            shingle, ids, n, part = (table.column(c).to_numpy() for c in ("shingle", "doc_id", "n", "component"))
            points = np.frombuffer(b"".join(table.column("point").to_pylist()), np.int32)
            points = points.reshape(-1, count_tree.GROUPS)
            edges = np.concatenate(([0], np.flatnonzero(shingle[1:] != shingle[:-1]) + 1, [len(shingle)]))
            found = [np.zeros((0, 2), np.int64)]
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                found.append(start + count_tree.close_pairs(points[start:stop], n[start:stop], percent))
            a, b = np.concatenate(found).T
            differ = part[a] != part[b]
            a, b = ids[a[differ]], ids[b[differ]]
            yield pa.record_batch({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b))})

    return (rows.repartition("shingle").sortWithinPartitions("shingle")
            .mapInArrow(search, "a long, b long").distinct())


def outermost(rows: DataFrame) -> DataFrame:
    """``rows`` without the groups that lie within one larger group, which compares the same pairs.

    ``rows`` has ``shingle, doc_id, holders``. A group is left out when one other
    group is the largest that each of its documents belongs to.
    """
    top = rows.groupBy("doc_id").agg(F.max(F.struct("holders", "shingle"))["shingle"].alias("top"))
    inner = (rows.join(top, "doc_id").groupBy("shingle").agg(F.min("top").alias("low"), F.max("top").alias("high"))
             .where("low = high and low != shingle").select("shingle"))
    return rows.join(inner, "shingle", "left_anti")


def merged(rows: DataFrame, workspace: str) -> DataFrame:
    """The stored groups ``(shingle, doc_id, n, component, holders, total)``, overlapping ones made into one.

    Versions of one text meet under nearly every shingle they have. Merged, each of them
    and its whole set is needed once instead of once for every such shingle. Groups that
    overlap so little that their union has more pairs than they have together stay as they are.
    """
    first = rows.groupBy("shingle").agg(F.min("doc_id").alias("a"), F.first("holders").alias("holders"))
    areas = components(rows.join(first.select("shingle", "a"), "shingle").select("a", F.col("doc_id").alias("b")))
    areas = stored(areas.withColumnsRenamed({"node": "doc_id", "component": "area"}), workspace, "areas")
    apart = (first.join(areas.withColumnRenamed("doc_id", "a"), "a").groupBy("area")
             .agg(F.sum(F.col("holders").cast("double") * F.col("holders")).alias("pairs")))
    whole = (areas.groupBy("area").agg(F.count("*").alias("holders")).join(apart, "area")
             .where(F.col("holders").cast("double") * F.col("holders") <= F.col("pairs")).select("area"))
    placed = stored(rows.join(areas, "doc_id").join(whole.withColumn("whole", F.lit(True)), "area", "left"),
                    workspace, "placed")
    one = placed.where("whole").select(F.xxhash64("area").alias("shingle"), "doc_id", "n", "component").distinct()
    sizes = one.groupBy("shingle").agg(F.count("*").alias("holders"), F.sum("n").alias("total"))
    return one.join(sizes, "shingle").unionByName(placed.where("whole is null").select(*rows.columns))


def shared_members(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``left`` has in common with each set of ``right``."""
    sides = []
    for sets in (left, right):
        members, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(members, kind="stable")
        sides.append((members[order], row[order]))
    (x, row_x), (y, row_y) = sides
    common = np.intersect1d(x, y)
    from_x, from_y = np.searchsorted(x, common), np.searchsorted(y, common)
    n_x, n_y = np.searchsorted(x, common, side="right") - from_x, np.searchsorted(y, common, side="right") - from_y
    shared = np.zeros((len(left), len(right)), np.float32)
    few = (n_x <= FEW_HOLDERS) & (n_y <= FEW_HOLDERS)
    rest = np.flatnonzero(few)
    for i in range(FEW_HOLDERS):
        at = rest = rest[n_x[rest] > i]
        for j in range(FEW_HOLDERS):
            at = at[n_y[at] > j]
            np.add.at(shared, (row_x[from_x[at] + i], row_y[from_y[at] + j]), 1)
    many = common[~few]
    for at in range(0, len(many), COLUMNS):
        some = many[at:at + COLUMNS]
        held = []
        for members, row, n in ((x, row_x, len(left)), (y, row_y, len(right))):
            start, stop = np.searchsorted(members, some[0]), np.searchsorted(members, some[-1], side="right")
            column = np.minimum(np.searchsorted(some, members[start:stop]), len(some) - 1)
            hit = some[column] == members[start:stop]
            held.append(np.zeros((n, len(some)), np.float32))
            held[-1][row[start:stop][hit], column[hit]] = 1
        shared += held[0] @ held[1].T
    return shared


def in_parts(rows: DataFrame) -> DataFrame:
    """Every group cut into parts, and one ``block`` for each pair of parts (``low``, ``high``) with their rows.

    ``rows`` has ``shingle, doc_id, holders, total``, the last two being the group's
    documents and the sum of their set sizes; other columns stay.
    """
    parts = F.greatest(F.ceil(F.col("holders") / PART_ROWS), F.ceil(F.col("total") / PART_MEMBERS))
    return (rows.withColumn("parts", F.least(parts, "holders").cast("int"))
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .withColumn("block", F.xxhash64("shingle", "low", "high"))
            .drop("shingle", "holders", "total", "parts", "other"))


def links_between_parts(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar documents of different components under a common shingle.

    ``rows`` has ``component`` and the whole sets as ``members`` besides what ``in_parts`` needs.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "block"):
            block = table.column("block").to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True])))
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                run = table.slice(start, stop - start)
                ids, component, part, low, high = (run.column(c).to_numpy() for c in (
                    "doc_id", "component", "part", "low", "high"))
                sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in run.column("members")]
                n = np.array([len(s) for s in sets])
                across = low[0] != high[0]
                pairs = count_tree.close_pairs(
                    np.array([count_tree.point(s) for s in sets]), n, percent,
                    wanted=lambda a, b, c=component, p=part, x=across: (c[a] != c[b]) & ((p[a] != p[b]) | (not x)))
                if not len(pairs):
                    continue
                if across:  # the lower part's document first
                    pairs = np.where((part[pairs[:, 0]] == low[0])[:, None], pairs, pairs[:, ::-1])
                left, a = np.unique(pairs[:, 0], return_inverse=True)
                right, b = np.unique(pairs[:, 1], return_inverse=True)
                shared = shared_members([sets[i] for i in left], [sets[i] for i in right])[a, b].astype(np.int64)
                pairs = pairs[100 * shared >= percent * (n[left][a] + n[right][b] - shared)]
                root = roots(len(ids), pairs)
                linked = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.record_batch({"a": pa.array(ids[root[linked]]), "b": pa.array(ids[linked])})

    return (in_parts(rows).repartition("block").sortWithinPartitions("block")
            .mapInArrow(search, "a long, b long").distinct())


def near_duplicate_groups(documents: DataFrame, *, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest id reachable over links, the document's own
    where it has none. Empty and null texts have no shingles and no links. Rows
    that repeat an id count as one document; rows with a null id are returned
    with their own size and a null component. Other columns are ignored.
    """
    spark = documents.sparkSession
    workspace = new_workspace(spark, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summaries = stored(set_summaries(documents, size), workspace, "summaries")
    common = common_shingles(summaries)
    rows = summaries.where("shingle is null").select("doc_id", "n", "s1", "s2")
    filled = rows.where("n > 0 and doc_id is not null")
    classes = filled.groupBy("n", "s1", "s2").agg(F.min("doc_id").alias("first"))
    copies = stored(filled.join(classes, ["n", "s1", "s2"]).where("doc_id != first").select("doc_id", "first"),
                    workspace, "copies")
    single = documents.where("doc_id is not null").join(sized(copies.select("doc_id")), "doc_id", "left_anti")
    met = stored(meetings(first_shingles(single, common, size, percent)), workspace, "meetings")
    involved = stored(met.select("doc_id").distinct(), workspace, "involved")
    points = stored(per_set(documents.join(sized(involved), "doc_id", "left_semi"), size, "point", count_tree.point),
                    workspace, "points")

    def link(pairs: DataFrame, step: str) -> DataFrame:
        near = stored(possible(pairs, points, percent), workspace, f"{step}_pairs")
        return stored(verified(near, documents, size, percent, f"{workspace}/{step}"), workspace, f"{step}_links")

    links = link(_sized_pairs(met, percent), "hub")
    links = links.union(link(further_hub_pairs(still_apart(met, links), percent), "further"))
    apart = stored(still_apart(met, links), workspace, "apart")
    large = stored(apart.groupBy("shingle").agg(F.count("*").alias("holders"), F.sum("n").alias("total"))
                   .where(F.col("holders") > WHOLE_GROUP), workspace, "large")
    small = apart.join(sized(large.select("shingle")), "shingle", "left_anti")
    near = stored(tree_pairs(small.join(points, "doc_id"), percent), workspace, "tree_pairs")
    more = stored(verified(near, documents, size, percent, f"{workspace}/tree"), workspace, "tree_links")
    wide = stored(outermost(apart.join(sized(large), "shingle")), workspace, "wide")
    wide = stored(merged(wide, workspace), workspace, "merged")
    ids = stored(wide.select("doc_id").distinct(), workspace, "wide_ids")
    members = per_set(documents.join(sized(ids), "doc_id", "left_semi"), size, "members", lambda s: s)
    far = stored(links_between_parts(wide.join(members, "doc_id"), percent), workspace, "part_links")

    everything = links.union(more).union(far).union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    parts = components(everything).withColumnsRenamed({"node": "doc_id"})
    return (rows.join(parts, "doc_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame, *, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without near duplicates of an earlier id; all their columns stay.

    Documents without words, and rows with a null id, are kept.
    """
    groups = near_duplicate_groups(documents, size=size, percent=percent)
    workspace = new_workspace(documents.sparkSession, "near-duplicates")
    extra = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), workspace, "dropped")
    return documents.join(sized(extra), "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
