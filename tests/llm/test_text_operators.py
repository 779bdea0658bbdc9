"""The text operators against plain versions, on small texts with odd rows. All texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, likelihood, line_quality, near_duplicates, secret_scan
from strata.llm.components import components
from strata.llm.stages import stored
from tests.llm import brute

TEXTS = "doc_id long, text string, source string, component int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "And", "Zoë"]) if rng.random() < 0.4
                    else "".join(rng.choice("abcdeiou") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a passage shared by many, and empty, null, blank and long texts."""
    passage, base = prose(1, 30), prose(2, 120).split()
    out = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "One", 5: "two words", 6: prose(3, 9000)}
    for i in range(20):
        out[100 + i] = prose(50 + i, 60) + "\n" + passage
        out[200 + i] = " ".join(base[:i * 5] + ["changed"] + base[i * 5 + 1:])
        out[300 + i] = prose(4, 40)
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(d, t, None, 7) for d, t in texts.items()], TEXTS).repartition(5).cache()


@pytest.mark.parametrize("batch", [3, 10_000])
def test_near_duplicates_equal_counting_every_pair(spark, documents, texts, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = near_duplicates.near_duplicate_groups(documents).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r[0]: (r[1], r[2]) for r in found} == brute.near_duplicate_groups(texts)


def test_large_groups_are_compared_in_parts_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_ROWS", 20)
    passage = prose(8, 400).split()
    texts = {i: " ".join(passage[2 * i:2 * i + 100] + prose(500 + i, i % 9).split()) for i in range(120)}
    texts |= {200 + i: " ".join(passage[:90] + prose(700 + i, 30).split()) for i in range(80)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = near_duplicates.per_set(documents, near_duplicates.WORDS, "members", lambda s: s)
    rows = sets.select(F.lit(1).alias("shingle"), "doc_id", F.col("doc_id").alias("component"), "members",
                       F.lit(len(texts)).alias("holders"), F.lit(20_000).alias("total"))
    blocks = near_duplicates.in_parts(rows).groupBy("block").count().collect()
    assert len(blocks) == 55 and max(r["count"] for r in blocks) < 80
    links = near_duplicates.links_between_parts(rows, near_duplicates.PERCENT)
    found = {r.node: r.component for r in components(links).collect()}
    expected = brute.near_duplicate_groups(texts)
    assert {d: found.get(d, d) for d in texts} == {d: c for d, (_, c) in expected.items()}
    monkeypatch.setattr(near_duplicates, "WHOLE_GROUP", 10)
    whole = near_duplicates.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in whole} == expected


def test_overlapping_groups_need_each_document_once(spark, scratch):
    groups = {s: range(s, s + 20) for s in range(5)} | {100: range(100, 120), 101: range(119, 139)}
    rows = spark.createDataFrame([(s, d, 7, d, len(g), 7 * len(g)) for s, g in groups.items() for d in g],
                                 "shingle long, doc_id long, n long, component long, holders long, total long")
    found = near_duplicates.merged(stored(rows, scratch, "rows"), scratch).select(rows.columns).collect()
    assert sorted(r.doc_id for r in found) == [*range(24), *range(100, 120), *range(119, 139)]
    assert {(r.holders, r.total) for r in found if r.doc_id < 24} == {(24, 168)}
    assert {(r.shingle, r.holders) for r in found if r.doc_id >= 100} == {(100, 20), (101, 20)}


def test_shingles_that_repeat_everywhere_bring_nobody_together(spark):
    passage = " ".join(f"shared{k}" for k in range(30))
    texts = [(d, passage + "".join(f" own{d}x{k}" for k in range(30))) for d in range(40)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    common = near_duplicates.common_shingles(near_duplicates.set_summaries(documents, 5))
    assert len(common) == 26
    emitted = near_duplicates.first_shingles(documents, common, 5, 75)
    assert near_duplicates.meetings(emitted).count() == 0


@pytest.mark.parametrize("columns", [7, 2048])
def test_shared_members_equal_set_intersections(monkeypatch, columns):
    monkeypatch.setattr(near_duplicates, "COLUMNS", columns)
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.zipf(1.3, 200) % 1000).astype(np.uint64) for _ in range(50)]
    expected = [[len(np.intersect1d(x, y)) for y in sets[20:]] for x in sets[:30]]
    assert near_duplicates.shared_members(sets[:30], sets[20:]).tolist() == expected


def test_one_of_each_group_stays_with_all_columns(documents, texts):
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {
        d for d, (_, c) in brute.near_duplicate_groups(texts).items() if c == d}


def test_windows_of_items_are_found_everywhere(spark, documents, texts):
    passage = texts[100].split("\n")[1]
    items = [(1, passage), (2, prose(2, 120)[200:400]), (3, "ONE"), (4, None), (5, ""), (5, "absent words here")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    expected = brute.overlap(texts, items)
    for block_bytes in (decontamination.BLOCK_BYTES, 3000):
        found = decontamination.contamination(documents, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    clean = decontamination.remove_contaminated(documents, benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, (_, hit, _) in expected.items() if not hit}


def test_known_secrets_and_random_strings(spark):
    rng = random.Random(5)
    key = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    texts = {i: prose(i, 80) for i in range(60)}  # the credentials below are random strings made for this test
    for i in range(30):
        texts[i] += f" é password={key('abcdef0123456789', 20)} token: '{key('xyzABC123', 5)}' AKIA{key('ABC234', 16)}"
    texts[50] += " " + key("ABCDEFGHabcdefgh0123456789", 40)
    texts |= {70: None, 71: "", 72: "token=token: abcdefgh secret = x"}
    samples = [(key("ABCDEFGHIJabcdefghij0123456789", 30), True) for _ in range(300)]
    samples += [(w, False) for i in range(20) for w in prose(i, 80).split() if w.isascii()]
    table = secret_scan.ratio_table(spark.createDataFrame(samples, "value string, secret boolean"))
    found = secret_scan.scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), table)
    rows = {r.doc_id: r for r in found.select("doc_id", secret_scan.listed(F.col("base")).alias("b"), "random").collect()}
    assert {d: r.b for d, r in rows.items()} == {d: ",".join(brute.secret_spans(t)) for d, t in texts.items()}
    assert [d for d, r in rows.items() if r.random] == [50]


def test_random_strings_are_found_behind_ordinary_text(spark):
    rng = random.Random(6)  # the credentials below are random strings made for this test
    key = lambda n: "".join(rng.choice("ABCDEFGHIJabcdefghij0123456789") for _ in range(n))
    folders = "/static/documents/archive/images/"
    samples = [(key(30), True) for _ in range(300)] + [(folders + w, False) for w in prose(7, 300).split() if w.isascii()]
    table = secret_scan.ratio_table(spark.createDataFrame(samples, "value string, secret boolean"))
    texts = [(i, f"see {folders * 3}{key(24) if i % 2 else 'static'}{folders} there") for i in range(20)]
    found = secret_scan.scan(spark.createDataFrame(texts, "doc_id long, text string"), table).collect()
    assert {r.doc_id for r in found if r.random} == {i for i, _ in texts if i % 2}


def test_word_model_and_lattice(spark, documents, texts):
    learn = {d for d in texts if d % 3}
    pieces = [bytes([b]) for b in range(256)] + [b" the", b"ab", b"ou"]
    rows = likelihood.document_scores(documents.withColumn("learn", F.col("doc_id") % 3 != 0), pieces,
                                      np.log(np.full(259, 1 / 259))).collect()
    expected = brute.word_model(texts, learn)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:3]
        assert r.base_score == pytest.approx(expected[r.doc_id][3])
        assert r.score < 0
    assert len(rows) == len(texts)


def test_lattice_sums_all_segmentations():
    from strata.llm.lattice import Lattice
    lattice = Lattice([b" ", b"a", b"b", b"ab", b" a"], np.log([0.1, 0.2, 0.3, 0.25, 0.15]))
    word = np.frombuffer(b"ab", np.uint8)
    total = 0.1 * 0.2 * 0.3 + 0.1 * 0.25 + 0.15 * 0.3
    assert np.exp(lattice.word_logs(word, np.array([0, 2])))[0] == pytest.approx(total)
    uses = lattice.expected_uses(word, np.array([0, 2]), np.array([2.0]))
    assert uses[3] == pytest.approx(2 * 0.1 * 0.25 / total)


def test_line_quality_on_held_out_documents(spark):
    junk = lambda i: "\n".join([prose(i, 5), " | ".join(prose(i, 30).split())] if i % 2 else [prose(i, 40).upper() + "!!"])
    rows = [(i, junk(i) if i % 4 == 0 or i % 4 == 1 else prose(i, 50), i % 4 > 1) for i in range(400)]
    rows += [(900, None, None), (901, "", None), (902, "\n\n", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, None if q is None else int(q)) for i, _, q in rows], "doc_id long, quality int")
    model = line_quality.train(docs, labels.where("doc_id < 300"))
    found = {r.doc_id: r.score for r in line_quality.score(docs, model).collect()}
    assert all((found[i] >= 0.3) == q for i, _, q in rows if q is not None and i >= 300)
    assert len(found) == len(rows) and all(0 <= x <= 1 for x in found.values())
    empty = line_quality.train(docs, labels.where("false"))
    assert {r.score for r in line_quality.score(docs, empty).collect()} == {0.5}
