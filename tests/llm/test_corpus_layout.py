"""Mixing, sharding, token ids, archives and vectors: round trips and brute force on small made-up rows."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import byte_codes, mixing, sharding, token_ids, vector_duplicates, warc
from strata.session import new_workspace


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, f"text {i} " * (i % 7), "big" if i % 10 else "small", "x") for i in range(500)]
    rows += [(600, None, None, None), (601, "", "big", None), (602, "a<|endoftext|>  b\n\n c.,.", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot string").cache()


def test_mixture_keeps_every_document_and_repeats_small_sources(documents):
    rows = mixing.mix(documents, evenness=1.0, repetitions=3.0, block_tokens=500).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in documents.collect()}
    times = lambda source: sum(r.source == source for r in rows) / documents.where(F.col("source") == source).count()
    assert times("big") < 1.2 < times("small") <= 3.1
    assert len({(r.doc_id, r.mix_epoch) for r in rows}) == len(rows)
    assert mixing.mix(documents.where("false")).count() == 0


def test_shards_are_even_and_gapless(documents):
    rows = sharding.shuffled(documents, bucket_bytes=2000).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(8)]
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in documents.collect())
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))] != sorted(r.doc_id for r in rows)
    assert sharding.shuffled(documents.where("false")).count() == 0


def test_byte_codes_round_trip():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], range(1000)):
        values = np.array(values, np.uint32)
        assert byte_codes.decode(*byte_codes.encode(values), len(values)).tolist() == values.tolist()


def test_token_ids_read_back_as_the_tokenizer_gives_them(documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_ids.write_and_check(documents, path).collect()}
    for row in sorted(documents.collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, token_ids.END_ID]
        r = found[row.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_ids.PieceEncoder(file.read(), remembered=1000)
    whole, given = encoder._whole, []
    monkeypatch.setattr(encoder, "_whole", lambda texts: given.extend(texts) or whole(texts))
    for first in (0, 4000):
        texts = [f"wörd{n} it's{n}, n{n}.\n\n ({n})  'll\u3000x " for n in range(first, first + 4000)] + [None, "", "\n"]
        ids, sizes = encoder.encode(pa.array(texts))
        expected = whole([t or "" for t in texts])
        assert sizes.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]
    assert len(given) < 500


def test_packed_corpus_stands_in_the_reading_order_of_the_mixture(spark, documents):
    assert "mix_block" in corpus_pipeline.mixed_sources(spark, documents, "").columns
    mixed = mixing.mix(documents, evenness=1.0, repetitions=3.0, block_tokens=500)
    packed = corpus_pipeline.packed_tokens(spark, mixed, "").collect()
    assert [r.doc_id for r in sorted(packed, key=lambda r: r.start)] == [r.doc_id for r in mixed.collect()]


def test_archives_give_back_every_page(spark):
    pages = {1: "<p>é</p>" * 400, 2: "same", 3: "same", 4: None, 5: "", 6: "\r\n\r\nWARC/1.1\r\n", 7: "same"}
    table = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in pages.items()],
                                  "page_id long, url string, html string")
    manifest = warc.write(table, new_workspace(spark, "warc-test"), chunk_bytes=1000, file_bytes=2000)
    chunks = warc.read(manifest, chunk_bytes=700).collect()
    readers = warc.read(manifest).select(F.spark_partition_id()).distinct().count()
    assert manifest.count() > 3 and readers > 1
    last = {c.record_id: c for c in chunks if c.last}
    assert len(last) == len(pages)
    for i, html in pages.items():
        payload, c = (html or "").encode(), last[f"urn:page:{i}"]
        keeper = max(j for j, h in pages.items() if (h or "") == (html or ""))
        assert (c.bytes_so_far, c.digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (c.record_type, c.refers_to) == (("response", None) if keeper == i else ("revisit", f"urn:page:{keeper}"))
        if keeper == i:
            own = sorted((x for x in chunks if x.record_id == c.record_id), key=lambda x: x.chunk_no)
            assert b"".join(x.data for x in own) == payload


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(30)]
    short = rng.standard_normal(8)
    rows += [(100, short.tolist()), (101, short.tolist()), (102, (short * 2 + 0.001).tolist()), (103, [1.0, 2.0])]
    found = vector_duplicates.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    linked = {r.vec_id: (r.n_links, r.component_id) for r in found.where("vec_id >= 100").collect()}
    assert linked == {100: (2, 100), 101: (2, 100), 102: (2, 100), 103: (0, 103)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 32))
    vectors = np.concatenate([c + rng.standard_normal((25, 32)) * 0.2 for c in centres] + [rng.standard_normal((60, 32))])
    vectors[40:60] = vectors[40]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0], []]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.linked_vectors(table, recall=1 - 1e-9).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    root = vector_duplicates.roots(len(units), np.argwhere(linked))
    expected = {i: (int(linked[i].sum()) - 1, int(root[i])) for i in range(len(units))}
    assert found == expected | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
