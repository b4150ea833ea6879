"""Packing, vector search, address rules and archives on small built rows."""

import hashlib
import base64
import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from loanlens.llm import packing, queries, url_filter, vector_search, warc

#: Includes empty and null texts, runs of white space and the name of a special token.
TEXTS = [None, "", "a", "two words", "  odd \n\n  spaces\t end ", "<|endoftext|> plain", "naïve café", "x y " * 4000] \
    + [f"text {i} " * (i % 60) for i in range(200)]


def test_pieces_hold_the_tokenizers_ids_and_sequences_are_full(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    special = packing.special_tokens(spark, f"{folder}/byte_bpe_50k.json")
    packed = packing.pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", special=special).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = packed[packed.doc_id == i].sort_values("piece")
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert (own.length.iloc[1:] == 2048).all()
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == list(own.ids_crc32)
    ordered = packed.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length
    assert (ordered.offset == filled.cumsum() - ordered.length).all() and filled.sum().max() <= 2048
    assert filled.ngroups <= -(-packed.length.sum() // 2048) + 1
    assert packing.pack_documents(docs.where("false"), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_evolution_beats_or_equals_best_fit():
    rng = np.random.default_rng(1)
    for _ in range(5):
        sizes = rng.integers(200, 700, 150)
        plain = packing.best_fit(sizes, np.argsort(-sizes, kind="stable"), 1000)
        best = packing.evolve(sizes, [], 1000, rng)[0]
        assert len(best.groups) <= len(plain.groups)
        assert sorted(i for g in best.groups for i in g) == list(range(150))
        assert all(sizes[g].sum() + room == 1000 for g, room in zip(best.groups, best.room))


def test_evolution_improves_on_best_fit_where_sizes_are_hard():
    rng = np.random.default_rng(2)
    sizes = rng.integers(400, 1100, 1500)
    plain = packing.best_fit(sizes, np.argsort(-sizes, kind="stable"), 2048)
    best = packing.evolve(sizes, [], 2048, rng)[0]
    assert len(best.groups) <= 0.99 * len(plain.groups)
    assert sorted(i for g in best.groups for i in g) == list(range(1500))


def test_search_finds_nearly_all_nearest(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 400)
    rng = np.random.default_rng(2)
    data = rng.normal(size=(1500, 16)).astype(np.float32) * rng.random((1500, 1)).astype(np.float32)
    data[40:70] = data[3]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    asked = vectors.where("vec_id % 20 = 0")
    found = vector_search.search(vector_search.build_index(vectors), asked).toPandas()
    hits, wide = 0, data.astype(np.float64)
    for i in range(0, 1500, 20):
        score = wide @ wide[i]
        true = [j for j in np.lexsort((np.arange(1500), -score)) if j != i][:20]
        own = found[found.query_id == i].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21))
        assert np.allclose(own.score, score[own.vec_id], rtol=0, atol=1e-12)
        hits += len(set(true) & set(own.vec_id))
    assert hits >= 0.9 * 75 * 20 and found.query_id.nunique() == 75
    few = vectors.where("vec_id < 3")
    assert vector_search.search(vector_search.build_index(few), few).count() == 6
    short = spark.createDataFrame([(3000, [1.0, 2.0]), (3001, [2.0, 1.0])], "vec_id long, embedding array<float>")
    mixed = vector_search.search(vector_search.build_index(few.union(short)), few.union(short)).toPandas()
    assert len(mixed) == 8 and ((mixed.query_id >= 3000) == (mixed.vec_id >= 3000)).all()
    none = vectors.where("false")
    assert vector_search.search(vector_search.build_index(none), few).count() == 0


def test_blocks_reach_aliases_and_allow_wins(spark):
    rows = [(1, "http://bad.net/es/1", None), (2, "https://mirror.org/a", "<link rel='canonical' href='http://hop.org/b'>"),
            (3, "http://hop.org/b", '<meta http-equiv="refresh" content="0; url=http://bad.net/es/1">'),
            (4, "https://www.mirror.org/a/#top", ""), (5, "http://clean.org/", ""), (6, None, None), (7, "no scheme", ""),
            (8, "http://WWW.Example.com/en/x", '<link rel="canonical" href="http://bad.net/es/1">'), (9, "http://com", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    links = url_filter.links_in(pages)
    judge = lambda rows, links: {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(rows, rules, links).collect()}
    got = judge(pages.where("page_id <> 8"), links.where("source not like '%Example%'"))
    assert got == {1: ("net/es/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "block"), 5: (None, "allow"),
                   6: (None, "allow"), 7: (None, "allow"), 9: (None, "allow")}
    got = judge(pages, links)
    assert got[8] == ("www.example.com/en/", "allow") and got[1] == ("net/es/", "block") and got[2] == (None, "allow")
    assert url_filter.judge(pages.where("false"), rules, links.where("false")).count() == 0


def test_pages_that_differ_in_their_query_are_no_aliases(spark):
    link = "<link rel='canonical' href='http://bad.net/es/1'>"
    pages = spark.createDataFrame([(1, "http://a.org/view?id=1", link), (2, "http://a.org/view?id=2", ""), (3, "http://a.org/view", ""),
                                   (4, "https://www.a.org/view?id=1#top", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("net", "/es/", "block")], "host string, path string, verdict string")
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, rules, url_filter.links_in(pages)).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow", 4: "block"}


def test_relative_links_reach_the_rules(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    targets = {"/es/x": "http://a.net/es/x", "//b.net/es/y": "http://b.net/es/y", "c": "http://a.net/d/c",
               "../es/./z/": "http://a.net/es/z/", "../../..": "http://a.net/", "?next=http://b.net/": "http://a.net/d/start?next=http://b.net/",
               "https://c.net/e": "https://c.net/e", "mailto:x@a.net": None}
    pages = spark.createDataFrame(
        [(i, f"http://a.net/d/start?n={i}", refresh.format(t)) for i, t in enumerate(targets)]
        + [(20, "http://a.net/other", '<base href="/es/"><link rel=canonical href="q">'), (21, "plain", refresh.format("/es/x"))],
        "page_id long, url string, html string")
    got = {r.source: r.target for r in url_filter.links_in(pages).collect()}
    want = {f"http://a.net/d/start?n={i}": t for i, t in enumerate(targets.values()) if t}
    assert got == {**want, "http://a.net/other": "http://a.net/es/q"}
    rules = spark.createDataFrame([("net", "/es/", "block")], "host string, path string, verdict string")
    start = pages.where("page_id = 0")
    assert url_filter.judge(start, rules, url_filter.links_in(start)).first().verdict == "block"


def test_archives_round_trip_in_chunks(spark, scratch):
    big = "".join(chr(97 + i * i % 23) for i in range(25_000)) + "\r\n\r\nWARC/1.1 é"
    rows = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (3, None, big), (4, "u", None), (5, "u", ""), (6, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("refers_to", F.lit("x"))
    files = warc.write_archives(pages, f"{scratch}/warc")
    assert files.agg(F.sum("records")).first()[0] == 6
    chunks = warc.read_chunks(files, chunk_bytes=1000).toPandas().sort_values(["record_id", "chunk"])
    assert b"".join(chunks[chunks.record_id == "3"].data.map(bytes)) == big.encode()
    assert chunks.data.map(len).max() <= 1000 and (chunks[chunks.record_id == "3"].chunk.max() >= 25)
    got = {int(r.record_id): r for r in warc.summarise(warc.read_chunks(files, with_data=False)).collect()}
    for i, _, html in rows:
        body = (html or "").encode()
        assert got[i].payload_bytes == len(body)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: "1", 3: None, 4: None, 5: "4", 6: "1"}
    assert warc.summarise(warc.read_chunks(warc.write_archives(pages.where("false"), f"{scratch}/none"))).count() == 0
