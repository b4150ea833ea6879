"""Lexical search, sharding and spelling variants against plain versions."""

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import lexical_search, sharding, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs, queries, k=20):
    """All documents scored for every query."""
    held = {i: Counter(TERM.findall((text or "").translate(LOWER))) for i, text in docs}
    held = {i: c for i, c in held.items() if c}
    n_docs, n_words = len(held), sum(c.total() for c in held.values())
    df = Counter(itertools.chain.from_iterable(held.values()))
    rows = []
    for item, text in queries:
        scores = []
        for i, c in held.items():
            m = 75 + (25 * c.total() * n_docs) // n_words
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t in TERM.findall((text or "").translate(LOWER))), i))
        rows += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(rows)


@pytest.mark.parametrize("cells", [lexical_search.CELLS, 1 << 12])
def test_search_equals_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 8)
    monkeypatch.setattr(lexical_search, "SUMMARY_WORDS", 4)
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "naïve", "a_b", "x.y"]
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=chance / chance.sum()))
    docs = [(i, text(int(rng.integers(1, 80)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, " .,;\n"), (403, text(5000)), *((500 + i, "w1 w2 w50") for i in range(40))]
    queries = [(1, "W1 w50 w50 été"), (2, text(30)), (3, None), (4, "nothing"), (5, "w59"), (6, ""), (7, " ".join(words))]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x"))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = sorted(map(tuple, lexical_search.search(table, asked).collect()))
    assert got == plain_search(docs, queries)
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 10)
    assert sorted(map(tuple, lexical_search.search(table, asked).collect())) == got
    assert lexical_search.search(table.where("false"), asked).count() == 0
    assert lexical_search.search(table, asked.where("false")).count() == 0


def test_shards_are_contiguous_balanced_and_keep_copies(spark, scratch):
    rng = np.random.default_rng(4)
    docs = [(i, "é" * int(rng.integers(0, 400))) for i in range(3000)] + [(3000 + i, "the same text" * 20) for i in range(1500)]
    docs += [(5000 + i, f"pair {i // 2}") for i in range(600)] + [(6000, None), (6001, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("shard", F.lit("x"))
    got = {r.doc_id: r for r in sharding.assign_shards(table, 7).collect()}
    size = {i: len((t or "").encode()) + 8 for i, t in docs}
    assert {i: (r.size, r.text_crc32) for i, r in got.items()} == {i: (size[i], zlib.crc32((t or "").encode())) for i, t in docs}
    shards = {}
    for i, r in got.items():
        shards.setdefault(r.shard, []).append((r.slot, i))
    assert sorted(shards) == list(range(7))
    assert all(sorted(s for s, _ in own) == list(range(len(own))) for own in shards.values())
    target = sum(size.values()) / 7
    assert all(abs(sum(size[i] for _, i in own) - target) <= 0.02 * target + 2 * max(size.values()) for own in shards.values())
    assert all(got[5000 + i].shard == got[5001 + i].shard for i in range(0, 600, 2))
    assert sharding.assign_shards(table.where("false"), 7).count() == 0
    huge = sharding.assign_shards(spark.createDataFrame([(1, "a"), (2, "b" * 9999), (3, None)], "doc_id long, text string"), 5).collect()
    assert len(huge) == 3 and all(0 <= r.shard < 5 for r in huge)
    sharding.write_shards(table.drop("shard"), sharding.assign_shards(table, 7), f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert {r.doc_id: r.shard for r in written.collect()} == {i: r.shard for i, r in got.items()}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def test_spellings_equal_comparing_all_words(spark):
    rng = np.random.default_rng(5)
    base = ["".join(rng.choice(list("abcé"), int(rng.integers(6, 12)))) for _ in range(60)]
    near = set(base)
    for word in base:
        for _ in range(6):
            at, letter = int(rng.integers(0, len(word))), str(rng.choice(list("abcé")))
            near |= {word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]}
    counts = {w: int(5 ** rng.integers(0, 5)) + int(rng.integers(0, 3)) for w in sorted(near)}
    docs = [(i, f"{w.upper() if w.isascii() and i % 2 else w} 12,") for i, w in enumerate(w for w, n in counts.items() for _ in range(n))]
    table = spark.createDataFrame([*docs, (-1, None), (-2, ""), (-3, "short ab7cd")], "doc_id long, text string")
    got = {r.word: r for r in spelling.group_spellings(spelling.words_in(table)).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms = {}
    for w, n in kept.items():
        close = [x for x in kept if one_edit(w, x)]
        best = min(close, key=lambda x: (-kept[x], x), default=None)
        forms[w] = (len(close), best if best and kept[best] >= 5 * n else None)
    assert {w: (r.n, r.n_near, r.form, r.form_n) for w, r in got.items()} == {
        w: (n, forms[w][0], forms[w][1], kept.get(forms[w][1])) for w, n in kept.items()}
    for w in kept:
        root = w
        while forms[root][1]:
            root = forms[root][1]
        assert got[w].root == root
    assert any(got[r.root].word != r.form for r in got.values() if r.form)
    assert spelling.group_spellings(spelling.words_in(table.where("false"))).count() == 0
