"""Rank all documents for a set of queries by weighted word matches, exactly.

Documents are dealt into shards. Within a shard, each query word's posting list
is clustered by the similarity of its documents, and every block of the list
keeps the largest value that any of its documents has for each word (its
summary). A query visits blocks in the order of the score that their summaries
allow, and stops only when no summary left allows a score as high as the k-th
best found. No document that belongs in the answer is ever skipped.

Scores use whole numbers only; ``match_value`` and ``word_weight`` define them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from loanlens.llm.spans import blocks
from loanlens.session import materialize

#: Documents times query words that a shard holds as one table of numbers.
CELLS = 1 << 24
#: Usual number of documents in a block of a posting list.
BLOCK_DOCS = 64
#: Directions that document similarity is measured in.
SKETCH = 16
#: Queries are taken together until they hold this many distinct words.
BLOCK_WORDS = 1 << 16
#: Words of a query, the heaviest ones, that summaries cover one by one; for the
#: rest, the bound takes MOST_VALUE, which no match value exceeds.
SUMMARY_WORDS = 256
MOST_VALUE = 1_000_000

_INSIDE = np.ones(256, bool)
_INSIDE[:128] = [chr(c).isalnum() for c in range(128)]


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, word hashes and their rows, for some texts at a time.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z count as their lower case.
    """
    for block in blocks(texts):
        start, end, rows = block.spans(_INSIDE[block.data])
        yield block.first, block.rows, block.hashes(start, end, fold_case=True), rows


@dataclass
class Questions:
    """Queries in numbers: each one's id, its words' places in the vocabulary, and their repeats."""

    ids: list
    words: list[np.ndarray]
    repeats: list[np.ndarray]
    vocabulary: np.ndarray


def _question_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Questions]:
    """Take queries one after the other, as many as BLOCK_WORDS allows."""
    ids, found, held = [], [], 0
    for row in queries.select(id_col, text_col).toLocalIterator():
        own = [hashes for _, _, hashes, _ in _words(pa.array([row[1]], pa.string()))]
        distinct = np.unique(np.concatenate(own), return_counts=True)
        if ids and held + len(distinct[0]) > BLOCK_WORDS:
            yield _questions(ids, found)
            ids, found, held = [], [], 0
        ids.append(row[0])
        found.append(distinct)
        held += len(distinct[0])
    if ids:
        yield _questions(ids, found)


def _questions(ids: list, found: list) -> Questions:
    vocabulary = np.unique(np.concatenate([words for words, _ in found]))
    return Questions(ids, [np.searchsorted(vocabulary, words) for words, _ in found], [n for _, n in found], vocabulary)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The k documents with the highest score above 0 for every query.

    Returns the query's id, ``rank`` from 1, the document's id and ``score``;
    equal scores go to the smaller id. Null texts and texts without words match
    nothing and do not count as documents. Documents with a null id count in the
    statistics but are not returned; rows with equal ids are separate documents,
    and queries with equal ids separate queries. Queries are read in blocks, each
    of which passes over the documents once.
    """
    answers = [_search_block(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), block, k)
               for block in _question_blocks(queries, query_id, query_text)]
    if not answers:
        answers = [docs.sparkSession.createDataFrame([], "asked long, rank int, id long, score long")]
    return reduce(DataFrame.union, answers).select(
        F.col("asked").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _search_block(docs: DataFrame, questions: Questions, k: int) -> DataFrame:
    """Stored: the answers to one block of queries, which ``query`` numbers."""
    postings = count_words(docs, questions.vocabulary)
    n_docs, n_words = postings.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(questions.vocabulary), np.int64)
    for word, df in postings.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        holding[word] = df
    weights = np.array([word_weight(n_docs, int(df)) for df in holding], np.int64)
    shard_docs = max(1, CELLS // max(len(weights), 1))
    shards = max(1, -(-n_docs // shard_docs))
    dealt = postings.where("id is not null").withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    corpus = Corpus(n_docs, n_words or 1, weights)
    # The k-th best score in one shard is a floor for the whole corpus.
    floor = np.zeros(len(questions.ids), np.int64)
    for query, score in (_visit(dealt.where("shard = 0"), questions, corpus, floor, k).groupBy("query")
                         .agg(F.when(F.count("*") >= k, F.min("score"))).toLocalIterator()):
        floor[query] = score or 0
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = _visit(dealt, questions, corpus, floor, k).withColumn("rank", rank).where(F.col("rank") <= k)
    asked = docs.sparkSession.createDataFrame(list(enumerate(questions.ids)), "query int, asked long")
    return materialize(best, "answers").join(F.broadcast(asked), "query").select("asked", "rank", "id", "score")


def count_words(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Stored: for each document with words, their number ``n`` and the vocabulary's words in it with counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        for batch in batches:
            for first, n_rows, hashes, rows in _words(batch.column(1)):
                n = np.bincount(rows, minlength=n_rows)
                at = np.minimum(np.searchsorted(shared.value, hashes), max(len(shared.value) - 1, 0))
                known = shared.value[at] == hashes if len(shared.value) else np.zeros(len(hashes), bool)
                pairs, counts = np.unique(rows[known] * len(shared.value) + at[known], return_counts=True)
                row, word = np.divmod(pairs, max(len(shared.value), 1))
                bounds = pa.array(np.searchsorted(row, np.arange(n_rows + 1)), pa.int32())
                own = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n_rows), pa.array(n, pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(word, pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))], ["id", "n", "words", "counts"])
                yield own.filter(pa.array(n > 0))

    found = docs.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(count, "id long, n long, words array<int>, counts array<int>")
    return materialize(found.withColumn("row", F.monotonically_increasing_id()), "query-words")


def word_weight(n_docs: int, holding: int) -> int:
    """A word's weight: higher the fewer documents hold it."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def match_value(counts: np.ndarray, n: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What a word that occurs counts times adds per unit of weight, less in long documents."""
    length = 75 + 25 * n * n_docs // n_words
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


@dataclass
class Corpus:
    """What scores need to know about all documents."""

    n_docs: int
    n_words: int
    weights: np.ndarray


def _visit(dealt: DataFrame, questions: Questions, corpus: Corpus, floor: np.ndarray, k: int) -> DataFrame:
    """The k best documents of each shard for each query, as far as they reach its floor."""
    wanted = [_Wanted.of(words, corpus.weights[words] * repeats, least)
              for words, repeats, least in zip(questions.words, questions.repeats, floor)]
    directions = np.random.default_rng(5).normal(size=(len(corpus.weights), SKETCH)).astype(np.float32)
    directions *= corpus.weights[:, None]
    shared = dealt.sparkSession.sparkContext.broadcast((wanted, directions, corpus))

    def answer(table: pa.Table) -> pa.Table:
        wanted, directions, corpus = shared.value
        shard = _Shard(table, wanted, directions, corpus)
        best = [shard.best(w, k) for w in wanted]
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate(x) for x in zip(*best))
        return pa.table({"query": pa.array(query, pa.int32()), "id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())})

    return dealt.groupBy("shard").applyInArrow(answer, "query int, id long, score long")


@dataclass
class _Wanted:
    """One query: its words by weight, and how many of them lead to an answer.

    A document that holds none of the first ``leading`` words stays below the floor.
    """

    words: np.ndarray
    weights: np.ndarray
    leading: int
    floor: int

    @classmethod
    def of(cls, words: np.ndarray, weights: np.ndarray, floor: int) -> _Wanted:
        order = np.argsort(-weights, kind="stable")
        words, weights = words[order], weights[order]
        words, weights = words[weights > 0], weights[weights > 0]
        reach = np.cumsum(weights[::-1])[::-1] * MOST_VALUE
        return cls(words, weights, int(np.count_nonzero(reach >= floor)), int(floor))


class _Shard:
    """A shard's match values and, for the words that lead to answers, blocked posting lists."""

    def __init__(self, table: pa.Table, wanted: list[_Wanted], directions: np.ndarray, corpus: Corpus):
        words, counts = (table.column(c).combine_chunks() for c in ("words", "counts"))
        rows = np.repeat(np.arange(len(table)), np.diff(words.offsets.to_numpy()))
        cols, n = words.flatten().to_numpy(), table.column("n").to_numpy()
        counts = counts.flatten().to_numpy().astype(np.int64)
        self.ids = table.column("id").to_numpy()
        self.values = np.zeros((len(table), len(corpus.weights)), np.int32)
        self.values[rows, cols] = match_value(counts, n[rows], corpus.n_docs, corpus.n_words)
        sketch = self.values @ directions
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        self.lists = {}
        order = np.argsort(cols, kind="stable")
        bounds = np.searchsorted(cols[order], np.arange(len(corpus.weights) + 1))
        for word, beside in _asked_together(wanted).items():
            members = rows[order[bounds[word]:bounds[word + 1]]]
            if len(members):
                self.lists[word] = self._cluster(members, sketch[members], beside)

    def _cluster(self, members: np.ndarray, sketch: np.ndarray, beside: np.ndarray) -> tuple:
        """Blocks of similar documents, and the largest value in each for each word beside this one."""
        block = np.argmax(sketch @ sketch[::BLOCK_DOCS].T, axis=1)
        order = np.argsort(block, kind="stable")
        members, block = members[order], block[order]
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        most = np.maximum.reduceat(self.values[np.ix_(members, beside)], starts, axis=0)
        return np.split(members, starts[1:]), beside, most

    def best(self, query: _Wanted, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents, if at least the floor and above 0."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        own = [self.lists[w] for w in query.words[:query.leading].tolist() if w in self.lists]
        if not own:
            return ids, scores
        summed = query.words[:SUMMARY_WORDS]
        rest = int(query.weights[SUMMARY_WORDS:].sum()) * MOST_VALUE
        bounds = np.concatenate([most[:, np.searchsorted(beside, summed)] @ query.weights[:SUMMARY_WORDS]
                                 for _, beside, most in own]) + rest
        members = [block for blocks, _, _ in own for block in blocks]
        least, seen = max(query.floor, 1), np.zeros(len(self.ids), bool)
        for at in np.argsort(-bounds, kind="stable"):
            if bounds[at] < least:
                break
            fresh = members[at][~seen[members[at]]]
            if not len(fresh):
                continue
            seen[fresh] = True
            value = self.values[np.ix_(fresh, query.words)] @ query.weights
            good = value >= least
            ids, scores = np.append(ids, self.ids[fresh[good]]), np.append(scores, value[good])
            if len(ids) >= k:
                top = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top], scores[top]
                least = max(least, int(scores[-1]))
        return ids, scores


def _asked_together(wanted: list[_Wanted]) -> dict[int, np.ndarray]:
    """For each word that leads to answers, the sorted words that queries with it sum up."""
    found: dict[int, list[np.ndarray]] = {}
    for query in wanted:
        for word in query.words[:query.leading].tolist():
            found.setdefault(word, []).append(query.words[:SUMMARY_WORDS])
    return {word: np.unique(np.concatenate(words)) for word, words in found.items()}
