"""Language identification: known words first, then ever shorter letter groups.

A word seen in training scores by its log frequency in each language. Any other
word is scored by the longest of its letter groups that training has seen, so
names, inflections and compounds still count.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F, types as T

from loanlens.session import materialize

#: Training documents a language, in expectation; each is read whole.
TRAINING_DOCUMENTS = 5000
#: Words, and letter groups of each length, that the model keeps a language.
WORDS = 20_000
GROUPS = 5000
LONGEST = 4
#: Unseen words whose scores a task remembers, with up to ten languages; fewer with more.
REMEMBERED = 300_000

_WORD = re.compile(r"[^\W\d_]+")
_RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def groups(word: str, size: int) -> list[str]:
    """Letter groups of a word; its ends count as letters from two letters on."""
    marked = f"^{word}$" if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


class Model:
    """Log frequencies of words and letter groups in each language."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        column = {lang: i for i, lang in enumerate(self.langs)}
        self.tables: dict[int, dict[str, np.ndarray]] = {}
        for size, own in counts.groupby("size"):
            totals = own.groupby("lang")["total"].first().reindex(self.langs).fillna(1).to_numpy()
            # Alike for all, or languages with few training words would win unseen ones.
            rare = np.full(len(self.langs), np.log(0.5 / (totals.max() + 1)))
            table: dict[str, np.ndarray] = defaultdict(rare.copy)
            for lang, term, n in own[["lang", "term", "n"]].itertuples(index=False):
                table[term][column[lang]] = np.log(n / (totals[column[lang]] + 1))
            self.tables[int(size)] = dict(table)

    def unseen(self, word: str) -> np.ndarray:
        """Mean score of the longest known letter groups; zero if none is known."""
        for size in range(min(LONGEST, len(word) + 2), 0, -1):
            table = self.tables.get(size, {})
            known = [table[g] for g in groups(word, size) if g in table]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.langs))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          documents: int = TRAINING_DOCUMENTS) -> Model:
    """Count words and letter groups of labelled documents.

    About the given number of documents a language, chosen by a hash of the
    text, is read; rows without text or language are ignored. The driver gets
    the most frequent terms only, WORDS and GROUPS a language.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), documents / F.count("*")).alias("share"))
    # Stored first, so that Spark knows the size and need not shuffle texts for a few languages.
    sample = known.join(materialize(shares, "language-shares"), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches):
        for batch in batches:
            totals: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                totals[lang].update(_WORD.findall(text.lower()))
            for lang, words in totals.items():
                terms: Counter = Counter({(0, w): n for w, n in words.items()})
                for word, n in words.items():
                    for size in range(1, LONGEST + 1):
                        for group in groups(word, size):
                            terms[size, group] += n
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(terms), "size": pa.array([s for s, _ in terms], pa.int32()),
                    "term": [t for _, t in terms], "n": list(terms.values())})

    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, size int, term string, n long")
              .groupBy("lang", "size", "term").agg(F.sum("n").alias("n")))
    same = W.partitionBy("lang", "size")
    rank = F.row_number().over(same.orderBy(F.desc("n"), "term"))
    kept = (counts.withColumn("total", F.sum("n").over(same)).withColumn("rank", rank)
            .where(F.col("rank") <= F.when(F.col("size") == 0, WORDS).otherwise(GROUPS)).drop("rank"))
    return Model(kept.toPandas())


def identify(text: Column | str, model: Model) -> Column:
    """The likeliest language of each whole text and its probability.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if the model has seen no language. Ties go to the first language by name.
    """
    def predict(batches):
        words = model.tables.get(0, {})
        place = {word: i for i, word in enumerate(words)}
        remembered = REMEMBERED * 10 // max(10, len(model.langs))
        scores = np.zeros((len(words) + remembered, len(model.langs)), np.float32)
        if words:
            scores[:len(words)] = list(words.values())
        for texts in batches:
            langs, chances = [], []
            for text in texts:
                text = text.as_py() or ""
                found = _WORD.findall(text.lower())
                if not found or not model.langs or not any(map(str.isalpha, text)):
                    langs.append("und")
                    chances.append(0.0)
                    continue
                at = [place.get(w) for w in found]
                total = np.zeros(len(model.langs))
                if None in at:
                    for i, word in enumerate(found):
                        if at[i] is None and (known := place.get(word)) is None:
                            score = model.unseen(word)
                            if len(place) < len(scores):
                                place[word] = len(place)
                                scores[place[word]] = score
                            total += score
                        elif at[i] is None:
                            total += scores[known]
                    at = [i for i in at if i is not None]
                total += scores[at].sum(axis=0, dtype=np.float64) if at else 0
                best = int(np.argmax(total))
                langs.append(model.langs[best])
                chances.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(chances, pa.float64())],
                                             ["lang", "score"])

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, _RESULT)(text)
