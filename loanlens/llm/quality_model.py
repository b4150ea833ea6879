"""Document quality by attention over passages.

A document is a bag of passages, and only the whole document has a label. Every
passage is encoded; a gated attention layer learns which passages decide, and a
logistic output scores their weighted mean. One bad stretch in a long document
can so be found without labelled passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from loanlens.llm.spans import Block, blocks, mix

#: Words a passage.
PASSAGE_WORDS = 64
#: Labelled documents that training reads at most, in expectation; each whole.
TRAINING_DOCUMENTS = 6000
HIDDEN = 12
STEPS = 400

_CLASS = np.full(256, 4, np.int64)
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[128:] = 3
for _number, _char in enumerate("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n"):
    _CLASS[ord(_char)] = 5 + _number
_CLASSES = int(_CLASS.max()) + 1
FEATURES = _CLASSES + 3


def encode(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a block's texts, and the texts' first passages.

    Features are the shares of character classes, the mean word length, and the
    shares of distinct words and word pairs. A text without words has one
    passage of zeros.
    """
    start, end, rows = block.words()
    first_word = np.searchsorted(rows, np.arange(block.rows + 1))
    n_words = np.diff(first_word)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.concatenate(([0], np.cumsum(n_passages)))
    passage = first[rows] + (np.arange(len(start)) - first_word[rows]) // PASSAGE_WORDS
    out = np.zeros((first[-1], FEATURES), np.float32)
    if not len(start):
        return out, first
    words = np.bincount(passage, minlength=first[-1])
    begins = np.append(np.flatnonzero(np.diff(passage, prepend=-1)), len(start))
    of_byte = np.repeat(passage[begins[:-1]], np.diff(np.append(start[begins[:-1]], len(block.data))))
    body = block.data[start[0]:]
    counts = np.bincount(of_byte * _CLASSES + _CLASS[body], minlength=first[-1] * _CLASSES).reshape(-1, _CLASSES)
    full = words > 0
    out[:, :_CLASSES] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    out[full, _CLASSES] = np.log1p(np.bincount(passage, end - start, first[-1])[full] / words[full]) / 4
    hashes = block.hashes(start, end, fold_case=True)
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    for column, (items, where) in enumerate(((hashes, passage), (pairs, passage[:-1]))):
        keys = np.unique(mix(items + where.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_index=True)[1]
        out[full, _CLASSES + 1 + column] = (np.bincount(where[keys], minlength=first[-1]) / np.maximum(words, 1))[full]
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Weights of the gated attention and of the output layer."""

    shift: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (passages - self.shift) / self.scale, first)["p"]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    t, g = np.tanh(x @ w["V"]), _sigmoid(x @ w["U"])
    e = (t * g) @ w["a"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, first[:-1]), np.diff(first)))
    a = e / np.repeat(np.add.reduceat(e, first[:-1]), np.diff(first))
    z = np.add.reduceat(a[:, None] * x, first[:-1])
    return {"t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["c"] + w["b"])}


def fit(passages: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 5) -> Model:
    """Minimise the log loss of document labels by Adam over all bags at once."""
    shift, scale = passages.mean(axis=0), passages.std(axis=0) + 0.02
    x, sizes = (passages - shift) / scale, np.diff(first)
    rng, d = np.random.default_rng(seed), passages.shape[1]
    w = {"V": rng.normal(0, d ** -0.5, (d, HIDDEN)), "U": rng.normal(0, d ** -0.5, (d, HIDDEN)),
         "a": rng.normal(0, 0.1, HIDDEN), "c": np.zeros(d), "b": np.zeros(1)}
    m, v = ({k: np.zeros_like(u) for k, u in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f = _forward(w, x, first)
        off = (f["p"] - labels) / len(labels)
        of_passage = np.repeat(off, sizes)
        pull = x @ w["c"]
        de = f["a"] * of_passage * (pull - np.repeat(f["z"] @ w["c"], sizes))
        gate = de[:, None] * w["a"]
        grads = {"c": f["z"].T @ off + 1e-4 * w["c"], "b": np.array([off.sum()]), "a": (f["t"] * f["g"]).T @ de,
                 "V": x.T @ (gate * f["g"] * (1 - f["t"] ** 2)), "U": x.T @ (gate * f["t"] * f["g"] * (1 - f["g"]))}
        for k, grad in grads.items():
            m[k] = 0.9 * m[k] + 0.1 * grad
            v[k] = 0.999 * v[k] + 0.001 * grad ** 2
            w[k] = w[k] - 0.03 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
    return Model(shift, scale, w)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", documents: int = TRAINING_DOCUMENTS) -> Model | None:
    """Fit the model on documents labelled 0 or 1; None where a label is missing.

    About the given number of labelled documents, chosen by a hash of the id, is
    encoded on the executors; the driver gets their passages' features. Null
    ids and labels are ignored; an id labelled twice counts as its lower label.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("double").alias("label")))
    share = min(1.0, documents / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def read(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                passages, first = encode(block)
                own = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array([passages[a:b].tobytes() for a, b in zip(first[:-1], first[1:])])],
                    ["label", "passages"])

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, "id")
            .select("label", "text").mapInArrow(read, "label double, passages binary").toPandas())
    if rows["label"].nunique() < 2:
        return None
    rows = rows.sort_values(["label", "passages"])  # the same model however rows arrive
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["passages"]]
    first = np.concatenate(([0], np.cumsum([len(b) for b in bags])))
    return fit(np.concatenate(bags).astype(np.float64), first, rows["label"].to_numpy())


def score(text: Column | str, model: Model | None) -> Column:
    """Probability that a whole text is good; null and empty texts are scored too.

    Without a model every text gets 0.5.
    """
    def run(texts: pa.Array) -> pa.Array:
        parts = [model.score(*encode(block)) if model else np.full(block.rows, 0.5) for block in blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(run, "double")(text)
