"""Find credentials in text: fixed patterns, and strings that look random.

Beyond the patterns, every unbroken token is scored by two character
Markov models, one of random strings and one of ordinary tokens: words, numbers,
dates, paths and identifiers. A token with a stretch whose log-likelihood ratio
is high is a secret however it is introduced.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from loanlens.llm.spans import blocks

#: The fixed patterns in order of precedence: name, pattern, group, least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGNED = re.compile(r"""^[^:=]*[:=]\x20*["']?""")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{8,}")

#: Characters of a token; the models read all others as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: A token counts as random with as much evidence as a random string has on
#: average in this many pairs of letters and digits. Names that mix letters,
#: capitals and digits, such as those of models and protocols, have less; of random
#: keys of 16 characters nine in ten have more, of longer ones nearly all.
RANDOM_PAIRS = 11
#: Pairs that the general frequencies count for in each context.
PRIOR = 20.0
#: How ordinary tokens go on after a small letter, a capital, a digit and a sign:
#: in runs, with signs between them. Columns are in the same order.
RUNS = ((0.87, 0.04, 0.02, 0.07), (0.48, 0.42, 0.02, 0.08), (0.02, 0.02, 0.80, 0.16), (0.40, 0.15, 0.30, 0.15))
#: Shares of the same kinds in random strings, of which many have no capitals.
RANDOM = (0.40, 0.27, 0.30, 0.03)
#: Weight of these runs beside the counted pairs, however many were counted, so
#: that numbers, dates and paths stay ordinary in a corpus that has few of them.
RUNS_WEIGHT = 0.2
#: Documents that training reads at most, in expectation.
TRAINING_DOCUMENTS = 20_000

_CODE = np.full(256, len(ALPHABET), np.uint8)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
_KIND = np.array([0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in ALPHABET + " "])
_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                   T.StructField("end", T.IntegerType())]))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns by start, then by precedence."""
    found = []
    lower = text.lower()
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "assign" and not any(h in lower for h in _HINTS):
            continue
        if kind == "hex":
            pattern = _LONG_HEX
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def train(samples: DataFrame, text_col: str = "text", label_col: str = "is_secret") -> np.ndarray:
    """Learn log-likelihood ratios of character pairs from labelled strings.

    Pairs of every sample are counted in Spark; the driver gets one row per pair
    and label. Without samples of a label its model is uniform, which for random
    strings is already a fair one. Null strings and labels are ignored.
    """
    pairs = samples.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(label_col).alias("label"),
        F.explode(F.expr(f"transform(sequence(1, greatest(length({text_col}) - 1, 1)), i -> substring({text_col}, i, 2))"))
        .alias("pair"))
    size = len(ALPHABET) + 1
    counts = np.zeros((2, size, size))
    place = F.translate("pair", ALPHABET, "")
    known = pairs.where((F.length("pair") == 2) & (place == "")).groupBy("label", "pair").count()
    for label, pair, n in known.toPandas().itertuples(index=False):
        a, b = (ALPHABET.index(c) for c in pair)
        counts[int(label), a, b] += n
    return _ratios(counts)


def _ratios(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratios from the counted pairs of ordinary and random strings."""
    size = counts.shape[1]
    # A pair that a single ordinary token has may come from a key that no pattern knows.
    counts = np.stack([np.maximum(counts[0] - 1, 0), counts[1]])
    # A letter follows another as it does in either case, any other character by
    # its share of its kind and at least half as often as an even draw.
    runs = np.zeros((size, size))
    folded = counts[0][:26, :26] + counts[0][26:52, 26:52] + counts[0][26:52, :26]
    letters = (folded.sum(axis=0) + 1) / (folded.sum() + 26)
    letters = 0.9 * letters + 0.1 / 26
    folded = (folded + PRIOR * letters) / (folded.sum(axis=1, keepdims=True) + PRIOR)
    folded = 0.9 * folded + 0.1 / 26
    for kind in range(len(RUNS)):
        seen = counts[0].sum(axis=0)[_KIND == kind] + 1
        own = letters if kind < 2 else 0.5 * seen / seen.sum() + 0.5 / len(seen)
        runs[:, _KIND == kind] = np.array(RUNS)[_KIND, kind, None] * own
    for a, b in ((0, 0), (1, 0), (1, 1)):
        runs[26 * a:26 * a + 26, 26 * b:26 * b + 26] = RUNS[a][b] * folded
    even = np.array(RANDOM)[_KIND] / np.bincount(_KIND)[_KIND]
    general = np.stack([runs, np.tile(even, (size, 1))])
    learned = (counts + PRIOR * general) / (counts.sum(axis=2, keepdims=True) + PRIOR)
    weight = np.array([RUNS_WEIGHT, 0.5])[:, None, None]
    chance = (1 - weight) * learned + weight * general
    return np.log(chance[1] / chance[0])


def labelled_strings(docs: DataFrame, text_col: str = "text", documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Strings of a corpus that its own patterns label: matched values and all other tokens.

    A sample of about the given number of documents, chosen by a hash of the
    text, is enough for two tables of character pairs; smaller corpora are read
    whole. Only training samples, finding does not. Each string counts once, so
    a key in many copies of a document does not become ordinary.
    """
    share = min(1.0, documents / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64(text_col), F.lit(1 << 20)) < int(share * (1 << 20))).select(text_col)

    def label(batches):
        for batch in batches:
            texts, labels = [], []
            for text in batch.column(0).to_pylist():
                text = text or ""
                spans = base_spans(text)
                values = {_ASSIGNED.sub("", text[a:b]) if kind == "assign" else text[a:b] for kind, a, b in spans}
                rest, at = [], 0
                for _, a, b in spans:
                    rest.append(text[at:a])
                    at = max(at, b)
                words = set(_TOKEN.findall(" ".join([*rest, text[at:]])))
                texts += [*values, *words]
                labels += [True] * len(values) + [False] * len(words)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(labels, pa.bool_())],
                                             ["text", "is_secret"])

    return sample.mapInArrow(label, "text string, is_secret boolean").distinct()


def find(text: Column | str, model: np.ndarray) -> Column:
    """All secrets of a text as (kind, start, end) in code points, end exclusive.

    Kinds are those of PATTERNS and ``random`` for tokens that only the models
    found and that overlap no other. A null or empty text has none.
    """
    def search(texts: pa.Array) -> pa.Array:
        random = _random_tokens(texts, model)
        rows = []
        for i, text in enumerate(texts):
            text = text.as_py()
            spans = base_spans(text) if text else []
            for start, end in random.get(i, ()):
                a = len(text.encode()[:start].decode())
                b = a + end - start
                if all(b <= x or y <= a for _, x, y in spans):
                    spans.append(("random", a, b))
            rows.append([{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: s[1])])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(search, _SPANS)(text)


def _random_tokens(texts: pa.Array, model: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Byte spans of the tokens that the models take for random, by row.

    The likeliest stretch of a token counts, so a path before a key does not hide it.
    """
    found: dict[int, list[tuple[int, int]]] = {}
    least = RANDOM_PAIRS * model[:62, :62].mean()
    for block in blocks(texts):
        codes = _CODE[block.data]
        start, end, rows = block.spans(codes < len(ALPHABET))
        ratios = np.zeros(len(codes) + 1)
        ratios[1:-1] = model[codes[:-1], codes[1:]]
        # No stretch of a token exceeds the sum of its positive ratios.
        most = np.concatenate(([0.0], np.cumsum(np.maximum(ratios, 0))))
        may = most[end] - most[start + 1] >= least - 1e-6
        for a, b, r in zip(start[may].tolist(), end[may].tolist(), rows[may].tolist()):
            sums = np.concatenate(([0.0], np.cumsum(ratios[a + 1:b])))
            if (sums - np.minimum.accumulate(sums)).max() >= least:
                at = int(block.offsets[r])
                found.setdefault(block.first + r, []).append((a - at, b - at))
    return found


def redact(docs: DataFrame, model: np.ndarray, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by the mask; all rows and columns stay."""
    spans = find(text_col, model)
    found = docs.withColumn("__spans", spans)
    # Overlapping matches are cut once: what a later one adds begins where the last ended.
    pieces = F.aggregate(
        "__spans", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            F.concat(s["done"], F.substring(text_col, s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0))),
                     F.when(x["start"] >= s["at"], F.lit(mask)).otherwise(F.lit(""))).alias("done"),
            x["end"].alias("at"))),
        lambda s: F.concat(s["done"], F.substring(text_col, s["at"] + 1, F.length(text_col))))
    return (found.withColumn(text_col, F.when(F.size("__spans") > 0, pieces).otherwise(F.col(text_col)))
            .select(*docs.columns))
