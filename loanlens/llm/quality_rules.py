"""Quality rules whose cutoffs carry a guarantee on falsely rejected documents.

Each rule scores a document by one measured share, higher being worse. Cutoffs
come from labelled documents: per stratum and rule, cutoffs are tested from
lenient to strict, and one is admitted only while the exact (Clopper-Pearson)
upper bound on the share of good documents that it rejects stays within the
rule's part of the allowed risk. The error probability is divided by the number
of strata and rules, so all admitted cutoffs hold together. Among them, the one
that best separates the labelled bad documents is used. A stratum with too few
good labels to prove anything rejects nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from loanlens.llm.batches import small_batches
from loanlens.llm.spans import Block, blocks, mix, windows
from loanlens.session import materialize

#: Share of good documents that all rules of a stratum together may reject.
RISK = 0.02
#: Probability that any stratum's true share exceeds its bound.
ERROR = 0.05
#: A rejected good document weighs as much as this many rejected bad ones.
GOOD_WEIGHT = 5.0
#: Cutoffs are tried at multiples of 1/STEPS of a rule's full scale.
STEPS = 100
#: Strata up to this count are sent to every executor with their cutoffs.
SMALL_STRATA = 10_000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines")


def measure(text: Column | str) -> Column:
    """Count words, symbols and repetition in each whole text; null counts as empty."""
    kind = T.StructType([T.StructField(c, T.LongType()) for c in MEASURES])
    return F.arrow_udf(_measure, kind)(text)


def _measure(texts: pa.Array) -> pa.Array:
    parts = [_measure_block(block) for block in blocks(texts)]
    columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 7
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def _measure_block(block: Block) -> list[np.ndarray]:
    n, data = block.rows, block.data
    start, end, rows = block.words()
    n_words = np.bincount(rows, minlength=n)
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[start] += 1
    np.subtract.at(in_word, end, 1)
    letters = (np.cumsum(in_word[:-1]) > 0) & ((data & 0xC0) != 0x80)

    hashes, at = windows(block.hashes(start, end), rows, 8)
    repeat = _seen_again(hashes, rows[at])[1]
    cover = np.zeros(len(start) + 1, np.int32)
    np.add.at(cover, at[repeat], 1)
    np.subtract.at(cover, at[repeat] + 8, 1)
    repeated = np.bincount(rows[np.cumsum(cover[:-1]) > 0], minlength=n)

    first, last, line_rows = block.spans(data != 0x0A)
    has_word = np.searchsorted(start, last) > np.searchsorted(start, first)
    first, last, line_rows = first[has_word], last[has_word], line_rows[has_word]
    later = _seen_again(block.hashes(first, last), line_rows)[0]
    return [n_words, block.per_row(letters), block.per_row(_SYMBOL[data]),
            np.bincount(line_rows[later], minlength=n), repeated,
            block.per_row(_UPPER[data]), np.bincount(line_rows, minlength=n)]


def _seen_again(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier one of their text, and which occur twice or more."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return later, repeated


def rule_scores(m: Column) -> dict[str, Column]:
    """Each rule's score between 0 and 1 from a measure() struct; higher is worse."""
    share = lambda part, whole: F.coalesce(F.least(F.try_divide(part, whole), F.lit(1.0)), F.lit(0.0))
    return {
        "symbols": share(m["n_symbols"], m["n_words"]),
        "capitals": share(m["n_upper"], m["word_chars"]),
        "repeated_words": share(m["n_repeat_words"], m["n_words"]),
        "repeated_lines": share(m["n_dup_lines"], m["n_lines"]),
    }


def step_of(score: Column) -> Column:
    """The last cutoff step that a score reaches; fitting and judging both compare steps."""
    return F.floor(score * STEPS + 1e-9).cast("int")


def upper_bound(rejected: int, total: int, error: float) -> float:
    """Exact binomial upper confidence bound on a rate seen as rejected of total."""
    if rejected >= total:
        return 1.0
    i = np.arange(rejected + 1)
    log_fact = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, total + 1)))))
    choose = log_fact[total] - log_fact[i] - log_fact[total - i]
    low, high = rejected / total, 1.0
    for _ in range(50):
        p = (low + high) / 2
        terms = choose + i * math.log(p) + (total - i) * math.log1p(-p)
        if np.exp(terms - terms.max()).sum() * math.exp(terms.max()) > error:
            low = p
        else:
            high = p
    return high


def fit_cutoffs(labelled: DataFrame, rules: list[str], stratum: str = "stratum", good: str = "good",
                risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Choose one cutoff per stratum and rule from scored, labelled documents.

    labelled has the stratum, a boolean label and one score column a rule.
    Returns the stratum and, per rule, the score from which a document is
    rejected; null where no cutoff could be proven. Null labels are ignored; a
    null stratum is a stratum of its own. Only counts per stratum, rule and
    score step reach the fitting tasks.
    """
    scored = labelled.where(F.col(good).isNotNull()).select(
        F.col(stratum).alias("stratum"), F.col(good).alias("good"),
        F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), step_of(F.col(r)).alias("step"))
                            for r in rules))).alias("s"))
    counts = scored.groupBy("stratum", "s.rule", "s.step").agg(
        F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"))
    tests = max(1, scored.select("stratum").distinct().count() * len(rules))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        out = {"stratum": group["stratum"].iloc[0]}
        for rule in rules:
            own = group[group["rule"] == rule]
            good_at = np.bincount(own["step"], own["n_good"], STEPS + 1)[::-1].cumsum()[::-1]
            bad_at = np.bincount(own["step"], own["n_bad"], STEPS + 1)[::-1].cumsum()[::-1]
            best, out[rule] = 0.0, None
            for step in range(STEPS, 0, -1):
                if not good_at[0] or upper_bound(int(good_at[step]), int(good_at[0]), error / tests) > risk / len(rules):
                    break
                gain = bad_at[step] / max(bad_at[0], 1) - GOOD_WEIGHT * good_at[step] / good_at[0]
                if gain > best:
                    best, out[rule] = gain, step / STEPS
        return pd.DataFrame([out])

    kind = scored.schema["stratum"].dataType.simpleString()
    return counts.groupBy("stratum").applyInPandas(
        choose, f"stratum {kind}, " + ", ".join(f"{r} double" for r in rules))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """Measure every document and decide whether it is kept.

    labels holds ids with 1 for good and 0 for bad documents. Returns one row
    per input row: id, all measures, ``base_failed`` (fewer than 20 words, or
    over 30 percent of the words in repeated eight-word windows), ``rejected_by``
    (the rules over their cutoff) and ``kept``. Null texts count as empty and
    fail the base rule. Unlabelled and repeated ids are judged like others.
    """
    measured = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), measure(text_col).alias("m")),
        "measures")
    cutoffs = _cutoffs_for(measured, labels, id_col, label_col)
    judged = _with_verdict(measured, cutoffs, F.col("stratum"), F.col("m"))
    return judged.select(F.col("id").alias(id_col), "m.*", "__verdict.*")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """The documents that judge() keeps, with their own columns unchanged.

    The documents are stored once with their measures, so texts are measured
    once and only measures meet the labels.
    """
    with small_batches(docs.sparkSession):
        measured = materialize(docs.withColumn("__measures", measure(text_col)), "measured-documents")
    cutoffs = _cutoffs_for(measured.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                                           F.col("__measures").alias("m")), labels, id_col, label_col)
    judged = _with_verdict(measured, cutoffs, F.col(stratum_col), F.col("__measures"))
    return judged.where("__verdict.kept").select(*docs.columns)


def base_failed(m: Column) -> Column:
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def _cutoffs_for(measured: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    scores = rule_scores(F.col("m"))
    known = (labels.groupBy(F.col(id_col).alias("id")).agg((F.min(label_col) == 1).alias("good")))
    labelled = (measured.where(~base_failed(F.col("m"))).join(known, "id")
                .select("stratum", "good", *(s.alias(r) for r, s in scores.items())))
    return materialize(fit_cutoffs(materialize(labelled, "labelled-scores"), list(scores)), "cutoffs")


def _with_verdict(docs: DataFrame, cutoffs: DataFrame, stratum: Column, m: Column) -> DataFrame:
    """Add ``__verdict``, one column so that no name of docs is taken."""
    scores = rule_scores(m)
    renamed = cutoffs.select(F.col("stratum").alias("__stratum"),
                             F.struct(*(F.col(r) for r in scores)).alias("__cutoffs"))
    if renamed.count() <= SMALL_STRATA:
        renamed = F.broadcast(renamed)
    over = F.array_compact(F.array(*(F.when(step_of(s) >= step_of(F.col("__cutoffs")[r]), F.lit(r)) for r, s in scores.items())))
    verdict = F.struct(base_failed(m).alias("base_failed"), over.alias("rejected_by"),
                       (~base_failed(m) & (F.size(over) == 0)).alias("kept"))
    return docs.join(renamed, stratum.eqNullSafe(F.col("__stratum")), "left").withColumn("__verdict", verdict)
