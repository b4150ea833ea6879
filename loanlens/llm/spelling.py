"""Find words one edit apart, and the common form behind each rare one.

Candidates come from asymmetric q-chunks. The shorter word of a pair gives its
two disjoint halves, the other all its grams of that length at positions within
a shift of one; a single edit spoils one half only, so the other still matches.
What is left of both words then holds the edit, so its own two halves are
matched by the same rule. That keeps candidates few where thousands of words
begin or end alike. Every candidate is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from loanlens.session import materialize

#: Runs of Latin letters, the accented ones up to U+00FF included.
WORD = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_in(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per word of every whole text: the document's id and ``word``.

    Only A-Z are lower-cased. Null texts and texts without letters give none.
    """
    runs = docs.select(F.col(id_col), F.explode(F.regexp_extract_all(text_col, F.lit(WORD), 0)).alias("word"))
    return runs.withColumn("word", F.translate("word", _UPPER, _LOWER))


def group_spellings(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Link rare spellings to common ones.

    words has one row per occurrence. Those of at least least_length characters
    (4 or more) that occur least_count times or more are returned: ``word``,
    ``form`` (its most frequent near word, the first in code-point order on a tie,
    if that is at least ratio times as frequent; else null), ``root`` (the last
    of the forms reached from the word, or itself), ``n`` (occurrences),
    ``n_near`` (words exactly one inserted, deleted or replaced character away)
    and ``form_n``. Null words do not count; an empty table gives no rows.
    """
    counted = materialize(
        words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count), "words")
    pairs = near_words(counted)
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n")).toDF("word", "own_n", "near", "near_n")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.first("own_n").alias("own_n"), best.alias("best"))
    common = -F.col("best.minus_n") >= ratio * F.col("own_n")
    near = materialize(near.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"),
                                   F.when(common, -F.col("best.minus_n")).alias("form_n")), "near-words")
    roots = _last_forms(near.where("form is not null").select("word", F.col("form").alias("root")))
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def near_words(counted: DataFrame) -> DataFrame:
    """Pairs of distinct words exactly one edit apart, each pair once, with their counts.

    counted has unique words of 4 or more characters and ``n``.
    """
    own, longer = F.length("word"), F.length("word") - 1
    halves = counted.select("word", "n", F.explode(_keys(F.col("word"), own)).alias("key"))
    grams = halves.union(counted.select("word", "n", F.explode(_keys(F.col("word"), longer)).alias("key")))
    a = halves.select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = grams.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    ordered = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    found = a.join(b, "key").where(ordered & (F.levenshtein("a", "b", 1) == 1))
    return materialize(found.select("a", "a_n", "b", "b_n").distinct(), "near-pairs")


def _keys(word: Column, n: Column) -> Column:
    """Hashes of a half and of half the rest, at the places they have in a word of n
    characters or keep when one was inserted."""
    half = F.floor(n / 2).cast("int")
    part = F.floor((n - half) / 2).cast("int")
    ends = (word.substr(F.lit(1), half), F.right(word, half))
    rests = (word.substr(half + 1, F.length(word)), word.substr(F.lit(1), F.length(word) - half))
    return F.array(*(F.xxhash64(n, F.lit(2 * i + j), end, piece)
                     for i, (end, rest) in enumerate(zip(ends, rests))
                     for j, piece in enumerate((rest.substr(F.lit(1), part), F.right(rest, n - half - part)))))


def _last_forms(roots: DataFrame) -> DataFrame:
    """Follow every word's form to the end; each pass doubles the distance."""
    while True:
        ahead = roots.select(F.col("word").alias("via"), F.col("root").alias("next"))
        moved = materialize(roots.join(ahead, F.col("root") == F.col("via"), "left").drop("via"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots
