"""Corpus jobs over a folder of tables; each returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loanlens.llm import (
    language, lexical_search, mixing, ngram_join, packing, quality_model, quality_rules, secrets, sharding, url_filter,
    vector_search, warc,
)
from loanlens.session import materialize, scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    judged = quality_rules.judge(read(spark, folder, "documents"), read(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "rejected_by")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weight takes."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.cycling_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.link_documents(read(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    packed = packing.pack_documents(read(spark, folder, "documents"), f"{vocabulary}.tiktoken",
                                    special=packing.special_tokens(spark, f"{vocabulary}.json"))
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         "ids_crc32", "sequence_id", "offset")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with a digest of the pattern matches."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = secrets.train(secrets.labelled_strings(docs))
    found = docs.select("doc_id", secrets.find("text", model).alias("s"))
    count = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long")
    line = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("s", lambda x: x["kind"] != "random")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(line(base), 256).alias("base_sha256"), line("s").alias("spans"))


def _fold(id_col: str, folds: int) -> Column:
    """A stable fold number of an id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold("doc_id", 4) == 2)
    model = language.train(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", language.identify("text", model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from four fifths of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(_fold("doc_id", 5) != 0)
    model = quality_model.train(docs, labels)
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), quality_model.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, folder, "embeddings")
    index = vector_search.build_index(vectors)
    found = vector_search.search(index, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", "vec_id", "score")


#: Host, path prefix and verdict of the address rules.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page is allowed, by its address or an alias of it."""
    pages = read(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    links = materialize(url_filter.links_in(pages), "links")
    return url_filter.judge(pages, rules, links).select("page_id", "host", "path", "rule", "verdict", "aliased")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and describe what the archives hold."""
    files = warc.write_archives(read(spark, folder, "pages"), scratch_path(spark, "warc"))
    return warc.summarise(warc.read_chunks(files, with_data=False)).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 24 shards of nearly equal size every document goes to, and its place there."""
    placed = sharding.assign_shards(read(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the words of every benchmark item best."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
