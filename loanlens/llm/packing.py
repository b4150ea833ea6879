"""Pack tokenised documents into as few fixed-length sequences as possible.

A grouping genetic algorithm works on whole sequences rather than on single
documents: crossover injects well-filled sequences of one parent into the
other, drops the sequences that now hold a document twice, and places the
displaced documents by best fit. The corpus is dealt at random into shards of
bounded size; for each shard several islands evolve their own population, and
between epochs each island's best packing moves on to the next island.
"""

from __future__ import annotations

import base64
import json
import zlib
from array import array
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F, types as T

from loanlens.session import materialize

#: Expected pieces a shard; bounds the memory of one task.
SHARD_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
POPULATION = 8
GENERATIONS = 40
#: Generations without a fuller best packing after which an island rests.
PATIENCE = 8
#: Largest share of a packing's sequences, the emptiest ones, that crossover breaks up.
BROKEN_UP = 0.3
#: How far chance may change the sizes that documents are ordered by.
BLUR = 0.6

#: Where the vocabulary splits a text before merging bytes.
_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_PIECES = T.ArrayType(T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.IntegerType()), T.StructField("ids_crc32", T.LongType())]))


def byte_bpe(rank_file: bytes, special: Mapping[str, int]) -> Callable[[str], list[int]]:
    """The encoder of a vocabulary given as lines of a base64 token and its rank.

    Where a text holds the name of a special token, it gets that token's id.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    ranks = {token: rank for token, rank in ranks.items() if rank not in set(special.values())}
    coder = tiktoken.Encoding("byte-bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=dict(special))

    def encode(text: str) -> list[int]:
        # Looking for special tokens is slow, and hardly any text names one.
        return coder.encode(text, allowed_special="all") if any(name in text for name in special) else coder.encode_ordinary(text)

    return encode


def special_tokens(spark: SparkSession, tokenizer_path: str) -> dict[str, int]:
    """Names and ids of the special tokens that a tokenizer's JSON file defines."""
    file = spark.read.format("binaryFile").load(tokenizer_path).first()["content"]
    return {token["content"]: token["id"] for token in json.loads(bytes(file)).get("added_tokens", [])}


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048,
                  id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
                  special: Mapping[str, int] | None = None) -> DataFrame:
    """Tokenise whole texts, end each with end_id, and cut the longer ones.

    ranks_path names the vocabulary as base64 tokens with ranks, readable by the
    session's file systems, and special the special tokens, if any. Returns one row a piece: id, ``piece``, ``start``,
    ``length`` and ``ids_crc32`` of its ids. A null text is an empty one: a
    single piece with the end id. Only a document's first piece may be shorter
    than the capacity when there are several.
    """
    ranks = docs.sparkSession.read.format("binaryFile").load(ranks_path).first()["content"]
    shared = docs.sparkSession.sparkContext.broadcast(bytes(ranks))

    def cut(parts):
        encode = byte_bpe(shared.value, special or {})
        for texts in parts:
            rows = []
            for text in texts:
                ids = array("I", encode(text.as_py() or ""))
                ids.append(end_id)
                n = len(ids)
                ends = list(range(n, 0, -capacity))[::-1]
                rows.append([{"piece": i, "start": start, "length": end - start,
                              "ids_crc32": zlib.crc32(ids[start:end])}
                             for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends))])
            yield pa.array(rows, pa.list_(pa.struct([
                ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())])))

    cut.__annotations__ = {"parts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    pieces = docs.select(F.col(id_col), F.arrow_udf(cut, _PIECES)(text_col).alias("pieces"))
    return pieces.select(id_col, F.inline("pieces"))


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text", special: Mapping[str, int] | None = None) -> DataFrame:
    """Tokenise, cut and pack whole documents; see cut_documents() and pack()."""
    pieces = cut_documents(docs, ranks_path, capacity, id_col, text_col, special=special)
    return pack(materialize(pieces, "pieces"), capacity)


def pack(pieces: DataFrame, capacity: int = 2048, seed: int = 7) -> DataFrame:
    """Place pieces of at most capacity tokens into sequences.

    Adds ``sequence_id`` and ``offset``, gapless from 0 in each sequence, to the
    columns of pieces, which must include ``length``. Full pieces are sequences
    of their own. Repeated rows are placed separately. Reruns on the stored
    pieces agree. An empty table gives an empty result.
    """
    full = (pieces.where(F.col("length") >= capacity)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    open_ = pieces.where(F.col("length") < capacity)
    shards = max(1, -(-open_.count() // SHARD_PIECES))
    shard = F.pmod(F.xxhash64(F.lit(seed), *pieces.columns, F.spark_partition_id(), F.monotonically_increasing_id()),
                   F.lit(shards))
    numbered = materialize(
        open_.withColumn("__shard", shard)
        .withColumn("__at", F.row_number().over(W.partitionBy("__shard").orderBy("length", *pieces.columns)) - 1), "shards")
    lengths = numbered.groupBy("__shard").agg(
        F.sort_array(F.collect_list(F.struct("__at", "length"))).getField("length").alias("lengths"))
    best = _evolve(lengths, capacity, seed)
    placed = best.select("__shard", F.posexplode(F.arrays_zip("bins", "offsets")).alias("__at", "p"))
    placed = placed.select("__shard", "__at", (F.col("__shard") * (4 * SHARD_PIECES) + F.col("p.bins")).alias("sequence_id"),
                           F.col("p.offsets").alias("offset"))
    return numbered.join(placed, ["__shard", "__at"]).select(*pieces.columns, "sequence_id", "offset").union(full)


_STATE = "__shard long, island int, lengths array<int>, packings array<array<int>>"


def _evolve(lengths: DataFrame, capacity: int, seed: int) -> DataFrame:
    """Run the islands of every shard; returns each shard's best packing."""
    def epoch(number: int):
        def run(frames):
            for frame in frames:
                for shard, island, sizes, packings in frame.itertuples(index=False):
                    rng = np.random.default_rng([seed, number, island, int(shard)])
                    sizes = np.asarray(sizes)
                    population = [Packing.of(sizes, bins, capacity) for bins in packings]
                    population = evolve(sizes, population, capacity, rng)
                    yield pd.DataFrame({"__shard": [shard], "island": [island], "lengths": [sizes],
                                        "packings": [[p.bins for p in population]]})
        return run

    islands = lengths.select("__shard", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "lengths",
                             F.array().cast("array<array<int>>").alias("packings"))
    for number in range(EPOCHS):
        islands = materialize(islands.repartition("__shard", "island").mapInPandas(epoch(number), _STATE), "islands")
        elites = islands.select("__shard", ((F.col("island") + 1) % ISLANDS).alias("island"),
                                F.col("packings")[0].alias("elite"))
        islands = (islands.join(elites, ["__shard", "island"])
                   .select("__shard", "island", "lengths",
                           F.concat(F.array("elite"), F.slice("packings", 1, POPULATION - 1)).alias("packings")))
    best = islands.groupBy("__shard").agg(
        F.min_by(F.struct("lengths", F.col("packings")[0].alias("bins")),
                 F.struct(F.array_max(F.col("packings")[0]), "island")).alias("b"))

    def offsets(frames):
        for frame in frames:
            places = [_offsets(np.asarray(n), np.asarray(b)) for n, b in zip(frame["lengths"], frame["bins"])]
            yield pd.DataFrame({"__shard": frame["__shard"], "bins": frame["bins"], "offsets": places})

    return best.select("__shard", "b.*").mapInPandas(offsets, "__shard long, bins array<int>, offsets array<long>")


def _offsets(sizes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.searchsorted(bins[order], bins[order])
    out = np.empty(len(sizes), np.int64)
    out[order] = before - before[first]
    return out


class Packing:
    """One way to fill sequences: the documents of each and the room left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.groups: list[list[int]] = []
        self.room: list[int] = []
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._open = 0

    @classmethod
    def of(cls, sizes: np.ndarray, bins, capacity: int) -> Packing:
        packing, order = cls(capacity), np.argsort(bins, kind="stable")
        cuts = np.flatnonzero(np.diff(np.asarray(bins)[order])) + 1
        for group in np.split(order, cuts):
            packing.add_group(group.tolist(), int(sizes[group].sum()))
        return packing

    def add_group(self, items: list[int], filled: int) -> None:
        self.groups.append(items)
        self.room.append(self.capacity - filled)
        self._file(len(self.groups) - 1)

    def _file(self, group: int) -> None:
        room = self.room[group]
        self._by_room[room].append(group)
        self._open |= 1 << room

    def place(self, item: int, size: int) -> None:
        """Best fit: the fullest sequence that still has room, else a new one."""
        fitting = self._open >> size
        if not fitting:
            self.add_group([item], size)
            return
        room = size + (fitting & -fitting).bit_length() - 1
        group = self._by_room[room].pop()
        if not self._by_room[room]:
            self._open &= ~(1 << room)
        self.groups[group].append(item)
        self.room[group] = room - size
        self._file(group)

    @property
    def bins(self) -> np.ndarray:
        out = np.empty(sum(map(len, self.groups)), np.int32)
        for number, group in enumerate(self.groups):
            out[group] = number
        return out

    def fitness(self) -> tuple[int, float]:
        """Fewer sequences first, then fuller ones (room gathered in few places)."""
        return -len(self.groups), float(np.square(np.asarray(self.room, float)).sum())


def best_fit(sizes: np.ndarray, order: np.ndarray, capacity: int) -> Packing:
    packing = Packing(capacity)
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        packing.place(item, size)
    return packing


def cross(sizes: np.ndarray, donor: Packing, other: Packing, capacity: int, rng: np.random.Generator) -> Packing:
    """Inject some of the donor's fullest sequences into the other packing.

    The other's emptiest sequences are broken up as well, so that their documents
    can find better company.
    """
    fullest = np.argsort(donor.room, kind="stable")[:max(1, len(donor.groups) // 2)]
    chosen = rng.choice(fullest, max(1, len(fullest) // 2), replace=False)
    child, taken = Packing(capacity), np.zeros(len(sizes), bool)
    for group in chosen:
        child.add_group(list(donor.groups[group]), capacity - donor.room[group])
        taken[donor.groups[group]] = True
    displaced = []
    poor = np.quantile(other.room, 1 - BROKEN_UP * rng.random())
    for items, room in zip(other.groups, other.room):
        if room > poor or taken[items].any():
            displaced += [i for i in items if not taken[i]]
        else:
            child.add_group(list(items), capacity - room)
    displaced = np.array(displaced, np.int64)
    for item in displaced[np.argsort(-sizes[displaced] * (1 + BLUR * rng.random(len(displaced))), kind="stable")].tolist():
        child.place(item, int(sizes[item]))
    return child


def evolve(sizes: np.ndarray, population: list[Packing], capacity: int, rng: np.random.Generator) -> list[Packing]:
    """Improve a population (a fresh one where there is none), best first.

    Stops as soon as a packing has no sequence more than the total size needs, or
    after PATIENCE generations without a better one.
    """
    least = -(-int(sizes.sum()) // capacity)
    done = lambda: any(len(p.groups) <= least for p in population)
    while len(population) < POPULATION and not done():
        blur = sizes * (1 + BLUR * len(population) * rng.random(len(sizes)))
        population.append(best_fit(sizes, np.argsort(-blur, kind="stable"), capacity))
    best, waited = 0, 0
    for _ in range(GENERATIONS):
        population.sort(key=Packing.fitness, reverse=True)
        waited = waited + 1 if len(population[0].groups) == best else 0
        best = len(population[0].groups)
        if done() or waited >= PATIENCE:
            break
        a, b = rng.choice(POPULATION, 2, replace=False)
        child = cross(sizes, population[a], population[b], capacity, rng)
        if child.fitness() > population[-1].fitness():
            population[-1] = child
    return sorted(population, key=Packing.fitness, reverse=True)
