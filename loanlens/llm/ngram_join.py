"""Jaccard self-join on word shingles with adaptive multi-match prefixes.

Two documents link when their sets of distinct five-word shingles overlap by at
least 80 percent of the union. Shingles are ordered from rare to common. Linked
documents must share a token among the rarest fifth of each set (its prefix);
with a prefix longer by m - 1 tokens they must share m. Every document picks
the prefix length whose postings and verifications are estimated cheapest, so
documents made of common passages need several matches before their sets are
compared.

Groups of copies never expand into all pairs. Equal sets count as one node.
Within each token's documents, the most typical one becomes the hub and is
verified against the others; only pairs that those links leave in different
components are then looked at, so no component is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from loanlens.llm.batches import small_batches
from loanlens.llm.components import connected_components
from loanlens.llm.spans import mix, shingle_sets
from loanlens.session import materialize

#: Counters that estimate how common a shingle is; fixed, whatever the corpus size.
SLOTS = 1 << 17
#: Bits of the table that marks documents whose sets must be compared; fixed too.
MARKS = 1 << 25
#: Largest number of shared prefix tokens a document may ask for.
MOST_MATCHES = 4
#: Cost of comparing two sets, in units of reading one posting.
VERIFY_COST = 8.0
#: A token in more documents than this is spread over several window groups.
HOT_TOKEN = 20_000


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by percent or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id reachable by links, its own included). Null
    texts and texts without words have no shingles and link with nothing. Rows
    with equal texts get the same component, also when ids repeat or are null;
    a component holding only null ids is null. An empty table gives no rows.
    """
    members = _members(docs, id_col, text_col, size, percent)
    first = members.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    grouped = members.join(first, "component", "left")
    return grouped.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group that link_documents() finds, with all its columns.

    The document with the smallest id stays. Documents without words all stay.
    Rows equal in id and text count as one document.
    """
    members = _members(docs, id_col, text_col, size, percent)
    counted = members.groupBy("n", "component", "id", "text_hash").agg(F.count("*").alias("rows"))
    chosen = (counted.where("n > 0").groupBy("component").agg(F.min(F.struct("id", "text_hash", "rows")).alias("k"))
              .select("k.*").union(counted.where("n = 0").select("id", "text_hash", "rows")))
    chosen = materialize(chosen, "chosen")
    rows = docs.withColumn("__key", F.xxhash64(text_col))

    def among(which: DataFrame) -> DataFrame:
        which = which.select(F.col("id").alias("__id"), F.col("text_hash").alias("__text_hash"))
        return rows.join(which, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__text_hash")), "left_semi")

    # Only rows that repeat both id and text have to meet to leave one of them.
    repeated = chosen.where("rows > 1")
    kept = among(chosen.where("rows = 1"))
    if not repeated.isEmpty():
        kept = kept.union(among(repeated).dropDuplicates([id_col, "__key"]))
    return kept.select(*docs.columns)


def _members(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Every row's id, text hash, set size and the node that labels its component."""
    with small_batches(docs.sparkSession):
        profiles, parts = _components(docs, id_col, text_col, size, percent)
    return (profiles.select("id", "text_hash", "n", "node").join(parts, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _components(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Stored: every row's profile, and the component of every linked node."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    levels = _commonness(rows, size)
    profile = _profile(levels, size, percent)
    profiles = materialize(
        rows.select("id", F.xxhash64("text").alias("text_hash"), profile("text").alias("p"))
        .select("id", "text_hash", "p.*"), "profiles")
    nodes = (profiles.where("n > 0").groupBy("node")
             .agg(*(F.first(c).alias(c) for c in ("n", "need", "typical", "prefix"))))
    postings = materialize(_shared_postings(nodes, levels), "postings")
    first = profiles.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    first = materialize(first.select("node", _mark("id").alias("mark"), "sketch"), "representatives")

    links, sets = _verify(_hub_pairs(postings, percent), rows, first, size, percent)
    links = materialize(links, "links")
    parts = connected_components(links)
    rest, _ = _verify(_pairs_between(postings, parts, percent), rows, first, size, percent, sets)
    return profiles, materialize(connected_components(links.union(rest)), "components")


def _commonness(rows: DataFrame, size: int) -> np.ndarray:
    """A level from 0 (rare) to 255 for each counter slot, from all documents.

    Shingles fall into SLOTS counters by hash. The order by level is only a
    guide to good prefixes: any order shared by all documents is correct.
    """
    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for own in shingle_sets(batch.column(0), size):
                np.add.at(total, _slot(own), 1)
        used = np.flatnonzero(total)
        for at in range(0, len(used), 1 << 15):
            part = used[at:at + (1 << 15)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["slot", "n"])

    counted = (rows.select("text").mapInArrow(count, "slot long, n long")
               .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(SLOTS)
    totals[counted["slot"].to_numpy(np.int64)] = counted["n"].to_numpy(np.float64)
    usual = np.median(totals)
    excess = np.maximum(totals - usual - 3 * np.sqrt(usual), 0)
    return np.minimum(8 * np.log2(1 + excess), 255).astype(np.uint8)


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(SLOTS - 1)).astype(np.int64)


def _identity(own: np.ndarray) -> int:
    """A 64-bit hash of a whole shingle set; equal sets are one node."""
    folded = np.bitwise_xor.reduce(mix(own)) ^ np.uint64(len(own))
    return int(mix(np.array([folded])).view(np.int64)[0])


def _sketch(own: np.ndarray) -> bytes:
    """How many shingles fall into each of a power of two of buckets, two to four on average."""
    width = 1 << max(4, len(own).bit_length() - 2)
    counts = np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _most_shared(a: np.ndarray, b: np.ndarray) -> float:
    """No two sets with these sketches share more shingles than this."""
    if max(a.max(), b.max()) == 255:
        return np.inf
    a, b = a.astype(np.int64), b.astype(np.int64)
    while len(a) != len(b):
        a, b = (x if len(x) == min(len(a), len(b)) else x.reshape(2, -1).sum(axis=0) for x in (a, b))
    return np.minimum(a, b).sum()


def _profile(levels: np.ndarray, size: int, percent: int):
    """The set's size, identity and prefix for each text."""
    kinds = {"n": pa.int64(), "node": pa.int64(), "need": pa.int32(), "typical": pa.int32(),
             "prefix": pa.binary(), "sketch": pa.binary()}

    def describe(own: np.ndarray) -> tuple:
        n = len(own)
        if not n:
            return (0, None, None, None, None, None)
        level = levels[_slot(own)]
        ordered = own[np.argsort(level, kind="stable")]
        base = n - -(-percent * n // 100)
        most = min(MOST_MATCHES, n - base)
        others = np.cumsum(np.exp2(np.sort(level)[:base + most] / 8.0) - 1)
        wanted = np.arange(1, most + 1)
        reach = others[base + wanted - 1]
        need = 1 + int(np.argmin(wanted + reach * (1 + VERIFY_COST / wanted)))
        return n, _identity(own), need, int(level.mean()), ordered[:base + need].tobytes(), _sketch(own)

    def profile(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), 256):
            rows = zip(*map(describe, shingle_sets(texts.slice(at, 256), size)))
            parts.append(pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds.values())], list(kinds)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(kinds.items())))

    return F.arrow_udf(profile, "n long, node long, need int, typical int, prefix binary, sketch binary")


def _shared_postings(nodes: DataFrame, levels: np.ndarray) -> DataFrame:
    """Prefix tokens held by two or more nodes, with each token's hub.

    A token expected in many nodes is dealt out over several groups by a salt;
    the groups' hubs then meet in a second, small round.
    """
    def explode(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                lists = [np.frombuffer(x, np.uint64) for x in part.column("prefix").to_pylist()]
                sizes = np.array([len(x) for x in lists])
                if not len(sizes):
                    continue
                tokens = np.concatenate(lists)
                repeat = np.repeat(np.arange(len(lists)), sizes)
                columns = {c: part.column(c).to_numpy()[repeat] for c in ("node", "n", "need", "typical")}
                spread = 1 + (np.exp2(levels[_slot(tokens)] / 8.0) / HOT_TOKEN).astype(np.int64)
                salt = np.where(spread > 1, 1 + np.abs(columns["node"]) % spread, 0)
                place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield pa.RecordBatch.from_pydict({
                    "token": tokens.view(np.int64), "salt": salt.astype(np.int32), **columns,
                    "place": place.astype(np.int32)}, schema=schema)

    schema = pa.schema([("token", pa.int64()), ("salt", pa.int32()), ("node", pa.int64()),
                        ("n", pa.int32()), ("need", pa.int32()), ("typical", pa.int32()), ("place", pa.int32())])
    flat = (nodes.select("node", F.col("n").cast("int").alias("n"), "need", "typical", "prefix")
            .mapInArrow(explode, "token long, salt int, node long, n int, need int, typical int, place int"))
    group = W.partitionBy("token", "salt").orderBy(F.desc("typical"), "node")
    return (flat.withColumn("hub", F.first("node").over(group))
            .withColumn("follower", F.lead("node").over(group))
            .where("salt > 0 or hub != node or follower is not null").drop("follower"))


def _may_link(percent: int):
    """Sizes, and the tokens left after a shared one, still allow the overlap."""
    a, b = F.col("n"), F.col("other_n")
    left = F.least(a - F.col("place"), b - F.col("other_place"))
    needed = F.ceil(percent * (a + b) / F.lit(100 + percent) - 1e-9)
    return ((100 * F.least(a, b) >= percent * F.greatest(a, b))
            & (left + F.least("need", "other_need") - 1 >= needed))


def _enough_matches(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
            .agg(F.count("*").alias("matches"), F.first(F.least("need", "other_need")).alias("needed"))
            .where("matches >= needed").select("a", "b"))


def _as_other(postings: DataFrame) -> DataFrame:
    return postings.select("token", F.col("node").alias("other"), F.col("n").alias("other_n"),
                           F.col("need").alias("other_need"), F.col("place").alias("other_place"))


def _hub_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each document beside the hub of each of its shared tokens."""
    hubs = postings.where("node = hub")
    first = W.partitionBy("token").orderBy(F.desc("typical"), "node")
    over_salts = (hubs.where("salt > 0").withColumn("hub", F.first("node").over(first)))
    pairs = (postings.where("node != hub").select("token", "hub", "node", "n", "need", "place")
             .union(over_salts.where("node != hub").select("token", "hub", "node", "n", "need", "place")))
    other = _as_other(hubs)
    return _enough_matches(
        pairs.join(other, (pairs["token"] == other["token"]) & (pairs["hub"] == other["other"]))
        .where(_may_link(percent)))


def _pairs_between(postings: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs whose documents the hub links left in different components."""
    labelled = (postings.select("token", "node", "n", "need", "place").join(parts, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    mixed = (labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("token"))
    open_ = materialize(labelled.join(mixed, "token"), "open-postings")
    other = open_.select("token", F.col("component").alias("other_component"), F.col("node").alias("other"),
                         F.col("n").alias("other_n"), F.col("need").alias("other_need"),
                         F.col("place").alias("other_place"))
    return _enough_matches(
        open_.join(other, (open_["token"] == other["token"]) & (F.col("component") < F.col("other_component"))
                   & _may_link(percent)))


def _mark(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(MARKS)).cast("int")


def _sets_of(wanted: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """Shingle sets of the wanted nodes, read again from their documents' texts.

    A bit table of fixed size picks the rows during the scan, so texts are not
    shuffled; rows it lets through by chance only add sets that no pair uses.
    """
    words = (wanted.groupBy(F.expr("mark div 32").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, mark % 32)) as bits")).toPandas())
    marks = np.zeros(MARKS // 32, np.uint32)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    shared = rows.sparkSession.sparkContext.broadcast(marks)

    def pick(batches):
        for batch in batches:
            at = batch.column(0).to_numpy()
            batch = batch.filter(pa.array((shared.value[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1))
            for first in range(0, batch.num_rows, 256):
                own = [x for x in shingle_sets(batch.column(1).slice(first, 256), size) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_identity(x) for x in own], pa.int64()),
                     pa.array([x.tobytes() for x in own], pa.binary())], ["node", "tokens"])

    return rows.select(_mark("id").alias("at"), "text").mapInArrow(pick, "node long, tokens binary")


def _verify(pairs: DataFrame, rows: DataFrame, first: DataFrame, size: int, percent: int,
            sets: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep the pairs whose whole sets overlap enough; also returns all sets read so far.

    Small sketches bound the overlap from above, so most pairs that only share a
    passage are settled before any whole set is read.
    """
    def arrays(columns, kind):
        return ([np.frombuffer(x.as_buffer(), kind) for x in row] for row in zip(*columns))

    def may_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([bool((100 + percent) * _most_shared(a, b) >= percent * (a.sum(dtype=int) + b.sum(dtype=int)))
                         for a, b in arrays((left, right), np.uint8)], pa.bool_())

    def overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for both in map(np.concatenate, arrays((left, right), np.uint64)):
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    def beside(pairs: DataFrame, table: DataFrame, column: str, test) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(table.select(F.col("node").alias(end), F.col(column).alias(f"{end}_{column}")), end)
        return pairs.where(F.arrow_udf(test, "boolean")(f"a_{column}", f"b_{column}")).select("a", "b").distinct()

    pairs = materialize(beside(pairs, first, "sketch", may_overlap), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if sets is not None:
        wanted = wanted.join(sets, "node", "left_anti")
    read = materialize(_sets_of(wanted.join(first, "node"), rows, size), "sets")
    sets = read if sets is None else sets.union(read)
    return beside(pairs, sets, "tokens", overlaps), sets
