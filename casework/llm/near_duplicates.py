"""Exact join of texts by the Jaccard similarity of their word n-grams.

A text is the set of its distinct runs of ``words`` words, A-Z taken as a-z.
Two texts are linked if the sets' intersection has at least ``percent`` of
their union. Texts linked by any chain form one component.

1. The space of n-gram hashes is cut into parts, so many that two sets similar
   enough must agree on all n-grams of several parts. Sets that agree on so
   many parts, or on one that very many sets have, are brought together; what
   hangs together so is a *cluster*, and no link leaves its cluster.
2. A cluster is split into groups of similar sets, each with the union of its
   n-grams. The overlap of a set with a union bounds its overlap with every
   member, so a group is opened only for the sets that reach the bound and
   aren't joined to it yet. Large clusters are dealt out in blocks, one task
   for each pair of blocks.

Equal sets are one node from the start, named by a 64-bit hash of the set, so
copies cost nothing more. Texts with fewer words have one n-gram, the whole
sequence; texts without words or null are linked with nothing. Rows with equal
texts are in one component even if their ids are equal or null; a component is
named by its smallest id, null if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.components import components
from casework.llm.hashing import SLICE_BYTES, filter_bytes, may_hold, mix, words
from casework.llm.tokens import slices
from casework.session import shared_dir

SPARE_PARTS = 8
MORE_PARTS = 2
PAIRED_SETS = 16
COMMON_KEYS = 200_000
GROUP_SETS = 32
BLOCK_SETS = 512
BLOCK_GRAMS = 250_000


class Sets:
    """The n-gram sets of a batch: sorted hashes, and for each set its first one."""

    def __init__(self, texts: pa.Array, length: int):
        w = words(texts, fold_case=True)
        grams, at = w.runs(length)
        owner = w.text_of(at)
        counts = np.diff(w.first)
        short = np.flatnonzero((counts > 0) & (counts < length))
        whole = [mix(np.array([np.bitwise_xor.reduce(mix(w.hashes[w.first[i]:w.first[i + 1]] + np.arange(counts[i], dtype=np.uint64)))], dtype=np.uint64)) for i in short]
        grams, owner = np.concatenate([grams, *whole]), np.concatenate([owner, short])
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        self.grams, self.owner = grams[new], owner[new]
        self.first = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.first)
        self.nodes = np.zeros(len(texts), dtype=np.uint64)
        full = self.sizes > 0
        if full.any():
            self.nodes[full] = mix(np.add.reduceat(mix(self.grams, 1), self.first[:-1][full]) + self.sizes[full].astype(np.uint64))


def bands(percent: int) -> np.ndarray:
    """First size of each band; a set and one similar to it lie in the same band or next ones."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, edges[-1] * 100 // percent))
    return np.array(edges)


def sparse_keys(band: np.ndarray) -> np.ndarray:
    """The keys of sets with many empty parts, by band."""
    return mix(band.astype(np.uint64), 4)


def signatures(sets: Sets, percent: int, common: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(key, set) such that any two different sets that are similar enough share ``MORE_PARTS`` keys and one more.

    If the smaller set has at most ``n`` n-grams, the two differ in at most
    ``k = n * (100 - percent) / percent``. Of ``k + 1 + more + spare`` parts more
    than ``more + spare`` are then equal. Put all parts in one order, the same
    for all sets: each set can leave out its last ``spare`` parts, and the first
    ``more + 1`` equal parts are still there in both. Empty parts are last, and before them those
    that many sets have in common (``common``: sorted keys and their counts),
    such as parts of a widespread passage, and those with the fewest n-grams,
    which sets that share a single passage are most likely to agree on. Sets
    with more empty parts than can be left out get one key for that, which is
    enough alone (see ``sparse_keys``).
    """
    edges = bands(percent)
    low = np.searchsorted(edges, np.maximum(1, -(-sets.sizes * percent // 100)), "right") - 1
    high = np.searchsorted(edges, np.maximum(1, sets.sizes), "right") - 1
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for step in range(int((high - low).max(initial=0)) + 1):
        band = low + step
        differ = (edges[band + 1] - 1) * (100 - percent) // percent
        use = (band <= high) & (differ > 0) & (sets.sizes > 0)
        spare = SPARE_PARTS + differ // 6  # more than a set of that size has empty
        parts = differ + 1 + MORE_PARTS + spare
        rows = use[sets.owner]
        owner, grams = sets.owner[rows], sets.grams[rows]
        if not len(owner):
            continue
        part = (grams >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])))
        holder = owner[new]
        key = mix(np.add.reduceat(mix(grams, 2), new) + mix(part[new] * np.uint64(1 << 20) + band[holder].astype(np.uint64), 3))
        filled = np.bincount(holder, minlength=len(parts))
        if common is not None:
            count = np.zeros(len(key), dtype=np.int64)
            if len(common[0]):
                at = np.minimum(np.searchsorted(common[0], key), len(common[0]) - 1)
                count = np.where(common[0][at] == key, common[1][at], 0)
            grams_in = np.diff(np.append(new, len(grams)))
            order = np.lexsort((key, -grams_in, count, holder))
            key, holder = key[order], holder[order]
            left = np.cumsum(filled)[holder] - np.arange(len(key))  # keys from this one to its set's last
            stays = left > (spare - (parts - filled))[holder]
            key, holder = key[stays], holder[stays]
        sparse = np.flatnonzero(use & (parts - filled > spare))
        keys += [key, sparse_keys(band[sparse])]
        owners += [holder, sparse]
    return np.concatenate(keys), np.concatenate(owners)


def _common_keys(batches: Iterator[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keys that different sets of one slice share, with the number of these sets."""
    for whole in batches:
        for batch in slices(whole, "text", SLICE_BYTES):
            sets = Sets(batch.column("text"), length)
            keys, owners = signatures(sets, percent)
            pairs = np.unique(np.stack([keys, sets.nodes[owners]], axis=1), axis=0) if len(keys) else np.empty((0, 2), np.uint64)
            keys, counts = np.unique(pairs[:, 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["key", "sets"])


def _keys(batches: Iterator[pa.RecordBatch], length: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """(key, node, other, enough): the sets of a slice by key.

    If a key is ``enough`` to bring sets together, one row stands for all of
    the slice, and the others are linked to its node at once.
    """
    always = np.sort(sparse_keys(np.arange(len(bands(percent)))))
    for whole in batches:
        for batch in slices(whole, "text", SLICE_BYTES):
            sets = Sets(batch.column("text"), length)
            keys, owners = signatures(sets, percent, common)
            if not len(keys):
                continue
            enough = np.isin(keys, always)
            keys, nodes = keys.view(np.int64), sets.nodes[owners].view(np.int64)
            order = np.lexsort((nodes, keys))
            keys, nodes, enough = keys[order], nodes[order], enough[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
            keys, nodes, enough = keys[new], nodes[new], enough[new]
            new = np.append(True, keys[1:] != keys[:-1])
            group = np.cumsum(new) - 1
            enough |= np.bincount(group)[group] > PAIRED_SETS
            least = nodes[new][group]
            links = np.unique(np.stack([least, nodes], axis=1)[enough & ~new], axis=0)
            stays = new | ~enough
            linked = np.repeat([False, True], [stays.sum(), len(links)])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([keys[stays], links[:, 1]])), pa.array(np.concatenate([nodes[stays], links[:, 0]])),
                pa.array(np.concatenate([nodes[stays], links[:, 1]]), mask=~linked), pa.array(np.concatenate([enough[stays], linked[linked]]))], ["key", "node", "other", "enough"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (key, other, node): pairs of sets that share a key, with the number of keys that this counts for.

    Of a key that is enough, or that many sets have, each set is paired with one of them only.
    """
    enough = MORE_PARTS + 1
    held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]  # the last key's rows: more may follow
    for b in chain(batches, [None]):
        a, c, n = [], [], []
        if b is not None:
            linked = b.column("other").is_valid().to_numpy(zero_copy_only=False)
            a.append(b.column("node").to_numpy()[linked])
            c.append(b.column("other").fill_null(0).to_numpy()[linked])
            n.append(np.full(linked.sum(), enough))
            held = [np.concatenate([h, b.column(name).to_numpy(zero_copy_only=False)[~linked]]) for h, name in zip(held, ("key", "node", "enough"), strict=True)]
        keys, nodes, sure = held
        if len(keys):
            new = np.append(True, keys[1:] != keys[:-1])
            starts = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            many = np.logical_or.reduceat(sure, starts) | (np.diff(np.append(starts, len(keys))) > PAIRED_SETS)
            star, ended = many[group], np.full(len(keys), b is None) | (group < group[-1])
            head = nodes[starts][group]
            some = np.flatnonzero(star & ~new)
            a.append(head[some])
            c.append(nodes[some])
            n.append(np.full(len(some), enough))
            for far in range(1, PAIRED_SETS):
                some = np.flatnonzero((keys[far:] == keys[:-far]) & (~star & ended)[far:])
                a.append(nodes[some])
                c.append(nodes[some + far])
                n.append(np.ones(len(some), np.int64))
            # Of many sets the first stands for those that came so far.
            left = ~ended & (new | ~star)
            held = [keys[left], nodes[left], (sure | star)[left]]
        a, c, n = (np.concatenate([np.empty(0, np.int64), *x]) for x in (a, c, n))
        apart = a != c
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, c)[apart]), pa.array(np.maximum(a, c)[apart]), pa.array(n[apart])], ["a", "b", "keys"])


def _members(batches: Iterator[pa.RecordBatch], length: int, wanted: bytes) -> Iterator[pa.RecordBatch]:
    """The n-grams of the sets that are in clusters, each set of a slice once."""
    for whole in batches:
        for batch in slices(whole, "text", SLICE_BYTES):
            sets = Sets(batch.column("text"), length)
            _, once = np.unique(sets.nodes, return_index=True)
            once = once[(sets.sizes[once] > 0) & may_hold(wanted, sets.nodes[once])]
            rows = [sets.grams[sets.first[i]:sets.first[i + 1]].tobytes() for i in once]
            yield pa.RecordBatch.from_arrays([pa.array(sets.nodes[once].view(np.int64)), pa.array(rows, pa.binary())], ["node", "grams"])


def link_sets(grams: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For every set the number of the first set it hangs together with.

    ``side`` tells two blocks apart, whose sets are compared only with those
    of the other block; if all are equal, all are compared.
    """
    sizes = np.array(list(map(len, grams)))
    order = np.lexsort(([int(g[0]) for g in grams], side))  # the smallest hashes are equal in similar sets
    flat, place = np.unique(np.concatenate(grams), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    groups = [part[k:k + GROUP_SETS] for s in np.unique(side) for part in [order[side[order] == s]] for k in range(0, len(part), GROUP_SETS)]
    two = len(np.unique(side)) > 1
    group_of = np.empty(len(grams), dtype=np.int64)
    for g, members in enumerate(groups):
        group_of[members] = g
    union = np.zeros((len(flat), len(groups)), dtype=np.uint8)
    union[place, np.repeat(group_of, sizes)] = 1
    bound = np.stack([union[place[first[i]:first[i + 1]]].sum(axis=0, dtype=np.int64) for i in range(len(grams))])
    label = np.arange(len(grams))
    for g, members in enumerate(groups):
        # overlap / (size + size' - overlap) >= percent / 100
        asks = bound[:, g] * (100 + percent) >= percent * (sizes + sizes[members].min())
        if two:
            asks &= side != side[members[0]]
        joined = np.unique(label[members])
        if len(joined) == 1:
            asks &= label != joined[0]
        asking = np.flatnonzero(asks)
        if not len(asking):
            continue
        held = np.zeros((len(flat), len(members)), dtype=np.uint8)
        for k, m in enumerate(members):
            held[place[first[m]:first[m + 1]], k] = 1
        for i in asking:
            overlap = held[place[first[i]:first[i + 1]]].sum(axis=0, dtype=np.int64)
            near = members[overlap * (100 + percent) >= percent * (sizes[i] + sizes[members])]
            labels = np.unique(label[np.append(near, i)])
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
    return label


def near_duplicates(docs: DataFrame, words_per_gram: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``."""
    spark = docs.sparkSession
    shared_dir(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    nodes = docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(lambda b: _nodes(b, words_per_gram, id_col), f"`{id_col}` {kind}, n_shingles long, node long").checkpoint()
    texts = docs.select(F.col(text_col).alias("text"))

    # Any order of the parts gives the same links; knowing the most common ones only saves work.
    shared = texts.mapInArrow(lambda b: _common_keys(b, words_per_gram, percent), "key long, sets long").groupBy("key").agg(F.sum("sets").alias("sets"))
    often = shared.orderBy(F.desc("sets"), "key").limit(COMMON_KEYS).toArrow().sort_by("key")
    known = often.column("key").to_numpy().view(np.uint64)
    order = np.argsort(known)
    common = spark.sparkContext.broadcast((known[order], often.column("sets").to_numpy()[order]))
    keys = texts.mapInArrow(lambda b: _keys(b, words_per_gram, percent, common.value), "key long, node long, other long, enough boolean")
    meets = keys.repartition(F.col("key")).sortWithinPartitions("key", "other", "node").mapInArrow(_meet, "a long, b long, keys long")
    clusters = components(meets.groupBy("a", "b").agg(F.sum("keys").alias("keys")).where(F.col("keys") > MORE_PARTS).select("a", "b")).withColumnRenamed("root", "cluster")

    members = nodes.select("node", F.col("n_shingles").alias("size")).distinct().join(clusters, "node").checkpoint()
    sizes = (members.groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("size").alias("total"))
             .select("cluster", F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("total") / BLOCK_GRAMS)).cast("int").alias("blocks")))
    wanted = spark.sparkContext.broadcast(filter_bytes(members, "node"))
    grams = (texts.mapInArrow(lambda b: _members(b, words_per_gram, wanted.value), "node long, grams binary").groupBy("node").agg(F.first("grams").alias("grams")))
    dealt = (grams.join(members.join(sizes, "cluster"), "node").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - F.lit(1).cast("long"))))
             .select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "grams"))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        grams = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("grams")]
        label = link_sets(grams, table.column("block").to_numpy(), percent)
        return pa.table({"a": pa.array(nodes[label]), "b": pa.array(nodes)})

    links = dealt.groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long").where("a != b")
    roots = components(links)
    # Rows without words are components of their own.
    nodes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).drop("node").checkpoint()
    names = nodes.where("n_shingles > 0").groupBy("root", "n_shingles").agg(F.min(id_col).alias("least")).groupBy(F.col("root").alias("name")).agg(F.min("least").alias("least"))
    return (nodes.join(names.repartition("name"), (F.col("root") == F.col("name")) & (F.col("n_shingles") > 0), "left")
            .select(id_col, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col(id_col)).alias("component_id")))


def _nodes(batches: Iterator[pa.RecordBatch], length: int, id_col: str) -> Iterator[pa.RecordBatch]:
    """The set of each row; rows without words are spread by a random number."""
    for whole in batches:
        for batch in slices(whole, "text", SLICE_BYTES):
            sets = Sets(batch.column("text"), length)
            nodes = np.where(sets.sizes > 0, sets.nodes, mix(np.arange(len(sets.sizes), dtype=np.uint64), 5)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(sets.sizes.astype(np.int64)), pa.array(nodes)], [id_col, "n_shingles", "node"])
