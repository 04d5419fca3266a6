"""Removal of passages that an earlier document already holds.

A passage is a run of ``window`` words. Positions in a difference cover have
the property that for any two positions there is a step, shorter than the
period, that brings both onto the cover. So two equal passages share at least
one equal anchor, a shorter run that starts on the cover in both, and only
anchors are hashed for the search: with a period of 31, six positions of 31.
Around anchors that occur in more than one document the search extends to
whole passages, which are compared by hash; a word goes if any passage that
covers it also starts in a document with a smaller id.

Null texts have no words. Rows with equal ids count as one document, so they
don't remove each other's words; a row without id comes after all others. Text
between kept words stays as it is. Columns other than the text pass unchanged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.llm.hashing import SLICE_BYTES, filter_bytes, may_hold, mix, unused_names, words
from casework.llm.tokens import slices

# Positions modulo a period, such that every difference occurs among them.
COVERS = {31: (1, 5, 11, 24, 25, 27), 13: (0, 1, 3, 9), 7: (1, 2, 4), 3: (0, 1), 1: (0,)}
LAST = (1 << 63) - 1


def cover(window: int) -> tuple[int, np.ndarray]:
    """Period, and which positions of a period are on the cover."""
    period = max(p for p in COVERS if p == 1 or p <= window * 2 // 3)
    return period, np.isin(np.arange(period), COVERS[period])


def _ids(column: pa.Array) -> np.ndarray:
    return pc.fill_null(column, LAST).to_numpy(zero_copy_only=False).astype(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each anchor of a slice once, with the smallest and largest document that holds it."""
    period, on_cover = cover(window)
    for whole in batches:
        for batch in slices(whole, "text", SLICE_BYTES):
            w = words(batch.column("text"))
            hashes, at = w.runs(window - period + 1)
            text = w.text_of(at)
            take = on_cover[(at - w.first[text]) % period]
            hashes, owner = hashes[take].view(np.int64), _ids(batch.column("id"))[text[take]]
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.empty(0, np.int64)
            last = np.append(new[1:], len(hashes)) - 1 if len(new) else new
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new]), pa.array(owner[new]), pa.array(owner[last])], ["anchor", "low", "high"])


def _texts_crc(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([zlib.crc32(x.as_buffer()) if x.is_valid else 0 for x in batch.column("text")], dtype=np.int64)


def _passages(batches: Iterator[pa.RecordBatch], window: int, repeated: bytes) -> Iterator[pa.RecordBatch]:
    """Passages with a repeated anchor: (hash, id, place), place being the text's checksum and the first word.

    Of equal passages in a slice only the one with the smallest id has to meet
    those of other slices; the others are found already (``found``).
    """
    period, on_cover = cover(window)
    for whole in batches:
        for batch in slices(whole, "text", SLICE_BYTES):
            w = words(batch.column("text"))
            anchors, at = w.runs(window - period + 1)
            take = on_cover[(at - w.first[w.text_of(at)]) % period]
            anchors, at = anchors[take], at[take]
            hit = np.zeros(len(w.hashes) + period + 1, dtype=np.int32)
            hit[at[may_hold(repeated, anchors)] + 1] = 1
            hit = np.cumsum(hit)
            hashes, at = w.runs(window)
            take = hit[at + period] > hit[at]
            hashes, at = hashes[take].view(np.int64), at[take]
            text = w.text_of(at)
            owner, place = _ids(batch.column("id"))[text], (_texts_crc(batch)[text] << 31) + at - w.first[text]
            order = np.lexsort((owner, hashes))
            hashes, owner, place = hashes[order], owner[order], place[order]
            if len(hashes):
                new = np.append(True, hashes[1:] != hashes[:-1])
                least = owner[np.flatnonzero(new)][np.cumsum(new) - 1]
                found = owner > least
                # Found ones travel by a key of their own, spread evenly.
                key = np.where(found, mix((place ^ (owner << 20)).view(np.uint64)).view(np.int64), hashes)
                once = found | new | (owner == least)
                yield pa.RecordBatch.from_arrays([pa.array(x[once]) for x in (key, owner, place, found)], ["key", "id", "place", "found"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (key, found, id): the places of passages that a smaller id holds too."""
    key, least = None, None
    for b in batches:
        if not b.num_rows:
            continue
        keys, owner, place, found = (b.column(c).to_numpy(zero_copy_only=False) for c in ("key", "id", "place", "found"))
        new = np.append(keys[0] != key, keys[1:] != keys[:-1])
        group = np.cumsum(new)
        firsts = np.append(least if least is not None else 0, owner[new])
        gone = found | (owner > firsts[group])
        key, least = keys[-1], firsts[-1]
        yield pa.RecordBatch.from_arrays([pa.array(owner[gone]), pa.array(place[gone])], ["id", "place"])


def _cut(batches: Iterator[pa.RecordBatch], window: int, names: list[str], places_col: str) -> Iterator[pa.RecordBatch]:
    """Texts without the words that the listed passages cover."""
    for whole in batches:
        for batch in slices(whole, "text", SLICE_BYTES):
            w = words(batch.column("text"))
            texts, removed = batch.column("text").to_pylist(), np.zeros(batch.num_rows, dtype=np.int64)
            for i, places in enumerate(batch.column(places_col)):
                if not places.is_valid:
                    continue
                first, last = w.first[i], w.first[i + 1]
                edge = np.zeros(last - first + 1, dtype=np.int32)
                at = np.unique(places.values.to_numpy(zero_copy_only=False) & (1 << 31) - 1)
                edge[at] += 1
                np.subtract.at(edge, at + window, 1)
                gone = np.cumsum(edge[:-1]) > 0
                removed[i] = gone.sum()
                change = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                # A removed stretch reaches from its first word to the next word that stays.
                begin, end, parts = w.bounds[i], w.bounds[i + 1], []
                for a, b in zip(change[::2], change[1::2], strict=True):
                    parts.append(w.data[begin:w.starts[first + a]].tobytes())
                    begin = w.starts[first + b] if first + b < last else end
                texts[i] = b"".join([*parts, w.data[begin:end].tobytes()]).decode()
            out = {n: batch.column(n) for n in names if n not in ("text", "n_words", "n_removed")}
            out |= {"text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(w.first).astype(np.int64)), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays([out[n] for n in names], names)


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and n_words and n_removed added."""
    spark = docs.sparkSession
    plain = docs.select(F.col(id_col).cast("long").alias("id"), "text")
    anchors = plain.mapInArrow(lambda b: _anchors(b, window), "anchor long, low long, high long")
    repeated = anchors.groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    known = spark.sparkContext.broadcast(filter_bytes(repeated, "anchor"))
    passages = plain.mapInArrow(lambda b: _passages(b, window, known.value), "key long, id long, place long, found boolean")
    own_id, own_crc, places, doc_id, crc = unused_names(docs, "_id", "_crc", "_places", "_key", "_sum")
    gone = (passages.repartition(F.col("key")).sortWithinPartitions("key", "found", "id")
            .mapInArrow(_later, "id long, place long")
            .groupBy(F.col("id").alias(own_id), F.shiftright("place", 31).alias(own_crc)).agg(F.collect_list("place").alias(places)))
    names = [*(c for c in docs.columns if c not in ("n_words", "n_removed")), "n_words", "n_removed"]
    rows = docs.withColumn(doc_id, F.coalesce(F.col(id_col).cast("long"), F.lit(LAST))).withColumn(crc, F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)))
    rows = rows.join(gone, (F.col(doc_id) == F.col(own_id)) & (F.col(crc) == F.col(own_crc)), "left").drop(doc_id, crc, own_id, own_crc)
    schema = T.StructType([*(docs.schema[c] for c in names[:-2]), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return rows.mapInArrow(lambda b: _cut(b, window, names, places), schema)
