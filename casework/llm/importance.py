"""Importance resampling towards a target distribution.

Texts are described by hashed features: every run of up to ``longest``
consecutive words, counted in one of ``buckets`` buckets. A bucket's gain says
how much more frequent its features are in the target texts than in the corpus.
A document weighs the mean gain of its features, and a draw without replacement
favours heavy documents (Gumbel noise is added to the weight and the highest
sums win).

Texts are cut into lines at newlines. Each task counts the features of a line
once, however often the line occurs, and multiplies them by its occurrences;
runs of words that cross a line's end are added on their own. Only sums per
bucket leave a task, so no text is shuffled.

Null and empty texts have no features, weigh 0 and are never drawn, nor are
those of fewer than ``min_words`` words. Rows may repeat and ids may be null;
equal scores are ordered by id, null last.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.plain_words import slices, words
from casework.operators.keys import assign_dense_ids_by
from casework.session import shared_dir

SCALE = 1000


@dataclass(frozen=True)
class Features:
    """What counts as a feature: runs of up to ``longest`` words in ``buckets`` buckets."""

    longest: int = 1
    buckets: int = 10_000

    def runs(self, codes: np.ndarray, distinct: list[bytes], at: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """First words, length and buckets of the runs that start at ``at`` and don't pass ``end``."""
        sums = np.array([zlib.crc32(w) for w in distinct], np.int64)
        run = codes[at]
        for length in range(1, self.longest + 1):
            if length > 1:
                room = at + length <= end
                at, end = at[room], end[room]
                # A longer run's checksum continues that of the run without its last word.
                pairs, run = np.unique(run[room] * len(distinct) + codes[at + length - 1], return_inverse=True)
                sums = np.array([zlib.crc32(b" " + distinct[p % len(distinct)], int(sums[p // len(distinct)])) for p in pairs], np.int64)
            yield at, length, sums[run] % self.buckets if len(at) else at


class Lines:
    """The features of some texts, with those inside each distinct line found once."""

    def __init__(self, texts: pa.Array, features: Features):
        cut = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
        self.texts = len(texts)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(cut.offsets.to_numpy()))
        coded = cut.flatten().dictionary_encode()
        self.line = coded.indices.to_numpy()
        self.times = np.bincount(self.line, minlength=len(coded.dictionary))
        w = words(coded.dictionary)
        self.sizes = np.diff(w.first)
        distinct = [x.encode() for x in w.distinct.to_pylist()]
        line_of_word = w.text
        found = [(line_of_word[at], bucket) for at, _, bucket in features.runs(w.codes, distinct, np.arange(len(w.codes)), w.first[1:][line_of_word])]
        self.owner, self.bucket = (np.concatenate(x) for x in zip(*found))
        self.cross_owner = self.cross_bucket = np.empty(0, np.int64)
        if features.longest > 1:
            self._cross(w.codes, w.first, distinct, features)

    def _cross(self, codes: np.ndarray, first: np.ndarray, distinct: list[bytes], features: Features) -> None:
        """Runs that begin in one line and end in a later one of the same text."""
        sizes = self.sizes[self.line]
        place = np.repeat(np.arange(len(self.line)), sizes)
        before = np.cumsum(sizes) - sizes
        codes = codes[np.arange(len(place)) - before[place] + first[self.line[place]]]
        text_end = np.cumsum(np.bincount(self.text_of, weights=sizes, minlength=self.texts).astype(np.int64))
        near_end = np.flatnonzero((before + sizes)[place] - np.arange(len(place)) < features.longest)
        found = [(at, place[at] != place[at + length - 1], bucket) for at, length, bucket in features.runs(codes, distinct, near_end, text_end[self.text_of[place[near_end]]])]
        self.cross_owner = np.concatenate([self.text_of[place[at[crosses]]] for at, crosses, _ in found])
        self.cross_bucket = np.concatenate([bucket[crosses] for _, crosses, bucket in found])

    def totals(self, buckets: int) -> np.ndarray:
        """Features in each bucket, over all texts."""
        inside = np.bincount(self.bucket, weights=self.times[self.owner], minlength=buckets)
        return (inside + np.bincount(self.cross_bucket, minlength=buckets)).astype(np.int64)

    def per_text(self, worth: np.ndarray) -> np.ndarray:
        """The sum over each text's features of what their buckets are worth."""
        lines = np.bincount(self.owner, weights=worth[self.bucket], minlength=len(self.times))
        whole = np.bincount(self.text_of, weights=lines[self.line], minlength=self.texts)
        return (whole + np.bincount(self.cross_owner, weights=worth[self.cross_bucket], minlength=self.texts)).astype(np.int64)

    def words_per_text(self) -> np.ndarray:
        return np.bincount(self.text_of, weights=self.sizes[self.line], minlength=self.texts).astype(np.int64)


def bucket_counts(docs: DataFrame, features: Features = Features(), text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                total += Lines(part, features).totals(features.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(features.buckets, np.int64)
    for r in docs.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, floored."""
    k, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1.0) * (s_all + k) / ((s + 1.0) * (t_all + k)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, features: Features = Features(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, n_words, n_features and weight (floored mean gain) of every document."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                lines = Lines(part, features)
                n, total = lines.per_text(np.ones(features.buckets)), lines.per_text(gain)
                columns = [batch.column(0).slice(at, len(part)), pa.array(lines.words_per_text()), pa.array(n), pa.array(total // np.maximum(n, 1))]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "n_features", "weight"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def noise(id_col: str, seed: int) -> F.Column:
    """Thousandths of a Gumbel draw that depends on the id and the seed alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, features: Features = Features(),
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with n_features, weight, score and, if drawn, its rank from 1.

    ``percent`` of the documents of at least ``min_words`` words are drawn. Join the ids to get their texts.
    """
    shared_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs, features, text_col), bucket_counts(target, features, text_col))
    scored = weigh(docs, gain, features, id_col, text_col).withColumn("score", F.col("weight") + noise(id_col, seed)).checkpoint()
    able = scored.where(F.col("n_words") >= min_words).withColumns({"_least": -F.col("score"), "_unnamed": F.col(id_col).isNull()})
    places = assign_dense_ids_by(able, ["_least", "_unnamed", id_col], "rank")
    ranked = places.withColumn("rank", F.when(F.col("rank") <= able.count() * percent // 100, F.col("rank")))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    columns = [id_col, "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(rest.select(*columns))
