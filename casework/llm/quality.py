"""A quality classifier that compresses.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. A text is compressed with each, a block at a time; the difference of the
two sizes, divided by their sum, tells which kind it resembles. A logistic
curve, fitted on labelled texts that are in neither dictionary, turns the
difference into a probability.

The model is fitted on a bounded sample: at most ``rows`` different texts of each
label, and of each text one block at a place given by its hash. The curve weighs the
labels by how many different texts have them, so the size of the sample does not
shift the scores. Scoring takes every text whole. An empty or null text has no difference and gets the score of an
undecided text. Labels other than 0 and 1 are left out of the fit; if one
label is missing, every score is the share of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.session import shared_dir

BLOCK = 4096
SAMPLE_ROWS = 3000
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    level: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for words in (self.good, self.bad):
            d = zstandard.ZstdCompressionDict(words)
            d.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False))
        return out

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.level, -30, 30)))


def difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """How much smaller the text gets with the good dictionary, between -1 and 1."""
    a = b = 0
    for k in range(0, len(text), BLOCK):
        block = text[k:k + BLOCK]
        a += len(good.compress(block))
        b += len(bad.compress(block))
    return (b - a) / (a + b) if a + b else 0.0


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve through weighted points (x, y), by Newton's method with a slight pull to zero."""
    scale = max(float(np.abs(x).max(initial=0.0)), 1e-9)
    z, w = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + 1e-3 * np.eye(2), z.T @ (weight * (y - p)) - 1e-3 * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fits a model on the documents that ``labels`` marks with 0 or 1.

    Texts are joined with their labels, counted and drawn as hashes; only the drawn ones are read.
    """
    shared_dir(docs.sparkSession)
    size = F.length(text_col)
    hashed = docs.where(size > 0).withColumn("draw", F.xxhash64(text_col))
    marked = hashed.select(id_col, "draw").join(labels.select(id_col, F.col(label_col).cast("int").alias("label")).where("label in (0, 1)"), id_col).select("label", "draw").distinct().checkpoint()
    counts = {0: 0, 1: 0} | {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    draws = {label: [r.draw for r in marked.where(F.col("label") == label).select("draw").orderBy("draw").limit(rows).collect()] for label in (0, 1)}
    place = F.pmod(F.xxhash64(text_col, F.lit(1)), F.greatest(size - BLOCK, F.lit(0)) + 1).cast("int") + 1
    drawn = docs.sparkSession.createDataFrame([(d,) for d in {*draws[0], *draws[1]}], "draw long")
    blocks = hashed.join(F.broadcast(drawn), "draw").groupBy("draw").agg(F.min(F.substring(F.col(text_col), place, F.lit(BLOCK))).alias("block")).collect()
    found = {r.draw: r.block.encode() for r in blocks}
    texts = {label: [found[d] for d in ds] for label, ds in draws.items()}
    share = (counts[1] + 1) / (counts[0] + counts[1] + 2)
    if min(map(len, texts.values())) < 20:
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    # Every third text is kept for the curve.
    built = {label: dictionary([t for i, t in enumerate(ts) if i % 3]) for label, ts in texts.items()}
    model = QualityModel(built[1], built[0], 0.0, 0.0)
    good, bad = model.compressors()
    points = [(difference(t, good, bad), label, counts[label] / len(ts)) for label, ts in texts.items() for t in ts[::3]]
    return QualityModel(model.good, model.bad, *fit_logistic(*np.array(points).T))


def dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of the phrases that the texts share; few texts are taken as they are."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, sum(map(len, texts)) // 8)), texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good."""
    rest = [f for f in docs.schema.fields if f.name != score_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = model.compressors() if model.good else (None, None)
        for batch in batches:
            raw = [x.as_buffer() if x.is_valid and model.good else b"" for x in batch.column(text_col)]
            scores = model.probability(np.array([difference(memoryview(x), good, bad) if len(x) else 0.0 for x in raw]))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(scores, pa.float64())], [*(f.name for f in rest), score_col])

    return docs.select(*(f"`{f.name}`" for f in rest)).mapInArrow(run, T.StructType([*rest, T.StructField(score_col, T.DoubleType())]))
