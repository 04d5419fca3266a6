"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along a Hilbert
curve, several times with other projections and shifts. Spark sorts each
ordering by ranges; neighbours on a curve are mostly neighbours in space, so a
query meets the vectors of its own key window and of the two beside it. The
windows of all orderings are merged and ranked by the exact cosine.

Recall depends on how much of the data the windows cover and on its true
dimension. Windows get wider and orderings more with the number of different
vectors, so that even data spread evenly over 64 dimensions keeps a recall of
more than 0.9; ``tests`` measure it against brute force. Vectors that are null, zero, or hold null or non-finite components take
no part. Equal vectors are one point that keeps its smallest ids, enough to
answer any query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.session import shared_dir

DIMENSIONS = 5
BITS = 12
# Enough for so many points; more of them need more of both.
ORDERINGS = 8
WINDOW_ROWS = 4096
POINTS = 50_000


def breadth(points: int) -> tuple[int, int]:
    """Number of orderings and rows of a window that keep recall high among so many points."""
    growth = max(1.0, points / POINTS)
    return math.ceil(ORDERINGS * growth ** 0.3), math.ceil(WINDOW_ROWS * growth ** 0.5)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (row of coordinates below 2**bits) on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            turned = x[i] >> level & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> level & 1
    return key


def curve_places(unit: np.ndarray, seed: int) -> np.ndarray:
    """Place of each unit vector on the curve of one ordering."""
    draw = np.random.RandomState(seed)
    spots = unit @ draw.standard_normal((unit.shape[1], DIMENSIONS)) + draw.uniform(0, 2, DIMENSIONS)
    return hilbert_keys(np.clip((spots + 5) / 12, 0, 1 - 1e-9) * (1 << BITS), BITS)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _order(batches: Iterator[pa.RecordBatch], orderings: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Each vector once for every ordering, with its place on that curve."""
    for whole in batches:
        for k in range(0, whole.num_rows, 4096):
            b = whole.slice(k, 4096)
            lengths = b.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(lengths):
                part = b.filter(pa.array(lengths == size))
                unit = _matrix(part.column("vector"))
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                for n in range(orderings):
                    curve = pa.array(np.full(part.num_rows, n, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays([curve, pa.array(curve_places(unit, seed + n)), *part.columns], ["ordering", "place", *part.schema.names])


def _nearest(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of a window for each query that meets it, with all ids they keep."""
    asks = table.column("asks").to_numpy()
    lengths = np.array([len(v) for v in table.column("vector")])
    out: list[tuple] = []
    for size in np.unique(lengths):
        queries, rows = (table.filter(pa.array((asks == a) & (lengths == size))).combine_chunks() for a in (True, False))
        if not queries.num_rows or not rows.num_rows:
            continue
        matrix = _matrix(rows.column("vector").combine_chunks())
        norms = np.linalg.norm(matrix, axis=1)
        ids = rows.column("ids").to_pylist()
        least = np.array([i[0] for i in ids])
        names = queries.column("point").to_pylist()
        vectors = _matrix(queries.column("vector").combine_chunks())
        step = max(1, (1 << 20) // len(norms))
        for start in range(0, len(names), step):
            some = vectors[start:start + step]
            rough = some @ matrix.T / norms
            for name, vector, r in zip(names[start:start + step], some, rough, strict=True):
                cut = np.partition(r, -k)[-k] - 1e-9 * np.linalg.norm(vector) if len(r) > k else -np.inf
                near = np.flatnonzero(r >= cut)
                score = (matrix[near] * vector).sum(axis=1) / (norms[near] * np.linalg.norm(vector))
                best = np.lexsort((least[near], -score))[:k]
                out += [(name, i, float(score[j])) for j in best for i in ids[near[j]]]
    point, ident, score = zip(*out, strict=True) if out else ((), (), ())
    return pa.table({"point": pa.array(point, pa.int64()), "id": pa.array(ident, pa.int64()), "score": pa.array(score, pa.float64())})


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", orderings: int | None = None, window_rows: int | None = None, seed: int = 1) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other rows found for each query row.

    Ties go to the smaller id. Rows that share an id are one row to each other.
    ``orderings`` and ``window_rows`` follow from the number of different vectors
    unless given.
    """
    shared_dir(vectors.sparkSession)
    v = F.col("vector")
    number = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
            .where(F.col("id").isNotNull() & v.isNotNull()).where(number).withColumn("point", F.xxhash64("vector")))
    if orderings is None or window_rows is None:
        enough = breadth(rows.select("point").distinct().count())
        orderings, window_rows = orderings or enough[0], window_rows or enough[1]
    few = rows.withColumn("n", F.row_number().over(Window.partitionBy("point").orderBy("id"))).where(F.col("n") <= k + 1)
    points = few.groupBy("point").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_set("id")).alias("ids"))
    asking = rows.where("asks").select("point").distinct().withColumn("asks", F.lit(True))
    points = points.join(asking, "point", "left").withColumn("asks", F.coalesce("asks", F.lit(False)))

    kind = vectors.schema[vector_col].dataType.simpleString()
    ordered = (points.select("point", "vector", "ids", "asks")
               .mapInArrow(lambda b: _order(b, orderings, seed), f"ordering int, place long, point long, vector {kind}, ids array<long>, asks boolean").checkpoint())
    # Rank on each curve: rows of the partitions before, and the number within the sorted partition.
    ordered = (ordered.repartitionByRange(F.col("ordering"), F.col("place"), F.col("point")).sortWithinPartitions("ordering", "place", "point")
               .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)).checkpoint())
    before = F.sum("n").over(Window.partitionBy("ordering").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (ordered.groupBy("ordering", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
             .select("ordering", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift")))
    ranked = ordered.join(parts, ["ordering", "part"]).withColumn("window", F.floor((F.col("row") + F.col("shift")) / window_rows))
    meet = ranked.where("asks").withColumn("window", F.explode(F.array(F.col("window") - 1, F.col("window"), F.col("window") + 1)))
    columns = ["ordering", "window", "asks", "point", "vector", "ids"]
    found = (ranked.withColumn("asks", F.lit(False)).select(columns).unionByName(meet.select(columns))
             .groupBy("ordering", "window").applyInArrow(lambda t: _nearest(t, k + 1), "point long, id long, score double"))
    best = found.groupBy("point", "id").agg(F.max("score").alias("score"))
    nearer = Window.partitionBy("point").orderBy(F.desc("score"), "id")
    best = best.withColumn("n", F.row_number().over(nearer)).where(F.col("n") <= k + 1).drop("n")
    mine = rows.where("asks").select(F.col("id").alias("query_id"), F.col("point").alias("own")).distinct()
    others = best.repartition("point", "id").join(mine, F.col("point") == F.col("own")).where(F.col("id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
