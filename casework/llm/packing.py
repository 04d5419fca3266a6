"""Packing of token sequences into windows of fixed length.

Documents are cut at multiples of the window; what remains of each is put
together with others. For every window the longest remaining piece is taken,
and a dynamic program over the multiset of remaining lengths, held as the bits
of one integer, finds the sum closest to the room left; walking back over its
steps gives how many pieces of each length to take. Pieces that fit no window
exactly are laid end to end and cut. The last tokens of a task are cut at
powers of two, so that those short windows need no padding either.

Each task packs its own rows in rounds of bounded size; nothing is shuffled.
A document's end token is added first, so an empty or null document has one
token. Rows are told apart by their order, so ids may repeat or be null.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROUND_TOKENS = 4_000_000


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length sum closest to ``room`` without passing it.

    ``counts``: the lengths at hand, longest first. The search ends as soon as
    some lengths fill the room exactly.
    """
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for length, n in counts.items():
        if length > room or not n:
            continue
        n, some = min(n, room // length), 1
        while n:  # any number up to n is a sum of these portions
            some = min(some, n)
            steps.append((length, some, reach))
            reach |= reach << length * some & mask
            n -= some
            some *= 2
        if reach >> room:
            break
    at, taken = reach.bit_length() - 1, {}
    for length, some, before in reversed(steps):
        if not before >> at & 1:
            taken[length] = taken.get(length, 0) + some
            at -= length * some
    return taken


def plan(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Pieces of each full window, and the pieces that fill none exactly."""
    order = np.argsort(lengths, kind="stable")
    values, starts, n = np.unique(lengths[order], return_index=True, return_counts=True)
    stock = {int(v): order[s:s + c].tolist() for v, s, c in zip(values[::-1], starts[::-1], n[::-1], strict=True)}
    counts = {v: len(rows) for v, rows in stock.items()}
    full, rest = [], []
    while counts:
        longest = next(iter(counts))
        counts[longest] -= 1
        taken = fill(counts, window - longest)
        exact = longest + sum(v * k for v, k in taken.items()) == window
        if exact:
            taken[longest] = taken.get(longest, 0) + 1
            times = min((counts[v] + (v == longest)) // k for v, k in taken.items())
            counts[longest] += 1
            for _ in range(times):
                full.append([stock[v].pop() for v, k in taken.items() for _ in range(k)])
            for v, k in taken.items():
                counts[v] -= k * times
        else:
            rest.append(stock[longest].pop())
            taken = {longest: 0}
        for v in taken:
            if not counts[v]:
                del counts[v]
    return full, rest


def pack(encoded: DataFrame, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", ids_col: str = "ids", keep_ids: bool = True,
         encode: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """One row per piece: id, start in its document, length, checksum, document length, sequence, offset there, and the ids.

    With ``encode`` (see ``tokens.encoder``) the rows still hold texts. The task that packs them encodes them first, so
    that no second Python worker is needed and no ids go back and forth.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    ``sequence_id`` is unique over the table.
    """
    kind = encoded.schema[id_col].dataType
    fields = [T.StructField(id_col, kind), *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        made = 0
        names = [f.name for f in fields]
        waiting: list[tuple] = []  # (id, start, ids, document length)
        held = 0

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            """placed: (piece, sequence, offset)"""
            parts = [p[2] for p, _, _ in placed]
            columns = [pa.array([p[0] for p, _, _ in placed], kinds[0]), pa.array([p[1] for p, _, _ in placed], pa.int64()), pa.array(list(map(len, parts)), pa.int64()),
                       pa.array([zlib.crc32(x.tobytes()) for x in parts], pa.int64()), pa.array([p[3] for p, _, _ in placed], pa.int64()),
                       pa.array([first + s for _, s, _ in placed], pa.int64()), pa.array([o for _, _, o in placed], pa.int64())]
            if keep_ids:
                ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts) if parts else np.empty(0, "<i4"))))
            return pa.RecordBatch.from_arrays(columns, names)

        def close(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, held, made
            full, rest = plan(np.array([len(p[2]) for p in waiting]), window)
            placed = []
            for sequence in full:
                at = 0
                for i in sequence:
                    placed.append((waiting[i], made, at))
                    at += len(waiting[i][2])
                made += 1
            loose = [waiting[i] for i in rest]
            total = sum(len(p[2]) for p in loose)
            sizes = [window] * (total // window) + ([1 << b for b in range(window.bit_length(), -1, -1) if total % window >> b & 1] if last else [])
            waiting, held, at = [], 0, 0
            for ident, start, ids, n in loose:
                while len(ids) and sizes:
                    part = ids[:sizes[0] - at]
                    placed.append(((ident, start, part, n), made, at))
                    start, ids, at = start + len(part), ids[len(part):], at + len(part)
                    if at == sizes[0]:
                        sizes.pop(0)
                        made, at = made + 1, 0
                if len(ids):
                    waiting.append((ident, start, ids, n))
                    held += len(ids)
            for k in range(0, len(placed), 5000):
                yield rows(placed[k:k + 5000])

        kinds = [pa.int64()]
        for batch in encode(batches) if encode else batches:
            kinds[0] = batch.column(id_col).type
            idents, lists = batch.column(id_col).to_pylist(), batch.column(ids_col)
            for k, ident in enumerate(idents):
                own = lists[k].values.to_numpy(zero_copy_only=False) if lists[k].is_valid else []
                ids = np.append(np.asarray(own, dtype="<i4"), np.int32(end_id)).astype("<i4")
                whole = len(ids) // window * window
                if whole:
                    placed = [((ident, s, ids[s:s + window], len(ids)), made + s // window, 0) for s in range(0, whole, window)]
                    made += len(placed)
                    for j in range(0, len(placed), 1000):
                        yield rows(placed[j:j + 1000])
                if whole < len(ids):
                    waiting.append((ident, whole, ids[whole:].copy(), len(ids)))
                    held += len(ids) - whole
                if held >= ROUND_TOKENS:
                    yield from close(False)
        yield from close(True)

    return (encoded if encode else encoded.select(id_col, ids_col)).mapInArrow(run, T.StructType(fields))
