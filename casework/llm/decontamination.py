"""Finding benchmark questions and answers inside documents.

The items' windows of ``window`` consecutive words go into one Aho-Corasick
automaton; an item of fewer words is one window. Every word of the items stands
for one character there, so a document becomes a short string that is scanned
once. A match gives back the words it covers and, through them, its place in
the original text.

The items are broadcast to the tasks, which build the automaton, as long as
their normalised texts have at most ``PART_BYTES``. More items are dealt to
several automata, and the documents are scanned once with each.

Words are those of ``plain_words``. Null and empty texts have none, items
without words occur nowhere, and repeated items count once. Items without id
mark words as hit but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.plain_words import Words, slices, words
from casework.session import shared_dir

PART_BYTES = 1 << 20
PIECE_WORDS = 4096
PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def item_pieces(items: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """Normalised texts (item, text) that together hold every window of every item; long items give several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                w, rows = words(part), []
                for t, (first, end) in enumerate(zip(w.first[:-1].tolist(), w.first[1:].tolist())):
                    for k in range(first, max(first + 1, end - window + 1) if end > first else first, PIECE_WORDS):
                        rows.append((at + t, bytes(w.letters[w.starts[k]:w.ends[min(end, k + PIECE_WORDS + window - 1) - 1]]).decode()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.string())], ["item", "text"])

    return items.select(F.col(item_col).cast("string"), text_col).mapInArrow(run, "item string, text string").distinct()


def as_text(codes: np.ndarray) -> str:
    """One character for each code, leaving out the range that holds no characters."""
    return np.where(codes < 0xD800, codes, codes + 0x800).astype("<u4").tobytes().decode("utf-32-le")


class Windows:
    """The automaton over the windows of some items."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        w = words(pa.array([text for _, text in items], pa.large_string()))
        self.vocabulary = w.distinct
        self.owners: list[set[str]] = []
        self.automaton = ahocorasick.Automaton()
        lengths: list[int] = []
        for (item, _), start, end in zip(items, w.first[:-1].tolist(), w.first[1:].tolist()):
            spelled = as_text(w.codes[start:end] + 1)
            for at in range(max(1, len(spelled) - window + 1)):
                key = spelled[at:at + window]
                number = self.automaton.get(key, len(lengths))
                if number == len(lengths):
                    self.automaton.add_word(key, number)
                    self.owners.append(set())
                    lengths.append(len(key))
                if item is not None:
                    self.owners[number].add(item)
        self.lengths = np.array(lengths, np.int64)
        if lengths:
            self.automaton.make_automaton()

    def find(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Last word and number of every window that occurs in a text."""
        known = pc.fill_null(pc.index_in(w.distinct, value_set=self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        # An unknown word between texts keeps windows from crossing their borders.
        place = np.arange(len(w.codes)) + w.text
        spelled = np.zeros(len(w.codes) + len(w.first), np.int64)
        spelled[place] = known[w.codes]
        found = np.array(list(self.automaton.iter(as_text(spelled))) if len(self.lengths) else [], np.int64).reshape(-1, 2)
        return np.searchsorted(place, found[:, 0]), found[:, 1]


@lru_cache(maxsize=1)
def windows_of(items: tuple[tuple[str | None, str], ...], window: int) -> Windows:
    """The automaton, built once in each worker process."""
    return Windows(items, window)


def scan(texts: pa.Array, items_before: pa.Array, passages_before: pa.Array, windows: Windows) -> list[pa.Array]:
    """For each text: words, hit words, items that occur and hit passages, those found earlier included."""
    w, n = words(texts), len(texts)
    text_of, total = w.text, len(w.codes)
    last, number = windows.find(w)
    first = last - windows.lengths[number] + 1
    earlier = passages_before.flatten()
    if len(earlier):
        starts, ends = w.spans(np.arange(total), np.arange(total))
        owner = np.repeat(np.arange(n), np.diff(passages_before.offsets.to_numpy()))
        width = int(ends.max()) + 1
        first = np.append(first, np.searchsorted(text_of * width + starts, owner * width + earlier.field("start").to_numpy()))
        last = np.append(last, np.searchsorted(text_of * width + ends, owner * width + earlier.field("end").to_numpy()))
    hit = np.flatnonzero(np.cumsum(np.bincount(first, minlength=total + 1) - np.bincount(last + 1, minlength=total + 1)))
    fresh = np.flatnonzero((np.diff(hit, prepend=-2) > 1) | (np.diff(text_of[hit], prepend=-1) > 0))
    opens, closes = hit[fresh], hit[np.append(fresh, len(hit))[1:] - 1]
    items = [set(i) for i in items_before.to_pylist()]
    found = text_of[last[:len(number)]] * len(windows.lengths) + number
    for pair in np.unique(found).tolist():
        items[pair // len(windows.lengths)] |= windows.owners[pair % len(windows.lengths)]
    offsets = np.append(0, np.cumsum(np.bincount(text_of[opens], minlength=n)))
    spans = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in w.spans(opens, closes)], ["start", "end"])
    return [pa.array(np.diff(w.first), pa.int64()), pa.array(np.bincount(text_of[hit], minlength=n), pa.int64()),
            pa.array([sorted(i) for i in items], pa.list_(pa.string())), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)]


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """For every document: id, n_words, n_hit, items (their ids as text, sorted) and passages.

    ``n_hit`` words lie in a window that an item shares; ``passages`` are the
    stretches they form, as start and end in code points of the original text.
    """
    shared_dir(docs.sparkSession)
    pieces = item_pieces(items, window, item_col, item_text_col).checkpoint()
    parts = max(1, -(-(pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))
    kind = docs.schema[id_col].dataType.simpleString()
    result = f"`{id_col}` {kind}, n_words long, n_hit long, items array<string>, passages array<struct<start: long, end: long>>"
    found = docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.array().cast("array<string>").alias("items"), F.array().cast("array<struct<start: long, end: long>>").alias("passages"))
    for part in range(parts):
        own = tuple((r.item, r.text) for r in pieces.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").collect())
        ends = part == parts - 1
        found = found.mapInArrow(_scanner(docs.sparkSession.sparkContext.broadcast(own), window, id_col, ends), result if ends else f"{result}, _text string")
        if not ends:
            found = found.select(id_col, "_text", "items", "passages").checkpoint()
    return found


def _scanner(items, window: int, id_col: str, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = windows_of(items.value, window)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                ids, earlier, passages = (batch.column(c).slice(at, len(texts)) for c in (0, 2, 3))
                columns = [ids, *scan(texts, earlier, passages, windows)] + ([] if last else [texts])
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "n_hit", "items", "passages"] + ([] if last else ["_text"]))
    return run
