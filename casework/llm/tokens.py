"""Token ids of whole texts, one encoding per distinct word.

In a vocabulary with word ends, a text's encoding is the joined encodings of
its words. A worker keeps the encodings of the words it met lately, so that
only new words are encoded.

Null and empty texts have no tokens. Texts of any length are taken whole.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from casework.llm.plain_words import GAP, SINGLE, WHOLE, words

WORD_END = "</w>"
# How the vocabulary's text is cut: contractions, letters, single digits, other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# str.split() also cuts at these control characters, which are no white space here.
NOT_SPACE = re.compile("[\x1c-\x1f]")
SPACE = regex.compile(r"[^\S\x1c-\x1f]+")

# White space outside ASCII, for Arrow, and the bytes between which words lie once it is replaced.
WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
BETWEEN_SPACES = np.arange(256, dtype=np.uint8)
BETWEEN_SPACES[list(b"\t\n\v\f\r")] = GAP
# Kinds of bytes that PIECES tells apart; apostrophes and characters outside ASCII need a closer look.
KINDS = np.full(256, 3, np.uint8)
KINDS[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 2
KINDS[list(b"0123456789")] = SINGLE
KINDS[[ord("'"), *range(0x80, 0x100)]] = WHOLE

SLICE_CHARS = 1_000_000
RECENT_WORDS = 150_000


class WordTokens:
    """Encodes texts with a vocabulary whose words end in a marked letter."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path}: a vocabulary with word ends is needed")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.load(path, spec["model"])

    def load(self, path: str, model: dict) -> None:
        """Prepares ``encode_pieces``."""
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.ends = np.zeros(max(model["vocab"].values()) + 1, dtype=bool)
        self.ends[[i for s, i in model["vocab"].items() if s.endswith(WORD_END)]] = True

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Little-endian ids of distinct pieces: many are encoded as one text and told apart by the word ends."""
        pieces, out = list(pieces), {}
        for k in range(0, len(pieces), 2000):
            some = pieces[k:k + 2000]
            ids = np.array(self.library.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<i4")
            ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(ends) != len(some):
                raise ValueError("a piece did not end in one word end")
            raw = ids.tobytes()
            out.update(zip(some, map(raw.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())), strict=True))
        return out

    def words(self, text: str) -> list[str]:
        """Lower-cased words between white space."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if NOT_SPACE.search(text):
            return [w for w in SPACE.split(text) if w]
        return text.split()

    @staticmethod
    def lower(words: pa.Array) -> list[str]:
        """Words without white space in lower case, all as one text whose line breaks keep them apart."""
        if not len(words):
            return []
        text = "\n".join(words.to_numpy(zero_copy_only=False))
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().split("\n")

    def _learn(self, words: set[str]) -> None:
        """Puts the encodings of ``words`` among the recent ones."""
        if len(self.recent) > RECENT_WORDS:
            self.older, self.recent = self.recent, {}
        new = words - self.recent.keys()
        seen = new & self.older.keys()
        self.recent.update({w: self.older[w] for w in seen})
        new -= seen
        split = {w: PIECES.findall(w) for w in new if not w.isalpha()}
        pieces = new.difference(split).union(*split.values())
        for known in (self.recent, self.older):
            pieces -= known.keys()
        if pieces:
            self.recent.update(self.encode_pieces(pieces))
        for w, parts in split.items():
            self.recent[w] = b"".join([self.recent.get(p) or self.older[p] for p in parts])

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text: words are looked up once for all their places in the column."""
        special = np.flatnonzero(pc.match_substring_regex(texts, "|".join(map(re.escape, self.added))).fill_null(False)) if self.added else np.empty(0, np.int64)
        plain = texts
        if len(special):
            chosen = np.zeros(len(texts), bool)
            chosen[special] = True
            plain = pc.if_else(pa.array(chosen), "", texts)
        w = words(pc.replace_substring_regex(plain, WIDE_SPACE, " "), BETWEEN_SPACES, KINDS)
        distinct = self.lower(w.distinct)
        self._learn(set(distinct))
        ids = list(map(self.recent.__getitem__, distinct))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        lengths = sizes[w.codes]
        ends = np.append(0, np.cumsum(lengths))
        # Each word's ids lie at the same distance from those of its first place.
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[w.codes] - ends[:-1], lengths)
        lists = pa.ListArray.from_arrays(pa.array(ends[w.first], pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")[at]))
        if not len(special):
            return lists
        order = np.arange(len(texts))
        order[special] = len(texts) + np.arange(len(special))
        return pa.concat_arrays([lists, int_lists(list(self.encode(texts.take(pa.array(special)).to_pylist())))]).take(pa.array(order))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text, a slice of texts at a time."""
        at = 0
        while at < len(texts):
            parts, size = [], 0
            while at < len(texts) and size < SLICE_CHARS:
                text = texts[at] or ""
                size += len(text) + 1
                at += 1
                if self.split_added and "<|" in text and self.split_added.search(text):
                    cut, start = [], 0
                    for m in self.split_added.finditer(text):
                        cut += [self.words(text[start:m.start()]), self.added[m[0]]]
                        start = m.end()
                    parts.append([*cut, self.words(text[start:])])
                else:
                    parts.append([self.words(text)])
            self._learn(set().union(*(ws for p in parts for ws in p if isinstance(ws, list))))
            known = self.recent.__getitem__
            for p in parts:
                yield b"".join([b"".join(map(known, ws)) if isinstance(ws, list) else ws.to_bytes(4, "little") for ws in p])


@lru_cache(maxsize=4)
def loaded(kind: Callable[[str], WordTokens], path: str) -> WordTokens:
    """One encoder for each worker process, kind and vocabulary."""
    return kind(path)


def shipped(spark: SparkSession, path: str) -> str:
    """Sends the vocabulary file to all executors; returns the name they find it by."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def int_lists(chunks: list[bytes]) -> pa.ListArray:
    """Arrow lists of the 32-bit ids in each chunk."""
    ends = np.cumsum([0, *(len(c) // 4 for c in chunks)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(chunks), dtype="<i4")))


def slices(batch: pa.RecordBatch, text_col: str, size: int = 4 * SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text, at least a row each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def encoder(spark: SparkSession, tokenizer: str, text_col: str = "text", ids_col: str = "ids", kind: Callable[[str], WordTokens] = WordTokens) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task does to its Arrow batches: the text makes way for its token ids, the last column."""
    name = shipped(spark, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = loaded(kind, SparkFiles.get(name))
        for whole in batches:
            rest = [c for c in whole.schema.names if c not in (text_col, ids_col)]
            for batch in slices(whole, text_col):
                yield pa.RecordBatch.from_arrays([*map(batch.column, rest), words.encode_column(batch.column(text_col))], [*rest, ids_col])

    return run


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids", kind: Callable[[str], WordTokens] = WordTokens) -> DataFrame:
    """``docs`` with the text replaced by its token ids (array of int).

    A column that already has the name of ``ids_col`` is replaced.
    """
    rest = [f for f in docs.schema.fields if f.name not in (text_col, ids_col)]
    out = T.StructType([*rest, T.StructField(ids_col, T.ArrayType(T.IntegerType(), True))])
    return docs.select(*(f"`{f.name}`" for f in rest), f"`{text_col}`").mapInArrow(encoder(docs.sparkSession, tokenizer, text_col, ids_col, kind), out)
