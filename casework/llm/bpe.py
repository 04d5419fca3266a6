"""Byte-pair encoding and decoding of whole texts.

Equal words have equal encodings, and so have equal beginnings of words. The
distinct new words of a slice of texts are sorted, which is the depth-first
order of their prefix tree, and each prefix is encoded once: for every prefix
only the *last* token of its encoding is kept. The last token of a prefix
``p`` is the longest token ``t`` ending there that may follow the last token
of the rest of ``p``; walking back over last tokens spells the encoding of a
word. Two tokens may stand side by side if no merge across their border would
have come before the merges that made them.

Null and empty texts have no tokens, and decode to an empty text. Texts of any
length are taken whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from casework.llm import tokens
from casework.llm.tokens import WORD_END, WordTokens, loaded, shipped

NEVER = 1 << 40
KNOWN_PAIRS = 1_000_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it prints, else the next one from 256 on."""
    prints = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


class TreeEncoder(WordTokens):
    """Encodes new words by a walk over their prefix tree."""

    def load(self, path: str, model: dict) -> None:
        vocab: dict[str, int] = model["vocab"]
        spelling = {i: s for s, i in vocab.items()} | {i: s for s, i in self.added.items()}
        self.spelling = pa.array([spelling.get(i) for i in range(max(spelling) + 1)], pa.string())
        self.inner = {s: i for s, i in vocab.items() if not s.endswith(WORD_END)}
        self.final = {s.removesuffix(WORD_END): i for s, i in vocab.items() if s.endswith(WORD_END) and s != WORD_END}
        self.width = {i: len(s) for s, i in self.inner.items()} | {i: len(s) for s, i in self.final.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for n, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            left, right = vocab[a], vocab[b]
            self.rank[left, right] = n
            self.parts[vocab[a + b]] = (left, right, n)
        self.reach = self._lengths(self.inner), self._lengths(self.final)
        self.letters = byte_letters()
        self.fits: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _lengths(tokens: dict[str, int]) -> dict[str, list[int]]:
        """Lengths of the tokens that end in the same three letters, longest first."""
        out: dict[str, set[int]] = {}
        for s in tokens:
            for n in range(1, 4):
                out.setdefault(s[-n:], set()).add(len(s))
        return {k: sorted(v, reverse=True) for k, v in out.items()}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one end of ``token`` while it was built, each with the merge that ended it."""
        out, ended = [(token, NEVER)], NEVER
        while token in self.parts:
            ended = self.parts[token][2]
            token = self.parts[token][side]
            out.append((token, ended))
        return out

    def may_follow(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart when their joined text is encoded.

        Of two equal merges the left one comes first, so a merge over the
        border wins a tie against one inside ``b`` and loses one inside ``a``.
        """
        key = (a, b)
        if (known := self.fits.get(key)) is not None:
            return known
        ok = True
        starts = self._edge(b, 0)
        for x, x_end in self._edge(a, 1):
            for y, y_end in starts:
                n = self.rank.get((x, y))
                if n is not None and n < x_end and n <= y_end:
                    ok = False
                    break
            if not ok:
                break
        if len(self.fits) > KNOWN_PAIRS:
            self.fits.clear()
        self.fits[key] = ok
        return ok

    def _last(self, s: str, end: int, last: list[int], tokens: dict[str, int], reach: dict[str, list[int]]) -> int:
        """The last token of the encoding of ``s[:end]``."""
        for k in range(min(end, 3), 0, -1):
            for n in reach.get(s[end - k:end], ()):
                if n > end or n >= 3 > k:
                    continue
                t = tokens.get(s[end - n:end])
                if t is not None:
                    if n == end:
                        return t
                    ok = self.fits.get((last[end - n], t))
                    if ok or ok is None and self.may_follow(last[end - n], t):
                        return t
        raise ValueError(f"no token ends {s[:end]!r}")

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Little-endian ids of distinct pieces, by a depth-first walk over their prefix tree."""
        spelled = {}
        for p in pieces:
            if p.isascii() and p.isprintable():
                spelled[p] = p
            else:
                spelled["".join(map(self.letters.__getitem__, p.encode("utf-8", "replace")))] = p
        out: dict[str, bytes] = {}
        before, last = "", [0]  # last[i]: last token of the first i letters of the path
        for s in sorted(spelled):
            shared, most = 0, min(len(before), len(s)) - 1
            while shared < most and before[shared] == s[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(s)):
                last.append(self._last(s, end, last, self.inner, self.reach[0]))
            token, at, ids = self._last(s, len(s), last, self.final, self.reach[1]), len(s), []
            while True:
                ids.append(token)
                at -= self.width[token]
                if at == 0:
                    break
                token = last[at]
            out[spelled[s]] = np.array(ids[::-1], dtype="<i4").tobytes()
            before = s
        return out

    def decode_column(self, ids: pa.ListArray) -> pa.StringArray:
        """The tokens' own spellings, joined by spaces: this vocabulary has no rule that undoes its spelling."""
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False))
        spelled = self.spelling.take(ids.flatten())
        if spelled.null_count:
            raise ValueError("an id stands for no token")
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), spelled), " ")


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the text replaced by its token ids (array of int)."""
    return tokens.encode(docs, tokenizer, text_col, ids_col, TreeEncoder)


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``encoded`` with the decoded text added; null ids decode to an empty text."""
    name = shipped(encoded.sparkSession, tokenizer)
    rest = [f for f in encoded.schema.fields if f.name != decoded_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(TreeEncoder, SparkFiles.get(name))
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in rest), encoder.decode_column(part.column(ids_col))], [*(f.name for f in rest), decoded_col])

    out = T.StructType([*rest, T.StructField(decoded_col, T.StringType())])
    return encoded.select(*(f"`{f.name}`" for f in rest)).mapInArrow(run, out)
