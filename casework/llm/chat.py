"""Formatting of conversations for training, shared beginnings only once.

A conversation becomes turns in a template; the template's control strings are
escaped inside texts, so that formatted text can be read back exactly.
Conversations that begin with the same turns form a tree. They are sorted by
the hashes of their beginnings, which is the tree's depth-first order, and laid
out in packs of bounded size. Within a pack each distinct beginning is encoded
once. A pack is one training sequence: every turn knows its first position id,
which continues its parent's, and the intervals of the tokens that it may
attend to, its ancestors' and its own. The loss covers the texts of the
assistant and nothing else.

Turns are sorted by turn, then role and text; a null turn comes first, a null
role or text counts as empty, and repeated rows are repeated turns. Very long
conversations and texts have a pack of their own and are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casework.llm.tokens import loaded, shipped

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
ESCAPE = "\\"
# Control strings of this and of other common templates; all are escaped alike, after their first letter.
CONTROL = (ROLE, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<|user|>", "<|assistant|>", "<|system|>")
PACK_TOKENS = 16_384
PACK_MEMBERS = 2_000

PACK = ("pack_id long, ids array<int>, segments array<struct<start: int, text_start: int, text_end: int, end: int, position: int, parent: int, loss: boolean>>, "
        "attention array<array<struct<start: int, end: int>>>, members array<struct<conv_id: {kind}, last: int>>")


def escape(text: str) -> str:
    """Text in which no control string occurs: each gets a backslash after its first letter, and backslashes are doubled."""
    text = text.replace(ESCAPE, ESCAPE * 2)
    for c in CONTROL:
        text = text.replace(c, c[0] + ESCAPE + c[1:])
    return text


def unescape(text: str) -> str:
    """Inverse of ``escape``: a pair of backslashes is one, a single one is dropped."""
    return ESCAPE.join(part.replace(ESCAPE, "") for part in text.split(ESCAPE * 2))


class ByteTokens:
    """Tokens that spell any text exactly."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.int32) for e in self.library.encode_batch(texts, add_special_tokens=False)]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist(), skip_special_tokens=False)


def beginnings(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its turns, and for each turn a hash of everything up to it."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chain = F.aggregate("turns", F.array().cast("array<long>"), lambda done, t: F.concat(done, F.array(F.xxhash64(F.element_at(F.concat(F.array(F.lit(0).cast("long")), done), -1), t.role, t.text))))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).withColumn("path", chain)


def _lay_out(batches: Iterator[pa.RecordBatch], name: str, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Packs of conversations that come sorted by path."""
    codec = loaded(ByteTokens, SparkFiles.get(name))
    role_ids, text_ids, end_ids = codec.encode([ROLE, TEXT, END])
    types = [pa.list_(pa.int32()), pa.list_(pa.struct([*((n, pa.int32()) for n in ("start", "text_start", "text_end", "end", "position", "parent")), ("loss", pa.bool_())])),
             pa.list_(pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.list_(pa.struct([("conv_id", kind), ("last", pa.int32())]))]

    ids: list[np.ndarray] = []
    segments: list[dict] = []
    attention: list[list[dict]] = []
    members: list[dict] = []
    path: list[tuple[int, int]] = []  # (hash, segment) of the last conversation's turns
    size, first = 0, 0

    def close() -> pa.RecordBatch:
        nonlocal size
        row = [[np.concatenate(ids) if ids else np.empty(0, np.int32)], [segments], [attention], [members]]
        out = pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), *(pa.array(v, t) for v, t in zip(row, types, strict=True))], ["pack_id", "ids", "segments", "attention", "members"])
        for held in (ids, segments, attention, members, path):
            held.clear()
        size = 0
        return out

    for whole in batches:
        for k in range(0, whole.num_rows, 500):
            b = whole.slice(k, 500)
            for conv, turns, hashes in zip(b.column("conv_id").to_pylist(), b.column("turns").to_pylist(), b.column("path").to_pylist(), strict=True):
                if size >= PACK_TOKENS or len(members) >= PACK_MEMBERS:
                    yield close()
                if not members:
                    first = hashes[-1] ^ hash(conv)
                shared = 0
                while shared < min(len(path), len(hashes)) and path[shared][0] == hashes[shared]:
                    shared += 1
                del path[shared:]
                spelled = codec.encode([escape(t[n]) for t in turns[shared:] for n in ("role", "text")])
                for i, turn in enumerate(turns[shared:]):
                    parent = path[-1][1] if path else -1
                    role, text = spelled[2 * i:2 * i + 2]
                    ids += [role_ids, role, text_ids, text, end_ids]
                    start, text_start = size, size + len(role_ids) + len(role) + len(text_ids)
                    text_end = text_start + len(text)
                    size = text_end + len(end_ids)
                    above, before = (attention[parent], segments[parent]) if parent >= 0 else ([], None)
                    position = before["position"] + before["end"] - before["start"] if before else 0
                    # Neighbouring intervals are one.
                    joined = above[:-1] + [{"start": above[-1]["start"], "end": size}] if above and above[-1]["end"] == start else [*above, {"start": start, "end": size}]
                    attention.append(joined)
                    segments.append({"start": start, "text_start": text_start, "text_end": text_end, "end": size, "position": position, "parent": parent, "loss": turn["role"] == "assistant"})
                    path.append((hashes[shared + i], len(segments) - 1))
                members.append({"conv_id": conv, "last": path[-1][1]})
    if members:
        yield close()


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Packs of formatted conversations from rows (conv_id, turn, role, text)."""
    name = shipped(conversations.sparkSession, tokenizer)
    kind = conversations.schema["conv_id"].dataType.simpleString()
    arrow = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    ordered = beginnings(conversations).repartitionByRange(F.col("path"), F.col("conv_id")).sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(lambda b: _lay_out(b, name, arrow), PACK.format(kind=kind))


def read_back(packs: DataFrame, tokenizer: str) -> DataFrame:
    """Every conversation from its pack: (conv_id, formatted, turns, loss_text), texts unescaped."""
    name = shipped(packs.sparkSession, tokenizer)
    kind = packs.schema["members"].dataType.elementType["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = loaded(ByteTokens, SparkFiles.get(name))
        for batch in batches:
            for ids, segments, attention, members in zip(batch.column("ids"), *(batch.column(c).to_pylist() for c in ("segments", "attention", "members")), strict=True):
                ids = ids.values.to_numpy()
                rows, known = [], {}
                for m in members:
                    last = m["last"]
                    if last not in known:
                        formatted = codec.decode(np.concatenate([ids[a["start"]:a["end"]] for a in attention[last]]))
                        turns = [dict(zip(("role", "text"), map(unescape, t.removeprefix(ROLE).split(TEXT)), strict=True)) for t in formatted.split(END)[:-1]]
                        loss, at = [], last
                        while at >= 0:
                            s = segments[at]
                            if s["loss"]:
                                loss.append(unescape(codec.decode(ids[s["text_start"]:s["text_end"]])))
                            at = s["parent"]
                        known[last] = {"formatted": formatted, "turns": turns, "loss_text": "".join(reversed(loss))}
                    rows.append({"conv_id": m["conv_id"], **known[last]})
                for k in range(0, len(rows), 200):
                    yield pa.RecordBatch.from_pylist(rows[k:k + 200], schema)

    arrow = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    schema = pa.schema([("conv_id", arrow), ("formatted", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss_text", pa.string())])
    return packs.mapInArrow(run, f"conv_id {kind}, formatted string, turns array<struct<role: string, text: string>>, loss_text string")
