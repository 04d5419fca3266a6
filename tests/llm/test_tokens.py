"""Encoding, packing and counting against the tokenizers library and plain sums."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casework.llm import bpe, packing, token_counts, tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with control strings, rare white space, signs and letters of many kinds.
TEXTS = [None, "", " \n ", "a\x1cb c\x1f", "İstanbul ΣΑΣ É é", "<|endoftext|>hi<|ENDOFTEXT|> <|startoftext|>", "!!!!! $$$ " * 9 + "a" * 40, "x" * 5000,
         "it's we'll I'D '' ''s 123 ½", "　a b c\x85d​ e", "\x00\x01 a\x7f", "日本語 🎉👩‍👩‍👧 नमस्ते", "the quick brown fox " * 3000]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(VOCABULARY)
    t.no_truncation()
    t.no_padding()
    return t


@pytest.fixture(scope="module")
def docs(spark, small):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3).checkpoint()


def test_both_encoders_equal_the_library(docs, library):
    expected = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    assert {r.doc_id: r.ids for r in tokens.encode(docs, VOCABULARY).collect()} == expected
    decoded = {r.doc_id: (r.ids, r.decoded) for r in bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY).collect()}
    assert decoded == {i: (ids, library.decode(ids, skip_special_tokens=False)) for i, ids in expected.items()}


def test_packs_hold_every_token_once(docs):
    encoded = tokens.encode(docs, VOCABULARY)
    ids = {r.doc_id: [*r.ids, 1] for r in encoded.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(encoded, 256).collect():
        assert r.ids == ids[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, whole in [*((p, len(ids[i])) for i, p in pieces.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == whole if whole else at == 256 or at & (at - 1) == 0
    assert pieces.keys() == ids.keys()


def test_texts_are_encoded_where_they_are_packed(spark, docs):
    encoded = packing.pack(tokens.encode(docs, VOCABULARY), 256)
    packed = packing.pack(docs, 256, encode=tokens.encoder(spark, VOCABULARY))
    assert packed.collect() == encoded.collect()
    assert packed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_fill_comes_as_close_as_any_choice():
    r = random.Random(5)
    for _ in range(200):
        counts = {v: r.randint(1, 4) for v in sorted(r.sample(range(1, 40), r.randint(1, 6)), reverse=True)}
        room, sums = r.randint(1, 90), {0}
        for v, n in counts.items():
            sums = {s + v * k for s in sums for k in range(n + 1)}
        taken = packing.fill(counts, room)
        assert all(taken[v] <= counts[v] for v in taken)
        assert sum(v * n for v, n in taken.items()) == max(s for s in sums if s <= room)


def test_counts_for_every_limit(spark, docs):
    lengths = [len(r.ids) for r in tokens.encode(docs, VOCABULARY).collect()]
    sums = token_counts.suffix_sums(token_counts.length_histogram(docs, VOCABULARY)).checkpoint()
    for r in sums.collect():
        assert r.documents == lengths.count(r.n_tokens)
        assert r.tokens_if_cut == sum(min(n, r.n_tokens) for n in lengths)
        assert r.longer_documents == sum(n > r.n_tokens for n in lengths)
    for limit in (0, 1, 77, 1024, 10**6):
        assert token_counts.kept_tokens(sums, limit).first().tokens == sum(min(n, limit) for n in lengths)
    assert token_counts.length_quantile(sums, 0.5).first().n_tokens == sorted(lengths)[(len(lengths) - 1) // 2]


def test_columns_of_ids_are_decoded_whole(library):
    encoder = bpe.TreeEncoder(VOCABULARY)
    ids = pa.array([[7], [320, 5, 1], None, [], [600]], pa.list_(pa.int32()))
    assert encoder.decode_column(ids.slice(1)).to_pylist() == [library.decode([320, 5, 1], skip_special_tokens=False), "", "", library.decode([600])]
    with pytest.raises(ValueError, match="no token"):
        encoder.decode_column(pa.array([[None]], pa.list_(pa.int32())))
