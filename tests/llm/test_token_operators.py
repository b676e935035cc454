"""Packing and token counts against the tokenizers library on whole texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cityframe.llm.packing import cut, pack_documents
from cityframe.llm.token_counts import _encode, count_tokens
from cityframe.llm.tokens import _LETTERS, WordEncoder, tokenizer_path
from cityframe.session import scratch_path

CHARACTERS = [*"abcXYZ 12.,'\n\t", "\x1c", "\x85", "\xa0", " ", "́", "é", "Σ", "中", "<|endoftext|>", "'s"]


def texts(n=200):
    rng = random.Random(4)
    odd = ["".join(rng.choices(CHARACTERS, k=rng.randint(0, 40))) for _ in range(n)]
    return [*odd, None, "", "tokens " * 30_000, odd[0], odd[0]]


def test_pieces_hold_every_token_once(spark):
    path, rows = tokenizer_path("word_bpe_49k.json"), list(enumerate(texts()))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int").repartition(3)
    pieces = pack_documents(docs, path, end_id=2, capacity=512).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        mine = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, dtype="<u4") for p in mine]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
        assert {p.doc_tokens for p in mine} == {len(ids)}
    for mine in by_sequence.values():
        mine.sort(key=lambda p: p.offset)
        assert [p.offset for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
        assert sum(p.length for p in mine) <= 512
    assert sum(p.length for p in pieces) > 0.95 * 512 * len(by_sequence)
    assert pack_documents(docs.limit(0), path, end_id=2).collect() == []


def test_words_of_letters_and_punctuation_skip_the_general_path():
    encoder, rng, general = WordEncoder(tokenizer_path("word_bpe_49k.json")), random.Random(5), []
    library = encoder._library
    encoder._library = lambda words: general.extend(words) or library(words)
    stems = ["".join(rng.choices(_LETTERS, k=rng.randint(1, 12))).replace("İ", "i") for _ in range(3000)]
    rows = [" ".join(s + rng.choice(["", ",", "?!", "'", '."']) for s in rng.choices(stems, k=50)) for _ in range(200)]
    got = encoder.ids(pa.array([*rows, None, "<|endoftext|> 3rd it's"]))
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in got] == library([*rows, "", "<|endoftext|> 3rd it's"])
    assert sorted(set(general)) == sorted(general) and len(general) < 10


def test_counting_words_of_letters_skips_the_general_path(monkeypatch):
    path, rng, general = tokenizer_path("byte_bpe_50k.json"), random.Random(6), []
    encoder = WordEncoder.load(path)
    library = encoder._library
    monkeypatch.setattr(encoder, "_library", lambda words: general.extend(words) or library(words))
    stems = ["".join(rng.choices(_LETTERS, k=rng.randint(1, 12))) for _ in range(3000)]
    rows = [" ".join(s + rng.choice(["", ",", "?!", "'", '."']) for s in rng.choices(stems, k=50)) for _ in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array([b"%d" % i for i in range(200)]), pa.array(rows)], names=["text_digest", "text"])
    got = pa.Table.from_batches(_encode(path)(iter([batch])))
    assert got["n_tokens"].to_pylist() == [len(ids) for ids in library(rows)]
    assert len(general) < 10


def test_ids_with_white_space_equal_the_library():
    encoder, rng = WordEncoder(tokenizer_path("byte_bpe_50k.json")), random.Random(7)
    spaces = [" ", " ", "\n", "\t", "\r", "\x1c", *map(chr, [0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x202F, 0x205F, 0x3000])]
    parts = [*spaces, "a", "it's", "\xe0", "\u4e2d", "12", "--", "<|endoftext|>"]
    rows = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    want = encoder._library([*rows, "", ""])
    for texts in (pa.array([*rows, None, ""]), pa.array(["cut off", *rows, None, ""], pa.large_string())[1:]):
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.ids(texts)] == want
        assert encoder.counts(texts).tolist() == list(map(len, want))
    assert encoder.ids(pa.array([None, ""])) == [b"", b""] and encoder.counts(pa.array([], pa.string())).tolist() == []


def test_cuts_add_up_and_leave_small_gaps():
    for n in range(1, 4096):
        pieces = cut(n, 4096)
        assert sum(pieces) == n and sum(4096 // (4096 // p) - p for p in pieces) <= n / 64 + len(pieces)


def test_counts_equal_the_library_and_come_from_the_cache(spark):
    path, rows = tokenizer_path("byte_bpe_50k.json"), list(enumerate(texts()))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_tokens int")
    tokenizer, cache = Tokenizer.from_file(path), scratch_path(spark, "counts")
    want = sorted((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    for _ in range(2):
        got = count_tokens(docs, path, cache).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
        assert all(r.over_limit == (r.n_tokens > 1024) for r in got)
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for _, t in rows})
    assert count_tokens(docs.limit(0), path, cache).collect() == []
