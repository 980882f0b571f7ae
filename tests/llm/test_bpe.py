import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from txnflow.llm import bpe
from txnflow.llm.bpe import Vocabulary, WordEncoder, default_tokenizer, detokenized, tokenized


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(default_tokenizer())


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(default_tokenizer())
    t.no_truncation()
    t.no_padding()
    return t


# Odd texts made up for the test.
TEXTS = [
    "", " ", "  ", "\n", "a", " a", "  a", "a ", "a  \n b", "\n\n x\t\ty ", "it's 'sx 't''s 'll'd I'M 're", " 's", "\n's", "'", "''''s",
    "'l", "'r e", "can't've", "x'", "aaaaaaa" * 50, "==========" * 40, "1234 56٣", "é à ü ß", "日本語 テキスト。", "\U0001f600\U0001f600 ok",
    " a  b　c ​d", "\x1c\x1d a\x00b", "a<|endoftext|>b", "a  <|endoftext|>  b<|endoftext|><|endoftext|>", "<|endoftext|>",
    "<|endoftext|", "|>", "é'́s", "word " * 3000, "ACGT" * 3000,
]


def encode(vocabulary, texts):
    ids, at = WordEncoder(vocabulary.special, vocabulary.encode_words, bpe.KEPT_WORDS).encode(texts)
    return [ids[a:b].tolist() for a, b in zip(at, at[1:])], ids, at


def test_ids_equal_the_library(vocabulary, library):
    rng = random.Random(4)
    pieces = [*TEXTS[:-2], "the", "'s", "'", " ", "\n", "\t", "A", "7", "é", "!", "<|endoftext|>", "  "]
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)]
    got, ids, at = encode(vocabulary, texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [(t, g) for t, g, e in zip(texts, got, expected) if g != e] == []
    assert vocabulary.decode(ids, at).to_pylist() == texts


def test_any_character(vocabulary, library):
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(letters[k: k + 64]) + " x" for k in range(0, len(letters), 64)]
    texts += ["".join(f"a{c}'s 1{c}'t {c}" for c in letters[k: k + 64]) for k in range(0, len(letters), 64)]
    got, _, _ = encode(vocabulary, texts)
    assert [t for t, g, e in zip(texts, got, library.encode_batch(texts, add_special_tokens=False)) if g != e.ids] == []


def test_decoding_any_ids(vocabulary, library):
    ids = np.random.default_rng(1).integers(0, 50257, 2000)
    assert vocabulary.decode(ids, np.array([0, 700, 700, 2000])).to_pylist() == [
        library.decode(x.tolist(), skip_special_tokens=False) for x in (ids[:700], ids[:0], ids[700:])]
    assert vocabulary.decode(np.array([-1, 10**6]), np.array([0, 2])).to_pylist() == [""]


def test_frames(spark, library, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 100)
    monkeypatch.setattr(bpe, "KEPT_WORDS", 50)
    rows = [(i, t, None) for i, t in enumerate([*TEXTS, None, *TEXTS])]
    docs = spark.createDataFrame(rows, "n int, text string, token_ids string")
    coded = tokenized(docs, default_tokenizer(), decoded="back")
    for r in coded.collect():
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids and r.back == (r.text or "")
    back = detokenized(coded.select("n", "token_ids"), default_tokenizer())
    assert {r.n: r.text for r in back.collect()} == {n: t or "" for n, t, _ in rows}
    assert tokenized(docs.limit(0), default_tokenizer()).count() == 0


def test_stored_documents(spark, data_dir):
    import hashlib

    text = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).collect()}
    got = bpe.document_tokens(spark, data_dir).collect()
    assert {r.doc_id for r in got} == set(text)
    known = {hashlib.sha256(t.encode()).hexdigest() for t in text.values()} | {hashlib.sha256(b"").hexdigest()}
    assert all(r.decoded_sha256 in known for r in got)
