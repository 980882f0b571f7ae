import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnflow.llm import spelling
from txnflow.llm.spelling import document_spellings, latin_words, spelling_variants


def neighbours(word, letters):
    """All texts that one inserted, deleted or replaced letter makes of ``word``."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {
        a + c + b for a, b in cuts for c in letters} - {word}


def brute_force(occurrences):
    n = {w: k for w, k in Counter(occurrences).items() if len(w) >= 6 and k >= 5}
    letters = sorted({c for w in n for c in w})
    near = {w: [v for v in neighbours(w, letters) if v in n and v != w] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 5 * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


def check(df, occurrences):
    assert sorted(map(tuple, df.collect())) == brute_force(occurrences)


# Made-up words: few letters, so that many are near, with counts that form chains; odd ones at the end.
def made_up(seed):
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.choice([5, 6, 7, 8, 12]))) for _ in range(900)}
    out = [w for w in sorted(words) for _ in range(rng.choice([4, 5, 6, 25, 130, 700]))]
    long = "xyz" * 400
    return out + [long] * 50 + [long[:-1]] * 6 + [long + "q"] * 5 + ["letters"] * 5 + ["letter"] * 25 + ["lettera"] * 25


@pytest.mark.parametrize("group_words, chunk", [(8192, 256), (20, 3)])
def test_variants_equal_brute_force(spark, monkeypatch, group_words, chunk):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    monkeypatch.setattr(spelling, "CHUNK", chunk)
    words = made_up(11)
    check(spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)), words)


def test_words_of_texts(spark):
    text = "Überall ÉCOLIER naïveté x̂letters don't123shorter ABCDEF-abcdeg ÿÿÿÿÿÿ×÷ longer_words Ωmegas"
    rows = spark.createDataFrame([(text,), (None,), ("",), ("short",)], "text string").select(latin_words(F.col("text")).alias("w")).collect()
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    assert rows[0].w == [lower(w) for w in re.findall("[A-Za-zÀ-ÿ]+", text) if len(w) >= 6]
    assert [r.w for r in rows[1:]] == [None, [], []]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_stored_documents(spark, data_dir):
    texts = [r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text").collect()]
    lower = str.maketrans({c: c.lower() for c in spelling.CAPITALS})
    check(document_spellings(spark, data_dir), [w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t)])
