"""Removal of repeated passages against a dictionary of all windows."""

import random
from collections import Counter

import pytest

from mercato.llm import repeats
from mercato.llm.repeats import remove_repeats


def plain_removal(docs, size=13):
    first = {}
    words = [(i, (t or "").encode().split()) for i, t in docs]
    for i, text in words:
        if i is not None:
            for k in range(len(text) - size + 1):
                window = tuple(text[k:k + size])
                first[window] = min(i, first.get(window, i))
    for i, text in words:
        gone = set()
        if i is not None:
            for k in range(len(text) - size + 1):
                if first[tuple(text[k:k + size])] < i:
                    gone.update(range(k, k + size))
        yield i, len(text), len(gone), b" ".join(w for k, w in enumerate(text) if k not in gone).decode()


def check(spark, docs, size=13):
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), size)
    assert Counter(tuple(r) for r in got.collect()) == Counter(plain_removal(docs, size))


def made_up(seed):
    """Texts made of common passages, copies with a changed word, and words of their own."""
    rnd = random.Random(seed)
    passages = [[f"p{j}w{k}" for k in range(rnd.randint(8, 40))] for j in range(12)]
    docs = []
    for i in range(250):
        words = []
        for _ in range(rnd.randint(0, 6)):
            words += rnd.choice(passages) if rnd.random() < 0.5 else rnd.choices("abcdefghij", k=rnd.randint(1, 20))
        if docs and rnd.random() < 0.3:
            words = docs[rnd.randrange(len(docs))][1].split()
            if words and rnd.random() < 0.7:
                words[rnd.randrange(len(words))] = "changed"
        docs.append((i * 7 % 250, " ".join(words)))
    return docs


@pytest.mark.parametrize("size", [13, 5, 3])
def test_removal_equals_dictionary(spark, size):
    check(spark, made_up(5), size)


def test_frequent_anchors_are_dealt_out_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_DOCUMENTS", 3)
    monkeypatch.setattr(repeats, "SHARD_STATES", 50)
    check(spark, made_up(6))


def test_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    check(spark, [tuple(r) for r in docs])


def test_odd_rows(spark):
    line = " ".join(f"w{i}" for i in range(15))
    check(spark, [(2, line), (2, line), (None, line), (1, None), (3, ""), (4, line + " x"), (5, " ".join(["a"] * 30_000)),
                  (6, "a " * 14), (7, "é" * 50_000)])
    check(spark, [])
    clashing = spark.createDataFrame([(1, line, 0, 1), (2, line, 0, 1)], "doc_id long, text string, row int, of int")
    assert sorted(r.n_removed for r in remove_repeats(clashing).collect()) == [0, 15]
