"""Ranked search against a plain score of every document for every query."""

import math
import random
import re
from collections import Counter

from mercato.llm.lexical import rank_documents, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_ranking(docs, items, k=20):
    texts = {i: Counter(plain_terms(t)) for i, t in docs}
    texts = {i: t for i, t in texts.items() if t}
    documents, all_terms = len(texts), sum(sum(t.values()) for t in texts.values())
    held = Counter(term for t in texts.values() for term in t)
    for item, text in items:
        scores = []
        for i, counts in texts.items():
            m = 100 - 25 + 25 * sum(counts.values()) * documents // all_terms
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in plain_terms(text))
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


def check(spark, docs, items, k=20):
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"), k)
    assert Counter(tuple(r) for r in got.collect()) == Counter(plain_ranking(docs, items, k))


def test_ranking_equals_plain_scores(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Über", "ÉTÉ", "中文", "x-y", "A_b", "don't"]

    def text(n):
        return " ".join(rnd.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    shared = text(12)
    docs = [(i, text(rnd.randint(0, 80))) for i in range(300)] + [(1000 + i, shared) for i in range(30)]
    items = [(i, text(rnd.randint(1, 25)) + " " + shared * (i % 3 == 0)) for i in range(40)]
    check(spark, docs, items)
    check(spark, docs, items, k=3)


def test_benchmark_over_documents(spark, sf01):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf01}/benchmark.parquet").select("item_id", "text").collect()]
    check(spark, docs, items)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "  ., "), (4, "one two"), (5, "one two"), (6, "one " * 60_000)]
    check(spark, docs, [(1, None), (2, ""), (3, "one"), (4, "absent"), (5, "two two One"), (None, "two")])
    check(spark, [], [(1, "one")])
    check(spark, docs, [])
    twice = spark.createDataFrame([(1, "one", 1), (1, "one", 2)], "item_id long, text string, rank int")
    assert rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), twice).count() == 3


def test_shared_sums_add_up():
    rnd = random.Random(4)
    names = [bytes([c]) for c in range(97, 117)]
    queries = [Counter(rnd.choices(names, k=rnd.randint(0, 15))) for _ in range(50)]
    terms = {t: i for i, t in enumerate(names)}
    plan = share_sums(queries, terms)
    rows = [Counter({i: 1}) for i in range(len(terms))]
    for parts in plan.sums:
        rows.append(sum((rows[p] for p in parts), Counter()))
    for query, has in zip(queries, plan.rows):
        assert sum((rows[r] for r in has), Counter()) == Counter({terms[t]: n for t, n in query.items()})
    adds = sum(len(p) - 1 for p in plan.sums) + sum(max(0, len(r) - 1) for r in plan.rows)
    assert adds < 0.6 * sum(max(0, sum(q.values()) - 1) for q in queries)
