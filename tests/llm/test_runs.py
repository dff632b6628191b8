"""Periodic runs against a plain search over all periods."""

import random

import pytest

from mercato.llm.runs import periodic_runs, run_report, word_runs


def plain_runs(words, least_length=6, least_exponent=4):
    """For each period, the longest stretches whose words equal those one period on."""
    found = []
    for period in range(1, len(words) // least_exponent + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            run = words[start:start + length]
            smallest = not any(run[:-p] == run[p:] for p in range(1, period))
            if at > start and smallest and length >= max(least_length, least_exponent * period):
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts(count, seed):
    """Made-up texts of few different words, half of them with a periodic tail."""
    rnd = random.Random(seed)
    for _ in range(count):
        words = [rnd.choice("abcde"[:rnd.choice([1, 2, 3, 5])]) for _ in range(rnd.randint(0, 60))]
        if len(words) > 4 and rnd.random() < 0.5:
            period, start = rnd.randint(1, 8), rnd.randrange(len(words))
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        yield words


@pytest.mark.parametrize("least_length, least_exponent", [(6, 4), (4, 2), (10, 3)])
def test_runs_of_words_equal_plain_search(least_length, least_exponent):
    for words in texts(1500, seed=1):
        assert word_runs(words, least_length, least_exponent) == plain_runs(words, least_length, least_exponent)


def test_runs_of_documents_equal_plain_search(spark):
    rows = [(i, " ".join(words)) for i, words in enumerate(texts(800, seed=2))]
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = text.split()
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_odd_documents(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a " * 9, "x"), (3, "  " * 6 + "\t\n", "x"), (3, "b " * 9, "x"),
            (4, "one two\n" * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(run_report(docs).collect(), key=lambda r: (r.doc_id or 0, r.length or 0))
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got] == [
        (None, 1, 0, 9, 1, 9000), (1, 0, None, None, None, None), (2, 0, None, None, None, None),
        (3, 1, 0, 6, 1, 6000), (3, 1, 0, 9, 1, 9000), (4, 1, 0, 100_000, 2, 50_000_000)]
    assert run_report(docs.limit(0)).count() == 0


def test_ties_report_the_first_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c")], "doc_id long, text string")
    row = run_report(docs).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 6, 1)
