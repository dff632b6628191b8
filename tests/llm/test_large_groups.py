"""Near copies in families of several blocks, filters of ids, and a word table with very long words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import language, licenses, near_duplicates, secrets
from mercato.llm.idfilter import may_be_among
from mercato.llm.wordtable import WordTable


@pytest.mark.parametrize("block_texts", [32, 1024])
def test_families_of_several_blocks(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(250):
        text = list(words)
        for _ in range(rng.randrange(6)):
            text[rng.randrange(60)] = str(rng.random())
        texts[i] = " ".join(text)
    sets = {i: set(near_duplicates.shingle_set(t, 3).tolist()) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85)
    assert {r.doc_id: r.component_id for r in got.collect()} == component


def test_rows_without_an_id_all_stay(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "d e f"), (1, "d e f"), (2, "g h i")],
                                 "doc_id long, text string")
    left = near_duplicates.drop_near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [
        (0, "a b c"), (0, "a b c"), (1, "d e f"), (2, "g h i")]


def test_filter_passes_all_ids_of_the_table(spark):
    ids = spark.range(0, 5000, 7).union(spark.range(1).select(F.lit(None).cast("long"))).toDF("doc_id")
    passed = {r[0] for r in spark.range(20_000).toDF("doc_id").where(may_be_among(ids, "doc_id")).collect()}
    assert passed >= set(range(0, 5000, 7)) and len(passed) < 760


def test_long_words_are_not_kept():
    table = WordTable(lambda words: [[len(w)] for w in words], [0], limit=1000)
    for begin in range(0, 300, 10):
        texts = [["x" * (5000 + i), "short"] for i in range(begin, begin + 10)]
        ids, count = table.encode(texts)
        assert ids.tolist() == [n for i in range(begin, begin + 10) for n in (5000 + i, 5, 0)]
        assert np.all(count == 3) and sum(len(w or "") for w in table.known) < 16_000 + 60_000


def test_many_matches_in_a_text(spark):
    # Invented values, made up for the test.
    values = [f"{i:016x}" for i in range(20_000)]
    text = "é " + " ".join(values)
    row = secrets.find_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).where("doc_id = 1").first()
    assert [text[s.start:s.end] for s in row.base] == values


@pytest.mark.parametrize("text,expected", [
    ("This project is licensed under the MIT License.", {"MIT"}),
    ("MIT License\n\nCopyright (c) 2020", {"MIT"}),
    ("It is licensed under the Apache License 2.0", {"Apache-2.0"}),
    ("licensed under the Creative Commons Attribution 4.0 terms", {"CC-BY-4.0"}),
    ("You may use it under the GPLv3.", {"GPL-3.0"}),
    ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", {"GPL-3.0"}),
    ("Copyright 2001. All rights reserved. Redistribution and use in source and binary forms, with or without modification, "
     "are permitted provided that the following conditions are met:", {"BSD"}),
    ("Copyright 2001. All rights reserved.", {"proprietary"}), ("a license to fish", set())])
def test_usual_wordings(spark, text, expected):
    found = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert {r.license for r in found.collect()} == expected


def test_profile_of_a_text_with_many_letters(monkeypatch):
    rng = random.Random(2)
    texts = ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(5000)), "plain words", "", "Straße und Haus"]
    whole, _ = language.text_profiles(texts)
    monkeypatch.setattr(language, "TRIPLES", 100)
    parts, _ = language.text_profiles(texts)
    assert np.allclose(whole, parts, atol=1e-5)
