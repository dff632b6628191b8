"""Find licence notices in texts.

The words of a text are cut into overlapping windows, and each window's
MinHash bands look up pieces of known notices. A notice that is found this way
counts if enough of its shingles stand in the text around the window, and the
words that tell it from other licences and versions stand there in full.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Public licence notices, by SPDX identifier where there is one. Words in braces must all be there.
# Most notices are just the licence's name and version, since any verb may stand before them.
NOTICES = [
    ("MIT", "the {MIT License}"),
    ("MIT", "{MIT License} Copyright"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "{Apache License, Version 2.0}"),
    ("Apache-2.0", "{Apache License 2.0}"),
    ("Apache-1.1", "{Apache Software License, Version 1.1}"),
    # All BSD licences open like this; the clauses after it say which one it is.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("BSD-2-Clause", "the following disclaimer in the documentation and/or other materials {provided with the "
                     "distribution. This software is provided by}"),
    ("BSD-3-Clause", "{provided with the distribution. 3. Neither the name} of the copyright holder nor the names of its "
                     "contributors may be used to endorse or promote products"),
    ("BSD-3-Clause", "{provided with the distribution. Neither the name} of the copyright holder nor the names of its "
                     "contributors may be used to endorse or promote products"),
    ("BSD-4-Clause", "{All advertising materials mentioning features or use of this software} must display the "
                     "following acknowledgement"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby {granted, provided that the above copyright notice}"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby {granted. The software is provided}"),
    ("MPL-2.0", "{Mozilla Public License, v. 2.0}"),
    ("MPL-1.1", "{Mozilla Public License, v. 1.1}"),
    ("MPL-1.1", "{Mozilla Public License Version 1.1}"),
    ("EPL-1.0", "{Eclipse Public License v1.0}"),
    ("EPL-2.0", "{Eclipse Public License v2.0}"),
    ("EPL-2.0", "{Eclipse Public License 2.0}"),
    ("CDDL-1.0", "{Common Development and Distribution License, Version 1.0}"),
    ("EUPL-1.2", "{EUPL, Version 1.2}"),
    ("BSL-1.0", "{Boost Software License, Version 1.0}"),
    ("Artistic-2.0", "{Artistic License 2.0}"),
    ("OFL-1.1", "{SIL Open Font License, Version 1.1}"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "{CC0 1.0}"),
    ("CC0-1.0", "{Creative Commons CC0 1.0} Universal"),
    ("CC0-1.0", "{CC0 1.0 Universal} Public Domain Dedication"),
    ("proprietary", "All rights reserved."),
]
for _name, _family, _version in [
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]:
    NOTICES += [
        (_name, f"{{GNU {_family} Public License, version {_version}}}"),
        (_name, f"{{GNU {_family} Public License v{_version}}}"),
        (_name, f"under the {{{_name.split('-')[0]}v{_version}}}"),
        (_name, f"redistribute it and/or modify it under the terms of the {{GNU {_family} Public License}} as published "
                f"by the Free Software Foundation, either {{version {_version} of the License}}")]
for _terms, _title in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES += [(f"CC-{_terms}-{_version}", f"{{CC {_terms} {_version}}}"),
                    (f"CC-{_terms}-{_version}", f"{{Creative Commons {_title} {_version}}}")]
# Source files often name their licence by its identifier only.
NOTICES += [(_name, f"{{SPDX-License-Identifier: {_name}}}")
            for _name in sorted({name for name, _ in NOTICES} - {"BSD", "proprietary"})]
SHINGLE_WORDS = 3
WINDOW_WORDS, STEP = 8, 3
# One minimum per band. A window that holds all of a three-word notice (1 of 6 shingles) lies in
# a band with it in 1 - (5/6)^32 = 99.7 % of cases, one with a five-word notice almost surely.
BANDS = 32
CONTAINED = 0.8


def notice_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def needed_words(text: str) -> str:
    """Pattern of a notice's words in braces. Between two groups may stand as many words as in the notice and two more."""
    between = re.split(r"\{(.*?)\}", text)
    pattern = ""
    for gap, group in zip(between[::2], between[1::2]):
        if pattern:
            pattern += rf"(?: [a-z0-9]+){{0,{len(notice_words(gap)) + 2}}} "
        pattern += " ".join(notice_words(group))
    return rf"\b{pattern}\b" if pattern else ""


def telling_words(words: list[str], contained: float = CONTAINED) -> list[str]:
    """Words of which a text must have one to contain enough of the notice.

    More of the notice's shingles hold one of them than may be missing. The
    longest words are taken first.
    """
    shingles = {tuple(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}
    may_miss, chosen = (1 - contained) * len(shingles), []
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if sum(any(c in s for c in chosen) for s in shingles) > may_miss + 1e-9:
            break
        chosen.append(word)
    return chosen


def _shingles(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1), lambda i: F.xxhash64(
        *[F.element_at(words, (i + k).cast("int")) for k in range(SHINGLE_WORDS)]))


def _bands(shingles: Column) -> Column:
    """The least hash of the shingles under each of the hash functions, with the function's number."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
        band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """A row for each notice: notice, license, its words, the pattern it needs, and its hashed shingles."""
    rows = [(i, name, notice_words(text), needed_words(text)) for i, (name, text) in enumerate(notices)]
    if any(len(words) < SHINGLE_WORDS for _, _, words, _ in rows):
        raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words")
    table = spark.createDataFrame(rows, "notice int, license string, words array<string>, needed string")
    return table.withColumn("wanted", F.array_distinct(_shingles(F.col("words"))))


def _windows(words: str, step: int) -> Column:
    """First word, from 1, of every window; the last may be shorter."""
    return F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - WINDOW_WORDS + step), F.lit(step))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  contained: float = CONTAINED) -> DataFrame:
    """Licences named in texts (``doc_id``, ``text``): doc_id, license, contained, first_word.

    ``contained`` is the greatest share of a notice's three-word shingles found
    together and ``first_word`` the window where it was first found, in words
    from 1. What a notice has in braces must be there whole, so that another
    version or family isn't taken for it. Case and punctuation don't count. A text may name several licences;
    one that names none, or is NULL or empty, has no row, and rows that repeat
    an id are reported together. ``proprietary`` stands only where no licence is named.

    Every match needs one of a few telling words, so only windows that hold one
    are looked up; this loses no match.
    """
    known = notice_table(docs.sparkSession, notices)
    pieces = (known.withColumn("at", F.explode(_windows("words", 1)))
              .select("notice", F.explode(_bands(_shingles(F.slice("words", F.col("at"), WINDOW_WORDS)))).alias("band"))
              .distinct())
    telling = sorted({w for _, text in notices for w in telling_words(notice_words(text), contained)})
    lowered, reach = F.lower("text"), _longest(notices)
    words = F.filter(F.split(lowered, "[^a-z0-9]+"), lambda w: w != "")
    texts = (docs.where(lowered.rlike(rf"(?<![a-z0-9])(?:{'|'.join(telling)})(?![a-z0-9])"))
             .select("doc_id", words.alias("words")).where(F.size("words") >= SHINGLE_WORDS))
    needed = F.array(*[F.lit(w) for w in telling])
    starts = F.filter(_windows("words", STEP),
                      lambda at: F.arrays_overlap(F.slice("words", at, WINDOW_WORDS), needed))
    windows = texts.select("doc_id", F.explode(F.transform(starts, lambda at: F.struct(
        at.alias("at"), F.slice("words", at, WINDOW_WORDS).alias("window"),
        # The longest notice fits on either side of the window.
        F.slice("words", F.greatest(F.lit(1), at - reach), 2 * reach + WINDOW_WORDS).alias("around")))).alias("found")
    ).select("doc_id", "found.*").where(F.size("window") >= SHINGLE_WORDS)
    # The notices are a fixed list, so their table is small whatever the texts.
    found = (windows.select("doc_id", "at", "around", F.explode(_bands(_shingles(F.col("window")))).alias("band"))
             .join(F.broadcast(pieces), "band").join(F.broadcast(known.select("notice", "license", "needed", "wanted")), "notice")
             .where(F.rlike(F.array_join("around", " "), F.col("needed"))))
    share = F.size(F.array_intersect("wanted", _shingles(F.col("around")))) / F.size("wanted")
    named = (found.withColumn("share", share).where(F.col("share") >= contained).groupBy("doc_id", "license")
             .agg(F.max("share").alias("contained"), F.min("at").alias("first_word")))
    licensed = F.max(F.col("license") != "proprietary").over(Window.partitionBy("doc_id"))  # a few rows each
    return (named.withColumn("licensed", licensed).where((F.col("license") != "proprietary") | ~F.col("licensed"))
            .drop("licensed"))


def _longest(notices: list[tuple[str, str]]) -> int:
    return max(len(notice_words(text)) for _, text in notices)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in all documents."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
