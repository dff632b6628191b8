"""Periodic runs: stretches of words that repeat themselves without a gap.

A run has a period q if words q apart are equal. All runs of a stretch are found
with a suffix automaton. Each of its states stands for the word sequences that
end at the same places, and its suffix links form a tree in which the path from
a prefix to the root holds all suffixes of that prefix. Appending a word is one
*access* of a link-cut tree: it recolours that path with the word's number, and
meets the path in segments that share the place where they last ended. If a
segment last ended p words ago and holds a sequence of p words, these words have
just been repeated: a square. Squares of one period at successive words are a run.

Most texts have no runs. Three words that lie in a run come back within the same
run, at most one period away, so stretches where they don't are left out first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.wordtable import text_batches

LEAST_LENGTH, LEAST_EXPONENT = 6, 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_FAR = np.iinfo(np.int64).max


def _suffix_links(words: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's suffix link and longest sequence, and the state of each prefix."""
    after, link, longest, prefixes = [{}], [-1], [0], []
    last = 0
    for word in words:
        new = len(after)
        after.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in after[state]:
            after[state][word] = new
            state = link[state]
        if state >= 0:
            old = after[state][word]
            if longest[old] != longest[state] + 1:  # only the shorter sequences of this state end here too
                copy = len(after)
                after.append(dict(after[old]))
                longest.append(longest[state] + 1)
                link.append(link[old])
                link[old] = copy
                while state >= 0 and after[state].get(word) == old:
                    after[state][word] = copy
                    state = link[state]
                old = copy
            link[new] = old
        last = new
        prefixes.append(new)
    return link, longest, prefixes


class _Paths:
    """A link-cut tree over the suffix links: paths of one colour, each kept as a splay tree ordered by depth."""

    def __init__(self, link: list[int]):
        self.up = [above if above > 0 else -1 for above in link]
        self.higher, self.lower = [-1] * len(link), [-1] * len(link)
        self.colour = [-1] * len(link)  # right for the root of each splay tree

    def _rotate(self, node: int) -> None:
        up, higher, lower = self.up, self.higher, self.lower
        parent = up[node]
        above = up[parent]
        if above >= 0 and higher[above] == parent:
            higher[above] = node
        elif above >= 0 and lower[above] == parent:
            lower[above] = node
        else:
            self.colour[node] = self.colour[parent]
        if higher[parent] == node:
            inner = higher[parent] = lower[node]
            lower[node] = parent
        else:
            inner = lower[parent] = higher[node]
            higher[node] = parent
        if inner >= 0:
            up[inner] = parent
        up[parent], up[node] = node, above

    def _splay(self, node: int) -> None:
        up, higher, lower = self.up, self.higher, self.lower
        while (parent := up[node]) >= 0 and (higher[parent] == node or lower[parent] == node):
            above = up[parent]
            if above >= 0 and (higher[above] == parent or lower[above] == parent):
                self._rotate(parent if (higher[parent] == node) == (higher[above] == parent) else node)
            self._rotate(node)

    def access(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from ``node`` to the root; yields the lowest node of each old segment and its colour."""
        below = -1
        while node >= 0:
            self._splay(node)
            yield node, self.colour[node]
            rest = self.lower[node]
            if rest >= 0:
                self.colour[rest] = self.colour[node]
            self.lower[node] = below
            below, node = node, self.up[node]
        self.colour[below] = colour


def word_runs(words: list, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT
              ) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    Runs have at least ``least_length`` words and ``least_exponent`` (2 or more)
    periods, and can't be extended by a neighbouring word.
    """
    link, longest, prefixes = _suffix_links(words)
    paths = _Paths(link)
    open_runs: dict[int, list[int]] = {}
    runs = []

    def close(period: int, first: int, last: int) -> None:
        length = last - first + 2 * period
        if length >= max(least_length, least_exponent * period):
            runs.append((last - length + 1, length, period))

    for end, prefix in enumerate(prefixes):
        segments = [(longest[node], before) for node, before in paths.access(prefix, end)] + [(0, -1)]
        for (most, before), (fewer, _) in zip(segments, segments[1:]):
            period = end - before
            if before >= 0 and fewer < period <= most:
                run = open_runs.get(period)
                if run and run[1] == end - 1:
                    run[1] = end
                else:
                    if run:
                        close(period, *run)
                    open_runs[period] = [end, end]
    for period, run in open_runs.items():
        close(period, *run)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeating_stretches(words: np.ndarray, text: np.ndarray, least_length: int, least_exponent: int
                        ) -> list[tuple[int, int]]:
    """Begin and end of all stretches that can hold runs.

    ``words`` are hashes of the words of several texts in a row, ``text`` says
    which text each belongs to. In a run of length n every three words recur
    within n / ``least_exponent`` words, so other places are cut out until no
    more go.
    """
    if len(words) < 3:
        return []
    odd = np.uint64(0x9E3779B97F4A7C15)
    three = ((words[:-2] * odd + words[1:-1]) * odd + words[2:]) * odd + text[2:].astype(np.uint64)
    order = np.argsort(three, kind="stable")
    apart = np.where(three[order[1:]] == three[order[:-1]], np.diff(order), _FAR)
    recurs = np.full(len(three), _FAR)
    recurs[order[1:]] = apart
    recurs[order[:-1]] = np.minimum(recurs[order[:-1]], apart)
    places = np.flatnonzero((recurs != _FAR) & (text[2:] == text[:-2]))
    while len(places):
        first = np.flatnonzero(np.r_[True, np.diff(places) != 1])
        size = np.diff(np.r_[first, len(places)]) + 2
        room = np.repeat(np.where(size >= least_length, size // least_exponent, 0), size - 2)
        stay = recurs[places] <= room
        if stay.all():
            return [(int(places[f]), int(places[f] + n)) for f, n in zip(first, size)]
        places = places[stay]
    return []


def _runs_of_texts(texts: list[str], least_length: int, least_exponent: int) -> Iterator[tuple[list[tuple], str]]:
    """Each text's runs, and the text with every run cut down to its first period."""
    words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(w) for w in words])
    begins = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(texts)), sizes)
    hashes = pd.util.hash_array(np.array([w for text in words for w in text], dtype=object), categorize=False)
    runs: list[list[tuple]] = [[] for _ in texts]
    for begin, end in repeating_stretches(hashes, row, least_length, least_exponent):
        i = row[begin]
        begin, end = int(begin - begins[i]), int(end - begins[i])
        runs[i] += [(begin + s, n, p) for s, n, p in word_runs(words[i][begin:end], least_length, least_exponent)]
    for text, found in zip(words, runs):
        if found:
            stays = np.ones(len(text), dtype=bool)
            for start, length, period in found:
                stays[start + period:start + length] = False
            text = [text[i] for i in np.flatnonzero(stays)]
        yield found, b" ".join(text).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> DataFrame:
    """Find all runs of documents (``doc_id``, ``text``) and collapse them.

    Words are separated by ASCII white space and compared exactly. A run has at
    least ``least_length`` words (6 or more) and ``least_exponent`` periods (3 or
    more). Returns a row per row of ``docs``: doc_id, runs (start and length in
    words from 0, smallest period; by start, then period) and collapsed: the
    words left when each run keeps only its first period, joined by one space.
    A text that is NULL or has no words has no runs and an empty collapsed text.
    Repeated and missing ids are allowed; other columns are not read.
    """
    if least_length < 6 or least_exponent < 3:
        raise ValueError("runs need at least 6 words and 3 periods")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for part in text_batches(texts):
                found = list(_runs_of_texts(texts[part], least_length, least_exponent))
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[part].astype("Int64"),
                    "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in found],
                    "collapsed": [text for _, text in found]})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Among runs of the greatest length the one with the smallest start, then
    period, is reported; without runs its columns are NULL. ``exponent_milli``
    is a thousand times length / period, rounded down.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.shorter")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
