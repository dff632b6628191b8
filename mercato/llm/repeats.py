"""Remove passages that an earlier document already has.

1. Every window of consecutive words has an anchor: the least hash among its
   shorter word sequences. Equal windows have equal anchors, so only windows
   whose anchor two documents share can repeat; all others are left out.
2. The stretches of words around shared anchors are dealt out by anchor. Their
   reference shard is a suffix automaton in which every state knows the first
   document that holds its word sequences. Documents stream past it in ascending
   order: the longest match at each word tells whether the window that ends
   there stands in an earlier document, and new stretches then join the shard.
3. Each document loses the words of all windows found.

An anchor of very many documents would fill one shard, so its windows are dealt
out one by one. Stretches that occur several times in a block of documents are
sent only once, for the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.idfilter import may_hold, shared_filter
from mercato.llm.wordtable import text_batches
from mercato.operators.constraints import join_groups
from mercato.session import materialize

WINDOW_WORDS, ANCHOR_WORDS = 13, 4
ANCHOR_DOCUMENTS = 2000  # of an anchor whose stretches stay together
SHARD_STATES = 100_000
FILTER_BITS = 1 << 28  # 32 MB
_ODD = np.uint64(0x9E3779B97F4A7C15)
STRETCHES = "route long, row long, doc_id long, begin int, words binary, windows int"
SPANS = "row long, doc_id long, begin int, end int"


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _sequences(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    run = words[:len(words) - size + 1]
    for i in range(1, size):
        run = run * _ODD + words[i:len(words) - size + 1 + i]
    return _mix(run)


class _Windows:
    """All windows of several texts: ``text`` and ``begin`` say where, ``anchor`` what can repeat them."""

    def __init__(self, texts: list[str | None], size: int):
        self.words = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
        sizes = np.array([len(w) for w in self.words])
        self.hashes = pd.util.hash_array(np.array([w for t in self.words for w in t], dtype=object), categorize=False)
        self.text = self.begin = np.array([], dtype=np.int64)
        self.anchor = np.array([], dtype=np.int64)
        if len(self.hashes) >= size:
            text = np.repeat(np.arange(len(texts)), sizes)
            short = _sequences(self.hashes, min(ANCHOR_WORDS, size))
            least = np.lib.stride_tricks.sliding_window_view(short, size - min(ANCHOR_WORDS, size) + 1).min(axis=1)
            self.at = np.flatnonzero(text[size - 1:] == text[:len(text) - size + 1])
            self.text, self.anchor = text[self.at], least[self.at].view(np.int64)
            self.begin = self.at - (np.cumsum(sizes) - sizes)[self.text]


def _anchors(docs: DataFrame, size: int, among: Broadcast | None = None) -> DataFrame:
    """The distinct anchors of each document's windows, without those that the filter ``among`` rules out."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for part in text_batches(["" if t is None else t for t in texts]):
                found = _Windows(texts[part], size)
                new = np.r_[True, (found.anchor[1:] != found.anchor[:-1]) | (found.text[1:] != found.text[:-1])][:len(found.text)]
                if among is not None:
                    new[new] = may_hold(among.value, found.anchor[new])
                cuts = np.searchsorted(found.text[new], np.arange(1, part.stop - part.start))
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[part],
                                    "anchors": [np.unique(a) for a in np.split(found.anchor[new], cuts)]})

    return docs.mapInPandas(run, "doc_id long, anchors array<long>").select("doc_id", F.explode("anchors").alias("anchor"))


def _stretches(size: int):
    """The words around the shared anchors of each text, and where they go."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in text_batches(frame["text"].tolist()):
                yield from _stretches_of(frame.iloc[part], size)
    return run


def _stretches_of(frame: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    found = _Windows(frame["text"].tolist(), size)
    if not len(found.text):
        return
    count = frame["anchors"].str.len().to_numpy()
    # A text's own shared anchors, each told apart from those of other texts.
    own = np.concatenate(frame["anchors"].tolist()).astype(np.int64).view(np.uint64) ^ _mix(
        np.repeat(np.arange(len(frame)), count).astype(np.uint64) + _ODD)
    frequent = np.concatenate(frame["frequent"].tolist()).astype(bool)
    asked = found.anchor.view(np.uint64) ^ _mix(found.text.astype(np.uint64) + _ODD)
    order = np.argsort(own)
    place = order[np.minimum(np.searchsorted(own, asked, sorter=order), len(own) - 1)]
    shared = np.flatnonzero(own[place] == asked)
    if not len(shared):
        return
    text, begin, single = found.text[shared], found.begin[shared], frequent[place[shared]]
    route = np.where(single, _sequences(found.hashes, size)[found.at[shared]].view(np.int64), found.anchor[shared])
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (begin[1:] != begin[:-1] + 1) | (route[1:] != route[:-1])])
    windows = np.diff(np.r_[first, len(shared)])
    text, begin, route = text[first], begin[first], route[first]
    out = pd.DataFrame({
        "route": route, "row": frame["row"].to_numpy()[text], "doc_id": frame["doc_id"].to_numpy()[text], "begin": begin,
        "words": [b" ".join(found.words[t][b:b + n + size - 1]) for t, b, n in zip(text, begin, windows)],
        "windows": windows})
    # Within this block the first document answers for the others; these need no more than to be told apart.
    known = out["doc_id"] > out.groupby("words")["doc_id"].transform("min")
    out.loc[known, "words"] = None
    out.loc[known, "route"] = out.loc[known, "row"]
    yield out


class Shard:
    """A suffix automaton of word sequences that knows the first document with each of them."""

    def __init__(self):
        self.after, self.link, self.longest, self.first = [{}], [-1], [0], [None]
        self.last, self.stretches = 0, 0

    def add(self, words: list[bytes], document: int) -> None:
        """Append a stretch; a mark of its own keeps it apart from the next one."""
        self.stretches += 1
        for word in (*words, self.stretches):
            self._append(word, document)

    def _append(self, word: bytes | int, document: int) -> None:
        after, link, longest, first = self.after, self.link, self.longest, self.first
        new, state = len(after), self.last
        after.append({})
        longest.append(longest[state] + 1)
        link.append(0)
        first.append(document)
        while state >= 0 and word not in after[state]:
            after[state][word] = new
            state = link[state]
        if state >= 0:
            old = after[state][word]
            if longest[old] != longest[state] + 1:
                copy = len(after)
                after.append(dict(after[old]))
                longest.append(longest[state] + 1)
                link.append(link[old])
                first.append(first[old])
                link[old] = copy
                while state >= 0 and after[state].get(word) == old:
                    after[state][word] = copy
                    state = link[state]
                old = copy
            link[new] = old
        self.last = new

    def match(self, words: list[bytes], size: int) -> list[int | None]:
        """For each word from the ``size``-th on, the first document that holds the ``size`` words ending there."""
        after, link, longest = self.after, self.link, self.longest
        state = length = 0
        found = []
        for word in words:
            while state and word not in after[state]:
                state = link[state]
                length = longest[state]
            state = after[state].get(word, 0)
            length = length + 1 if state else 0
            while length >= size and longest[link[state]] >= size:  # the state of just the last ``size`` words
                state = link[state]
                length = longest[state]
            found.append(self.first[state] if length >= size else None)
        return found[size - 1:]


def _repeated(size: int):
    """Stream the stretches, sorted by route and document, past the shards."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, before = Shard(), None
        for frame in frames:
            spans = []
            for route, row, document, begin, words, windows in frame.itertuples(index=False, name=None):
                if words is None:
                    spans.append((row, document, begin, begin + windows + size - 1))
                    continue
                if route != before and len(shard.after) > SHARD_STATES:
                    shard = Shard()  # windows of different routes are never equal
                before = route
                stretch = words.split()
                found = shard.match(stretch, size)
                if None in found:
                    shard.add(stretch, document)
                for i, first in enumerate(found, begin):
                    if first is not None and first < document:
                        if spans and spans[-1][0] == row and spans[-1][2] <= i <= spans[-1][3]:
                            spans[-1] = (row, document, spans[-1][2], i + size)
                        else:
                            spans.append((row, document, i, i + size))
            yield pd.DataFrame(spans, columns=["row", "doc_id", "begin", "end"])
    return run


def _without(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for t, found in zip(text, spans):
        words = (t or "").encode("utf-8", "surrogatepass").split()
        total = len(words)
        if found is not None and len(found):
            stays = np.ones(total, dtype=bool)
            for span in found:
                stays[span["begin"]:span["end"]] = False
            words = [words[i] for i in np.flatnonzero(stays)]
        rows.append((total, total - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word that lies in a passage of ``window`` or more words known from a smaller ``doc_id``.

    Words of ``text`` are separated by ASCII white space and compared exactly.
    All documents are compared as they came, not as they are left. Returns a row
    per row of ``docs``: doc_id, n_words, n_removed and kept, the words left,
    joined by one space. A NULL text has no words. Rows without an id lose
    nothing and cost no other row anything; rows that share an id don't count as
    earlier than each other. Other columns are not read.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    # The texts are dealt out by id once; both joins below use that one shuffle.
    named = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    row = F.xxhash64("doc_id", "text")  # tells rows apart that share an id
    held = materialize(_anchors(named, window).groupBy(F.col("anchor").alias("of")).agg(F.count("doc_id").alias("n"))
                       .where("n > 1").select("of", (F.col("n") > ANCHOR_DOCUMENTS).alias("frequent")), "anchors")
    # Finding the anchors again costs less than keeping all of them, most of which nobody shares.
    anchors = _anchors(named, window, shared_filter(held.select("of"), FILTER_BITS))
    shared = (join_groups(anchors, held, {"anchor": "of"}, "inner").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "frequent")).alias("shared")))
    stretches = (named.join(shared, "doc_id")
                 .select(row.alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"),
                         F.col("shared.anchor").alias("anchors"), F.col("shared.frequent").alias("frequent"))
                 .mapInPandas(_stretches(window), STRETCHES))
    spans = (stretches.repartition("route").sortWithinPartitions("route", "doc_id")
             .mapInPandas(_repeated(window), SPANS).groupBy("doc_id")
             .agg(F.collect_list(F.struct("row", "begin", "end")).alias("spans")))
    own = F.filter("spans", lambda span: span["row"] == row)
    left = (named.join(spans, "doc_id", "left").select("doc_id", "text", own.alias("spans"))
            .unionByName(docs.where(F.col("doc_id").isNull()).select("doc_id", "text"), allowMissingColumns=True))
    without = F.pandas_udf(_without, "n_words long, n_removed long, kept string")
    return left.select("doc_id", without("text", "spans").alias("left")).select("doc_id", "left.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 13 or more words that earlier ones have."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
