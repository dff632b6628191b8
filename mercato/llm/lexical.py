"""Ranked lexical search: the best documents for many queries in one pass.

1. Queries that share terms share work. Terms that occur in the same queries
   form one set; then the two sets that most queries have in common are joined
   into a new one, as long as two queries share a pair. The result is a graph in
   which every set is the sum of others, and every query the sum of a few sets.
2. One pass over the texts keeps the length of each document and how often it
   holds the terms of the queries. Corpus statistics come from that table.
3. For a block of documents, each set's partial scores are computed once, from
   the small sets upwards, and queries add up their sets. Each task keeps only
   every query's best documents.

Queries are planned in blocks of bounded size, so their number is not limited.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.wordtable import text_batches
from mercato.session import materialize

QUERY_BLOCK_CHARS = 500_000
PAIRED_SETS = 300  # queries of more sets than this are summed without looking for pairs
CELLS = 4_000_000  # partial scores that a task holds at once
# Letters A-Z count as a-z, other ASCII characters but digits and letters separate terms.
LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
FOUND = "item int, item_id long, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order: runs of ASCII letters and digits and of all other characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


class SharedSums(NamedTuple):
    """How queries add up: ``sums[i]`` lists the rows whose sum is row ``leaves + i``; each query sums its ``rows``."""

    leaves: int
    sums: list[list[int]]
    rows: list[list[int]]


def share_sums(queries: list[Counter], terms: dict[bytes, int]) -> SharedSums:
    """Find sets of terms that queries have in common.

    A term that a query repeats counts as several terms with the same score, so
    that the repeated part can be shared as well.
    """
    holders = defaultdict(set)
    for i, query in enumerate(queries):
        for term, times in query.items():
            for nth in range(times):
                holders[terms[term], nth].add(i)
    alike = defaultdict(list)
    for (term, _), among in holders.items():
        alike[frozenset(among)].append(term)
    sums, rows, owners = [], [set() for _ in queries], {}

    def add(parts: list[int], among: set[int]) -> int:
        row = parts[0]
        if len(parts) > 1 or row in owners:  # a repeated term needs a row of its own
            sums.append(parts)
            row = len(terms) + len(sums) - 1
        owners[row] = set(among)
        for i in among:
            rows[i].add(row)
        return row

    for among, parts in alike.items():
        add(parts, among)
    pairs = Counter()
    for has in rows:
        shared = sorted(r for r in has if len(owners[r]) > 1)
        if len(shared) <= PAIRED_SETS:
            pairs.update(combinations(shared, 2))
    heap = [(-n, pair) for pair, n in pairs.items() if n > 1]
    heapq.heapify(heap)
    while heap:
        n, (a, b) = heapq.heappop(heap)
        both = owners[a] & owners[b]
        if len(both) < 2:
            continue
        if len(both) < -n:  # some of these queries have been served by another pair since
            heapq.heappush(heap, (-len(both), (a, b)))
            continue
        for row in (a, b):
            owners[row] -= both
            for i in both:
                rows[i].discard(row)
        beside = Counter(r for i in both if len(rows[i]) <= PAIRED_SETS for r in rows[i])
        new = add([a, b], both)
        for row, times in beside.items():
            if times > 1:
                heapq.heappush(heap, (-times, (row, new)))
    return SharedSums(len(terms), sums, [sorted(r) for r in rows])


def _postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which terms of the queries it holds how often."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for part in text_batches(["" if t is None else t for t in texts]):
                words = [terms_of(t) for t in texts[part]]
                sizes = np.array([len(w) for w in words])
                found = np.fromiter((n for w in words for n in map(terms.get, w, repeat(-1))), np.int64, sizes.sum())
                at = np.repeat(np.arange(len(words)), sizes) * len(terms) + found
                at, times = np.unique(at[found >= 0], return_counts=True)
                cuts = np.searchsorted(at, np.arange(1, len(words)) * len(terms))
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[part], "n_terms": sizes,
                                    "terms": np.split((at % max(1, len(terms))).astype(np.int32), cuts),
                                    "times": np.split(times, cuts)})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_terms long, terms array<int>, times array<long>")


def _best(frame: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best documents of each query."""
    frame = frame.sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
    return frame[frame.groupby("item").cumcount() < k]


def _score(plan: SharedSums, weights: np.ndarray, ids: list[int | None], corpus: tuple[int, int], k: int):
    documents, all_terms = corpus

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        height = plan.leaves + len(plan.sums)
        width = max(16, CELLS // max(1, height))
        best = pd.DataFrame({"item": [], "doc_id": [], "score": []}, dtype=np.int64)
        least = np.ones(len(ids), dtype=np.int64)  # the score from which a document can still be among the best
        for frame in frames:
            for begin in range(0, len(frame), width):
                part = frame.iloc[begin:begin + width]
                sizes = part["terms"].str.len().to_numpy()
                term, times = np.concatenate(part["terms"].tolist()), np.concatenate(part["times"].tolist())
                norm = 75 + 25 * part["n_terms"].to_numpy() * documents // all_terms
                column = np.repeat(np.arange(len(part)), sizes)
                partial = np.zeros((height, len(part)), dtype=np.int64)
                partial[term, column] = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[column]))
                for i, parts in enumerate(plan.sums):
                    partial[plan.leaves + i] = partial[parts].sum(axis=0)
                scores = np.array([partial[rows].sum(axis=0) for rows in plan.rows])
                item, column = np.nonzero(scores >= least[:, None])
                if len(item):
                    best = _best(pd.concat([best, pd.DataFrame({
                        "item": item, "doc_id": part["doc_id"].to_numpy()[column], "score": scores[item, column]})]), k)
                    full = best.groupby("item")["score"].agg(["size", "min"])
                    full = full[full["size"] == k]
                    least[full.index] = full["min"]
        yield best.assign(item_id=pd.array([ids[i] for i in best["item"]], dtype="Int64"))
    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that match each query (``item_id``, ``text``) best.

    A query scores the sum over its terms, repeats included, of a weight that
    grows with the term's rarity times a share that grows with its frequency in
    the document and falls with the document's length; all scores are whole
    numbers. Returns item_id, rank (from 1), doc_id and score, only for scores
    above 0; equal scores rank by doc_id. Documents without an id take no part.
    Texts that are NULL or empty match nothing. Equal queries with the same id
    count once; an id with different texts is ranked for each text. Other
    columns are not read.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BLOCK_CHARS
    of_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [_rank_block(docs, items.where(of_block == b), k) for b in range(blocks)])


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    wanted = items.orderBy("item_id", "text").collect()
    queries = [Counter(terms_of(row["text"])) for row in wanted]
    terms = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    postings = materialize(_postings(docs, terms), "postings")
    documents, all_terms = postings.where("n_terms > 0").agg(F.count("n_terms"), F.sum("n_terms")).first()
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # Bounded by the block of queries: a weight per term.
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1)))
                        for i in range(len(terms))], dtype=np.int64)
    found = postings.where(F.size("terms") > 0).mapInPandas(
        _score(share_sums(queries, terms), weights, [row["item_id"] for row in wanted], (documents, all_terms), k), FOUND)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark passage best, among all documents."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
