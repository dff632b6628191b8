"""Approximate nearest neighbours with a navigable small-world graph per shard.

Vectors are spread over shards of bounded size. Each shard is a hierarchy of
graphs, stored as flat neighbour arrays: the lowest holds all its vectors, each
higher one a random sixteenth of the one below and a point of each of its separate
parts, so that a tight group far from all others has a way in. A search looks
through the highest graph, walks down from there and keeps the best candidates of
the lowest one; shard results are merged.

A shard's graphs are built in one go, from its vectors' exact neighbours,
instead of by inserting vectors one after the other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import materialize

NEAREST = 20
SHARD_VECTORS, QUERY_BLOCK = 16_384, 4096
LINKS, CANDIDATES, BEAM = 16, 48, 192
STEP_DOWN = 16
INDEX = "shard int, ids binary, copies binary, vectors binary, levels array<binary>, links array<binary>"
FOUND = "query_id long, vec_id long, score double"


def build_links(points: np.ndarray) -> np.ndarray:
    """Neighbour array (one row per point, -1 where empty) of a navigable graph over unit vectors.

    A point links to its nearest others, passing over one that is closer to a
    neighbour already chosen than to the point, and is linked back by them.
    """
    n = len(points)
    if n < 2:
        return np.full((n, 1), -1, np.int32)
    width, sources, targets, likeness = min(CANDIDATES, n - 1), [], [], []
    for begin in range(0, n, 1024):
        block = np.arange(begin, min(begin + 1024, n))
        near = points[block] @ points.T
        near[np.arange(len(block)), block] = -np.inf
        best = np.argpartition(-near, width - 1, axis=1)[:, :width]
        score = np.take_along_axis(near, best, axis=1)
        order = np.argsort(-score, axis=1)
        best, score = np.take_along_axis(best, order, axis=1), np.take_along_axis(score, order, axis=1)
        chosen = np.zeros(best.shape, bool)
        between = np.matmul(points[best], points[best].transpose(0, 2, 1))
        for i in range(width):
            closer = (between[:, i, :i] > score[:, i, None]) & chosen[:, :i]
            chosen[:, i] = ~closer.any(axis=1) & (chosen.sum(axis=1) < LINKS)
        row, column = np.nonzero(chosen)
        sources.append(block[row])
        targets.append(best[row, column])
        likeness.append(score[row, column])
    source, target, score = map(np.concatenate, (sources, targets, likeness))
    both = np.unique(np.r_[source * n + target, target * n + source])
    source, target = both // n, both % n
    score = np.einsum("ij,ij->i", points[source], points[target])
    order = np.lexsort((-score, source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    kept = place < 2 * LINKS
    links[source[kept], place[kept]] = target[kept]
    return links


def separate_parts(links: np.ndarray) -> np.ndarray:
    """The first point of each part of a graph that no links in both directions join to the rest."""
    n = len(links)
    source, column = np.nonzero(links >= 0)
    target = links[source, column].astype(np.int64)
    mutual = np.isin(source * n + target, target * n + source)
    source, target = source[mutual], target[mutual]
    part = np.arange(n)
    while True:
        least = part.copy()
        np.minimum.at(least, part[source], part[target])
        least = least[least]
        if (least == part).all():
            return np.unique(part)
        part = least[part]


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """The best ``beam`` points found for each query, from the points in ``start``; -1 where fewer.

    All queries move together: each step visits the neighbours of every query's
    four best points that haven't been left yet.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    best = np.full((len(queries), beam), -1)
    score = np.full((len(queries), beam), -np.inf, np.float32)
    left = np.ones((len(queries), beam), bool)
    fresh = start
    while True:
        seen[rows, fresh] = True
        value = np.einsum("qd,qkd->qk", queries, points[fresh])
        value[fresh < 0] = -np.inf
        best, score = np.c_[best, fresh], np.c_[score, value]
        left = np.c_[left, fresh < 0]
        order = np.argsort(-score, axis=1, kind="stable")[:, :beam]
        best, score, left = best[rows, order], score[rows, order], left[rows, order]
        if left.all():
            return best
        turn = np.argsort(left, axis=1, kind="stable")[:, :4]
        going = ~left[rows, turn]
        left[rows, turn] = True
        fresh = np.where(going[:, :, None], links[best[rows, turn]], -1).reshape(len(queries), -1)
        fresh = np.where(seen[rows, fresh], -1, fresh)
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1


def best_of_all(points: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The best ``beam`` points for each query, or all points where fewer, in no order."""
    beam = min(beam, len(points))
    return np.argpartition(-(queries @ points.T), beam - 1, axis=1)[:, :beam]


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors that take part: id, v, and norm. The most common length counts as the right one."""
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), v.alias("v")).where(
        F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (sizes["n"] if sizes else 0))


def build_index(rows: DataFrame, nearest: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Write the index: a row per shard with its vectors, copies and graphs as flat arrays.

    Equal vectors are one point of the graph. The least ``nearest + 1`` ids of
    each are kept with it; no result can hold more of them.
    """
    copies = Window.partitionBy("v").orderBy("vec_id")
    points = materialize(rows.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= nearest + 1)
                         .groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "points")
    total = points.agg(F.count("v").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("top")).first()
    shards = max(1, -(-total["n"] // shard_vectors))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(frame["v"].to_numpy())
        # One more coordinate makes all vectors equally long, so the largest product is the nearest point.
        rest = np.sqrt(np.maximum(total["top"] - (vectors ** 2).sum(axis=1), 0))
        points = (np.c_[vectors, rest] / np.sqrt(total["top"])).astype(np.float32)
        chance, members, levels, links = np.random.default_rng(3), np.arange(len(points)), [], []
        while True:
            levels.append(members.astype("<i4").tobytes())
            graph = build_links(points[members])
            links.append(graph.astype("<i4").tobytes())
            apart = members[separate_parts(graph)]
            above = np.union1d(apart, chance.choice(members, max(1, len(members) // STEP_DOWN), replace=False))
            if len(members) <= STEP_DOWN or 2 * len(above) > len(members):
                break
            members = above
        count = frame["ids"].map(len)
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "ids": [np.concatenate(frame["ids"].tolist()).astype("<i8").tobytes()],
                             "copies": [count.to_numpy("<i4").tobytes()], "vectors": [vectors.astype("<f8").tobytes()],
                             "levels": [levels], "links": [links]})

    shard = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int")
    return materialize(points.withColumn("shard", shard).groupBy("shard").applyInPandas(build, INDEX), "graphs")


def search_shard(index: pd.Series, ids: np.ndarray, queries: np.ndarray, nearest: int) -> pd.DataFrame:
    """The nearest vectors of one shard for each query, but for the query itself."""
    vectors = np.frombuffer(index["vectors"], "<f8").reshape(-1, queries.shape[1])
    start = None
    points, asked = vectors.astype(np.float32), queries.astype(np.float32)
    for level in range(len(index["levels"]) - 1, -1, -1):
        members = np.frombuffer(index["levels"][level], "<i4")
        links = np.frombuffer(index["links"][level], "<i4").reshape(len(members), -1)
        beam, blocks = 16 if level else BEAM, range(0, len(asked), 512)
        if start is None:
            start = np.concatenate([best_of_all(points[members], asked[i:i + 512], beam) for i in blocks])
        else:
            start = np.concatenate([walk(points[members], links, asked[i:i + 512], start[i:i + 512], beam) for i in blocks])
        if level:
            below = np.frombuffer(index["levels"][level - 1], "<i4")
            start = np.where(start >= 0, np.searchsorted(below, members[start]), -1)
    row, column = np.nonzero(start >= 0)
    point = start[row, column]
    score = np.einsum("ij,ij->i", queries[row], vectors[point])
    count = np.frombuffer(index["copies"], "<i4").astype(np.int64)
    first, times = np.cumsum(count) - count, count[point]
    of = np.repeat(np.arange(len(point)), times)
    found = np.frombuffer(index["ids"], "<i8")[first[point][of] + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)]
    row, score = row[of], score[of]
    other = found != ids[row]
    row, score, found = row[other], score[other], found[other]
    order = np.lexsort((found, -score, row))
    row = row[order]
    kept = order[np.arange(len(row)) - np.searchsorted(row, row) < nearest]
    row = row[np.arange(len(row)) - np.searchsorted(row, row) < nearest]
    return pd.DataFrame({"query_id": ids[row], "vec_id": found[kept], "score": score[kept]})


def nearest_neighbours(vectors: DataFrame, every: int, nearest: int = NEAREST, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``nearest`` others by inner product.

    Returns query_id, rank from 1, vec_id and score, ties in the order of the
    ids. Vectors that are NULL or zero, hold NULL, NaN or infinity, have no id,
    or differ in length from most take no part. Ids are expected to be unique.
    """
    rows = _usable(vectors, id_col, vector_col)
    index = build_index(rows, nearest, shard_vectors)
    asked = rows.where(F.col("vec_id") % every == 0)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    shards = index.select("shard")
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             # Each block of queries visits each shard; neither grows with the other.
             .withColumn("shard", F.explode(F.lit([r["shard"] for r in shards.collect()] or [0]))))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(key: tuple, graph: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_shard(graph.iloc[0], queries["vec_id"].to_numpy(), np.stack(queries["v"].to_numpy()), nearest)

    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all of them."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 20)
