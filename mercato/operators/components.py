"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.constraints import join_groups
from mercato.session import materialize

BLOCK_LINKS = 500_000


def least_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give joined places the least label of their cluster."""
    while (label[left] != label[right]).any():
        least = np.minimum(label[left], label[right])
        for side in (left, right):
            np.minimum.at(label, label[side], least)
            np.minimum.at(label, side, least)
        label = label[label]
    return label


def _stars(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each block by one from every node to the least that it reaches there."""
    waiting, size = [], 0

    def star() -> pd.DataFrame:
        links = pd.concat(waiting)
        nodes, place = np.unique(links[["a", "b"]].to_numpy(np.int64), return_inverse=True)
        place = place.reshape(-1, 2)
        label = least_labels(np.arange(len(nodes)), place[:, 0], place[:, 1])
        other = label != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[other], "b": nodes[label[other]]})

    for frame in frames:
        waiting.append(frame)
        size += len(frame)
        if size >= BLOCK_LINKS:
            yield star()
            waiting, size = [], 0
    if size:
        yield star()


def connected_components(links: DataFrame) -> DataFrame:
    """Name every linked node after the least node it can reach.

    ``links`` has integer columns a and b; the result has node and component,
    without nodes that have no links. Links between near numbers are shortened
    first, each block of them in one task, so a long chain in order costs no
    more steps than a short one. Then each step hangs a node's neighbours on
    the least of them, first the greater ones and then the smaller ones, which
    at least halves what is left, until every component is a star around its
    least node. Steps are written out, so a lost executor costs one step.
    """
    near = (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
            .repartitionByRange("b", "a"))
    stars = materialize(near.mapInPandas(_stars, "a long, b long").distinct(), "links")
    before = None
    while (mark := stars.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = mark
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        greater = (join_groups(both.where(F.col("b") > F.col("a")), least, {"a": "of"}, "inner")
                   .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        lowest = greater.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        smaller = (join_groups(greater, lowest, {"a": "of"}, "inner").where(F.col("b") != F.col("least"))
                   .select(F.col("b").alias("a"), F.col("least").alias("b")))
        stars = materialize(smaller.union(lowest).distinct(), "links")
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))
