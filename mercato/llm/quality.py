"""Document quality from a conditional random field over lines.

A linear chain labels every line good or bad, from features of the line and of
its two neighbours and from the label of the line before. A document's score is
the mean probability that its lines are good, weighted by their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.language import in_fold
from mercato.llm.workers import kept

TRAINING_DOCUMENTS = 3000
STRETCHES, STRETCH_LINES = 10, 64
GOOD_FROM = 0.3
# Kinds of bytes that are counted in each line.
LOWER, UPPER, DIGIT, SPACE, POINT, SYMBOL = range(6)
FEATURES = 9


def _kinds() -> np.ndarray:
    kind = np.full(256, SYMBOL)
    kind[[*range(97, 123), *range(128, 256)]] = LOWER
    kind[65:91], kind[48:58] = UPPER, DIGIT
    kind[[9, 10, 11, 12, 13, 32]], kind[[*b".,;:?'\"()-"]] = SPACE, POINT
    return kind


class LineModel(NamedTuple):
    """Weights of a line's features and its neighbours', and of each pair of labels in a row."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of every text, the lines' bytes, and the number of lines per text."""
    lines = [t.split("\n") for t in texts]
    count = np.fromiter(map(len, lines), np.int64, len(lines))
    data = np.frombuffer("\n".join(texts).encode("utf-8", "surrogatepass"), np.uint8)
    line = np.cumsum(data == 10) - (data == 10)
    total = int(count.sum())
    kinds = np.bincount(line * 6 + kept("quality", _kinds)[data], minlength=total * 6).reshape(total, 6).astype(float)
    size = kinds.sum(axis=1)
    words = [w.split() for text in lines for w in text]
    n = np.fromiter(map(len, words), float, total)
    distinct = np.fromiter((len(set(w)) for w in words), float, total)
    share = kinds / np.maximum(size, 1)[:, None]
    values = np.c_[np.log1p(size), share[:, UPPER], share[:, DIGIT], share[:, POINT], share[:, SYMBOL],
                   np.minimum(size / np.maximum(n, 1), 40), distinct / np.maximum(n, 1),
                   np.log1p(n - distinct), share[:, SYMBOL] > 0.05]
    return values, np.maximum(size, 1), count


def _with_neighbours(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A constant, the line's own features, and those of the lines before and after it, 0 at the ends."""
    end = np.cumsum(count)
    before, after = np.roll(values, 1, axis=0), np.roll(values, -1, axis=0)
    before[end - count], after[end - 1] = 0, 0
    return np.c_[np.ones(len(values)), values, before, after]


def good_lines(score: np.ndarray, count: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each pair of labels in a row.

    ``score`` is a line's own log-odds, ``moves[i, j]`` the weight of label ``j``
    after label ``i``. Forward and backward messages run over all texts at
    once, the longest first, so each step takes the texts that have such a line.
    """
    order = np.argsort(-count, kind="stable")
    first, length = (np.cumsum(count) - count)[order], count[order]
    alive = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
    own = np.c_[np.zeros(len(score)), score]
    forward, backward = own.copy(), np.zeros_like(own)
    for t in range(1, len(alive)):
        at = first[:alive[t]] + t
        message = forward[at - 1][:, :, None] + moves
        forward[at] += np.logaddexp(message[:, 0], message[:, 1])
    pairs = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        at = first[:alive[t]] + t
        both = forward[at - 1][:, :, None] + moves + (own[at] + backward[at])[:, None, :]
        message = moves + (own[at] + backward[at])[:, None, :]
        backward[at - 1] = np.logaddexp(message[:, :, 0], message[:, :, 1])
        both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    odds = (forward + backward) @ np.array([-1.0, 1.0])
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500))), pairs


def fit_lines(values: np.ndarray, size: np.ndarray, count: np.ndarray, good: np.ndarray,
              steps: int = 100) -> LineModel:
    """Learn from texts of which only the whole is known to be good or bad.

    First each line takes its text's label and the chain is ignored. Then lines
    of bad texts that look good are labelled good, except where none would be
    left, and the whole chain is learned.
    """
    mean, spread = values.mean(axis=0), values.std(axis=0) + 1e-6
    rows = _with_neighbours((values - mean) / spread, count)
    of_text = np.repeat(good, count).astype(float)
    moves, label = np.zeros((2, 2)), of_text
    weights = np.zeros(rows.shape[1])
    for chained in (False, True):
        if chained:
            label = np.maximum(of_text, 1 / (1 + np.exp(-rows @ weights)) > 0.5)
            end = np.cumsum(count)
            whole = np.add.reduceat(label, end - count) == count
            label = np.where(np.repeat(whole & (good == 0), count), 0.0, label)
        within = np.ones(len(rows), bool)
        within[np.cumsum(count) - count] = False
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[np.flatnonzero(within) - 1].astype(int), label[within].astype(int)), 1)
        momentum, square = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
        for step in range(1, steps + 1):
            if chained:
                found, pairs = good_lines(rows @ weights, count, moves)
            else:
                found, pairs = 1 / (1 + np.exp(-rows @ weights)), seen
            slope = np.r_[(found - label) @ rows, (pairs - seen).ravel()] / len(rows)
            slope += 1e-4 * np.r_[0, weights[1:], moves.ravel()]
            momentum, square = 0.9 * momentum + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            move = 0.1 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            weights, moves = weights - move[:-4], moves - move[-4:].reshape(2, 2)
    return LineModel(mean, spread, weights, moves)


def text_quality(texts: list[str], model: LineModel, chars: int = 500_000) -> np.ndarray:
    """Scores of whole texts, 0 to 1, from the marginals of their lines."""
    scores, begin = [np.array([])], 0
    while begin < len(texts):
        end, size = begin + 1, len(texts[begin])
        while end < len(texts) and size + len(texts[end]) <= chars:
            size += len(texts[end])
            end += 1
        values, weight, count = line_features(texts[begin:end])
        rows = _with_neighbours((values - model.mean) / model.spread, count)
        good, _ = good_lines(rows @ model.weights, count, model.moves)
        first = np.cumsum(count) - count
        scores.append(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first))
        begin = end
    return np.clip(np.concatenate(scores), 0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS,
                  stretches: int = STRETCHES, stretch_lines: int = STRETCH_LINES) -> LineModel:
    """Fit the chain on labelled documents: ``docs`` has doc_id and text, ``labels`` doc_id and quality.

    About ``documents`` of them are used, picked by a hash of their id. Of each,
    at most ``stretches`` stretches of ``stretch_lines`` lines are learned from,
    spread over the text, so that a long one doesn't outweigh the others; a
    shorter text is learned whole. Their features, not their texts, come to the
    driver. Without labels of both kinds the model finds every line good.
    """
    labels = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1))
    share = documents / max(labels.count(), 1)
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, quality in zip(frame["text"], frame["quality"]):
                values, size, _ = line_features([text])
                starts = np.arange(0, len(values), stretch_lines)
                for i in starts[np.linspace(0, len(starts) - 1, min(len(starts), stretches)).astype(int)]:
                    yield pd.DataFrame({"quality": [quality], "size": [size[i:i + stretch_lines].tolist()],
                                        "features": [values[i:i + stretch_lines].ravel().tolist()]})

    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(picked, "doc_id")
            .select("text", "quality").mapInPandas(measure, "quality int, size array<double>, features array<double>")
            .toPandas())
    if rows["quality"].nunique() < 2:
        return LineModel(np.zeros(FEATURES), np.ones(FEATURES), np.r_[5.0, np.zeros(3 * FEATURES)], np.zeros((2, 2)))
    count = rows["size"].map(len).to_numpy()
    values = np.concatenate(rows["features"].tolist()).reshape(-1, FEATURES)
    return fit_lines(values, np.concatenate(rows["size"].tolist()), count, rows["quality"].to_numpy())


def quality_score(model: LineModel, text: str | Column = "text") -> Column:
    """Quality of a text, 0 to 1; NULL counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(text_quality(texts.fillna("").tolist(), model))

    return score(F.col(text) if isinstance(text, str) else text)


def score_documents(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score all documents (``doc_id``, ``text``): doc_id, held_out, score, and predicted, 1 for good.

    Labels of one document in five are held out.
    """
    model = learn_quality(docs, labels.where(~in_fold("doc_id", 5, 0)), documents)
    return (docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/labels.parquet"))
