"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector by shifting each letter's vector by its place and multiplying
them; a text is the sum of the vectors of its letter triples. A language's
prototype is the sum over its documents, and a text gets the language whose
prototype has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.workers import kept

DIMENSIONS = 512
LETTERS = 4093  # letters are told apart by their code point modulo this prime
TRIPLES = 8192  # bound at once
UNKNOWN = "und"
LEAST_SHARE = 0.5


def _symbols() -> np.ndarray:
    """Number of every code point: 0 if it is no letter."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letter, np.arange(0x110000) % LETTERS + 1, 0).astype(np.int64)


def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of the letters as the first, second and third of a triple."""
    signs = np.random.default_rng(7).integers(0, 2, (LETTERS + 1, DIMENSIONS)) * 2 - 1
    base = signs.astype(np.float32)
    return np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base


def _add_profiles(texts: list[str], out: np.ndarray, seen: np.ndarray) -> None:
    lowered = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols, (first, second, third) = kept("language", lambda: (_symbols(), _letter_vectors()))
    symbol = symbols[points]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    np.logical_or.at(seen, owner[symbol > 0], True)
    keep = np.r_[True, (symbol[1:] > 0) | (symbol[:-1] > 0)]  # one gap between words
    symbol, owner = symbol[keep], owner[keep]
    triple = (symbol[:-2] << 26) | (symbol[1:-1] << 13) | symbol[2:]
    inside = (owner[:-2] == owner[2:]) & (triple > 0)
    code, triples = pd.factorize(triple[inside])
    if not len(triples):
        return
    owner = owner[:-2][inside]
    order = np.argsort(code, kind="stable") if len(triples) > TRIPLES else np.arange(len(code))
    owner, code = owner[order], code[order]
    for begin in range(0, len(triples), TRIPLES):  # texts with very many letters have very many triples
        some = triples[begin:begin + TRIPLES]
        a, b = np.searchsorted(code, [begin, begin + TRIPLES]) if len(triples) > TRIPLES else (0, len(code))
        count = np.bincount(owner[a:b] * len(some) + code[a:b] - begin, minlength=len(texts) * len(some))
        bound = first[some >> 26] * second[(some >> 13) & 8191] * third[some & 8191]
        out += count.reshape(len(texts), -1).astype(np.float32) @ bound


def text_profiles(texts: list[str | None], chars: int = 400_000,
                  at_once: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of whole texts, and which texts have letters.

    Texts are taken ``at_once`` or about ``chars`` characters at a time, and a
    longer text is summed in parts, so memory doesn't depend on their lengths.
    """
    out, seen = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), bool)
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < min(len(texts), begin + at_once) and (end == begin or size + len(texts[end] or "") <= chars):
            size += len(texts[end] or "")
            end += 1
        part = [t or "" for t in texts[begin:end]]
        for at in range(0, max(size, 1), chars) if len(part) == 1 else [None]:
            piece = part if at is None else [part[0][at:at + chars]]
            _add_profiles(piece, out[begin:end], seen[begin:end])
        begin = end
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(norm > 0, norm, 1), seen


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototype vectors from all documents (``text``, ``lang``) with a known language."""
    known = docs.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                vectors, seen = text_profiles(texts.tolist())
                if seen.any():
                    yield pd.DataFrame({"lang": [lang], "vector": [vectors.sum(axis=0).tolist()]})

    sums = (known.mapInPandas(bundle, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value")))
    vectors: dict[str, np.ndarray] = {}
    for row in sums.orderBy("lang", "at").collect():  # DIMENSIONS rows per language
        vectors.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["at"]] = row["value"]
    return {lang: vector / max(np.linalg.norm(vector), 1e-9) for lang, vector in vectors.items()}


def predicted_language(prototypes: dict[str, np.ndarray], text: str | Column = "text") -> Column:
    """``lang`` and ``score`` of a text: the nearest prototype and its cosine, cut to 0..1.

    A text that is NULL or has no letters gets ``und`` and 0, and so does every
    text if there are no prototypes.
    """
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    matrix = np.array(list(prototypes.values())).reshape(-1, DIMENSIONS).astype(np.float32)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            vectors, seen = text_profiles(texts.where(texts.notna(), None).tolist())
            cosine = np.c_[vectors @ matrix.T, np.full(len(texts), -2.0)]
            best = np.where(seen, cosine.argmax(axis=1), len(names) - 1)
            score = np.where(best < len(names) - 1, cosine[np.arange(len(texts)), best], 0)
            yield pd.DataFrame({"lang": names[best], "score": np.clip(score, 0, 1).astype(float)})

    # A text is profiled once, also where a filter and a column both use the answer.
    return predict.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def learn_floors(scored: DataFrame, share: float = LEAST_SHARE) -> dict[int, float]:
    """The least score of a text in a learned language, by the binary logarithm of its length.

    It is ``share`` of the median score of all texts of that length whose language is
    known and found, since short texts score lower. ``scored`` has ``text``, ``lang``
    and ``found``, the answer of ``predicted_language``.
    """
    medians = (scored.where(F.col("found.lang") == F.col("lang")).groupBy(_length_class("text").alias("size"))
               .agg(F.percentile_approx("found.score", 0.5).alias("median")))
    return {row["size"]: share * row["median"] for row in medians.collect()}  # at most 31 rows


def least_score(floors: dict[int, float], text: str | Column = "text") -> Column:
    """The floor for a text's length; for lengths without one, that of the next shorter texts, or 0."""
    steps, floor = [], 0.0
    for size in range(32):
        floor = floors.get(size, floor)
        steps.append(F.lit(floor))
    return F.element_at(F.array(*steps), _length_class(text) + 1)


def _length_class(text: str | Column) -> Column:
    return F.floor(F.log2(F.greatest(F.length(text), F.lit(1)))).cast("int")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id, written as text, leaves this remainder; a missing id is in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of all documents (``doc_id``, ``text``, ``lang``).

    One document in four is held out: its ``lang`` is not learned from. Returns
    doc_id, held_out, lang_pred and score.
    """
    held_out = in_fold("doc_id", 4, 2)
    prototypes = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted_language(prototypes).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
