"""Pack tokenized documents into fixed-length sequences, similar ones together.

Each document's token vector is projected to four dimensions, and the
documents are laid out along a Hilbert curve through that space, so documents
that use the same words become neighbours. The curve is then cut every
``length`` tokens. Only the very last sequence can be partly filled.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.ranges import range_bounds, range_count, range_of
from mercato.llm.wordtable import WordTable, text_batches
from mercato.llm.workers import kept
from mercato.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
DIMENSIONS, BITS, TIE_BITS = 4, 10, 23
TABLE_WORDS = 500_000  # bounds a worker's memory
# Punctuation that ends a word. It is a token of its own, so the word is looked up without it.
WORD_END = re.compile(r"[.,;:?!](?<=[A-Za-z0-9][.,;:?!])(?!\S)")
PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def _word_table(tokenizer_json: str, end_id: int) -> tuple[WordTable, int, bool]:
    """A table for the tokenizer's words, the size of its vocabulary, and whether it ignores case.

    The tokenizer drops white space, never joins characters across it, and
    never joins a letter or digit with punctuation after it.
    """
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)

    # A word of small letters goes straight to the model if nothing else would change or cut it.
    pieces = tokenizer.pre_tokenizer and tokenizer.pre_tokenizer.pre_tokenize_str(ascii_lowercase)
    direct = (pieces == [(ascii_lowercase, (0, 26))]
              and (not tokenizer.normalizer or tokenizer.normalizer.normalize_str(ascii_lowercase) == ascii_lowercase))

    def encode_words(words: list[str]) -> list[list[int]]:
        plain = [direct and w.isascii() and w.isalpha() and w.islower() for w in words]
        # The others are encoded together, because an encoding costs more than a word; a
        # few thousand at a time, because it holds far more than the ids.
        others, found = [w for w, p in zip(words, plain) if not p], []
        for i in range(0, len(others), 2000):
            part = others[i:i + 2000]
            encoded = tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = np.fromiter((begin for begin, _ in encoded.offsets), np.int64, len(encoded))
            cuts = [0, *np.searchsorted(begins, np.cumsum([len(w) + 1 for w in part])).tolist()]
            ids = encoded.ids
            found += [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        rest = iter(found)
        return [[t.id for t in tokenizer.model.tokenize(w)] if p else next(rest) for w, p in zip(words, plain)]

    small, capital = (tokenizer.encode(letters, add_special_tokens=False).ids for letters in (
        " ".join(ascii_lowercase), " ".join(ascii_uppercase)))
    return (WordTable(encode_words, [end_id], TABLE_WORDS), max(tokenizer.get_vocab_size(), end_id + 1),
            small == capital)


def _split(text: str, any_case: bool) -> list[str]:
    """The words to look up; if case doesn't matter, A-Z become a-z, so that fewer words differ."""
    if any_case:
        text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return WORD_END.sub(r" \g<0>", text).replace("\n", " ").split(" ")


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (rows of ``bits``-bit coordinates) along the Hilbert curve.

    Coordinates are first turned into the curve's transposed index by undoing
    the rotations of every level, from the coarsest down, and Gray-decoded.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(dims):
            flip = (x[i] & level) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def _directions(vocabulary: int) -> np.ndarray:
    """A fixed pseudo-random direction for every token id."""
    return np.random.default_rng(20).standard_normal((vocabulary, DIMENSIONS)).astype(np.float32)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Ids and curve position of every document: doc_id, tokens, place, ids (unsigned 32-bit or
    16-bit where all ids fit, little-endian)."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, vocabulary, any_case = kept(("packing", zlib.crc32(shared.value.encode()), end_id),
                                 lambda: _word_table(shared.value, end_id))
        directions, kind = _directions(vocabulary), "<u2" if vocabulary <= 1 << 16 else "<u4"
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for part in text_batches(texts):
                ids, count = table.encode([_split(t, any_case) for t in texts[part]])
                first = np.cumsum(count) - count
                mean = np.add.reduceat(directions[ids], first, axis=0) / count[:, None]
                grid = ((np.tanh(2 * mean) + 1) * (1 << (BITS - 1))).astype(np.int64)
                place = hilbert_key(np.clip(grid, 0, (1 << BITS) - 1), BITS)
                packed = ids.astype(kind)
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[part], "tokens": count,
                    "place": (place << TIE_BITS) | frame["tie"].iloc[part].to_numpy(np.int64),
                    "ids": [packed[a:a + n].tobytes() for a, n in zip(first, count)]})

    # Documents at one point of the curve (copies) are told apart by a hash of their id.
    rows = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << TIE_BITS)).alias("tie"))
    return rows.mapInPandas(run, "doc_id long, tokens long, place long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT, with_ids: bool = False) -> DataFrame:
    """Cut all documents (``doc_id``, ``text``) into sequences of ``length`` tokens.

    Every document is its token ids followed by ``end_id``; a NULL text is
    empty. Returns a row per piece: doc_id, start and length within the
    document, the CRC-32 of its ids (little-endian, 32 bits each), the
    document's tokens, sequence_id and the offset there; ``with_ids`` adds the
    ids themselves. Repeated rows and repeated or missing ids are documents of
    their own. Sequences are full except the last of all.
    """
    table = materialize(tokenize(docs, tokenizer_json, end_id), "tokens")
    ranges = range_count(table)
    bounds = range_bounds(table, "place", ranges)
    located = table.withColumn("range", range_of("place", bounds))
    sizes = {r["range"]: r["n"] for r in located.groupBy("range").agg(F.sum("tokens").alias("n")).collect()}
    before, total = {}, 0
    for i in sorted(sizes):
        before[i], total = total, total + sizes[i]

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = None
        for frame in frames:
            if frame.empty:
                continue
            at = before[frame["range"].iloc[0]] if at is None else at
            count = frame["tokens"].to_numpy()
            end = at + np.cumsum(count)
            begin, at = end - count, int(end[-1])
            pieces = (end - 1) // length - begin // length + 1
            row = np.repeat(np.arange(len(frame)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begin[row] // length + nth
            start = np.maximum(begin[row], sequence * length)
            size = np.minimum(end[row], (sequence + 1) * length) - start
            blobs, inside = frame["ids"].tolist(), start - begin[row]
            width = len(blobs[0]) // int(count[0])
            ids = [np.frombuffer(blobs[r], f"<u{width}", n, a * width).astype("<u4").tobytes()
                   for r, a, n in zip(row, inside, size)]
            out = {"doc_id": frame["doc_id"].iloc[row], "start": inside, "length": size,
                   "ids_crc32": [zlib.crc32(i) for i in ids], "doc_tokens": count[row],
                   "sequence_id": sequence, "offset": start - sequence * length}
            yield pd.DataFrame(out | ({"ids": ids} if with_ids else {}))

    return (located.repartitionById(max(1, len(bounds) + 1), "range")
            .sortWithinPartitions("place", "doc_id", "ids")
            .mapInPandas(cut, PACKED + (", ids binary" if with_ids else "")))


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_tokenizer(path))
