"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

All pieces sit in one Aho-Corasick automaton. A single pass over the text
reports, at every position, each piece that ends there (the automaton's output
links), and one way to reach the position is kept. In a unigram model that is
the best-scored one, so the result is the segmentation with the greatest sum of
scores. In a byte-pair model scores only rank the merges. There it is the one
whose last two pieces merging leaves apart, so the result is what merging the
whole text gives.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.wordtable import WordTable, text_batches
from mercato.llm.workers import kept

SPACE = "▁"  # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0
BYTE_PAIR = 2  # number of this model type in SentencePiece's files
TABLE_WORDS, PAIRS_KEPT, STRETCH = 400_000, 1_000_000, 100_000
NEVER = float("-inf")
Edge = list[tuple[str, float]]


class Vocabulary(NamedTuple):
    """Pieces with their ids and scores, the ids of the 256 single bytes, and whether scores rank merges."""

    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    merges: bool = False


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece model with byte fallback."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    kind = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type
    return Vocabulary(tuple((model.id_to_piece(i), i, model.get_score(i)) for i in ids if not special[i]),
                      tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)), kind == BYTE_PAIR)


class PieceCoder:
    """Encoder and decoder of one vocabulary.

    A text is encoded with a space in front. Characters outside the vocabulary
    are spelled in UTF-8 bytes, and so is a literal U+2581, so decoding always
    gives the text back.
    """

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick
        unknown = min(s for _, _, s in vocabulary.pieces) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        # Every character ends some match: one that is no piece counts as unknown and has the inverted code
        # point as its id, and \0 stands for all others.
        self.alphabet = {c for piece, _, _ in vocabulary.pieces for c in piece} | {"\0"}
        for c in self.alphabet:
            self.automaton.add_word(c, (1, ~ord(c), unknown))
        for piece, i, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), i, score))
        self.automaton.make_automaton()
        self.scores = {piece: score for piece, _, score in vocabulary.pieces}
        self.spelled = {i: piece for piece, i, _ in vocabulary.pieces} | {~ord(c): c for c in self.alphabet}
        self.apart: dict[int, bool] = {}
        self.edges: dict[str, tuple[Edge, Edge]] = {}
        self.byte_ids = vocabulary.byte_ids
        self.bytes = {i: piece.replace(SPACE, " ").encode() for piece, i, _ in vocabulary.pieces}
        self.bytes |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        # Unless a piece goes on after a word's or line's end, words can be encoded one by one.
        joined = any("\n" in piece or re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _, _ in vocabulary.pieces)
        self.words = re.compile(r"(?s).+" if joined else r"\n| *[^ \n]+| +")
        ways = self._merged_ways if vocabulary.merges else self._best_ways
        self.table = WordTable(lambda words: [self._ids(w, ways) for w in words], [], TABLE_WORDS)

    def _ids(self, word: str, ways: Callable[[str], list[tuple[int, int]]]) -> list[int]:
        text = word.replace(SPACE, "\0").replace(" ", SPACE)
        if not self.alphabet.issuperset(text):
            text = "".join([c if c in self.alphabet else "\0" for c in text])
        back, ids, done = ways(text), [], len(text)
        while done:
            begin, piece = back[done]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[begin:done].encode())]
            done = begin
        return ids[::-1]

    def _best_ways(self, text: str) -> list[tuple[int, int]]:
        """Start and id of the piece that ends at each position in the segmentation up to there with
        the greatest sum of scores; among equals, long last pieces."""
        best, back = [0.0] + [float("-inf")] * len(text), [(0, -1)] * (len(text) + 1)
        for end, (length, piece, gain) in self.automaton.iter(text):
            begin = end + 1 - length
            if (score := best[begin] + gain) > best[end + 1]:
                best[end + 1], back[end + 1] = score, (begin, piece)
        return back

    def _merged_ways(self, text: str) -> list[tuple[int, int]]:
        """Start and id of the piece that ends at each position when the text up to there is merged.

        Pieces are a merged text's if every two neighbours are what merging just
        the two gives, and only one piece at each position fits the one before it.
        """
        back, reached, apart = [(0, ~0)] * (len(text) + 1), 0, self.apart
        if len(apart) > PAIRS_KEPT:
            apart.clear()
        for end, (length, piece, _) in self.automaton.iter(text):
            if reached <= end:
                begin = end + 1 - length
                before = back[begin][1]
                pair = (before << 32) + piece
                if (fits := apart.get(pair)) is None:
                    fits = apart[pair] = self._stay_apart(self.spelled[before], self.spelled[piece])
                if fits:
                    back[end + 1], reached = (begin, piece), end + 1
        return back

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces gives the two again."""
        ends, starts = self._edges(left)[1], self._edges(right)[0]
        if not ends or not starts:
            return self._merge(left + right)[0] == [left, right]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            gain = self.scores.get(a + b)
            if gain is not None and gain > a_until and gain >= b_until:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until >= b_until:
                i += 1
            else:
                j += 1

    def _edges(self, piece: str) -> tuple[Edge, Edge]:
        """What stands at the start and at the end of a piece while it is merged, each with the score of
        the merge that replaces it. Both are empty if scores don't fall from merge to merge."""
        if (found := self.edges.get(piece)) is None:
            parts, merges = self._merge(piece)
            gains = [gain for gain, _, _ in merges]
            found = [], []
            if parts == [piece] and all(a > b for a, b in zip(gains, gains[1:])):
                for side, edge in enumerate(found):
                    now = piece[-side]
                    for gain, *outer in merges:
                        if outer[side] != now:
                            edge.append((now, gain))
                            now = outer[side]
                    edge.append((now, NEVER))
            self.edges[piece] = found
        return found

    def _merge(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """Join the two neighbours that make the best-scored piece, the first among equals, until none do.

        Returns the pieces, and each merge's score with the first and last piece after it.
        """
        parts, merges = [*text], []
        gains = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while (best := max(gains, default=NEVER)) > NEVER:
            i = gains.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            for k in range(max(i - 1, 0), min(i + 1, len(gains))):
                gains[k] = self.scores.get(parts[k] + parts[k + 1], NEVER)
            merges.append((best, parts[0], parts[-1]))
        return parts, merges

    def _split(self, text: str) -> Iterator[str]:
        """Words of a text, found in one stretch of it after the other."""
        begin = 0
        while begin < len(text):
            found = self.words.findall(text, begin, begin + STRETCH)
            if begin + STRETCH < len(text):
                # The last word may go on after the stretch.
                found = found[:-1] or [self.words.match(text, begin).group()]
            yield from found
            begin += sum(map(len, found))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        ids, count = self.table.encode(self._split(" " + t if t else "") for t in texts)
        return np.split(ids.astype(np.int32), np.cumsum(count)[:-1])

    def decode(self, ids: np.ndarray) -> str:
        spelled = [b"".join(map(self.bytes.__getitem__, ids[i:i + STRETCH].tolist())) for i in range(0, len(ids), STRETCH)]
        return b"".join(spelled).decode("utf-8", "replace")[1:]


def _coder(vocabulary: Vocabulary) -> PieceCoder:
    """The worker's own coder, kept between tasks."""
    return kept(("pieces", hash(vocabulary)), lambda: PieceCoder(vocabulary))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode whole texts (``doc_id``, ``text``) and decode them again.

    Returns a row per row: doc_id, n_pieces, ids_crc32 (of the ids as
    little-endian 32-bit integers), restored (decoding gave the text back) and
    the ids. A NULL or empty text has no pieces. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(shared.value)
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for part in text_batches(texts):
                ids = coder.encode(texts[part])
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[part], "n_pieces": [len(i) for i in ids],
                    "ids_crc32": [zlib.crc32(i.astype("<i4").tobytes()) for i in ids],
                    "restored": [coder.decode(i) == t for i, t in zip(ids, texts[part])], "ids": ids})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_pieces long, ids_crc32 long, restored boolean, ids array<int>")


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """``encoded`` with the text of the ids in an added column ``decoded``; NULL ids give NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(shared.value)
        for batch in batches:
            yield batch.map(lambda i: None if i is None else coder.decode(np.asarray(i, dtype=np.int64)))

    return encoded.withColumn("decoded", decode(F.col(ids)))


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """All documents in SentencePiece pieces.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_vocabulary(path))
