"""Token ids of texts, looked up word by word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

LONG_WORD, MEAN_CHARS, BLOCK_WORDS = 64, 16, 200_000


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self, words: list[str | None]):
        super().__init__(zip(words, range(len(words))))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class WordTable:
    """Remembers the ids of words, for tokenizers that never join characters across words.

    ``encode_words`` gives the ids of each of a list of words. Words met before
    are looked up. When the table has grown to ``limit`` words, or to 16 times as
    many characters, the quarter that was used most stays, without long words, so
    its size is bounded however many texts pass.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]], end: list[int], limit: int = 1_500_000):
        self.encode_words, self.limit = encode_words, limit
        self.known = _Numbers([None])  # None ends a text
        self.flat, self.count = np.array(end, dtype=np.uint32), np.array([len(end)], dtype=np.int32)
        self.uses, self.chars = np.array([0]), 0

    def _learn(self) -> None:
        found = self.encode_words(self.known.new)
        self.chars += sum(map(len, self.known.new))
        self.known.new = []
        self.count = np.r_[self.count, np.fromiter(map(len, found), np.int32, len(found))]
        self.flat = np.r_[self.flat, np.fromiter((i for ids in found for i in ids), np.uint32)]
        self.uses = np.r_[self.uses, np.zeros(len(found), np.int64)]

    def _trim(self) -> None:
        kept = np.zeros(len(self.uses), bool)
        kept[np.argsort(-self.uses)[:self.limit // 4]] = True
        sizes = np.array([len(word or "") for word in self.known])
        kept &= sizes <= LONG_WORD
        kept[0], self.chars = True, int(sizes[kept].sum())
        self.known = _Numbers([word for word, stays in zip(self.known, kept) if stays])
        self.flat = self.flat[np.repeat(kept, self.count)]
        self.count, self.uses = self.count[kept], self.uses[kept]

    def encode(self, texts: Iterable[Iterable[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; texts are words in order, which aren't held."""
        if len(self.known) > self.limit or self.chars > self.limit * MEAN_CHARS:
            self._trim()
        words = chain.from_iterable(chain(text, (None,)) for text in texts)
        index = np.fromiter(map(self.known.__getitem__, words), np.int32)
        if self.known.new:
            self._learn()
        self.uses += np.bincount(index, minlength=len(self.uses))
        first = np.cumsum(self.count) - self.count
        ids = [self._gather(first, index[i:i + BLOCK_WORDS]) for i in range(0, len(index), BLOCK_WORDS)]
        return np.concatenate(ids), np.diff(np.cumsum(self.count[index])[index == 0], prepend=0)

    def _gather(self, first: np.ndarray, index: np.ndarray) -> np.ndarray:
        """The ids of numbered words in a row; ``first`` is where each word's ids begin."""
        count = self.count[index]
        upto = np.cumsum(count)
        return self.flat[np.repeat(first[index] - upto + count, count) + np.arange(upto[-1])]


def text_batches(texts: list[str], chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of whole texts with about so many characters each."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
