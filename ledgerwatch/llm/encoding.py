"""Token ids of whole texts, encoding each distinct word once.

The tokenizer must split its input at white space before merging (as vocabularies with word-end
marks do): the ids of a text are then the ids of its words, one after the other, and each worker
keeps the ids of words it has met.
"""

from __future__ import annotations

import functools
import os

import numpy as np

from ledgerwatch.llm.words import EXACT, located_words

MOST_WORDS = 1_000_000
"""Distinct words a worker keeps; it starts anew beyond that, which changes no result."""


class WordEncoder:
    """Ids of texts under a ``tokenizers`` vocabulary file, with the options that the library loads it with.

    A special token written out in a text so becomes its one id.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.row = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        words = [data[a:a + n].tobytes().decode("utf-8") for a, n in zip(starts.tolist(), lengths.tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum()))
        known = np.concatenate([self.known, hashes])
        row = np.concatenate([self.row, len(self.row) + np.arange(len(hashes))])
        order = np.argsort(known, kind="stable")
        self.known, self.row = known[order], row[order]
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, flat])

    def _rows(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Row of each word in the table of known words; unknown words are encoded first."""
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = (at == len(self.known)) | (self.known[np.minimum(at, len(self.known) - 1)] != distinct) \
            if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            if len(self.known) + int(new.sum()) > MOST_WORDS:
                self._forget()
                new[:] = True
            take = first[new]
            self._learn(data, distinct[new], starts[take], lengths[take])
            at = np.searchsorted(self.known, distinct)
        return self.row[at][back]

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and number of ids of every word."""
        hashes, starts, lengths = located_words(data, bounds, values=EXACT)
        if not len(hashes):
            return starts, np.zeros(0, np.int64)
        rows = self._rows(data, hashes, starts, lengths)
        return starts, self.first[rows + 1] - self.first[rows]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and the bounds of each text's ids."""
        hashes, starts, lengths = located_words(data, bounds, values=EXACT)
        if not len(hashes):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        rows = self._rows(data, hashes, starts, lengths)
        counts = self.first[rows + 1] - self.first[rows]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[rows] - ends[:-1], counts)]
        return ids, ends[np.searchsorted(starts, bounds)]


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return WordEncoder(path)
