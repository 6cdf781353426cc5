"""Token ids of whole texts at the speed of a table look-up per word."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Longer words are tokenised each time.
_LONGEST_WORD = 64
#: So many stems of words are remembered, for new words that share them.
_MOST_STEMS = 150_000
#: Ends of words that the tokenizer splits off letters.
_TRAILING = ".,;:!?%$*#&|"


class WordTokenizer:
    """Token ids of whole texts, word by word.

    A tokenizer with word ends never joins characters across white space, so
    the ids of a text are those of its words in a row.  Words are found and told
    apart by 64-bit hashes of their bytes, many at a time; only new ones are
    tokenised.  After ``most_words`` different words the table starts afresh.
    """

    def __init__(self, path: str, most_words: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._most = most_words
        self._bits = max(8, int(2 * most_words).bit_length())
        self._powers = self._inverses = np.ones(1, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._word = np.zeros(1 << self._bits, np.int32)
        self._stems: dict[str, np.ndarray] = {}
        self._known = 0
        self._ids = np.zeros(1 << 16, np.uint32)
        self._start = np.zeros(1 << 16, np.int64)

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text, straight from the tokenizer."""
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn_stems(self, stems: list[str]) -> None:
        """Tokenise words of letters together: each ends with its only word-ending token."""
        for at in range(0, len(stems), 200):
            part = stems[at : at + 200]
            ids = self.encode(" ".join(part))
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            each = np.split(ids, ends[:-1]) if len(ends) == len(part) else [self.encode(s) for s in part]
            self._stems.update(zip(part, each))

    def _new_ids(self, words: list[str]) -> list[np.ndarray]:
        if len(self._stems) > _MOST_STEMS:
            self._stems = {}
        parts = []
        for word in words:
            stem = word.rstrip(_TRAILING)
            parts.append((stem.lower(), word[len(stem) :]) if stem.isascii() and stem.isalpha() else (stem, word[len(stem) :]) if stem.isalpha() else (word, ""))
        self._learn_stems([s for s in dict.fromkeys(s for s, _ in parts) if s.isalpha() and s not in self._stems])
        for text in {t for pair in parts for t in pair if t not in self._stems}:
            self._stems[text] = self.encode(text)
        return [np.concatenate([self._stems[a], self._stems[b]]) if b else self._stems[a] for a, b in parts]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in the table, or of the free slot where it would go."""
        slot = ((keys * _BASE) >> np.uint64(64 - self._bits)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            there = self._keys[slot[left]]
            left = left[(there != keys[left]) & (there != 0)]
            slot[left] = (slot[left] + 1) & ((1 << self._bits) - 1)
        return slot

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        each = self._new_ids(words)
        used, many = int(self._start[self._known]), sum(map(len, each))
        while used + many > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while self._known + len(each) + 1 > len(self._start):
            self._start = np.concatenate([self._start, np.zeros_like(self._start)])
        self._ids[used : used + many] = np.concatenate(each)
        self._start[self._known + 1 : self._known + len(each) + 1] = used + np.cumsum([len(i) for i in each])
        numbers = np.arange(self._known, self._known + len(each))
        self._known += len(each)
        while len(keys):        # of keys that meet at a free slot, one takes it
            slot = self._slots(keys)
            self._keys[slot] = keys
            self._word[slot] = numbers
            lost = self._keys[slot] != keys
            keys, numbers = keys[lost], numbers[lost]

    def batch_ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the words of all of them are looked up together."""
        coded = [t.encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n" + b"\n".join(coded) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[data])) + 1
        start, end = edges[::2], edges[1::2]
        if len(self._powers) <= len(data):
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            self._powers, self._inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(data) + len(data) // 4, b)), dtype=np.uint64) for b in (_BASE, inverse))
        summed = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * self._powers[: len(data)], dtype=np.uint64))
        keys = np.maximum((summed[end] - summed[start]) * self._inverses[start], np.uint64(1))     # 0 marks a free slot
        long = end - start > _LONGEST_WORD
        if self._known + len(keys) > self._most:
            new = len(np.unique(keys[self._keys[self._slots(keys)] == 0]))
            if self._known + new > self._most:
                self._forget()
            if new > self._most:
                return [self.encode(t) for t in texts]
        slot = self._slots(keys)
        new = np.flatnonzero((self._keys[slot] == 0) & ~long)
        if len(new):
            unseen, first = np.unique(keys[new], return_index=True)
            raw = data.tobytes()
            self._learn(unseen, [raw[a:b].decode() for a, b in zip(start[new[first]].tolist(), end[new[first]].tolist())])
            slot = self._slots(keys)
        word = self._word[slot]
        begin = self._start[word]
        length = np.where(long, 0, self._start[word + 1] - begin)
        ends = np.append(0, np.cumsum(length))
        ids = self._ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], length)]
        text_ends = np.cumsum([len(t) + 1 for t in coded])
        cuts = ends[np.append(0, np.searchsorted(start, text_ends))]
        with_long = set(np.searchsorted(text_ends, start[long], "right").tolist())
        return [self.encode(t) if i in with_long else ids[cuts[i] : cuts[i + 1]] for i, t in enumerate(texts)]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its table for as long as the process lives."""
    return WordTokenizer(path)
