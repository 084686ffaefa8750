"""An FM-index over a sequence of word numbers.

It finds every place of a phrase from a permuted copy of the sequence alone.  The
suffixes of the sequence are sorted, and for each of them the word before it is
kept, in a wavelet matrix: one row of bits per binary digit, with running counts.
The suffixes that start with a phrase are neighbours in that order, and counting
words tells where the neighbours for a phrase with one more word in front lie.  The
same step leads from any suffix to the one before it, until one of known position.
"""

from __future__ import annotations

import numpy as np

# Every such position of the sequence is kept.
KEPT_EVERY = 8


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Positions of the suffixes in sorted order; the last word must be unique.

    Suffixes are sorted by their first word, then by two, four and so on; each
    round only looks at those that still have equals.
    """
    order = np.argsort(words, kind="stable")
    place = np.arange(len(words))
    new = np.ones(len(words), bool)
    new[1:] = np.diff(words[order]) != 0
    group = np.empty(len(words), np.int64)
    first = np.maximum.accumulate(np.where(new, place, 0))
    group[order] = first
    open_ = ~new | ~np.append(new[1:], True)
    place, width = place[open_], 1
    while len(place):
        suffix = order[place]
        key = group[suffix] * len(words) + group[suffix + width]
        by = np.argsort(key, kind="stable")
        suffix, key = suffix[by], key[by]
        order[place] = suffix
        new = np.ones(len(place), bool)
        new[1:] = np.diff(key) != 0
        group[suffix] = place[np.maximum.accumulate(np.where(new, np.arange(len(place)), 0))]
        place, width = place[~new | ~np.append(new[1:], True)], 2 * width
    return order


class WordIndex:
    """The index of ``words``, numbers from 1 to ``largest``."""

    def __init__(self, words: np.ndarray, largest: int):
        words = np.append(words, 0)
        order = suffix_order(words)
        self.size = len(words)
        kept = order % KEPT_EVERY == 0
        self.kept, self.kept_before = order[kept], np.concatenate(([0], np.cumsum(kept, dtype=np.int32)))
        before = words[order - 1]
        self.levels = []
        # Where each word's entries start, after all levels and among sorted suffixes.
        start = np.zeros(largest + 1, np.int64)
        for digit in reversed(range(max(1, int(largest).bit_length()))):
            one = (before >> digit & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~one, dtype=np.int32)))
            self.levels.append((digit, zeros))
            start = self._down(zeros, start, np.arange(largest + 1) >> digit & 1)
            before = np.concatenate((before[~one], before[one]))
        self.shift = np.searchsorted(words[order], np.arange(largest + 1)) - start

    @staticmethod
    def _down(zeros: np.ndarray, at: np.ndarray, one: np.ndarray) -> np.ndarray:
        """Where entry ``at`` of a level goes in the next if its digit is ``one``."""
        before = zeros[at]
        return np.where(one, zeros[-1] + at - before, before)

    def _extend(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place of the first suffix that is ``word`` and then suffix ``at`` or later."""
        for digit, zeros in self.levels:
            at = self._down(zeros, at, word >> digit & 1)
        return self.shift[word] + at

    def _previous(self, at: np.ndarray) -> np.ndarray:
        """The place of the suffix that starts one word before suffix ``at``."""
        word = np.zeros(len(at), np.int64)
        for digit, zeros in self.levels:
            one = zeros[at + 1] == zeros[at]
            word |= one.astype(np.int64) << digit
            at = self._down(zeros, at, one)
        return self.shift[word] + at

    def find(self, text: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the phrases ``text[begin : begin + length]``: the
        number of the phrase and the position in the indexed sequence."""
        phrase = np.arange(len(begin))
        low, high = np.zeros(len(begin), np.int64), np.full(len(begin), self.size)
        for step in range(1, int(length.max(initial=0)) + 1):
            # Phrases shorter than this step are complete.
            more = length[phrase] >= step
            word = text[(begin + length)[phrase[more]] - step]
            low[more], high[more] = self._extend(word, low[more]), self._extend(word, high[more])
            found = low < high
            phrase, low, high = phrase[found], low[found], high[found]
        count = high - low
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(phrase, count), self._locate(np.repeat(low, count) + nth)

    def _locate(self, at: np.ndarray) -> np.ndarray:
        """The positions of suffixes given by their places in sorted order."""
        out, todo, steps = np.empty(len(at), np.int64), np.arange(len(at)), 0
        while len(todo):
            before = self.kept_before[at]
            known = self.kept_before[at + 1] > before
            out[todo[known]] = self.kept[before[known]] + steps
            todo, at, steps = todo[~known], self._previous(at[~known]), steps + 1
        return out
