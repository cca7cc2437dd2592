"""An FM-index of a vocabulary, searched for words that differ from others in one letter.

The words stand in one text, each between two delimiters, in their order. An interval of that text's sorted suffixes
stands for all places where some letters occur; reading one more letter to the left gives the interval of the longer
string. Since every search begins and ends at a delimiter, the last interval names the word that was found.
"""

from __future__ import annotations

import numpy as np


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, end to end, and the number of letters in each."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
    return points, np.fromiter(map(len, words), dtype=np.int64, count=len(words))


def _suffix_order(text: np.ndarray, longest: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` in sorted order, by comparing twice as many letters in every round."""
    rank = text
    width = 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:]
        key = rank * (rank.max() + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.empty_like(key)
        steps[0], steps[1:] = 0, np.diff(key[order]) != 0
        rank = np.empty_like(key)
        rank[order] = np.cumsum(steps)
        width *= 2
        if width > longest + 1:
            return order


class WordIndex:
    """The FM-index of ``words``, which are distinct and in code-point order; the results are positions in that list."""

    def __init__(self, words: list[str]):
        points, lengths = _code_points(words)
        self.size = len(words)
        self.alphabet, letters = np.unique(points, return_inverse=True)

        # The delimiters are 0 in the text but rank as their words do, so that no comparison goes on behind them.
        text = np.zeros(len(letters) + self.size + 1, dtype=np.int64)
        inside = np.ones(len(text), dtype=bool)
        inside[np.concatenate([[0], np.cumsum(lengths + 1)])] = False
        text[inside] = letters + 1
        ranked = text + self.size
        ranked[~inside] = np.arange(self.size + 1)
        before = text[_suffix_order(ranked, int(lengths.max(initial=0))) - 1]
        # Nothing stands before the first delimiter; a symbol of its own keeps the other delimiters' order.
        before[0] = len(self.alphabet) + 1

        # The letters before the suffixes, as a wavelet matrix: for each bit the number of zeros before each place.
        self.levels = []
        rest = before
        for bit in range((len(self.alphabet) + 2).bit_length() - 1, -1, -1):
            ones = (rest >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)])))
            rest = np.concatenate([rest[~ones], rest[ones]])
        sizes = np.bincount(text, minlength=len(self.alphabet) + 3)
        last_level = np.zeros(len(sizes), dtype=np.int64)
        present, first = np.unique(rest, return_index=True)
        last_level[present] = first
        self.shift = np.cumsum(sizes) - sizes - last_level

    def read(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after reading one given letter to the left of each interval; empty where it never stands there."""
        for bit, zeros in self.levels:
            one = (letter >> bit) & 1 == 1
            low, high = (np.where(one, zeros[-1] + p - zeros[p], zeros[p]) for p in (low, high))
        return low + self.shift[letter], high + self.shift[letter]

    def read_any(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every letter that stands to the left of each interval: the interval's number, the letter, the new interval."""
        at, letter = np.arange(len(low)), np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            left = [zeros[p] for p in (low, high)]
            right = [zeros[-1] + p - z for p, z in zip((low, high), left)]
            low, high = (np.concatenate(pair) for pair in zip(left, right))
            at, letter = np.concatenate([at, at]), np.concatenate([letter, letter | (1 << bit)])
            some = low < high
            at, letter, low, high = at[some], letter[some], low[some], high[some]
        inner = letter > 0
        at, letter, low, high = at[inner], letter[inner], low[inner], high[inner]
        return at, letter, low + self.shift[letter], high + self.shift[letter]

    def one_error_before(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word), as positions, that share the query's last ``exact`` letters and differ by one letter before.

        The word has one letter more than the query, one less, or another one. Every pair comes once.
        """
        points, lengths = _code_points(queries)
        letters = np.searchsorted(self.alphabet, points)
        known = np.append(self.alphabet, 0)[letters] == points
        # One symbol stands for all letters that no word of the index has.
        letters = np.where(known & (letters < len(self.alphabet)), letters + 1, len(self.alphabet) + 2)
        letters = np.append(letters, 0)
        first = np.cumsum(lengths) - lengths
        word, left = np.arange(len(queries)), lengths.copy()
        low, high = np.zeros(len(word), dtype=np.int64), np.full(len(word), self.size + 1)
        spoiled = []
        while len(word):
            next_letter = letters[first[word] + left - 1] * (left > 0)
            open_to_error = lengths[word] - left >= exact[word]

            # One letter less. Of equal letters in a row only the first may go, or the same word would come again.
            earlier = letters[first[word] + left - 2] * (left > 1)
            less = open_to_error & (left > 0) & (earlier != next_letter)
            spoiled.append((word[less], left[less] - 1, low[less], high[less]))
            # Another letter, or one more. A letter equal to the next one is added further left, for the same reason.
            tried = np.flatnonzero(open_to_error)
            at, letter, new_low, new_high = self.read_any(low[tried], high[tried])
            at = tried[at]
            other = letter != next_letter[at]
            at, new_low, new_high = at[other], new_low[other], new_high[other]
            spoiled.append((word[at], left[at], new_low, new_high))
            some = left[at] > 0
            spoiled.append((word[at][some], left[at][some] - 1, new_low[some], new_high[some]))

            going = left > 0
            word, left, letter = word[going], left[going] - 1, next_letter[going]
            low, high = self.read(low[going], high[going], letter)
            some = low < high
            word, left, low, high = word[some], left[some], low[some], high[some]

        word, left, low, high = (np.concatenate(column) for column in zip(*spoiled))
        found = [(word[:0], word[:0])]
        while len(word):
            ended = left == 0
            begin, end = self.read(low[ended], high[ended], np.zeros(int(ended.sum()), dtype=np.int64))
            hit = begin < end
            found.append((word[ended][hit], begin[hit]))
            word, left, low, high = word[~ended], left[~ended] - 1, low[~ended], high[~ended]
            low, high = self.read(low, high, letters[first[word] + left])
            some = low < high
            word, left, low, high = word[some], left[some], low[some], high[some]
        return tuple(np.concatenate(column) for column in zip(*found))
