"""Encoding whole text columns with a tokenizer file, one Arrow batch at a time."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Encoded pieces of text that one Python worker remembers. When there are more, it forgets them all and starts anew,
# so this bounds its memory (about 80 MB) and changes nothing but speed.
REMEMBERED = 400_000

# Bytes of text encoded at once.
SLICE_BYTES = 4 << 20

_encoders: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes texts with one tokenizer file; the ids are those of the ``tokenizers`` library for each whole text.

    A tokenizer that lower-cases, drops white space and parts letters from punctuation gives a text the ids of its
    space-separated pieces, one after the other. For such a tokenizer each distinct piece goes through the library
    once, and its ids are copied to every place where the piece stands. Other tokenizers get the whole texts.
    """

    MARKS = (".", ",")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # The ids that end a word, for tokenizers whose tokens say so.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        probe = "The CAT's 12  dogs,\n\tÉran\r\n (far), away."
        pieces = "the cat's 12 dogs , Éran (far), away .".split()
        whole, *parts = self._encode([probe, *pieces])
        self.by_piece = whole == [i for part in parts for i in part]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.bounds = np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_flat`` of the pieces' ids. Single words are sent many at a time, parted by spaces, which costs the
        library half the time; they are told apart where a token ends a word."""
        if self.ends_word.any() and all(map(str.isalpha, pieces)):
            joined = [" ".join(pieces[at : at + 1000]) for at in range(0, len(pieces), 1000)]
            ids, _ = _flat(self._encode(joined))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(pieces):
                return ids, np.concatenate([[0], ends])
        return _flat(self._encode(pieces))

    def _places(self, pieces: list[str]) -> np.ndarray:
        """The number under which each distinct piece is remembered; new pieces are encoded first."""
        if len(self.known) + len(pieces) > REMEMBERED:
            self._forget()
        known = self.known
        new = [p for p in pieces if p not in known]
        new += [m for m in self.MARKS if m not in known and m not in new]
        for some in ([p for p in new if p.isalpha()], [p for p in new if not p.isalpha()]):
            known.update(zip(some, range(len(known), len(known) + len(some))))
            ids, bounds = self._encode_pieces(some)
            self.bounds = np.concatenate([self.bounds, bounds[1:] + self.bounds[-1]])
            self.ids = np.concatenate([self.ids, ids])
        return np.fromiter(map(known.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        word_bounds = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        words, at = coded.dictionary, coded.indices.to_numpy()
        # Lower case and a cut before one closing comma or full stop make fewer distinct pieces of the same ids.
        lower = pc.ascii_lower(words)
        for content in self.special:
            lower = pc.if_else(pc.match_substring(lower, content), words, lower)
        closed = pc.match_substring_regex(lower, r"^[a-zÀ-ÖØ-öø-ÿ]+[.,]$")
        stems = pc.if_else(closed, pc.utf8_slice_codeunits(lower, 0, -1), lower).dictionary_encode()
        places = self._places(stems.dictionary.to_numpy(zero_copy_only=False).tolist())
        closed = closed.to_numpy(zero_copy_only=False)
        parts = np.stack([places[stems.indices.to_numpy()], np.full(len(words), -1)], axis=1)
        marks = pc.equal(pc.utf8_slice_codeunits(lower, -1), ".").to_numpy(zero_copy_only=False)
        parts[closed, 1] = np.where(marks[closed], self.known["."], self.known[","])
        ids, ends = _gathered(self.ids, self.bounds, parts[parts >= 0])
        ids, ends = _gathered(ids, ends[np.concatenate([[0], np.cumsum(1 + closed)])], at)
        return ids, ends[word_bounds - word_bounds[0]]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of all texts, about ``SLICE_BYTES`` of text at a time, so that a large batch needs little memory.

        Each slice is one flat uint32 array of ids and the int64 bounds of its texts in it. A null text has no ids.
        """
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES)))
            part = pc.fill_null(texts.slice(at, end - at).cast(pa.large_string()), "")
            yield self._slice(part) if self.by_piece else _flat(self._encode(part.to_pylist()))
            at = end


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.zeros(len(lists) + 1, dtype=np.int64)
    np.cumsum([len(x) for x in lists], out=bounds[1:])
    return np.fromiter(chain.from_iterable(lists), dtype=np.uint32, count=bounds[-1]), bounds


def _gathered(ids: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``ids[bounds[k]:bounds[k + 1]]`` of each k in ``at``, end to end, with their new bounds."""
    sizes = bounds[at + 1] - bounds[at]
    ends = np.zeros(len(at) + 1, dtype=np.int64)
    np.cumsum(sizes, out=ends[1:])
    source = np.arange(ends[-1], dtype=np.int64)
    source += np.repeat(bounds[at] - ends[:-1], sizes)
    return ids[source], ends


def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for the life of the Python worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def crc32_of(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())
