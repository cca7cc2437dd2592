"""Token counts of texts under a unigram model, without writing out any tokens.

The best split of a word's beginning doesn't depend on how the word goes on. Sorting a batch's new words walks their trie
depth first: the forward scores of the beginning that a word shares with the one before it are kept, and only the rest is
computed. The count at a word's last letter is remembered for the word.
"""

from __future__ import annotations

import math
import os
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.sources.tables import read_table

# Words whose counts one Python worker remembers before it starts anew. This bounds its memory and changes no result.
REMEMBERED = 500_000

# What sentencepiece writes for the white space before a word.
WORD_START = "▁"

_counters: dict[str, UnigramCounter] = {}


class UnigramCounter:
    """Counts the tokens of words in their most probable split into pieces.

    ``pieces`` maps each piece to its log-probability. A character that is no piece itself is spelled as bytes, each a
    token of log-probability ``byte``. Of equally probable splits the one with fewer tokens counts.
    """

    def __init__(self, pieces: dict[str, float], byte: float):
        self.pieces, self.byte = pieces, byte
        self.longest = max(map(len, pieces), default=1)
        self.known: dict[str, int] = {}

    def learn(self, words: list[str]) -> None:
        """Compute the counts of distinct words that aren't known yet."""
        pieces, longest = self.pieces, self.longest
        before = ""
        # (score, minus tokens) of the best split of every beginning of the current word.
        forward: list[tuple[float, int]] = [(0.0, 0)]
        for word in sorted(words):
            text = WORD_START + word
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del forward[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                best = (-math.inf, 0)
                for start in range(max(0, end - longest), end):
                    score = pieces.get(text[start:end])
                    if score is not None:
                        total, tokens = forward[start]
                        best = max(best, (total + score, tokens - 1))
                if text[end - 1] not in pieces:
                    total, tokens = forward[end - 1]
                    octets = len(text[end - 1].encode("utf-8", "surrogatepass"))
                    best = max(best, (total + octets * self.byte, tokens - octets))
                forward.append(best)
            before = text
            self.known[word] = -forward[-1][1]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words and tokens of every whole text; a null text has none. Words are parted by ASCII white space."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = words.flatten().filter(pc.not_equal(words.flatten(), "")).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(distinct) > REMEMBERED:
            self.known = {}
        self.learn([w for w in distinct if w not in self.known])
        tokens = np.fromiter(map(self.known.get, distinct, repeat(0)), dtype=np.int64, count=len(distinct))
        # Splitting leaves empty strings at the ends of a text; they are neither words nor tokens.
        real = pc.not_equal(words.flatten(), "").to_numpy(zero_copy_only=False)
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        n_words = np.concatenate([[0], np.cumsum(real)])[offsets]
        n_tokens = np.concatenate([[0], np.cumsum(tokens[coded.indices.to_numpy()])])[n_words]
        return np.diff(n_words), np.diff(n_tokens)


def sentencepiece_counter(path: str) -> UnigramCounter:
    """A counter with the pieces of a sentencepiece model file, kept for the life of the Python worker.

    Unigram models bring log-probabilities. Byte-pair models only rank their pieces by frequency; by Zipf's law the
    probability of the piece of rank r is then taken to be proportional to 1 / r. Bytes are as probable as the last piece.
    """
    if path not in _counters:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        scores = [model.get_score(i) for i in ids]
        if all(score == -rank for rank, score in enumerate(scores)):
            whole = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
            scores = [-math.log(rank) - whole for rank in range(1, len(ids) + 1)]
        _counters[path] = UnigramCounter(dict(zip(map(model.id_to_piece, ids), scores)), min(scores))
    return _counters[path]


def token_counts(text: Column, model: str) -> Column:
    """A struct of ``n_words`` and ``n_tokens`` of a whole text under the sentencepiece model file ``model``."""

    @F.arrow_udf("struct<n_words bigint, n_tokens bigint>")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([*map(pa.array, sentencepiece_counter(model).count(texts))], ["n_words", "n_tokens"])

    return counted(text.cast("string"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", token_counts(F.col("text"), model).alias("counts")).select("doc_id", "counts.*")
