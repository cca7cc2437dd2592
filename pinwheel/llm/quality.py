"""A quality classifier that can be read: a generalised additive model with pairwise interactions.

A text is described by a few shares and means. Each of them has a table that says how much each of its values speaks for a
good text, and so have a few pairs of them; a score is the sum of what the tables say. The tables are learned by cyclic
boosting: feature after feature, a tree with at most four leaves is fitted to what the model still gets wrong.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.llm.tables import whole_row
from pinwheel.sources.tables import read_table

# Most labelled texts that the classifier is fitted to, chosen by a hash of their ids.
TRAINING_TEXTS = 20_000

# A text is predicted to be good from this score on.
GOOD_SCORE = 0.7

BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, SMOOTHING = 60, 0.15, 5.0

# Groups of bytes whose shares of a text are features; all other bytes are in group 0.
BYTE_GROUPS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small_letters": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "spaces": b" \t\r\f\v",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~+=_",
    "bars": b"|<>{}[]\\/",
    "quotes": b"'\"()-",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (*BYTE_GROUPS, "word_length", "repeated_next", "distinct_words", "log_words")

_GROUP = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate(BYTE_GROUPS.values(), 1):
    _GROUP[list(_members)] = _number


def describe(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for every whole text; null and empty texts have zeros."""
    rows = np.zeros((len(texts), len(FEATURES)), dtype=np.float32)
    for row, text in zip(rows, texts):
        octets = (text.as_py() or "").encode("utf-8", "surrogatepass")
        if not octets:
            continue
        groups = np.zeros(len(BYTE_GROUPS) + 1)
        for at in range(0, len(octets), 1 << 20):
            part = np.frombuffer(octets[at : at + (1 << 20)], dtype=np.uint8)
            groups += np.bincount(_GROUP[part], minlength=len(groups))
        words = octets.split()
        n = max(len(words), 1)
        row[: len(BYTE_GROUPS)] = groups[1:] / len(octets)
        row[len(BYTE_GROUPS) :] = (
            sum(map(len, words)) / n,
            sum(map(eq, words, words[1:])) / n,
            len(set(words)) / n,
            np.log1p(len(words)),
        )
    return rows


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values along one axis of bins: the best cut, then the best cut of both sides."""

    def cut(a: int, b: int) -> int:
        g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b]) + SMOOTHING
        gain = g**2 / w + (g[-1] - g) ** 2 / (w[-1] - w + SMOOTHING)
        return a + 1 + int(np.argmax(gain[:-1])) if b - a > 1 else b

    values = np.zeros(len(gradient))
    middle = cut(0, len(gradient))
    edges = sorted({0, cut(0, middle), middle, cut(middle, len(gradient)) if middle < len(gradient) else middle, len(gradient)})
    for a, b in zip(edges[:-1], edges[1:]):
        values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SMOOTHING)
    return values


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid of bins into four quadrants: its gain and the value of every bin."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def quarters(c: np.ndarray) -> np.ndarray:
        a, right, low = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return np.stack([a, right - a, low - a, c[-1, -1] - right - low + a])

    value = quarters(g) / (quarters(w) + SMOOTHING)
    gain = (quarters(g) * value).sum(axis=0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = np.empty(gradient.shape)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = value[:, i, j]
    return float(gain[i, j]), values


@dataclass
class AdditiveModel:
    """Tables of a fitted model. ``edges`` cut each feature into bins, ``coarse`` into the fewer bins of the pairs."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of a good text for every row of features, by adding up what the tables hold for its bins."""
        total = np.full(len(rows), self.intercept)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, rows[:, k], side="right")]
        bins = [np.searchsorted(edges, rows[:, k], side="right") for k, edges in enumerate(self.coarse)]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit a model to rows of features and labels (0 or 1). Without both labels it only knows how common they are."""
    share = (good.sum() + 1) / (len(good) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(good)) < 2:
        return model

    def edges(count: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(column, np.linspace(0, 1, count + 1)[1:-1])) for column in rows.T]

    model.edges, model.coarse = edges(BINS), edges(PAIR_BINS)
    bins = [np.searchsorted(e, column, side="right") for e, column in zip(model.edges, rows.T)]
    coarse = [np.searchsorted(e, column, side="right") for e, column in zip(model.coarse, rows.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(rows), model.intercept)

    def wrong() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            gradient, weight = (np.bincount(bins[k], x, len(table)) for x in wrong())
            step = RATE * _tree(gradient, weight)
            table += step
            total += step[bins[k]]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(model.coarse[a]) + 1, len(model.coarse[b]) + 1
        place = coarse[a] * shape[1] + coarse[b]
        return _quadrants(*(np.bincount(place, x, shape[0] * shape[1]).reshape(shape) for x in wrong()))

    able = [k for k, e in enumerate(model.coarse) if len(e)]
    best = sorted(combinations(able, 2), key=lambda pair: -grid(*pair)[0])[:PAIRS]
    model.pairs = {(a, b): np.zeros((len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)) for a, b in best}
    for _ in range(ROUNDS):
        for (a, b), table in model.pairs.items():
            step = RATE * grid(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the classifier with: one in four."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality_model(df: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit a model to the whole texts of ``df`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``) marks.

    Held-out labels are never read. At most ``TRAINING_TEXTS`` labels are used; only they and the features of their texts
    leave the executors, never a text.
    """
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select(
        F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("good")
    )
    chosen = usable.orderBy(F.xxhash64("_id"), "good").limit(TRAINING_TEXTS)

    @F.arrow_udf("array<float>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(describe(texts).ravel(), len(FEATURES)).cast(pa.list_(pa.float32()))

    # At most TRAINING_TEXTS ids are broadcast.
    texts = df.select("doc_id", F.col("text").cast("string").alias("text"))
    marked = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    # Of several texts with one id, the label is taken for one, so the rows are no more than the labels.
    rows = marked.select("_id", "good", described("text").alias("row")).groupBy("_id", "good").agg(F.min("row").alias("row"))
    rows = rows.toArrow()
    features = rows["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit(features, rows["good"].to_numpy())


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The model's score of a whole text, from 0 to 1. Null and empty texts have the score of a text without words."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(describe(texts)))

    # Otherwise a filter on the score would have every text described twice.
    return scored.asNondeterministic()(text.cast("string"))


def good_texts(df: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``df`` (``doc_id``, ``text`` and others) whose texts are predicted to be good.

    Repeated rows are judged alike, null texts as empty ones. An empty table gives no rows.
    """
    scored = df.select(whole_row(df), quality_score(F.col("text"), fit_quality_model(df, labels)).alias("score"))
    return scored.filter(F.col("score") >= GOOD_SCORE).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label, if any, was kept from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
