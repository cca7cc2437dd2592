"""Spelling variants: words of a corpus that differ in one letter, and the common form that each stands for.

Two words that differ in one letter share one of their halves, so a word is searched twice: with its last half exact and
one error before, and, in an index of reversed words, with its first half exact and one error behind. The vocabulary is
spread over tasks by the first and by the last letters, which both words of a pair have in common on one of the two ways.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinwheel.llm.tables import ascii_lower, settled
from pinwheel.llm.word_index import WordIndex

# Latin letters, those of Western European languages included; a word is a run of them.
WORD = r"[A-Za-zÀ-ÿ]+"

# Words in one index, and words looked up at a time. Both only bound a task's memory.
INDEX_WORDS = 50_000
WORDS_AT_A_TIME = 10_000


def words_in(text: Column) -> Column:
    """All words of a whole text, with A to Z in lower case; none for null."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def vocabulary(words: DataFrame, letters: int = 7, occurrences: int = 2) -> DataFrame:
    """The distinct values of the column ``word`` with their number ``n``.

    Words of fewer than ``letters`` code points or ``occurrences`` rows are left out, as is null.
    """
    long_enough = words.filter(F.length("word") >= letters)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= occurrences)


def _look_up(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For the words of one group that ask: how many held words are near, and the one among them that occurs most."""
    backwards = group[0]
    held = rows[rows["held"]].assign(text=lambda r: r["word"].str[::-1] if backwards else r["word"])
    held = held.sort_values("text", ignore_index=True)
    index = WordIndex(held["text"].tolist())
    preferred = np.empty(len(held), dtype=np.int64)
    preferred[held.sort_values(["n", "word"], ascending=[False, True]).index] = np.arange(len(held))
    names, counts = held["word"].to_numpy(dtype=object), held["n"].to_numpy()

    asking = rows.loc[rows["asks"], "word"].to_numpy(dtype=object)
    found = [(asking[:0], np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
    for at in range(0, len(asking), WORDS_AT_A_TIME):
        words = asking[at : at + WORDS_AT_A_TIME]
        halves = np.array([len(w) // 2 if backwards else len(w) - len(w) // 2 for w in words], dtype=np.int64)
        word, near = index.one_error_before([w[::-1] for w in words] if backwards else list(words), halves)
        if backwards:
            # A letter more or less in a row of equal ones can count for either half; such a pair is the first search's.
            new = [not names[b].endswith(words[a][len(words[a]) // 2 :]) for a, b in zip(word, near)]
            word, near = word[np.array(new, dtype=bool)], near[np.array(new, dtype=bool)]
        order = np.lexsort((preferred[near], word))
        asked, first, total = np.unique(word[order], return_index=True, return_counts=True)
        found.append((words[asked], total, near[order][first]))
    words, total, best = (np.concatenate(column) for column in zip(*found))
    columns = {"word": words, "n_near": total, "near": names[best], "near_n": counts[best]}
    # Plain objects: text columns of pandas' own kind may come in several pieces, which Spark doesn't take.
    return pd.DataFrame({name: pd.Series(values, dtype=values.dtype) for name, values in columns.items()})


def near_words(words: DataFrame, letters: int = 7, index_words: int = INDEX_WORDS) -> DataFrame:
    """For each word that has near ones, ``n_near`` (their number), ``near`` (the one with the largest ``n``, then the
    first in code-point order) and ``near_n``.

    Two words are near if one inserted, deleted or replaced code point turns one into the other. ``words`` holds each
    ``word`` once, with its ``n`` and at least ``letters`` code points (2 or more); shorter words are left out. Only totals
    leave a task, never pairs. Words that begin or end alike and are too many for one index are dealt over several, each
    of which all of them search.
    """
    shared = letters // 2
    keyed = words.filter(F.length("word") >= letters).select(
        "word",
        "n",
        F.inline(
            F.array(
                F.struct(F.lit(False).alias("backwards"), F.expr(f"right(word, {shared})").alias("key")),
                F.struct(F.lit(True).alias("backwards"), F.expr(f"left(word, {shared})").alias("key")),
            )
        ),
    )
    groups = max(1, math.ceil(2 * words.count() / index_words))
    # At most two rows for every `index_words` words, so even ten billion words give few enough to broadcast.
    large = (
        keyed.groupBy("backwards", "key")
        .agg(F.ceil(F.count(F.lit(1)) / index_words).cast("int").alias("parts"))
        .filter("parts > 1")
    )
    placed = keyed.join(F.broadcast(large), ["backwards", "key"], "left").withColumn(
        "own", F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    )

    def place(asking: Column, holding: Column, asks: Column, holds: Column) -> Column:
        return F.struct(asking.alias("asking"), holding.alias("holding"), asks.alias("asks"), holds.alias("held"))

    others = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    places = F.concat(
        F.transform(others, lambda other: place(F.col("own"), other, F.lit(True), other == F.col("own"))),
        F.transform(
            F.filter(others, lambda other: other != F.col("own")),
            lambda other: place(other, F.col("own"), F.lit(False), F.lit(True)),
        ),
    )
    # Keys with few words share an index; what they hold can't be near to one another's words.
    group = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("key"), F.lit(groups)).cast("string")).otherwise(
        F.concat_ws(" ", "key", "asking", "holding")
    )
    dealt = placed.select("word", "n", "backwards", "key", "parts", F.inline(places)).select(
        "word", "n", "backwards", group.alias("group"), "asks", "held"
    )
    found = dealt.groupBy("backwards", "group").applyInPandas(
        _look_up, "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """For every ``word`` with a ``form``, the ``root`` that its forms lead to.

    Every round doubles the steps taken. A form occurs several times as often as its word, so the chains are short.
    """
    links = settled(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = settled(
            links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "forms"
        )


def spelling_forms(words: DataFrame, letters: int = 7, times: int = 10) -> DataFrame:
    """Group spelling variants: every word of a vocabulary (``word``, ``n``) with ``n_near``, ``form``, ``form_n`` and
    ``root``.

    The form of a word is its near word with the largest ``n`` (see ``near_words``), if that is at least ``times`` as
    large as its own, else null. The root is the last form on the way from the word, or the word itself without any.
    ``times`` must be over 1. An empty vocabulary gives no rows.
    """
    words = settled(words.select("word", "n").filter("word is not null"), "vocabulary")
    near = near_words(words, letters)
    common = F.col("near_n") >= times * F.col("n")
    found = settled(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("near")).alias("form"),
            F.when(common, F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
