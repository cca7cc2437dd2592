"""Find passages of test questions and answers in documents.

All windows of ten words of the test items go into one Aho-Corasick automaton, and every document is scanned with it
once. Both sides are normalised first: letters A to Z lower-cased, and everything in ASCII but letters and digits taken as
a gap between words. Offsets lead back to the original text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.llm.tables import column, settled, whole_row
from pinwheel.sources.tables import read_table

WINDOW_WORDS = 10

# Most windows in one automaton (about 100 bytes of driver memory and a few hundred of a worker's for each). A larger
# set of test items is searched in several passes of this size; none is left out.
WINDOWS_PER_PASS = 200_000

# Bytes to what the normalised text has in their place: lower-case letters, digits and all non-ASCII bytes stay.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField(
            "passages",
            T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])),
        ),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
FOUND_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)

_automata: dict[str, object] = {}


def item_windows(items: DataFrame, item_id: str, text: str, words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``window`` (normalised words, single spaces) and ``items``, the sorted ids.

    An item of fewer words is one window, an item without words has none. Windows of an item without an id are
    searched for as well, but name no item.
    """

    @F.arrow_udf("array<string>")
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            w = (t or "").encode("utf-8", "surrogatepass").translate(NORMAL).decode("utf-8", "surrogatepass").split(" ")
            w = [x for x in w if x]
            out.append([" ".join(w[i : i + words]) for i in range(max(len(w) - words + 1, min(len(w), 1)))])
        return pa.array(out, pa.list_(pa.string()))

    rows = items.select(F.col(item_id).cast("string").alias("item"), F.explode(windows(F.col(text))).alias("window"))
    return rows.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _automaton(key: str, windows: list[tuple[str, list[str]]]):
    """The automaton of some windows, built once in each Python worker. Texts are matched byte by byte, as Latin-1."""
    if key not in _automata:
        import ahocorasick

        _automata.clear()
        automaton = ahocorasick.Automaton()
        for window, items in windows:
            octets = f" {window} ".encode("utf-8", "surrogatepass").decode("latin-1")
            automaton.add_word(octets, (window.count(" ") + 1, items))
        automaton.make_automaton()
        _automata[key] = automaton
    return _automata[key]


def _scan(text: str | None, automaton) -> dict:
    """What one text holds: counts, the hit passages as code point offsets, and the items."""
    octets = (text or "").encode("utf-8", "surrogatepass").translate(NORMAL)
    words = octets.split(b" ")
    line = b" ".join(filter(None, words))
    n_words = line.count(b" ") + 1 if line else 0
    if not line or not len(automaton):
        return {"n_words": n_words, "n_hit": 0, "passages": [], "items": []}
    spaced = f" {line.decode('latin-1')} "
    found = list(automaton.iter(spaced))
    if not found:
        return {"n_words": n_words, "n_hit": 0, "passages": [], "items": []}

    # The k-th word follows the k-th space, so a match that ends at a space ends with the word before it.
    spaces = np.flatnonzero(np.frombuffer(spaced.encode("latin-1"), dtype=np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in found])
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, last - [n for _, (n, _) in found], 1)
    np.add.at(change, last, -1)
    hit = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)

    raw = np.frombuffer(octets, dtype=np.uint8)
    inside = np.concatenate([[0], raw != 32, [0]]).astype(np.int8)
    word_starts, word_ends = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    runs = zip(np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1) - 1)
    return {
        "n_words": n_words,
        "n_hit": int(hit.sum()),
        "passages": [{"start": int(points[word_starts[a]]), "end": int(points[word_ends[b]])} for a, b in runs],
        "items": sorted({item for _, (_, items) in found for item in items}),
    }


def _merged(text: str | None, one: dict, two: dict) -> dict:
    """The findings of two passes over the same text."""
    spans: list[dict] = []
    for span in sorted([*one["passages"], *two["passages"]], key=lambda s: (s["start"], s["end"])):
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(dict(span))
    hit = "\n".join((text or "")[s["start"] : s["end"]] for s in spans).encode("utf-8", "surrogatepass")
    n_hit = len(hit.translate(NORMAL).split())
    return {"n_words": one["n_words"], "n_hit": n_hit, "passages": spans, "items": sorted({*one["items"], *two["items"]})}


def find_test_passages(df: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with what each whole text holds of the ``windows`` of ``item_windows``.

    Added are ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``passages`` (the hit words as runs, with
    ``start`` and ``end`` in code points of the original text) and ``items`` (the ids with occurring windows, sorted).
    A null text has no words. Same-named columns of ``df`` are replaced. Test sets are small beside a corpus: the windows
    are sent to the workers, ``WINDOWS_PER_PASS`` at a time, after their number has been counted.
    """
    spark = df.sparkSession
    windows = settled(windows, "windows")
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    rows = df.select(
        whole_row(df, "n_words", "n_hit", "passages", "items"),
        column(text).alias("text"),
        F.lit(None).cast(FOUND).alias("found"),
    )
    for k in range(passes):
        chosen = windows.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        sent = spark.sparkContext.broadcast([(r["window"], r["items"]) for r in chosen.toLocalIterator()])
        rows = rows.withColumn("found", _search(sent, uuid.uuid4().hex, k > 0)(F.col("text"), F.col("found")))
        if k + 1 < passes:
            rows = settled(rows, "passages")
    return rows.select("row.*", "found.*")


def _search(sent, key: str, again: bool):
    """The search of one pass as a function of the texts and the findings so far; ``key`` names its automaton."""

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = _automaton(key, sent.value)
        for texts, before in batches:
            found = []
            for text, old in zip(texts, before):
                text = text.as_py()
                new = _scan(text, automaton)
                found.append(_merged(text, old.as_py(), new) if again else new)
            yield pa.array(found, FOUND_TYPE)

    # Otherwise a filter on the findings would have the texts scanned twice.
    return search.asNondeterministic()


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document's text stands in the benchmark's items, and a digest of those items' ids."""
    windows = item_windows(read_table(spark, data_dir, "benchmark"), "item_id", "text")
    found = find_test_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"), windows)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )
