"""Near-duplicate texts by SimHash fingerprints, found with Golay codes.

Fingerprints of 64 bits are linked if they differ in at most two bits. A fingerprint is cut into three segments of 22,
21 and 21 bits. Two differing bits leave one segment without an error and, next to it in a suitable order, another
with one error at most, so three (exact segment, neighbouring segment) pairs find every link. The segment that may hold
an error is looked up through the perfect binary Golay code of length 23: every word lies within three bits of exactly
one codeword. If two words differ in one bit, the codeword nearest to the one lies within four bits of the other. One
side of the join therefore gives the index of its nearest codeword, the other side the indices of all codewords within
four bits: one, or six where the nearest is three bits away.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.llm.graphs import components
from pinwheel.llm.tables import column, settled, whole_row
from pinwheel.operators.keys import salted_lookup
from pinwheel.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2

# First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011

ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - size + 1, 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[min(size, len(words)) - 1 :].tolist())
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in spans), dtype=np.uint64, count=n)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):
        octets = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a whole text, as a signed long.

    Letters A to Z are lower-cased and words are parted by ASCII white space. Every run of ``words`` words, repeats
    included, is hashed with XXH64 (seed 42); a bit is set if it is set in over half of the hashes. A shorter text is one
    run, and a text without words, null included, has the fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.fromiter((_fingerprint(t.as_py(), words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(values.view(np.int64))

    return hashed(text.cast("string"))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words on division by the generator polynomial; 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where((rest >> bit) & 1, GOLAY << (bit - 11), 0)
    return rest


@lru_cache(maxsize=1)
def _error_patterns() -> np.ndarray:
    """For each of the 2048 syndromes, the errors that lead to a codeword within four bits, nearest first (-1: none).

    Six errors of weight four or less share a syndrome if the nearest codeword is three bits away, else one does.
    """
    from itertools import combinations

    errors = np.array([sum(1 << b for b in c) for k in range(5) for c in combinations(range(23), k)], dtype=np.int64)
    syndromes = _syndromes(errors)
    order = np.argsort(syndromes, kind="stable")
    table = np.full((2048, 6), -1, dtype=np.int64)
    first = np.searchsorted(syndromes[order], np.arange(2048))
    place = np.arange(len(order)) - first[syndromes[order]]
    table[syndromes[order], place] = errors[order]
    return table


def codeword_indices(segment: Column, near: bool) -> Column:
    """The 12-bit indices of the Golay codewords within four bits of a 23-bit segment, or of the nearest alone."""

    @F.arrow_udf("array<int>")
    def decoded(segments: pa.Array) -> pa.Array:
        values = segments.to_numpy(zero_copy_only=False).astype(np.int64)
        errors = _error_patterns()[_syndromes(values)][:, : 6 if near else 1]
        found = errors >= 0
        # The code is systematic: the upper 12 bits of a codeword tell it from all others.
        indices = ((values[:, None] ^ errors) >> 11)[found].astype(np.int32)
        bounds = np.concatenate([[0], np.cumsum(found.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(indices))

    return decoded(segment)


def close_pairs(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of different values of the column ``print`` that differ in one or two bits, each pair once.

    ``fingerprints`` holds every value once, and every value has at most 2,080 others within two bits. The values that share
    a key agree in one whole segment and nearly in a second, which leaves some 2^21 possible ones.
    """

    def segment(k: int) -> Column:
        first, length = SEGMENTS[k]
        return F.shiftrightunsigned("print", first).bitwiseAND(F.lit((1 << length) - 1))

    def keys(near: bool) -> DataFrame:
        pairs = [
            F.struct(F.lit(k).alias("pair"), segment(k).alias("exact"), segment((k + 1) % 3).alias("fuzzy"))
            for k in range(3)
        ]
        rows = fingerprints.select("print", F.inline(F.array(*pairs)))
        rows = rows.select("print", "pair", "exact", F.explode(codeword_indices(F.col("fuzzy"), near)).alias("index"))
        return rows.select("print", ((F.col("exact") * 4096 + F.col("index")) * 3 + F.col("pair")).alias("key"))

    a, b = keys(near=True).withColumnRenamed("print", "a"), keys(near=False).withColumnRenamed("print", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, MAX_BITS)
    found = a.join(b, (a["key"] == b["key"]) & close)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _marked(df: DataFrame, row: Column, text: str, row_id: str) -> DataFrame:
    """``row`` with ``fingerprint``, the row's ``id`` and a ``number`` of its own, written once."""
    marks = [
        fingerprint(column(text)).alias("fingerprint"),
        column(row_id).alias("id"),
        F.monotonically_increasing_id().alias("number"),
    ]
    return settled(df.select(row, *marks), "simhash")


def _classes(marked: DataFrame) -> DataFrame:
    """``print``, each fingerprint once, and ``first``: the row with the smallest id in the fingerprint's component."""
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "number")
    prints = marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min(row).alias("first"))
    prints = settled(prints, "fingerprints")
    groups = components(close_pairs(prints.select("print")))
    joined = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    firsts = joined.groupBy("component").agg(F.min("first").alias("first"))
    return joined.select("print", "component").join(firsts, "component").select("print", "first")


def near_duplicates(df: DataFrame, kept: list[str], text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """The columns ``kept`` of ``df`` with each row's ``fingerprint`` (long) and ``component_id``: the smallest id among
    the rows that it is linked to, directly or through others, itself included.

    Rows with the same fingerprint are linked through that value and never paired, so a text with very many copies costs
    one row. Ids may repeat or be null; a group without any id has a null component. Columns among ``kept`` named
    ``fingerprint`` or ``component_id`` are replaced.
    """
    row = whole_row(df.select(*[column(c) for c in kept]), "fingerprint", "component_id")
    marked = _marked(df, row, text, row_id)
    classes = _classes(marked).withColumnRenamed("print", "fingerprint")
    # Very many rows may have one fingerprint.
    return salted_lookup(marked, classes, "fingerprint").select(
        "row.*", "fingerprint", F.col("first.id").alias("component_id")
    )


def one_of_each(df: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``df`` with one row of each group of near-duplicate texts: the one with the smallest id.

    Rows without an id stay only where no other row of their group has one. Texts without words, null ones included, are one
    group. An empty table gives no rows.
    """
    marked = _marked(df, whole_row(df), text, row_id)
    firsts = _classes(marked).select("first.number").distinct()
    return marked.join(firsts, "number", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and the smallest document id of its component."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = near_duplicates(documents, ["doc_id"])
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
