"""Pack pieces of token sequences into as few training sequences of a fixed length as possible.

Only the histogram of the pieces' lengths matters for how well they fit, and it has no more entries than a sequence has
tokens. The configuration linear program over it (how many sequences to fill with which combination of lengths) is solved
by multiplicative weights on the driver: every length has a price, a knapsack dynamic program finds the most valuable
combinations at these prices, and lengths that lag behind get dearer. The solution is rounded down, and what is left is
packed largest first, always with the largest length that still fits. Spark then gives every piece its place in the plan.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinwheel.llm.tables import column, settled, whole_row
from pinwheel.llm.tokenizing import crc32_of, text_encoder
from pinwheel.sources.tables import read_table

SEQUENCE_TOKENS = 2048

# The linear program: how strongly prices follow what is lagging, how much of its rarest length a combination takes at a
# time, combinations read from one dynamic program, and the most programs run.
PRICE_RATE = 0.05
STEP = 0.25
SEEDS = 64
PRICINGS = 400

Plan = list[tuple[tuple[tuple[int, int], ...], int]]


def _knapsack(price: np.ndarray, capacity: int) -> np.ndarray:
    """For every room from 0 to ``capacity`` tokens, a length of the most valuable filling (0: leave the room empty)."""
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    lengths = np.flatnonzero(price)
    for room in range(1, capacity + 1):
        fitting = lengths[: np.searchsorted(lengths, room, side="right")]
        if len(fitting):
            values = price[fitting] + best[room - fitting]
            at = int(np.argmax(values))
            best[room], pick[room] = values[at], fitting[at]
    return pick


def _fractions(demand: np.ndarray, capacity: int) -> dict[tuple[tuple[int, int], ...], float]:
    """A near-optimal fractional solution: combinations of (length, times) and how many sequences get each."""
    lengths = np.flatnonzero(demand)
    covered = np.zeros(capacity + 1)
    chosen: dict[tuple[tuple[int, int], ...], float] = {}
    for _ in range(PRICINGS):
        lagging = lengths[covered[lengths] < 1]
        if not len(lagging):
            break
        # A token is worth the same in every length at first: the value of a full sequence can't be beaten.
        price = np.zeros(capacity + 1)
        price[lagging] = lagging * np.exp(-PRICE_RATE * (covered[lagging] - covered[lagging].mean()))
        pick = _knapsack(price, capacity)
        for seed in lagging[np.argsort(covered[lagging] - lagging / capacity, kind="stable")][:SEEDS]:
            filling, room = Counter([int(seed)]), capacity - int(seed)
            while pick[room]:
                filling[int(pick[room])] += 1
                room -= int(pick[room])
            step = STEP * min(demand[length] / times for length, times in filling.items())
            for length, times in filling.items():
                covered[length] += step * times / demand[length]
            key = tuple(sorted(filling.items(), reverse=True))
            chosen[key] = chosen.get(key, 0.0) + step
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int) -> Plan:
    """Combinations of (length, times) and the number of sequences that are filled with each, for all pieces.

    The size of the plan depends on ``capacity``, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan: Plan = []

    def use(filling: tuple[tuple[int, int], ...], most: int) -> None:
        count = min([most, *(int(left[length]) // times for length, times in filling)])
        if count:
            plan.append((filling, count))
            for length, times in filling:
                left[length] -= count * times

    use(((capacity, 1),), int(left[capacity]))
    chosen = _fractions(left, capacity)
    # The fullest sequences first.
    for filling in sorted(chosen, key=lambda f: (-sum(length * times for length, times in f), -chosen[f], f)):
        use(filling, int(chosen[filling]))
    while left.any():
        rest, room, filling = left.copy(), capacity, Counter()
        while len(fitting := np.flatnonzero(rest[: room + 1])):
            length = int(fitting[-1])
            times = min(room // length, int(rest[length]))
            filling[length] += times
            rest[length] -= times
            room -= length * times
        use(tuple(sorted(filling.items(), reverse=True)), int(left.sum()))
    return plan


def _lookup(plan: Plan) -> dict[str, np.ndarray]:
    """The plan by length: from which rank among the pieces of a length on which sequences take them, and where."""
    rows, ranks, sequence = [], Counter(), 0
    for filling, count in plan:
        offset = 0
        for length, times in filling:
            rows.append((length, ranks[length], times, sequence, offset))
            ranks[length] += count * times
            offset += length * times
        sequence += count
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "times", "sequence", "offset"), table.T))


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset``, the place of the piece in its sequence.

    The pieces of a sequence follow one another without gaps, from 0. Lengths are from 1 to ``capacity``; others raise an
    error. Same-named columns of ``pieces`` are replaced. An empty table gives an empty result.

    Pieces of one length are numbered by their order within a partition and the counts of the partitions before, so a
    length that very many pieces share isn't gathered in one task.
    """
    rows = pieces.select(
        whole_row(pieces, "sequence_id", "offset"),
        column(length).cast("bigint").alias("length"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("number"),
    )
    rows = settled(rows, "pieces")
    counts = settled(rows.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "lengths")
    wrong = counts.filter(F.col("length").isNull() | ~F.col("length").between(1, capacity)).first()
    if wrong:
        raise ValueError(f"a piece has {wrong['length']} tokens; a sequence holds 1 to {capacity}")
    # At most one row for each length.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = _lookup(packing_plan(histogram, capacity))

    @F.arrow_udf("struct<sequence_id bigint, offset bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        # Ranks stay below 2^50, lengths below 2^13.
        at = np.searchsorted((table["length"] << 50) + table["rank"], (size << 50) + rank, side="right") - 1
        turn, copy = np.divmod(rank - table["rank"][at], table["times"][at])
        places = [pa.array(table["sequence"][at] + turn), pa.array(table["offset"][at] + copy * size)]
        return pa.StructArray.from_arrays(places, ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("length", "part").orderBy("number")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "part"])
    placed = ranked.withColumn("place", place(F.col("length"), F.col("start") + F.col("rank")))
    return placed.select("row.*", "place.*")


def token_pieces(df: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The texts of ``df`` (``doc_id``, ``text``) as token ids with ``end_id`` after each, cut every ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids_crc32``, the unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers. A null text is one piece of
    one id.
    """

    def pieces(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        counts = -(-np.diff(bounds) // capacity)
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        piece = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
        start = piece * capacity
        length = np.minimum(np.repeat(np.diff(bounds), counts) - start, capacity)
        first = np.repeat(bounds[:-1], counts) + start
        digests = [crc32_of(ids[a : a + n]) for a, n in zip(first, length)]
        columns = [pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(digests, pa.int64())]
        rows = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    @F.arrow_udf("array<struct<piece int, start bigint, length bigint, ids_crc32 bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        slices = [pieces(ids, bounds) for ids, bounds in text_encoder(tokenizer).encode(texts)]
        return pa.concat_arrays(slices or [pieces(np.zeros(0, np.uint32), np.zeros(1, np.int64))])

    return df.select("doc_id", F.inline(cut(F.col("text"))))


def packed_texts(df: DataFrame) -> DataFrame:
    """Tokenize the texts of ``df`` (``doc_id``, ``text``) and pack them into sequences of ``SEQUENCE_TOKENS``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(df, tokenizer, 0))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return packed_texts(read_table(spark, data_dir, "documents"))
