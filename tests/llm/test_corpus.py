"""Operators that look at all rows together: shards, near duplicates, token files and packing."""

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pinwheel.llm import packing, simhash, token_files
from pinwheel.llm.graphs import components
from pinwheel.llm.shards import balanced_shards
from pinwheel.llm.tokenizing import text_encoder


def test_shards(spark, odd, empty):
    rng = random.Random(1)
    sizes = [rng.randint(1, 100) for _ in range(500)]
    df = spark.createDataFrame([(i if i > 200 else 7, s) for i, s in enumerate(sizes)], "id long, bytes long")
    rows = sorted(balanced_shards(df, ["id"], F.col("bytes"), 8).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.id for r in rows] == sorted(r.id for r in rows) and len(rows) == 500
    for shard in range(8):
        mine = [r for r in rows if r.shard == shard]
        assert [r.slot for r in mine] == list(range(len(mine)))
        assert abs(sum(r.bytes for r in mine) - sum(sizes) / 8) <= 100
    placed = balanced_shards(odd, ["doc_id"], F.octet_length("text"), 3)
    assert placed.columns == ["doc_id", "text", "n_words", "shard", "slot"] and placed.count() == odd.count()
    assert balanced_shards(empty, ["doc_id"], F.lit(1), 3).count() == 0


def _smallest_reachable(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return {x: root(x) for x in parent}


def test_components(spark):
    rng = random.Random(2)
    chain = [(i + 1, i) for i in range(1000, 1060)]
    links = chain + [(rng.randrange(150), 200 + rng.randrange(150)) for _ in range(150)] + [(5, 5), (3, 2), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _smallest_reachable([x for x in links if x[0] != x[1]])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_all_close_fingerprints_are_found(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for base in list(prints):
        prints |= {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)}
    prints |= {0, 1, 3, 7, 2**64 - 1}
    signed = [p - (p >> 63 << 64) for p in prints]
    got = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long")).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert got == want


def test_near_duplicates(odd, empty):
    rows = simhash.near_duplicates(odd, ["doc_id", "text"]).collect()
    assert len(rows) == odd.count()
    assert {r.component_id for r in rows if r.text in (None, "", " \t\n")} == {3}
    assert {r.component_id for r in rows if (r.text or "").startswith("The quick")} == {1}
    clashing = odd.withColumn("fingerprint", F.lit("mine")).withColumn("_id", F.lit(None).cast("int"))
    kept = simhash.one_of_each(clashing)
    assert kept.columns == clashing.columns
    assert kept.count() == len({r.component_id for r in rows})
    assert simhash.near_duplicates(empty, ["doc_id"]).count() == 0 and simhash.one_of_each(empty).count() == 0


@pytest.fixture(scope="module")
def encoder(tokenizers_dir):
    return text_encoder(os.path.join(tokenizers_dir, "word_bpe_49k.json"))


def _ids(encoder, text, end):
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_encoder_equals_the_library(encoder):
    rng = random.Random(4)
    texts = ["".join(rng.choice("aAeÉ é́'<|>1٣ \n\t ΣİßÅ.,$\x1c\x85") for _ in range(40)) for _ in range(500)]
    texts += ["", None, "<|endoftext|> <|ENDOFTEXT|>.", "it's IT'S, ok.", "日本語 🙂", "y" * 3000]
    done = [ids[a:b].tolist() for ids, bounds in encoder.encode(pa.array(texts)) for a, b in zip(bounds, bounds[1:])]
    assert done == [_ids(encoder, t, 0)[:-1] for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(odd, empty, tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    folder = tempfile.mkdtemp(prefix="pinwheel-tokens-")
    files = token_files.write_token_files(odd, path, 2, folder)
    got = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in odd.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    want = [_ids(text_encoder(path), r.text, 2) for r in odd.collect()]
    digests = sorted((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for ids in want)
    assert sorted((r.n_tokens, r.ids_crc32) for r in got) == digests
    assert token_files.read_token_files(token_files.write_token_files(empty, path, 2, folder), folder).count() == 0


def test_packing(odd, empty, encoder, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    pieces = packing.token_pieces(odd, path, 0, 64)
    rows = packing.pack(pieces, capacity=64).collect()
    want = []
    for r in odd.collect():
        ids = _ids(encoder, r.text, 0)
        want += [(r.doc_id or -1, k // 64, k, zlib.crc32(np.array(ids[k : k + 64], "<u4").tobytes())) for k in range(0, len(ids), 64)]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.ids_crc32) for r in rows) == sorted(want)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert packing.pack(packing.token_pieces(empty, path, 0, 64), capacity=64).count() == 0


def test_packing_plan_is_near_the_bound():
    rng = np.random.default_rng(5)
    lengths, counts = np.unique(np.minimum(rng.lognormal(5, 1, 20000).astype(int) + 1, 512), return_counts=True)
    plan = packing.packing_plan(dict(zip(lengths.tolist(), counts.tolist())), 512)
    used = sum(count for _, count in plan)
    assert used <= 1.005 * -(-int((lengths * counts).sum()) // 512)
    placed = np.zeros(513, dtype=int)
    for filling, count in plan:
        assert sum(length * times for length, times in filling) <= 512
        for length, times in filling:
            placed[length] += times * count
    assert placed[lengths].tolist() == counts.tolist()
