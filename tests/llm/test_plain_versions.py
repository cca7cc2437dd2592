"""Operators against plain versions of the same rules, on random small rows made up for the test."""

import random
import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from pinwheel.llm.chats import fold_events
from pinwheel.llm.decontaminate import find_test_passages, item_windows
from pinwheel.llm.shards import balanced_shards
from pinwheel.llm.simhash import fingerprint


def _fold(events):
    """Final messages of one conversation, taking its events one after another."""
    live, withdrawn = {}, set()
    for _, kind, place, role, text in sorted(events):
        if kind == "message":
            if place in withdrawn:
                live.pop(place, None)
            withdrawn.discard(place)
        if place not in withdrawn:
            old_role, old_text = live.get(place, ("", ""))
            live[place] = (role or old_role, old_text + text if kind == "delta" else text)
        if kind == "regenerate":
            withdrawn |= {p for p in range(10) if p > place}
            live = {p: m for p, m in live.items() if p <= place}
    return live


def test_folded_messages(spark):
    rng = random.Random(11)
    rows = [
        (chat, seq, rng.choice(["message", "delta", "delta", "edit", "regenerate"]), rng.randrange(5), rng.choice(["user", "bot", None]), f"{seq} ")
        for chat in range(300)
        for seq in range(rng.randrange(14))
    ]
    # A third message replaces one that was withdrawn when the second was written anew.
    rows += [(999, i, kind, place, "user", f"m{i}") for i, (kind, place) in enumerate(
        [("message", 1), ("message", 2), ("message", 3), ("regenerate", 2), ("message", 3)])]
    events = spark.createDataFrame(rows, "conversation int, seq int, kind string, message int, role string, text string")
    got = defaultdict(dict)
    for r in fold_events(events).collect():
        got[r.conversation][r.message] = (r.role, r.text)
    chats = defaultdict(list)
    for chat, *event in rows:
        chats[chat].append((event[0], event[1], event[2], event[3], event[4]))
    assert dict(got) == {c: m for c, events in chats.items() if (m := _fold(events))}
    assert got[999][3] == ("user", "m4")


def test_shards_follow_the_middles(spark):
    rng = random.Random(12)
    sizes = [rng.choice([0, 1, 5, 90, 4000]) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(sizes)), "id int, bytes int").repartition(5)
    want, before, total = {}, 0, sum(sizes)
    for i, size in enumerate(sizes):
        want[i] = min((2 * before + size) * 7 // (2 * total), 6)
        before += size
    rows = balanced_shards(df, ["id"], F.col("bytes"), 7).collect()
    assert {r.id: r.shard for r in rows} == want
    assert all(r.slot == sum(want[j] == r.shard for j in range(r.id)) for r in rows)


def test_passages_of_random_texts(spark):
    rng = random.Random(13)

    def text(n):
        return "".join(rng.choice(["a", "B", "é", "c1"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    documents = [(i, text(rng.randrange(120))) for i in range(150)] + [(150, None)]
    items = [(f"i{i}", text(rng.choice([0, 2, 3, 4, 12, 14]))) for i in range(12)]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(t):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = item_windows(spark.createDataFrame(items, "id string, text string"), "id", "text")
    found = find_test_passages(spark.createDataFrame(documents, "doc_id int, text string"), windows)
    for r in found.collect():
        own, hit, ids = words(r.text), set(), set()
        for name, item in items:
            sought = words(item)
            size = min(10, len(sought))
            for start in range(len(sought) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == sought[start : start + size]:
                        hit |= set(range(at, at + size))
                        ids.add(name)
        assert (r.n_words, r.n_hit, list(r["items"])) == (len(own), len(hit), sorted(ids))


def test_fingerprint_bits(spark):
    rng = random.Random(14)
    texts = [" ".join(rng.choice(["A", "b", "É", "日本"]) for _ in range(rng.randrange(9))) for _ in range(60)] + [None]

    def bits(t):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in df.select("text", fingerprint(F.col("text")).alias("print")).collect():
        assert r.print % (1 << 64) == bits(r.text)
