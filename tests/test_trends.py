"""Daily reach, the live board and the recovery of lost requests against plain loops, on posts made up for the test."""

import datetime
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pinwheel.plans import ingest, trends
from pinwheel.schema import RAW_FIELDS, TOPIC_ENVELOPE
from pinwheel.sources.tables import KeyedTable, new_table

BATCH = "unique_id string, offset long, hour timestamp, category string, content string"
START = datetime.datetime(2026, 2, 1, 20, tzinfo=datetime.timezone.utc)


def _post(uid, **changed):
    return dict.fromkeys(RAW_FIELDS, "x") | {"unique_id": uid, "index": 1, "downloaded": 1} | changed


def _envelope(spark, records):
    rows = [(None, json.dumps(post).encode(), "pin-posts", 0, offset, time, 0, None) for offset, time, post in records]
    return spark.createDataFrame([(*r[:1], bytearray(r[1]), *r[2:]) for r in rows], TOPIC_ENVELOPE)


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    found = []
    for offset in range(0, 240, 2):
        # Some records are days late, and one day has none.
        hours = offset // 3 - rng.choice([0, 0, 0, 30])
        time = START + datetime.timedelta(hours=hours + (48 if offset > 120 else 0))
        category = rng.choice(["Art ", "art", "food", None])
        found.append((offset, time, _post(rng.choice("abcdef"), category=category, follower_count=rng.choice(["1k", "-2", "?"]))))
    return found


def _label(category):
    return category and category.strip().lower()


def test_daily_reach(spark, records):
    days = [time.date() for _, time, _ in records]
    want = {}
    for n in range((max(days) - min(days)).days + 1):
        day, state, totals = min(days) + datetime.timedelta(n), {}, defaultdict(lambda: [0, 0])
        for _, time, post in records:
            if time.date() <= day:
                state[post["unique_id"]] = post
        for post in state.values():
            totals[_label(post["category"])][0] += 1
            totals[_label(post["category"])][1] += {"1k": 1000, "-2": -2, "?": 0}[post["follower_count"]]
        want |= {(day, category): tuple(t) for category, t in totals.items()}
    rows = trends.category_reach(_envelope(spark, records + records[:5])).collect()
    assert {(r.day, r.category): (r.posts, r.followers) for r in rows} == want and len(rows) == len(want)
    assert trends.category_reach(_envelope(spark, [])).count() == 0


def test_board_is_the_same_in_any_batches(spark, records):
    want, last = Counter(), {}
    for _, time, post in records:
        uid = post["unique_id"]
        kind = "new_posts" if uid not in last else "repeats" if last[uid] == post else "changed"
        last[uid] = post
        want[time.replace(minute=0), _label(post["category"]), kind] += 1

    seen = new_table(spark, "seen", trends.SEEN_POSTS, ["unique_id"])
    board = new_table(spark, "board", trends.BOARD, ["batch", "place"], F.col("batch").cast("string"))
    write = trends.count_activity(seen, board)
    rows = [
        (p["unique_id"], offset, time.replace(minute=0), _label(p["category"]), json.dumps(p)) for offset, time, p in records
    ]
    # The second batch runs twice, the third brings copies of earlier and of its own records, and the last nothing else.
    batches = [(0, rows[:50]), (1, rows[50:90]), (1, rows[50:90]), (2, rows[40:] + rows[:3] + rows[-9:]), (3, rows[:3])]
    for number, part in batches:
        write(spark.createDataFrame(part, BATCH), number)
    got = Counter()
    for r in board.read().select(F.unix_timestamp("hour").alias("s"), "*").collect():
        for kind in ("new_posts", "changed", "repeats"):
            got[datetime.datetime.fromtimestamp(r.s, datetime.timezone.utc), r.category, kind] += r[kind]
    assert +got == want


def test_board_compares_each_batch_once(spark, monkeypatch):
    seen = new_table(spark, "seen", trends.SEEN_POSTS, ["unique_id"])
    board = new_table(spark, "board", trends.BOARD, ["batch", "place"], F.col("batch").cast("string"))
    looked_up, stored = [], KeyedTable._stored
    monkeypatch.setattr(KeyedTable, "_stored", lambda table: looked_up.append(table.name) or stored(table))
    trends.count_activity(seen, board)(spark.createDataFrame([("a", 1, START, "art", "x")], BATCH), 0)
    # Each look refreshes the table. A second one would drop the compared records, which are then computed again.
    assert looked_up.count(seen.name) == 1
    assert [r.unique_id for r in seen.read().collect()] == ["a"]


def test_lost_requests(spark):
    def at(minutes):
        return START + datetime.timedelta(minutes=minutes)

    bodies = [
        (1, at(0), _post("sent")),
        (2, at(1), _post("sent")),
        (3, at(2), _post("lost")),
        (4, at(3), _post("old", title="first")),
        (5, at(4), _post("old", title="second")),
        (6, at(5), _post("overtaken", index=1 << 40)),
        (7, at(6), {"unique_id": "refused"}),
    ]
    requests = spark.createDataFrame(
        [(n, t, json.dumps(b)) for n, t, b in bodies], "request_id long, received_at timestamp, body string"
    )
    topic = [(0, at(0), _post("sent")), (1, at(9), _post("overtaken", index=2))]
    lost = {r.request_id: r.superseded for r in ingest.lost_requests(requests, _envelope(spark, topic)).collect()}
    assert lost == {3: False, 4: True, 5: False, 6: True}
    # With the recovered messages on the topic, nothing is left to publish.
    topic += [(2, at(20), _post("lost")), (3, at(20), _post("old", title="second"))]
    assert all(r.superseded for r in ingest.lost_requests(requests, _envelope(spark, topic)).collect())
