"""The tree of conversation openings against one built in plain Python. All chat turns are made up."""

import hashlib
import random
from collections import defaultdict

from pinwheel.llm.prefix_tree import opening_report

SCHEMA = "conversation long, place int, role string, text string"


def _tree(chats):
    members, children = defaultdict(list), defaultdict(set)
    for number, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[k] for k in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[k] for k in below)

    def row(node):
        ends = ",".join(str(n) for n in sorted(members[node]) if chats[n] == node)
        parent = min(members[node[:-1]]) if node else None
        return (
            min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        )

    return {row(node) for node in members}


def test_tree_equals_plain_one(spark):
    rng = random.Random(5)
    chats = {}
    for number in range(300):
        base = chats[rng.randrange(number)] if number and rng.random() < 0.7 else ()
        base = base[: rng.randint(0, len(base))]
        more = [(rng.choice(["user", "assistant"]), rng.choice(["hi", "", "go on", "ü🙂"])) for _ in range(rng.randint(0, 6))]
        chats[number] = base + tuple(more)
    chats[300] = chats[301] = tuple(("user", str(i)) for i in range(150))
    rows = [(n, i, role, text or None) for n, turns in chats.items() for i, (role, text) in enumerate(turns)]
    # Repeated rows without a place say again that a conversation exists; one has no number at all.
    rows += [(n, None, None, None) for n in chats] * 2 + [(None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = opening_report(turns).collect()
    assert {tuple(r) for r in found} == _tree(chats)
    assert len(found) == len(_tree(chats))


def test_no_conversations(spark):
    assert opening_report(spark.createDataFrame([], SCHEMA)).count() == 0
