"""Measures, counts and marks of single texts, against plain Python."""

import math
import os
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pinwheel.llm import decontaminate, licenses, quality, rules
from pinwheel.llm.license_texts import ISC, KNOWN, MIT, whole_licenses
from pinwheel.llm.token_counts import UnigramCounter, token_counts


def test_rule_measures(odd, empty):
    for r in rules.rule_ledger(odd.withColumnRenamed("text", "n_symbols").withColumn("text", F.col("n_symbols"))).collect():
        t = r.text or ""
        words = re.findall(r"[^ \t\n\x0b\f\r]+", t)
        lines = [x for x in t.split("\n") if x.strip(" \t\x0b\f\r")]
        windows = list(zip(words, words[1:], words[2:]))
        common = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {k for i, w in enumerate(windows) if w in common for k in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_lines) == (len(words), sum(map(len, words)), len(lines))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t))
        assert bool(r.failed_rules & rules.bits(("few_words",))) == (len(words) < 50)
        assert r.Shard == "mine"
    assert rules.rule_ledger(empty).count() == 0


def test_ablation(spark):
    one, two = rules.bits(("few_words",)), rules.bits(("symbols",))
    ledger = spark.createDataFrame([(0,), (one,), (one,), (one | two,), (two,)], "failed_rules long")
    got = {r.rule: (r.fail, r.fail_only_this) for r in rules.ablation(ledger).collect()}
    assert got["few_words"] == (3, 2) and got["symbols"] == (2, 1) and got["short_words"] == (0, 0)
    assert ledger.filter(rules.passes("1")).count() == 2


def test_test_passages(spark, odd, empty, monkeypatch):
    items = spark.createDataFrame(
        [("q1", "quick brown fox jumps over THE lazy dog near the old"), ("q2", "Wörter"), (None, "same line"), ("q3", ""), ("q4", None)],
        "item string, text string",
    )
    windows = decontaminate.item_windows(items, "item", "text")
    for size in (decontaminate.WINDOWS_PER_PASS, 2):
        monkeypatch.setattr(decontaminate, "WINDOWS_PER_PASS", size)
        rows = decontaminate.find_test_passages(odd, windows).collect()
        got = {(r.doc_id, (r.text or "")[:3]): r for r in rows}
        fox = got[(1, "The")]
        assert (fox.n_words, fox.n_hit, fox.items) == (14, 11, ["q1"])
        assert [fox.text[p.start : p.end] for p in fox.passages] == ["quick brown fox jumps over the lazy dog near the old"]
        german = got[(None, "Grö")]
        assert [german.text[p.start : p.end] for p in german.passages] == ["Wörter"] and german["items"] == ["q2"]
        assert (got[(6, "a b")].n_hit, got[(6, "a b")]["items"]) == (4, [])
        assert (got[(3, "")].n_words, got[(3, "")].n_hit) == (0, 0)
        assert len(rows) == odd.count()
    assert decontaminate.find_test_passages(empty, windows).count() == 0
    assert decontaminate.find_test_passages(odd, windows.limit(0)).filter("n_hit > 0").count() == 0


def test_licenses(spark, odd):
    digests = licenses.license_digests(spark.createDataFrame(KNOWN, "license string, text string"))
    text = "Copyright (c) 2020 Somebody\n" + ISC.upper().replace("LICENSE", "LICENCE").replace(",", " ")
    rows = [(1, text), (2, "Prose.\n  released under the MIT licence\nMore."), (3, None), (4, ISC + "and more")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), digests).collect()
    assert sorted((r.doc_id, r.license, r.whole) for r in got) == [(1, "ISC", True), (2, "MIT", False)]
    assert licenses.find_licenses(odd, digests).count() == 0


def test_whole_licenses_at_any_line_width(spark):
    digests = licenses.license_digests(spark.createDataFrame(KNOWN, "license string, text string"))
    rows = []
    for name, text in (("MIT", MIT), ("ISC", ISC)):
        heading, *paragraphs = text.strip().split("\n\n")
        for width in range(20, 121):
            # The holder is made up.
            body = [heading, "Copyright (c) 2020 Somebody", *(textwrap.fill(" ".join(p.split()), width) for p in paragraphs)]
            rows.append((f"{name} {width}", "\n\n".join(body)))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string"), digests).filter("whole")
    assert {(r.doc_id, r.license) for r in found.collect()} == {(i, i.split()[0]) for i, _ in rows}


def test_common_licenses_and_notices(spark):
    digests = licenses.license_digests(spark.createDataFrame(KNOWN, "license string, text string"))
    texts = dict(whole_licenses())
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"} <= set(texts)
    # Holders are made up.
    rows = [(k, True, "Copyright 2020 Somebody\n\n" + t) for k, t in texts.items()]
    rows += [(k, True, "(c) Somebody\n\n" + t.split("\n\n", 1)[1]) for k, t in texts.items()]
    rows += [("Apache-2.0", True, texts["Apache-2.0"].split("   END OF TERMS")[0])]
    moved = texts["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330")
    rows += [("GPL-2.0-only", True, moved.replace("02110-1301", "02111-1307"))]
    rows += [("BSD-3-Clause", True, texts["BSD-3-Clause"].replace("the copyright holder nor", "Somebody Inc. nor"))]
    notices = ["GNU General Public License, version 2", "GNU Lesser General Public License v2.1", "Mozilla Public License 2.0"]
    for k, notice in zip(("GPL-2.0-only", "LGPL-2.1-only", "MPL-2.0"), notices):
        rows.append((k, False, f"Prose.\nThis software is released under the {notice}."))
    df = spark.createDataFrame([(n, t) for n, (_, _, t) in enumerate(rows)], "doc_id int, text string")
    found = {(r.doc_id, r.license, r.whole) for r in licenses.find_licenses(df, digests).collect()}
    assert {(n, k, whole) for n, (k, whole, _) in enumerate(rows)} <= found
    assert {(n, k) for n, k, whole in found if whole} == {(n, k) for n, (k, whole, _) in enumerate(rows) if whole}


def _tokens(word, pieces, byte):
    """Tokens of the best split, trying every split point from the left."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[a][0] + pieces[word[a:end]], best[a][1] - 1) for a in range(end) if word[a:end] in pieces]
        if word[end - 1] not in pieces:
            n = len(word[end - 1].encode())
            options.append((best[end - 1][0] + n * byte, best[end - 1][1] - n))
        best.append(max(options))
    return -best[-1][1]


def test_token_counts(odd, empty, tokenizers_dir):
    rng = np.random.default_rng(3)
    pieces = {c: -3.0 for c in "▁ab"} | {"▁a": -3.5, "ab": -4.0, "bab": -4.2, "▁bab": -6.0, "aba": -5.0}
    words = ["".join(rng.choice(list("abé"), n)) for n in rng.integers(1, 12, 300)]
    counter = UnigramCounter(pieces, -7.0)
    n_words, n_tokens = counter.count(pa.array([*words, " ".join(words), None, " a  b "]))
    want = [_tokens("▁" + w, pieces, -7.0) for w in words]
    assert n_tokens.tolist() == [*want, sum(want), 0, _tokens("▁a", pieces, -7.0) + _tokens("▁b", pieces, -7.0)]
    assert n_words.tolist() == [1] * 300 + [300, 0, 2] and not math.isnan(sum(want))

    counts = token_counts(F.col("text"), os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    rows = odd.select("text", counts.alias("c")).collect()
    assert all(r.c.n_words == len((r.text or "").split()) and r.c.n_tokens >= r.c.n_words for r in rows)
    assert empty.select(counts).count() == 0


def test_quality_model(spark, odd, empty, tables):
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit_quality_model(documents, labels)
    scored = documents.select("doc_id", quality.quality_score(F.col("text"), model).alias("score"))
    rows = scored.join(labels, "doc_id").filter(quality.held_out(F.col("doc_id")) & F.col("quality").isNotNull()).collect()
    right = [(r.score >= quality.GOOD_SCORE) == bool(r.quality) for r in rows]
    assert len(right) > 50 and np.mean(right) > 0.95

    scores = odd.select(quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    unlabelled = quality.fit_quality_model(odd, labels.limit(0))
    assert quality.good_texts(empty, labels).count() == 0 and unlabelled.score(np.zeros((1, 15)))[0] == 0.5
