"""Rules on web addresses against a plain reading of the same rules. All addresses are made up."""

import re

from pinwheel.llm.addresses import PATTERNS, SITE_RULES, judged, rule_table

URLS = [
    None,
    "",
    "x",
    "http://",
    "http://A.Example.NET/en/X?y",
    "https://example.net",
    "https://example.net/",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "a://b://c/d",
    "http://x.org?u=/fr/",
    "http://x.org/fr/#f",
    "http://x.org/fr/#f",
    "http://casino",
    "http://my-CASINO.io/a",
    "http://x.io/acasino/",
    "http://x.io/a+b/Cgi-Bin/x",
    "http://ü.de/Straße",
    "http://x.io/en",
    "http://x.io/deep/track/9/pixel",
    "http://a.b/\nen/",
    "http://x.io/english/" + "long/" * 5000,
]
RULES = SITE_RULES + PATTERNS + [
    ("x.io/en", "site", "block"),
    ("X.io", "site", "allow"),
    ("track*pixel", "pattern", "block"),
    ("^track^*^pixel", "pattern", "allow"),
    ("ü.de/Str", "site", "block"),
    ("a+b", "pattern", "block"),
    ("a.b/\nen", "site", "block"),
    ("a.b/\nen", "site", "allow"),
]


def _judge(url, rules):
    host = path = ""
    if "://" in (url or ""):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule, kind, verdict in rules:
        site, slash, start = rule.partition("/")
        parts = {"*": ".*", "^": "(?:^|$|[^A-Za-z0-9])"}
        pattern = "".join(parts.get(c, re.escape(c)) for c in rule)
        if kind == "site":
            fits = (host == site.lower() or host.endswith("." + site.lower())) and path.startswith(slash + start)
        else:
            fits = re.search(pattern, host + path, re.I | re.S | re.A)
        if fits:
            fitting.append((kind != "site", -len(rule), verdict != "block", rule, kind, verdict))
    _, _, _, rule, kind, verdict = min(fitting, default=(0, 0, 0, None, None, "allow"))
    return host, path, verdict, rule, kind


def test_rules_decide_as_written(spark):
    rows = [(u, "kept", i) for i, u in enumerate(URLS)]
    pages = spark.createDataFrame(rows, "url string, `a.b` string, verdict int").repartition(3)
    got = judged(pages, rule_table(spark, RULES)).collect()
    assert len(got) == len(URLS)
    for r in got:
        assert r.page["a.b"] == "kept" and URLS[r.page["verdict"]] == r.page["url"]
        assert (r.host, r.path, r.verdict, r.rule, r.kind) == _judge(r.page["url"], RULES)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([("http://x.org/",)], "url string")
    rules = rule_table(spark, RULES)
    assert judged(pages.limit(0), rules).count() == 0
    assert [r.verdict for r in judged(pages, rules.limit(0)).collect()] == ["allow"]
