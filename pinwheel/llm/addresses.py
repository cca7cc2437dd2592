"""Rules on web addresses: which pages to take and which to leave out.

There may be very many rules, so none is tried on every address. Each rule is indexed by one of the words that an address
must hold to fit it: the word that the fewest of the addresses hold. An address looks up its own words, and only the rules
found there are matched.

Two kinds of rules exist. A ``site`` rule such as ``example.org/en/`` fits a host, all its subdomains, and the paths that
start as it says. A ``pattern`` such as ``^casino^`` fits anywhere in host and path: ``*`` stands for any text, ``^`` for
one character that is no letter a to z or digit, or for either end, and letters fit in either case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.llm.tables import ascii_lower, settled
from pinwheel.sources.tables import read_table

# What the pages of this project's crawl are judged by. A site rule overrides patterns.
SITE_RULES = [
    ("net/", "site", "block"),
    ("example.net/en/", "site", "allow"),
    ("example.com/de/", "site", "block"),
    ("org/fr/", "site", "allow"),
]
# Words of hosts and paths that stand for advertising, gambling, adult content, dubious medicine, spam and log-in pages.
PATTERNS = [
    ("^ads^", "pattern", "block"),
    ("^adserver^", "pattern", "block"),
    ("^adult^", "pattern", "block"),
    ("^bets^", "pattern", "block"),
    ("^betting^", "pattern", "block"),
    ("^casino^", "pattern", "block"),
    ("^cheap-pills^", "pattern", "block"),
    ("^poker^", "pattern", "block"),
    ("^porn^", "pattern", "block"),
    ("^spam^", "pattern", "block"),
    ("^viagra^", "pattern", "block"),
    ("^xxx^", "pattern", "block"),
    ("/cgi-bin/", "pattern", "block"),
    ("/wp-login.", "pattern", "block"),
]

# The index holds this many copies of each rule, so that the addresses with one frequent word meet it in as many tasks.
COPIES = 16


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A list of (rule, kind, verdict) as a table."""
    rows = [
        F.struct(F.lit(rule).alias("rule"), F.lit(kind).alias("kind"), F.lit(verdict).alias("verdict"))
        for rule, kind, verdict in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a web address. The host follows the first ``://`` and has A to Z in lower case; the path goes on to
    the first ``?`` or ``#``. Both are empty for null and without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def compiled_rules(rules: DataFrame) -> DataFrame:
    """Each rule with ``expression``, which finds it in host and path end to end, and ``words``, which all fitting addresses
    hold: runs of letters and digits that the rule bounds on both sides."""
    is_site = F.col("kind") == "site"
    site = F.concat(ascii_lower(F.regexp_extract("rule", r"^[^/]*", 0)), F.regexp_extract("rule", r"^[^/]*(.*)", 1))
    site_expression = F.concat(
        F.lit(r"^(?:[^/]*\.)?"),
        F.regexp_replace(site, r"([^A-Za-z0-9])", r"\\$1"),
        F.when(F.contains("rule", F.lit("/")), "").otherwise("(?:/|$)"),
    )
    pattern = F.regexp_replace("rule", r"([^A-Za-z0-9*^])", r"\\$1")
    pattern = F.regexp_replace(pattern, r"\^", "(?:^|\\$|[^A-Za-z0-9])")
    pattern_expression = F.concat(F.lit("(?is)"), F.replace(pattern, F.lit("*"), F.lit(".*")))
    # A host starts behind a dot or at the start; where a rule just ends, the address may go on with the same word.
    closed = F.when(F.contains("rule", F.lit("/")), F.lit("*")).otherwise("/")
    bounded = F.when(is_site, F.concat(F.lit("."), "rule", closed)).otherwise(F.concat(F.lit("*"), "rule", F.lit("*")))
    return rules.select(
        "rule",
        "kind",
        "verdict",
        F.when(is_site, site_expression).otherwise(pattern_expression).alias("expression"),
        F.regexp_extract_all(
            ascii_lower(bounded), F.lit(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"), F.lit(0)
        ).alias("words"),
    )


def rule_index(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """``compiled_rules`` with the ``word`` of each that the fewest ``addresses`` (column ``words``) hold.

    Words that no address holds come first: such a rule is never tried. Rules without any word get the empty one, which
    all addresses look up.
    """
    compiled = compiled_rules(rules)
    words = compiled.select("rule", "kind", "verdict", "expression", F.explode_outer("words").alias("word"))
    known = words.select("word").filter("word is not null").distinct()
    held = addresses.select(F.explode("words").alias("word")).join(known, "word", "left_semi")
    uses = held.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), F.coalesce("word", F.lit("")).alias("word")))
    return (
        words.join(uses, "word", "left")
        .groupBy("rule", "kind", "verdict", "expression")
        .agg(rarest.alias("rarest"))
        .select("rule", "kind", "verdict", "expression", F.col("rarest.word").alias("word"))
    )


def judged(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Every row of ``pages`` as the struct ``page``, with ``host``, ``path``, ``verdict``, and the ``rule`` and its ``kind``
    that decide.

    ``rules`` has the text columns ``rule``, ``kind`` and ``verdict``. Of all rules that fit, site rules come before patterns, then the longest
    decides, then ``block`` before ``allow``, then the first in order. Where none fits, the page is allowed, and ``rule``
    and ``kind`` are null; this holds for null and empty addresses too, unless a rule has no word and fits them.
    """
    host, path = address_parts(F.col(f"`{url}`"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), host.alias("host"), path.alias("path"))
    words = F.regexp_extract_all(ascii_lower(F.concat("host", "path")), F.lit("[a-z0-9]+"), F.lit(0))
    rows = settled(
        rows.select(
            F.monotonically_increasing_id().alias("row"),
            "page",
            "host",
            "path",
            F.array_distinct(F.concat(F.array(F.lit("")), words)).alias("words"),
        ),
        "addresses",
    )
    index = settled(rule_index(rules, rows), "rule-index").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1)))
    )
    looked_up = rows.select(
        "row",
        F.concat("host", "path").alias("address"),
        F.explode("words").alias("word"),
        (F.col("row") % COPIES).cast("int").alias("copy"),
    )
    fitting = looked_up.join(index, ["word", "copy"]).filter(F.rlike("address", F.col("expression")))
    order = F.struct(
        (F.col("kind") != "site").alias("other"),
        (-F.length("rule")).alias("length"),
        (F.col("verdict") != "block").alias("mild"),
        "rule",
        "kind",
        "verdict",
    )
    winners = fitting.groupBy("row").agg(F.min(order).alias("winner"))
    return rows.join(winners, "row", "left").select(
        "page",
        "host",
        "path",
        F.coalesce("winner.verdict", F.lit("allow")).alias("verdict"),
        F.col("winner.rule").alias("rule"),
        F.col("winner.kind").alias("kind"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the site rule that decides on it, if any, and whether to take the page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    found = judged(pages, rule_table(spark, SITE_RULES + PATTERNS))
    return found.select(
        "page.page_id",
        "host",
        "path",
        F.when(F.col("kind") == "site", F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("kind") == "pattern", F.col("rule")).alias("pattern"),
    )
