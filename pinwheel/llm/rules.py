"""Quality rules: measure every text once, keep the verdict of every rule as one bit, and apply policies to the bits.

A ledger row holds a text's measurements and ``failed_rules``, a bitmask with one bit per rule. A policy is a set of
rules with a version. Whether a text passes a policy, what another version would keep, and what each rule alone costs
are then bit operations on the ledger; no text is read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.llm.tables import column, whole_row
from pinwheel.sources.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# The rules in the order of their bits; each is true where a text fails. New rules go to the end.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 30 * F.col("n_words"),
    "duplicate_lines": lambda: 100 * F.col("n_dup_lines") > 60 * F.col("n_lines"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
}

# Policy versions and their rules. A version is never changed, so that a stored verdict keeps its meaning.
POLICIES: dict[str, tuple[str, ...]] = {
    "1": ("few_words", "repeated_windows"),
    "2": ("few_words", "repeated_windows", "symbols", "duplicate_lines", "short_words", "long_words"),
}
CURRENT_POLICY = "2"


def bits(rules: tuple[str, ...]) -> int:
    """The bitmask of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that stands in the text twice or more."""

    def covered(places: Column) -> Column:
        # Neighbouring windows overlap: each adds the words up to the next window, and three at most.
        reach = F.transform(
            places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))).cast("bigint")
        )
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        def place(window: Column, i: Column) -> Column:
            alike = (F.get(ordered, i - 1)["hash"] == window["hash"]) | (
                F.get(ordered, i + 1)["hash"] == window["hash"]
            )
            return F.when(alike, window["place"])

        return _bound(F.array_sort(F.array_compact(F.transform(ordered, place))), covered)

    def counted(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(
            _bound(ordered, repeated)
        )

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _bound(F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0))), counted)


def _measured(text: Column) -> Column:
    """A struct of ``MEASURES``. Words are parted by ASCII white space, lines by line breaks."""
    white = " \t\n\x0b\f\r"
    words = F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(white)) != "")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).cast("bigint").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        )

    return F.struct(
        _bound(words, of_words).alias("words"),
        _bound(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
    )


def rule_ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the measurements of every whole text and ``failed_rules``, the bits of the rules that it fails.

    A null text counts as empty. Repeated words are found by 64-bit hashes of the windows. Columns of ``df`` that
    have the name of a measurement or ``failed_rules`` are replaced.
    """
    whole = df.select(
        whole_row(df, *MEASURES, "failed_rules"), F.coalesce(column(text).cast("string"), F.lit("")).alias("text")
    )
    measured = whole.withColumn("m", _bound(F.col("text"), _measured))
    parts = {"n_words": "words", "word_chars": "words", "n_repeat_words": "words", "n_lines": "lines", "n_dup_lines": "lines"}
    flat = measured.select(
        "row", *[F.col(f"m.{parts[m]}.{m}" if m in parts else f"m.{m}").alias(m) for m in MEASURES]
    )
    failed = F.lit(0).cast("bigint")
    for bit, fails in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(fails(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint"))
    return flat.select("row.*", *MEASURES, failed.alias("failed_rules"))


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy does: texts that fail it, and texts that only it rejects (kept if it were dropped).

    One pass groups the ledger by bitmask, of which there are at most two to the power of the number of rules. Every rule has
    a row; over an empty ledger its counts are 0.
    """
    mask = bits(POLICIES[policy])
    groups = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("mask")).agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = []
    for rule in POLICIES[policy]:
        bit = bits((rule,))
        counts.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.coalesce(F.sum(F.when(F.col("mask").bitwiseAND(F.lit(bit)) != 0, F.col("n"))), F.lit(0)).alias("fail"),
                F.coalesce(F.sum(F.when(F.col("mask") == bit, F.col("n"))), F.lit(0)).alias("fail_only_this"),
            )
        )
    return groups.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of every document, with the verdicts of the base policy and of the current one."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        *MEASURES,
        (~passes("1")).alias("base_failed"),
        passes().alias("kept"),
        "failed_rules",
        F.lit(CURRENT_POLICY).alias("policy"),
    )
