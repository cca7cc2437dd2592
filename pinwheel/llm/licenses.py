"""Find licences by the digest of their canonical text.

Two copies of a licence may differ in letter case, punctuation, line breaks, copyright lines and British or American
spelling. ``canonical_lines`` takes these differences away, so that equal licences have equal digests and a hash join with
the known digests finds them. It is done for whole texts and for each of their lines, where licence notices stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.llm.license_texts import KNOWN
from pinwheel.sources.tables import read_table

# Spellings that mean the same in a licence, as (pattern, replacement) on canonical words.
SPELLINGS = [
    (r"\blicence", "license"),
    (r"\b(\w{3,})is(e|ed|es|ing|ation)\b", "$1iz$2"),
    (r"\b(fav|hon|behavi|col)our", "$1or"),
    (r"\bnon infring", "noninfring"),
    (r"\bsub licen", "sublicen"),
]

# A copyright line names a year or a holder. Where one of these words follows instead, the line is part of a sentence, such
# as "copyright holders be liable", or an item "(c)" of a list.
SENTENCE = (
    r"(?:notice|holder|owner|statement|law|interest|permission|disclaimer|doctrine|assignment)s?|ownership|licen[cs]\w*"
    r"|treat(?:y|ies)|patents?|trademarks?|and|or|is|are|in|on|to|of|for|if|as|you|under|any|that|claimed|resulting"
)
COPYRIGHT_LINE = (
    rf"(?m)^[^\w\n©]*(?:(?:copyright\b|\(c\)|©)(?!\W+(?:{SENTENCE})\b)[^\n]*|all rights reserved[^\w\n]*)$"
)

# Parts of whole licences that differ between copies, as (pattern, replacement) on the canonical words of the entire text.
FILLED_IN = [
    (r"\bhttps\b", "http"),
    (r"\b(?:51 franklin st(?:reet)?|59 temple place|675 mass ave)\b.{1,40}?\b0\d{4}(?: \d{4})?\b(?: usa\b)? ?", ""),
    (r"\b\d redistributions\b", "redistributions"),
    (r"(?:\b\d )?\bneither the names? of .{1,120}? nor the names of (?:its |any |other )*contributors", "neither name"),
    (r"\b(?:regents|copyright (?:owner|holder)s?) (?:or|and) contributors", "copyright holder or contributors"),
]


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line of a text, without lines that are empty then. A null text has no lines."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    unowned = F.regexp_replace(lower, COPYRIGHT_LINE, "")
    plain = F.regexp_replace(unowned, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, spelling in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, spelling)
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def whole_digest(lines: Column) -> Column:
    """The digest of an entire text, given its canonical lines."""
    text = F.array_join(lines, " ")
    for pattern, same in FILLED_IN:
        text = F.regexp_replace(text, pattern, same)
    return digest(text)


def license_digests(known: DataFrame) -> DataFrame:
    """The distinct ``license`` and ``digest`` of known texts (``license``, ``text``); texts without words have none.

    A text has a digest as an entire text and one as a line, which are mostly equal.
    """
    lines = known.select("license", canonical_lines(F.col("text")).alias("lines")).filter(F.size("lines") > 0)
    both = F.array(whole_digest(F.col("lines")), digest(F.array_join("lines", " ")))
    return lines.select("license", F.explode(both).alias("digest")).distinct()


def find_licenses(df: DataFrame, digests: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Known licences in the texts of ``df``: ``row_id``, ``license``, ``whole`` and ``matches``.

    ``whole`` is true where the entire text is the licence, and false where lines of it are; ``matches`` counts those
    lines. Texts without a known licence have no row, as have null and empty ones. Rows with the same id are reported
    together. An empty table gives no rows.
    """
    lines = df.select(F.col(row_id).alias("id"), canonical_lines(F.col(text)).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), whole_digest(F.col("lines")).alias("digest"))
    parts = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("digest")))
    pieces = lines.select("id", F.inline(F.concat(F.array(whole), parts)))
    found = pieces.join(digests, "digest").groupBy("id", "license", "whole").agg(F.count(F.lit(1)).alias("matches"))
    return found.withColumnRenamed("id", row_id)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence notices in every document."""
    known = license_digests(spark.createDataFrame(KNOWN, "license string, text string"))
    # The known texts are a fixed list of some thousand digests.
    return find_licenses(read_table(spark, data_dir, "documents"), F.broadcast(known))
