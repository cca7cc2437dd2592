"""Follower-count text to numbers.

Posts carry follower counts as text such as ``136k`` or ``5M``. Two readings exist:

* ``legacy`` (the default) substitutes text instead of multiplying: every ``k`` becomes ``000`` and every ``M``
  becomes ``000000``, then the text goes through the lenient string-to-int cast of Spark's non-ANSI mode, which
  trims white space, truncates a fraction toward zero and gives NULL for anything else or an overflow. So ``1.5k``
  reads as 1. The expression below restates that cast with ANSI-safe functions, so it gives the same answers
  whatever ``spark.sql.ansi.enabled`` says.
* ``scaled`` (opt-in) multiplies the number by its suffix, ignoring case, and returns a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinwheel.functions.text import _col

# Suffix substitutions of the legacy reading, applied in this order; they are case-sensitive.
LEGACY_SUFFIXES = [("k", "000"), ("M", "000000")]

# Leading and trailing characters the lenient cast ignores. The patterns end in \z, since Java's $ also matches in front of a
# final line terminator, such as U+0085.
_EDGE_SPACE = r"^[\s]+|[\s]+\z"
# Signed integer part with an optional fraction, e.g. "-12.7" -> "-12".
_INTEGER_PART = r"^([+-]?[0-9]+)(?:[.][0-9]*)?\z"
# A fraction without an integer part, e.g. ".5" or "-.", reads as 0.
_BARE_FRACTION = r"^[+-]?[.][0-9]*\z"

# Scaled reading: 1-12 digits, an optional 1-6 digit fraction and an optional k/K/m/M suffix.
_SCALED = r"^([0-9]{1,12}(?:[.][0-9]{1,6})?)([kKmM]?)\z"


def follower_count_legacy(text: Column | str) -> Column:
    """Follower count by suffix substitution and the lenient legacy cast, as a 32-bit integer (NULL if invalid)."""
    s = _col(text)
    for old, new in LEGACY_SUFFIXES:
        s = F.replace(s, F.lit(old), F.lit(new))
    s = F.regexp_replace(s, _EDGE_SPACE, "")
    integer_part = F.regexp_extract(s, _INTEGER_PART, 1)
    return (
        F.when(s.rlike(_INTEGER_PART), integer_part.try_cast("int"))
        .when(s.rlike(_BARE_FRACTION), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def follower_count_scaled(text: Column | str) -> Column:
    """Follower count with its k or M suffix multiplied out, ignoring case, floored to a 64-bit integer."""
    s = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    number = F.regexp_extract(s, _SCALED, 1).try_cast("decimal(18,6)")
    suffix = F.lower(F.regexp_extract(s, _SCALED, 2))
    factor = (
        F.when(suffix == "k", F.lit(1000))
        .when(suffix == "m", F.lit(1000000))
        .otherwise(F.lit(1))
        .cast("decimal(7,0)")
    )
    return F.when(s.rlike(_SCALED), F.floor(number * factor).cast("bigint")).otherwise(
        F.lit(None).cast("bigint")
    )
