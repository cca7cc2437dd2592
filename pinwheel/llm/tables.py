"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinwheel.storage import run_folder


def settled(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder under the session's checkpoint folder, and read from there.

    Later steps then see one fixed result, whatever executors are lost, and none of them computes it again.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(df: DataFrame, *added: str) -> Column:
    """All columns of ``df`` as the struct ``row``, but those that an operator is about to add, in any letter case.

    Inside it they can't clash with an operator's own columns; ``row.*`` gives them back.
    """
    taken = {name.lower() for name in added}
    return F.struct(*[column(c) for c in df.columns if c.lower() not in taken]).alias("row")


def ascii_lower(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case and all others as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
