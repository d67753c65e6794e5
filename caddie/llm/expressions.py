"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words besides the space.
BREAKS = "\t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column named inside a lambda is computed again for every array element;
    binding it as a lambda variable first avoids that.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_spaces(text: Column) -> Column:
    """``text`` with every character between words turned into a space; empty for NULL."""
    text = F.coalesce(text, F.lit(""))
    for c in BREAKS:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def words_of(spaced: Column) -> Column:
    """The words, in order, of a text that :func:`with_spaces` returned."""
    return F.array_remove(F.split(spaced, " "), "")


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not use (names ignore case)."""
    used = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in used:
        name += "_"
    return name


def with_columns_replaced(df: DataFrame, columns: dict[str, Column], like: DataFrame) -> DataFrame:
    """``df`` with ``columns`` changed, keeping only the columns of ``like`` in their order."""
    return df.select(*(columns[c].alias(c) if c in columns else F.col(f"`{c}`") for c in like.columns))
