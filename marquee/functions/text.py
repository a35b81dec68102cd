"""Text normal forms used to match names and titles loosely.

The normal form of a string is: Unicode NFKC, then full case folding, then
leading and trailing white space removed and inner runs of white space
collapsed to one space.  Plain ASCII text needs only lower case and white
space, which built-in functions do.  Spark has no NFKC or full case folding
built in, so other text goes through a vectorized (Arrow-batched) pandas UDF;
the matching, grouping and word splitting around it stay in the JVM.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITESPACE = re.compile(r"\s+")
# The ASCII characters that count as white space in Python.
ASCII_WHITESPACE = r"[\x09-\x0D\x1C-\x20]+"


def normal_form(value: str | None) -> str | None:
    """NFKC, full case folding, trimmed, inner white space collapsed."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return _WHITESPACE.sub(" ", folded).strip()


def folded_form(value: str | None) -> str | None:
    """NFKC then full case folding, white space untouched."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).casefold()


@F.pandas_udf(T.StringType())
def _normalize_udf(values: pd.Series) -> pd.Series:
    return values.map(normal_form, na_action="ignore")


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(folded_form, na_action="ignore")


def _ascii_apart(column: str | Column, ascii_form: Callable[[Column], Column], other_form: Callable[[Column], Column]) -> Column:
    """``ascii_form`` for plain ASCII text, ``other_form`` for the rest.

    A UDF runs for every row, whatever condition surrounds it, so it gets null in place of ASCII text.
    """
    col = F.col(column) if isinstance(column, str) else column
    is_other = col.rlike(r"[^\x00-\x7F]")
    return F.when(is_other, other_form(F.when(is_other, col))).otherwise(ascii_form(col))


def normalize_text(column: str | Column) -> Column:
    """Column expression for :func:`normal_form`."""
    return _ascii_apart(column, lambda col: F.trim(F.regexp_replace(F.lower(col), ASCII_WHITESPACE, " ")), _normalize_udf)


def fold_text(column: str | Column) -> Column:
    """Column expression for :func:`folded_form`."""
    return _ascii_apart(column, F.lower, _fold_udf)


# Words are maximal runs of Unicode letters and decimal digits.
WORD_SEPARATOR = r"[^\p{L}\p{Nd}]+"


def words(column: str | Column) -> Column:
    """The words of a (folded) text, in order, repeats kept, no empty strings."""
    col = F.col(column) if isinstance(column, str) else column
    return F.filter(F.split(col, WORD_SEPARATOR, -1), lambda w: w != F.lit(""))
