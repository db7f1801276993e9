"""Text expressions: blank tests, title case, list joining and splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters and digits, or a run of anything else.
_RUNS = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"
_WORD_START = r"^[\p{L}\p{N}]"


def is_blank(c: Column) -> Column:
    """True when the value is NULL or consists of spaces only ('' included)."""
    return c.isNull() | (F.trim(c) == F.lit(""))


def title_case(c: Column) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest; other characters stay as they are.

    Unlike ``initcap`` this starts a new word after any punctuation, so
    ``"tri-leaf a/b"`` becomes ``"Tri-Leaf A/B"``.
    """
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_WORD_START),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def join_list(arr: Column, sep: str = ", ") -> Column:
    """Join an array of strings, skipping NULL elements; NULL if not an array."""
    return F.array_join(arr, sep)


def split_terms(c: Column) -> Column:
    """Split a joined list on every ',' and trim spaces from each piece.

    Empty pieces are kept, so '' gives one empty term; NULL stays NULL.
    """
    return F.transform(F.split(c, ",", -1), lambda t: F.trim(t))
