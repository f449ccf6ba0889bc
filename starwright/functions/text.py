"""Text cleansing expressions shared by every layer.

All functions return ``Column`` expressions, so they stay inside whole-stage
codegen. Trimming removes spaces only, as the source system pads with spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: str | Column) -> Column:
    """Leading and trailing spaces removed."""
    return F.trim(_c(col))


def clean_text(col: str | Column, default: str | None = None) -> Column:
    """Trim; blank becomes NULL; then an optional default for NULL."""
    c = F.nullif(F.trim(_c(col)), F.lit(""))
    return c if default is None else F.coalesce(c, F.lit(default))


def or_na(col: str | Column) -> Column:
    """Descriptive attribute as given, NULL shown as 'N/A'."""
    return F.coalesce(_c(col), F.lit(NA))


def rtrimmed(col: str | Column) -> Column:
    """Trailing spaces removed, as a fixed-width comparison would ignore them."""
    return F.rtrim(_c(col))


def join_words(*cols: str | Column) -> Column:
    """Non-null parts joined by single spaces (NULL parts are skipped)."""
    return F.concat_ws(" ", *[_c(c) for c in cols])


def concat_null_as_empty(*cols: str | Column, sep: str = "") -> Column:
    """Concatenation in which a NULL part counts as the empty string but keeps its separator."""
    return F.concat_ws(sep, *[F.coalesce(_c(c), F.lit("")) for c in cols])


def map_codes(col: str | Column, synonyms: dict[str, list[str]], default: str | None = None) -> Column:
    """Canonicalise codes: ``synonyms`` maps each canonical code to its accepted spellings."""
    c = _c(col)
    expr = None
    for canonical, spellings in synonyms.items():
        cond = c.isin(*spellings)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
