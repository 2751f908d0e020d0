"""Scalar column expressions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation; none of them runs Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a decimal number once outer white space is removed.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def text_to_int(c: Column | str, dtype: str = "int") -> Column:
    """Read text as an integer after trimming white space.

    NULL, empty text, ``NA`` and anything else that is not an optionally
    signed run of digits (``77.0``, ``7e1``) become NULL instead of failing
    the job; so does a value outside the target type.  Spark's ``try_cast``
    trims white space and parses integers strictly, whatever the ANSI
    setting, so this stays a single code-generated cast.
    """
    return _col(c).try_cast(dtype)


def text_to_double(c: Column | str) -> Column:
    """Read decimal text as a double; empty, ``NA`` and other text give NULL."""
    s = strip_space(c)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))


def month_start(c: Column | str) -> Column:
    """``yyyy-MM`` text to the first day of that month; other text gives NULL."""
    s = strip_space(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd"))


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def pass_fail_score(mark: Column | str, points: Column | str) -> Column:
    """Points for a pass/fail mark: exactly ``"P"`` earns ``points``, anything else 0.

    Case and spaces matter (``"p"`` and ``" P"`` earn 0); a NULL mark earns 0;
    a pass on an item with unknown points is NULL.
    """
    return F.when(_col(mark) == F.lit("P"), _col(points)).otherwise(F.lit(0))


def indicator(condition: Column) -> Column:
    """1 where ``condition`` holds, else 0 (also when it is NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def text_concat(a: Column | str, b: Column | str) -> Column:
    """Join two texts as text addition does: no separator, NULL if either is NULL."""
    return F.concat(_col(a), _col(b))


def row_total(columns: list[str], dtype: str = "double") -> Column:
    """Cast the columns and add them within a row; any NULL gives NULL."""
    total = None
    for name in columns:
        term = F.col(name).cast(dtype)
        total = term if total is None else total + term
    return total


def is_missing(c: Column | str, is_floating: bool) -> Column:
    """NULL, and also NaN for floating-point columns, count as missing."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if is_floating else col.isNull()
