"""Text expressions: positional field splitting, number recognition and value rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# White space that is removed from both ends of a field.
_EDGE_SPACE = " \t\n\x0b\f\r"
# JSON insignificant white space.
_JSON_SPACE = " \t\n\r"


def trim_space(c: Column) -> Column:
    """Remove white space (space, tab, CR, LF, FF, VT) from both ends."""
    return F.btrim(c, F.lit(_EDGE_SPACE))


def trim_json_space(c: Column) -> Column:
    """Remove JSON insignificant white space from both ends."""
    return F.btrim(c, F.lit(_JSON_SPACE))


def split_fields(c: Column) -> Column:
    """Split on every comma and drop trailing empty fields; no trimming or quoting.

    The line without its trailing commas is split, so ``"a,,b,,"`` gives ``[a, "", b]``, and a
    line that is empty or only commas gives an empty array.  ``\\z`` anchors at the very end,
    so a final ``\\r`` stays part of the last field.
    """
    stripped = F.regexp_replace(c, r",+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def field(fields: Column, position: int) -> Column:
    """1-based positional field; null when the line has fewer fields."""
    return F.get(fields, position - 1)


def integer_or_null(c: Column) -> Column:
    """The text as a 64-bit integer when it is an integer in range, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def finite_decimal_or_null(c: Column) -> Column:
    """The trimmed text as a double when it is a finite decimal number, else null.

    Words such as ``NaN``, ``inf`` and ``n/a`` are rejected by the pattern, and values that
    overflow to infinity by the range check.
    """
    t = trim_space(c)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def java_text(c: Column) -> Column:
    """Render a number the way the JVM prints it: ``21.0``, ``1.0E-4``, ``1.0E7``, ``3``.

    Doubles print their shortest round-trip digits, whole values with ``.0`` and exponent form
    below 0.001 or from 10^7; integers print in decimal.  This is Spark's own cast to string.
    """
    return c.cast("string")


def fence(df, **exprs):
    """Add columns computed once per row, shielded from being copied into later expressions.

    Catalyst inlines a projected alias into every filter or expression that uses it, which
    would re-run an expensive parse (JSON, splitting) once per use.  Producing the columns
    through a one-row generator keeps a single evaluation per row.
    """
    from pyspark.sql import functions as F

    packed = F.struct(*[c.alias(n) for n, c in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))
