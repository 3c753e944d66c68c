r"""Strict field parsers for delimited text, as Spark column expressions.

Spark's casts are lenient where the feeds' grammar is not (they accept padded
numbers such as ``' 1'``), so every cast is guarded by a pattern first and then
done with a ``try_`` cast, which yields null on overflow instead of failing. Patterns end
in ``\z``, since ``$`` would also accept a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain or exponent-notation decimal number, optionally signed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The one accepted time layout; times are UTC.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def split_fields(text: Column, sep: str) -> Column:
    """Split on a one-character separator, dropping trailing empty fields.

    An empty input gives one empty field. ``sep`` is a literal character.
    """
    escaped = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    stripped = F.regexp_replace(text, escaped + r"+\z", "")
    return F.split(stripped, escaped, -1)


def split_once(text: Column, sep: str) -> Column:
    """:func:`split_fields` for a projection whose result many checks reuse.

    Catalyst pushes a later filter (such as ``reason IS NULL``) through projections
    by substituting their expressions, which would re-split the line once per field
    check. A nondeterministic term (always true) makes the projection a boundary
    that filters are not pushed through, so the line is split once.
    """
    return F.when(F.spark_partition_id() >= 0, split_fields(text, sep))


def parse_integer(field: Column, spark_type: str) -> Column:
    """Decimal integer that fits ``spark_type`` (smallint, int, bigint), else null."""
    return F.when(field.rlike(INTEGER_PATTERN), _try_cast(field, spark_type))


def parse_decimal(field: Column, spark_type: str = "double") -> Column:
    """Plain or exponent-notation decimal number as ``spark_type``, else null."""
    return F.when(field.rlike(DECIMAL_PATTERN), finite(_try_cast(field, spark_type)))


def finite(number: Column) -> Column:
    """Null for a number too large for its type, which the cast turns into an infinity."""
    return F.when(F.abs(number) != float("inf"), number)


def parse_float_field(field: Column) -> Column:
    """A 32-bit float field: 0.0 when empty, a decimal number or ``NaN``, else null.

    The text is rounded straight to the nearest float, not through a double.
    """
    return (F.when(field == "", F.lit(0.0).cast("float"))
            .when(field.rlike(DECIMAL_PATTERN) | (field == "NaN"), finite(_try_cast(field, "float"))))


def parse_time(field: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC; impossible dates such as Feb 30 give null.

    The pattern fixes the layout, so Spark's own string-to-timestamp cast (in the
    session zone, UTC) can do the conversion.
    """
    return F.when(field.rlike(TIME_PATTERN), _try_cast(field, "timestamp"))


def _try_cast(field: Column, spark_type: str) -> Column:
    return field.try_cast(spark_type)


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass.

    ``checks`` holds ``(ok, reason)`` pairs in the order they are applied.
    """
    out = None
    for ok, reason in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out
