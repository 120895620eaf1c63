"""Column functions for raw text fields.

All of them are built from Spark SQL expressions, so they stay inside
whole-stage code generation and never call Python per row. Under ANSI mode a
bad value must not fail the job, hence ``try_cast`` and ``get`` throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, then ASCII digits only.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"
# A plain decimal number with optional exponent, as written in the text files.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def strip(s: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    ``trim`` removes only the space character and leaves tabs and line breaks.
    """
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def strip_to_null(s: Column) -> Column:
    """Strip outer white space; an empty result becomes NULL."""
    stripped = strip(s)
    return F.when(stripped != "", stripped)


def is_decimal_integer(s: Column) -> Column:
    """True when the text is a decimal integer; NULL input gives false."""
    return F.coalesce(s.rlike(DECIMAL_INTEGER), F.lit(False))


def is_decimal_number(s: Column) -> Column:
    """True when the text is a decimal number; NULL input gives false."""
    return F.coalesce(s.rlike(DECIMAL_NUMBER), F.lit(False))


def to_bigint(s: Column) -> Column:
    """The integer value of a decimal-integer field, else NULL."""
    return F.when(is_decimal_integer(s), s.try_cast("bigint"))


def in_int32(s: Column) -> Column:
    """True when a decimal-integer field fits a signed 32-bit integer."""
    value = s.try_cast("bigint")
    return F.coalesce(value.between(INT32_MIN, INT32_MAX), F.lit(False))


def cut_trailing_spaces(s: Column, limit: int) -> Column:
    """Cut a value to ``limit`` characters when only spaces lie beyond it.

    This is how a ``varchar(limit)`` column stores an over-long value whose
    excess is blank; any other over-long value is left whole so that a length
    check still sees it.
    """
    return F.when(
        (F.length(s) > limit) & (F.length(F.rtrim(s)) <= limit), F.substring(s, 1, limit)
    ).otherwise(s)


def too_long(s: Column, limit: int) -> Column:
    """True when the value exceeds ``limit`` characters after cutting blanks."""
    return F.coalesce(F.length(F.rtrim(s)) > limit, F.lit(False))


def empty_to(s: Column, default: str) -> Column:
    """Replace an empty string by a default; other values pass unchanged."""
    return F.when(s == "", F.lit(default)).otherwise(s)


def number_or_null(s: Column) -> Column:
    """A double from a decimal-number field; empty or malformed gives NULL."""
    return F.when(is_decimal_number(s), s.try_cast("double"))


def legacy_rejoin(fragments: Column) -> Column:
    """Rejoin comma fragments the way old exports printed them.

    Each fragment that holds an apostrophe and no double quote is wrapped in
    double quotes, fragments are joined with a comma and a space, and every
    ``[``, ``]`` and apostrophe is then deleted.
    """
    quoted = F.transform(
        fragments,
        lambda x: F.when(
            x.contains("'") & ~x.contains('"'), F.concat(F.lit('"'), x, F.lit('"'))
        ).otherwise(x),
    )
    return F.translate(F.array_join(quoted, ", "), "[]'", "")


def year_from_text(s: Column, skip: int = 7) -> Column:
    """The integer after the first ``skip`` characters of a date, else NULL.

    The offset assumes a two-digit day: ``05 Mar 2023`` gives 2023 and
    ``5 Mar 2023`` gives 23, as the listings were always cleaned.
    """
    return F.trim(F.substring(s, skip + 1, 1 << 30)).try_cast("int")


def price_from_text(s: Column, skip: int = 3) -> Column:
    """The number after a ``skip``-character currency prefix, else NULL.

    ``US$12.50`` gives 12.5; ``US$1,234.50`` does not parse and gives NULL.
    """
    return number_or_null(F.trim(F.substring(s, skip + 1, 1 << 30)))


def document_id(*parts: Column) -> Column:
    """A 24-hex-digit id from the parts, the same on every rerun and retry."""
    return F.substring(F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts])), 1, 24)
