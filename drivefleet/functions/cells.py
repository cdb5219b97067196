"""Cell-level expressions: trimming, integer conversion, date checks and rates.

Every function returns a Column built from Spark's built-in functions, so the work
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property at either end of a value.
# U+200B (zero width space) has no such property and is kept.
_WHITE_SPACE = ("\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                "\u2028\u2029\u202f\u205f\u3000")

# Decimal text: sign, digits, optional fraction, optional exponent (ASCII digits only).
_DECIMAL_TEXT = r"^([+-]?)(?=[.]?[0-9])([0-9]*)[.]?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"

# Plain integer text, converted directly (range-checked by try_cast).
_INTEGER_TEXT = r"^[+-]?[0-9]+$"

# A zero-padded yyyy-MM-dd date text.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trim Unicode white space at both ends; an empty result becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(_WHITE_SPACE)), F.lit(""))


def whole_number(c, dtype: T.DataType = T.LongType()) -> Column:
    """Convert text holding a whole number to an integer type, else NULL.

    Accepts loose spellings such as '01', '+1', '1.0', '1.00' and '8.001563222016E+12'
    as long as the exact value is whole and fits the type. '1.5', 'n/a' and values
    beyond the type's range give NULL. The text is expected to be cleaned already.
    """
    v = _col(c)
    return (F.when(v.rlike(_INTEGER_TEXT), v.try_cast(dtype))
            .when(v.rlike(_DECIMAL_TEXT), _shifted_digits(v).try_cast(dtype))
            .otherwise(F.lit(None).cast(dtype)))


def _shifted_digits(v: Column) -> Column:
    """Decimal text as plain integer text, or NULL if it has a fraction or over 19 zeros.

    Works on the digits, so no precision is lost: the last nonzero digit must not stand
    behind the point once the exponent has moved it.
    """
    sign, whole, fraction, exponent = (F.regexp_extract(v, _DECIMAL_TEXT, i) for i in range(1, 5))
    digits = F.concat(whole, fraction)
    nonzero = F.regexp_replace(digits, "0+$", "")
    moved = F.when(exponent == "", F.lit(0).cast("long")).otherwise(exponent.try_cast("int").cast("long"))
    zeros = moved - F.length(fraction) + F.length(digits) - F.length(nonzero)
    return (F.when(nonzero == "", F.lit("0"))
            .when(zeros.between(0, 19), F.concat(sign, nonzero, F.repeat(F.lit("0"), zeros.cast("int")))))


def is_iso_date(c) -> Column:
    """True where the text is a valid calendar date written as zero-padded yyyy-MM-dd."""
    v = _col(c)
    return F.coalesce(v.rlike(_ISO_DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull(), F.lit(False))


def month_of(c) -> Column:
    """yyyy-MM of a valid zero-padded date, else 'unknown' (the store's partition)."""
    return F.when(is_iso_date(c), F.substring(_col(c), 1, 7)).otherwise(F.lit("unknown"))


def day_number(c) -> Column:
    """Days since 1970-01-01 of a valid zero-padded date text, else NULL."""
    v = _col(c)
    return F.when(is_iso_date(v), F.unix_date(F.try_to_date(v, "yyyy-MM-dd")))


def annual_failure_rate(failures, drive_days) -> Column:
    """(100 * failures) / (drive_days / 365) in floating point, unrounded."""
    f = _col(failures).cast("double")
    d = _col(drive_days).cast("double")
    return (F.lit(100.0) * f) / (d / F.lit(365.0))
