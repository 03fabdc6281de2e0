"""Lenient casts from raw text to Silver types, as JVM-side Column expressions.

Raw API values are text. A value that cannot be read becomes null instead of
failing the job, so one bad record never stops a period. All casts stay
inside whole-stage code generation: no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.schemas import MONEY

# A decimal wide enough for any 64-bit integer plus a fraction, used to test
# whether a text is a whole number without going through double (which would
# corrupt ids above 2**53).
_WIDE = "decimal(38,10)"

# A plain decimal text with a nonzero digit after the point, e.g. 12.00000000001:
# never a whole number, even when the wide decimal rounds it to one.
_FRACTIONAL = r"^\s*[+-]?[0-9]*\.[0-9]*[1-9][0-9]*\s*$"

# Leading ISO calendar date, e.g. the 2026-03-05 of 2026-03-05T23:30:00-03:00.
_ISO_DATE_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"


def whole_number(col: Column) -> Column:
    """bigint when the text is a whole number (``12``, ``12.0``, ``1e3``), else null.

    Fractions (``1.5``), ``NaN``, empty text and values outside the bigint
    range give null.
    """
    wide = col.try_cast(_WIDE)
    # The wide decimal rounds tiny fractions of exponent texts such as 1e-11 away; a double keeps them.
    exact = ~col.rlike("[eE]") | (col.try_cast("double") == wide.cast("double"))
    return F.when((wide == F.floor(wide)) & ~col.rlike(_FRACTIONAL) & exact, wide.try_cast("bigint"))


def money(col: Column) -> Column:
    """decimal(18,2), rounded half-up; null unless the text is a finite number.

    ``1,5``, ``NaN``, ``Infinity`` and empty text give null.
    """
    return col.try_cast(MONEY)


def iso_date(col: Column) -> Column:
    """Date of a valid leading ``YYYY-MM-DD``; the rest of the text is ignored.

    There is no zone shift: ``2026-03-05T23:30:00-03:00`` is 5 March.
    ``dd/mm/yyyy``, impossible dates and other text give null.
    """
    prefix = F.regexp_extract(col, _ISO_DATE_PREFIX, 1)
    return F.when(prefix != "", prefix.try_cast("date"))


def cast_kind(col: Column, kind: str) -> Column:
    """Apply the lenient cast named by ``kind`` (see ``schemas``)."""
    if kind == "int":
        return whole_number(col)
    if kind == "money":
        return money(col)
    if kind == "date":
        return iso_date(col)
    if kind == "text":
        return col
    raise ValueError(f"unknown cast kind: {kind}")


def first_of_month(year: Column, month: Column) -> Column:
    """First day of the month; null when a part is null or the month is not 1-12.

    Years outside 1-9999 also give null rather than an error.
    """
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))

