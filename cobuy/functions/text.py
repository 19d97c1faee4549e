"""Column conversions for values typed by hand into the shop's legacy exports.

Every converter is a built-in Spark expression (no Python UDF), so it stays
inside whole-stage code generation.  Converters never raise: text that cannot
be read gives a NULL value and ``valid = false``; a NULL input stays NULL and
counts as valid, because an absent value is not a typing error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around typed values: space, tab, line feed, carriage
# return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

# An optional sign followed by ASCII digits, the only integer text accepted.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A decimal number with optional sign, fraction and exponent, optionally
# followed by one of the type suffixes d, D, f, F ('1.5d' reads as 1.5).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"

# The special floating point spellings accepted in any letter case:
# NaN, and Infinity or inf with an optional sign.
SPECIAL_DOUBLE_PATTERN = r"^(?i)(nan|[+-]?inf|[+-]?infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Removes leading and trailing white space (see ``WHITESPACE``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, empty or made only of white space."""
    c = _col(c)
    return c.isNull() | (strip_whitespace(c) == F.lit(""))


def _integer(c: Column | str, type_name: str) -> Column:
    t = strip_whitespace(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def text_to_long(c: Column | str) -> Column:
    """Reads base-10 integer text as BIGINT; NULL when it is not one.

    Leading zeros and a leading sign are accepted ('007' and '+7' are 7);
    '12.0', 'SKU-12', blanks and values beyond 64 bits give NULL.
    """
    return _integer(c, "bigint")


def text_to_int(c: Column | str) -> Column:
    """Reads base-10 integer text as INT; NULL when it is not one or overflows."""
    return _integer(c, "int")


def text_to_double(c: Column | str) -> Column:
    """Reads decimal or special floating point text as DOUBLE; NULL otherwise.

    Accepts the forms matched by ``DECIMAL_PATTERN`` and
    ``SPECIAL_DOUBLE_PATTERN``.  Text such as '12,50', '12.50€' or
    'consultar' gives NULL.  Spark's string-to-double cast reads the accepted
    forms, the d/f suffix and the special spellings included.
    """
    t = strip_whitespace(c)
    return F.when(
        t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_DOUBLE_PATTERN),
        t.try_cast("double"),
    )


def hhmm_to_hour(c: Column | str) -> Column:
    """Hour of legacy ``HHmm`` time-of-day text, read without validation.

    The text is read as a 32-bit integer v, written back zero-padded to at
    least four characters (the padding after any minus sign, as ``%04d``
    does), and its first two characters are read as the hour.  So '930'
    gives 9, '5' gives 0, '2400' gives 24, '12345' gives 12 and '-930'
    gives -9.  Text that is not an integer gives NULL.
    """
    v = text_to_int(c)
    padded = F.format_string("%04d", v)
    return F.when(v.isNotNull(), F.substring(padded, 1, 2).cast("int"))


def conversion_valid(text: Column | str, value: Column) -> Column:
    """``valid`` flag of a conversion: NULL text or a converted value."""
    return _col(text).isNull() | value.isNotNull()
