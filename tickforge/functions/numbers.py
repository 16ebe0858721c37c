"""Typing of prices and times given as text or doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.schemas import PRICE

# A decimal number as text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A decimal number without exponent that fits a long: the usual price, cast at once.
_PLAIN_PRICE = r"^[+-]?[0-9]{1,15}(\.[0-9]+)?\z"

# An integer as text: digits with an optional leading minus.
INTEGER_TEXT = r"^-?[0-9]+\z"

# Stands for any exponent too large to matter.
_FAR_EXPONENT = 10**15


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(text) -> Column:
    return _col(text).rlike(DECIMAL_TEXT)


def price_from_text(text) -> Column:
    """Round a decimal number written as text to DECIMAL(18,2).

    Rounding is half away from zero on the digits as written ("1.005" gives
    1.01, "-1.005" gives -1.01).  Text that is not a plain decimal number, or
    whose rounded value does not fit DECIMAL(18,2) (10^16 and above), gives NULL.
    """
    t = _col(text)
    mantissa = F.regexp_extract(t, r"^[+-]?([0-9.]+)", 1)
    written = F.regexp_extract(t, r"[eE]([+-]?[0-9]+)", 1)
    far = F.when(written.startswith("-"), F.lit(-_FAR_EXPONENT)).when(written != "", F.lit(_FAR_EXPONENT)).otherwise(F.lit(0))
    exponent = F.greatest(F.least(F.coalesce(written.try_cast("bigint"), far), F.lit(_FAR_EXPONENT)), F.lit(-_FAR_EXPONENT))
    whole = F.length(F.regexp_extract(mantissa, r"^0*([0-9]*)", 1))
    zeros = F.length(F.regexp_extract(mantissa, r"^0*\.(0*)", 1))
    # The power of ten of the first digit that is not 0 decides before any cast:
    # an extreme exponent would make the cast fail instead of giving NULL.
    power = F.when(whole > 0, whole - 1).otherwise(-zeros - 1) + exponent
    return F.when(t.rlike(_PLAIN_PRICE), t.try_cast(PRICE)).when(
        is_decimal_text(t),
        F.when(~mantissa.rlike("[1-9]") | (power < -3), F.lit(0).cast(PRICE)).when(power < 17, t.try_cast(PRICE)),
    )


def price_from_double(value) -> Column:
    """Round a double to DECIMAL(18,2), half away from zero on its decimal text.

    Spark converts a double to decimal through its decimal string, so 1.005
    gives 1.01 and -2.675 gives -2.68.  Decimal inputs are re-scaled the same
    way; values that do not fit give NULL.
    """
    return _col(value).try_cast(PRICE)


def time_from_text(text) -> Column:
    """An integer written as digits (optional minus) as BIGINT; NULL otherwise or on overflow."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
