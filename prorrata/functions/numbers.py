"""Money and number parsing for the two amount formats of the inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prorrata.functions.text import clean, _col


def parse_money_es(c) -> Column:
    """Bank amount `$ 1.234,56`: drop `$`, blanks and `.`, read `,` as the decimal point.

    Returns decimal(13,3), or NULL when the text is not a number with at most
    three decimals.
    """
    s = F.regexp_replace(_col(c), r"[$\s.]", "")
    s = F.replace(s, F.lit(","), F.lit("."))
    ok = s.rlike(r"^-?[0-9]+(\.[0-9]{1,3})?$")
    return F.when(ok, s.try_cast("decimal(13,3)"))


def money_auto_text(c) -> Column:
    """Normalise an amount whose right-most `.` or `,` is the decimal point.

    The other mark is removed as a thousands separator. The result is plain
    text with `.` as decimal point; it need not be a valid number.
    """
    s = F.regexp_replace(clean(c), r"\s", "")

    def last_pos(mark):
        from_end = F.instr(F.reverse(s), mark)
        return F.when(from_end > 0, F.length(s) - from_end + 1).otherwise(F.lit(0))

    last_dot, last_comma = last_pos("."), last_pos(",")
    return (
        F.when(last_dot >= last_comma, F.replace(s, F.lit(","), F.lit("")))
        .otherwise(F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
    )


def parse_money_auto(c) -> Column:
    """Expense amount in any of the mixed formats, rounded to cents; NULL input is 0.

    Returns decimal(12,2), or NULL when the text is not a number after
    normalisation (the caller rejects that field).
    """
    s = money_auto_text(c)
    ok = s.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    value = F.round(s.try_cast("decimal(38,10)"), 2).try_cast("decimal(12,2)")
    return F.when(_col(c).isNull(), F.lit(0).cast("decimal(12,2)")).when(ok, value)


def parse_positive_int(c) -> Column:
    """An integer > 0 written with digits only (after trimming), else NULL."""
    s = clean(c)
    v = F.when(s.rlike("^[0-9]+$"), s.try_cast("int"))
    return F.when(v > 0, v)


def parse_coefficient(c) -> Column:
    """Percentage share with comma or point and at most two decimals, as decimal(5,2)."""
    s = clean(c)
    ok = s.rlike(r"^[0-9]+([.,][0-9]{1,2})?$")
    return F.when(ok, F.replace(s, F.lit(","), F.lit(".")).try_cast("decimal(5,2)"))


def round2(c) -> Column:
    """Round to cents, half away from zero (Spark's decimal rounding)."""
    return F.round(_col(c), 2)


def to_usd(amount, rate) -> Column:
    """Amount divided by a selling rate, to cents; 0.00 unless the rate is > 0."""
    amount, rate = _col(amount), _col(rate)
    return F.when(rate > 0, F.round(amount / rate, 2)).otherwise(F.lit(0)).cast("decimal(24,2)")
