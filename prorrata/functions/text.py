"""Text cleaning: trimming, case-insensitive keys, repaired letters, names and e-mails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of every text field: blank, tab, CR, LF.
_EDGE = " \t\r\n"

# Letters that arrive mis-decoded from the people file, and what they stand for:
# U+201A (single low quote) is é, ¥ is ñ, ¡ is í.
MOJIBAKE_FROM = "‚¥¡"
MOJIBAKE_TO = "éñí"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trim blanks, tabs and line breaks from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(_EDGE))


def name_key(c) -> Column:
    """Key for matching names ignoring case and surrounding blanks."""
    return F.lower(clean(c))


def repair_mojibake(c) -> Column:
    return F.translate(_col(c), MOJIBAKE_FROM, MOJIBAKE_TO)


def title_case(c) -> Column:
    """Repair letters, split on blanks, capitalise each word, join with one blank."""
    words = F.regexp_replace(clean(repair_mojibake(c)), "[ \t]+", " ")
    return F.initcap(words)


def normalize_email(c) -> Column:
    """Repair, trim, blanks to `_`, one pass of `__` to `_`, `_@` to `@`, lower case."""
    s = clean(repair_mojibake(c))
    s = F.replace(s, F.lit(" "), F.lit("_"))
    s = F.replace(s, F.lit("__"), F.lit("_"))
    s = F.replace(s, F.lit("_@"), F.lit("@"))
    return F.lower(s)


def is_digits(c, low: int = 1, high: int | None = None) -> Column:
    """True when the value is only ASCII digits, between `low` and `high` of them."""
    rng = f"{{{low},{high}}}" if high else f"{{{low},}}"
    return F.coalesce(_col(c).rlike(f"^[0-9]{rng}$"), F.lit(False))


def split_company_left(c) -> Column:
    """Trimmed text before the first ` - `, or the whole trimmed value."""
    return clean(F.split(_col(c), " - ", 2).getItem(0))


def split_company_right(c) -> Column:
    """Trimmed text after the first ` - `, NULL when there is no separator."""
    return clean(F.try_element_at(F.split(_col(c), " - ", 2), F.lit(2)))
