"""Column expressions for cleaning and typing text input, money, dates and periods.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors.
"""

from prorrata.functions.text import (
    clean, name_key, repair_mojibake, title_case, normalize_email, is_digits,
    split_company_left, split_company_right,
)
from prorrata.functions.numbers import (
    parse_money_es, parse_money_auto, money_auto_text, parse_positive_int, parse_coefficient, round2,
    to_usd,
)
from prorrata.functions.dates import (
    MONTHS_ES, month_number, month_name, period_index, period_label, parse_date_dmy,
    utc_date, week_of_year, index_year, index_month,
)
