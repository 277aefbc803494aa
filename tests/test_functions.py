import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from prorrata import functions as PF


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_title_case_and_repair(spark):
    # Mis-decoded letters as the people file delivers them.
    assert one(spark, PF.title_case, "jOS‚  mar¡a ") == "José María"
    assert one(spark, PF.title_case, "MU¥OZ") == "Muñoz"


def test_normalize_email(spark):
    assert one(spark, PF.normalize_email, "Ana Paz @X.com") == "ana_paz@x.com"
    assert one(spark, PF.normalize_email, "a   b@x.com") == "a__b@x.com"
    assert one(spark, PF.normalize_email, None) is None


def test_parse_money_es(spark):
    assert one(spark, PF.parse_money_es, "$ 1.234,56") == Decimal("1234.560")
    assert one(spark, PF.parse_money_es, "$12.500") == Decimal("12500.000")
    assert one(spark, PF.parse_money_es, "1234.56") == Decimal("123456.000")
    assert one(spark, PF.parse_money_es, "abc") is None
    assert one(spark, PF.parse_money_es, "1,2345") is None


def test_parse_money_auto(spark):
    assert one(spark, PF.parse_money_auto, "1.234,56") == Decimal("1234.56")
    assert one(spark, PF.parse_money_auto, "1,234.56") == Decimal("1234.56")
    assert one(spark, PF.parse_money_auto, "1.234") == Decimal("1.23")
    assert one(spark, PF.parse_money_auto, "1.235") == Decimal("1.24")
    assert one(spark, PF.parse_money_auto, "1.234.567") is None
    assert one(spark, PF.parse_money_auto, None) == Decimal("0.00")


def test_coefficient_and_ints(spark):
    assert one(spark, PF.parse_coefficient, "4,5") == Decimal("4.50")
    assert one(spark, PF.parse_coefficient, "1.63") == Decimal("1.63")
    assert one(spark, PF.parse_coefficient, "1,234") is None
    assert one(spark, PF.parse_positive_int, "12,5") is None
    assert one(spark, PF.parse_positive_int, " 12\r") == 12
    assert one(spark, PF.parse_positive_int, "0") is None


def test_split_company(spark):
    assert one(spark, PF.split_company_left, "Acme - Fire - Roof") == "Acme"
    assert one(spark, PF.split_company_right, "Acme - Fire - Roof") == "Fire - Roof"
    assert one(spark, PF.split_company_right, "Acme") is None


def test_dates(spark):
    assert one(spark, PF.parse_date_dmy, "5/4/2025") == dt.date(2025, 4, 5)
    assert one(spark, PF.parse_date_dmy, "31/02/2025") is None
    assert one(spark, PF.parse_date_dmy, "2025-04-05") is None
    for d, w in [(dt.date(2025, 1, 4), 1), (dt.date(2025, 1, 5), 2), (dt.date(2025, 12, 31), 53),
                 (dt.date(2000, 12, 31), 54)]:
        assert one(spark, PF.week_of_year, d, "date") == w
    assert one(spark, PF.month_number, " Abril ") == 4
    assert one(spark, PF.month_number, "abr") is None


def test_to_usd(spark):
    df = spark.createDataFrame([(Decimal("1000.000"), Decimal("1250.00")), (Decimal("1000.000"), Decimal("0.00"))],
                               "a decimal(24,3), r decimal(18,2)")
    assert [r[0] for r in df.select(PF.to_usd("a", "r")).collect()] == [Decimal("0.80"), Decimal("0.00")]
