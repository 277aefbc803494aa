"""Payments of shared accounts, compared with a plain replay in exact fractions on made-up rows."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from prorrata.plans.shared_payments import split_shared_payments

UNITS = [(1, 1, "T", 30), (1, 2, "T", 20), (1, 3, "A", 25), (1, 4, "0", 15), (1, 5, None, 10), (2, 1, "T", 33), (2, 2, "B", 33),
         (2, 3, "B", 34)]
MONTHS = [(2025, m) for m in (1, 2, 3, 4)]
#: The second building has no period in February.
PERIODS = [(b, y, m) for b in (1, 2) for y, m in MONTHS if (b, m) != (2, 2)]
PAID = [("T", 1, "100.005"), ("T", 1, "23.330"), ("T", 2, "9999.999"), ("T", 3, "10.010"), ("T", 4, "0.050"), ("A", 1, "77.777"), ("B", 1, "500"),
        ("B", 2, "5"), ("B", 3, "1"), ("0", 1, "8"), ("Z", 1, "8")]


def cents(value) -> Decimal:
    return (Decimal(value.numerator) / Decimal(value.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def replay():
    paid = defaultdict(Fraction)
    for account, month, amount in PAID:
        paid[account, month] += Fraction(amount)
    bills = {}
    for _, month in MONTHS:
        now = {}
        for b, u, account, share in UNITS:
            if (b, 2025, month) not in PERIODS:
                continue
            before = bills.get((b, u, month - 1))
            base = Fraction(before["total"]) - before["part"] if before else Fraction(0)
            interest = cents(base / 20) if base > 0 else 0  # always issued after the second due date
            debt = cents(base)
            now[b, u] = {"account": account, "part": Fraction(0), "debt": debt, "total": cents(Fraction(share * 10)) + debt + interest}
        for account in {"T", "A", "B"}:
            members = sorted(key for key, bill in now.items() if bill["account"] == account)
            weights = [max(Fraction(now[key]["total"]), Fraction(0)) for key in members]
            if not any(weights):
                weights = [Fraction(1)] * len(members)
            rest = paid[account, month]
            for key, weight in zip(members, weights):
                part = Fraction(int(paid[account, month] * weight / sum(weights) * 100), 100)
                now[key]["part"], rest = part, rest - part
            if members:
                now[members[0]]["part"] += rest
        bills |= {(b, u, month): bill for (b, u), bill in now.items()}
    return {key: (bill["part"], bill["debt"], bill["total"]) for key, bill in bills.items()}


def test_parts_follow_the_bills_of_all_units(spark):
    units = spark.createDataFrame([(b, u, a, Decimal(c), None) for b, u, a, c in UNITS], "idConsorcio bigint, numeroUnidadFuncional int, "
                                  "cuentaOrigen string, coeficiente decimal(5,2), fechaBaja date")
    periods = spark.createDataFrame(PERIODS, "idConsorcio bigint, anio int, mes int")
    headers = spark.createDataFrame([(*p, Decimal(1000), Decimal(0)) for p in PERIODS], "idConsorcio bigint, anio int, mes int, "
                                    "subTotalOrdinarios decimal(12,2), subTotalExtraOrd decimal(12,2)")
    payments = spark.createDataFrame([(i, a, dt.date(2025, m, 5), Decimal(v)) for i, (a, m, v) in enumerate(PAID)]
                                     + [(99, "T", None, Decimal(5))], "idPago bigint, cuentaOrigen string, fecha date, importe decimal(13,3)")
    schedule = spark.createDataFrame([(y, m, dt.date(y, m, 28), dt.date(y, m, 1), dt.date(y, m, 2)) for y, m in MONTHS],
                                     "anio int, mes int, fechaEmision date, fechaPrimerVenc date, fechaSegundoVenc date")
    rows = split_shared_payments(units, periods, headers, payments, schedule).collect()
    assert {(r.idConsorcio, r.numeroUnidadFuncional, r.mes): (Fraction(r.aplicado), r.deuda, r.totalAPagar) for r in rows} == replay()
    assert len(rows) == len(replay())
    alone = [r for r in rows if r.idConsorcio == 1 and r.numeroUnidadFuncional > 2]
    assert alone and all(r.totalAPagar == r.totalOriginal for r in alone)
    assert split_shared_payments(units.limit(0), periods, headers, payments, schedule).count() == 0
