"""Report values against exact fractions and hand-computed amounts."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from xml.etree import ElementTree
from prorrata.operators import reports as R
from prorrata.operators import statement as S
from prorrata.plans import jobs
from prorrata.plans.full_run import files_to_statement

CENT = Decimal("0.01")


def cents(value: Fraction) -> Decimal:
    """Half away from zero, from the exact value."""
    n = value * 100
    whole = abs(n.numerator) * 2 // n.denominator
    return Decimal((whole + 1) // 2 * (1 if n >= 0 else -1)) * CENT


def test_weekly_parts_are_exact(spark):
    rng = random.Random(11)
    # The first bill's ordinary part is 0.004999997: six decimals would round it up to a cent.
    bills = [(1, 1, 2025, 1, Decimal("49999.97"), Decimal("0.00"), Decimal("10000000.00"))]
    bills += [(b, u, 2025, m, Decimal(rng.randrange(10**7)) * CENT, Decimal(rng.randrange(10**6)) * CENT,
               Decimal(rng.randrange(-10**4, 3 * 10**7)) * CENT) for b in (2, 3) for u in range(1, 20) for m in range(1, 13)]
    links = [(1, 1, 2025, 1, Decimal("1.000"), dt.date(2025, 1, 8))]
    links += [(b, u, y, m, Decimal(rng.randrange(1, 10**8)) / 1000, dt.date(y, m, rng.randint(1, 28))) for b, u, y, m, *_ in bills[1:]]
    key = "idConsorcio bigint, numeroUnidadFuncional int, anio int, mes int, "
    money = "expensasOrdinarias decimal(24,2), expensasExtraordinarias decimal(24,2), totalAPagar decimal(24,2)"
    found = R.weekly_cash_flow(spark.createDataFrame(bills, key + money),
                               spark.createDataFrame(links, key + "importe decimal(13,3), fecha date")).collect()
    sums = defaultdict(lambda: [Fraction(0), Fraction(0)])
    for (b, *_, ordinary, extra, total), (*_, paid, day) in zip(bills, links):
        first = dt.date(day.year, 1, 1)
        week = (day.timetuple().tm_yday - 1 + (first.weekday() + 1) % 7) // 7 + 1
        parts = (Fraction(paid) * Fraction(ordinary) / Fraction(total), Fraction(paid) * Fraction(extra) / Fraction(total)) \
            if total > 0 else (Fraction(paid), Fraction(0))
        sums[b, week] = [x + y for x, y in zip(sums[b, week], parts)]
    running = defaultdict(Fraction)
    expected = {}
    for (b, week), (o, e) in sorted(sums.items()):
        running[b] += o + e
        own = [x + y for (other, _), (x, y) in sums.items() if other == b]
        expected[b, week] = tuple(map(cents, (o, e, o + e, sum(own) / len(own), running[b])))
    assert {(r.idConsorcio, r.Semana): tuple(r[3:]) for r in found} == expected


def test_statement_has_opened_periods_as_the_full_run(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    statement = jobs.financial_statement(spark, folder).collect()
    assert sorted(statement) == sorted(files_to_statement(spark, folder, str(tmp_path)).collect())
    months = defaultdict(set)
    for r in statement:
        months[r.idConsorcio].add((r.anio, r.mes))
    assert all(len(m) == 36 for m in months.values())


def test_opened_periods_charge_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    charges = jobs.prorate_expenses(spark, folder)
    units = jobs.load_units(spark, folder).count()
    assert charges.count() == 36 * units
    assert dict(charges.dtypes)["expensasOrdinarias"] == "decimal(12,2)"


def test_xml_files_hold_the_amounts_of_the_table(spark, tmp_path):
    columns = "idConsorcio bigint, anio int, mes int, saldoAnterior decimal(24,2), ingresosEnTermino decimal(24,2), egresos decimal(24,2)"
    rows = [(b, 2025, m, Decimal(0), Decimal(100 * b + m), Decimal(7 * m)) for b in (1, 2) for m in range(1, 8)]
    top = R.top_months(spark.createDataFrame(rows, columns), Decimal("1000.00"))
    R.write_xml_files(R.top_months_xml(top), str(tmp_path), ["idConsorcio"])
    assert len(list(tmp_path.glob("idConsorcio=*/part-*"))) == 2
    for building in (1, 2):
        (path,) = tmp_path.glob(f"idConsorcio={building}/part-*")
        root = ElementTree.parse(path).getroot()
        amounts = {tag: sorted(Decimal(x.text) for e in root.iter(tag) for x in e.iter("ARS")) for tag in ("Ingreso", "Gasto")}
        assert amounts == {"Ingreso": [100 * building + m for m in range(3, 8)], "Gasto": [7 * m for m in range(3, 8)]}


def test_income_is_explained_to_the_cent(spark, data_dir):
    folder = f"{data_dir}/odd"
    parts = {(r.idConsorcio, r.anio, r.mes): r for r in jobs.income_reconciliation(spark, folder).collect()}
    assert all(r.aplicado + r.repetido + r.otroEdificio + r.sinAplicar == r.ingresos for r in parts.values())
    income = {(r.idConsorcio, r.anio, r.mes): r.ingresosEnTermino for r in jobs.financial_statement(spark, folder).collect()}
    assert income == {k: cents(Fraction(r.ingresos)) for k, r in parts.items()}
    collected = {(r.idConsorcio, r.anio, r.mes): r.cobrado for r in jobs.building_month_summary(spark, folder).collect()}
    assert collected and all(parts[k].aplicado == amount for k, amount in collected.items())


def test_income_of_a_shared_account(spark):
    units = spark.createDataFrame([(1, 1, "A"), (1, 2, "A"), (2, 1, "A"), (2, 2, "B")],
                                  "idConsorcio bigint, numeroUnidadFuncional int, cuentaOrigen string")
    units = units.selectExpr("*", "cast(null as date) as fechaBaja")
    payments = spark.createDataFrame([("A", dt.date(2025, 1, 5), Decimal("10.005")), ("B", dt.date(2025, 1, 9), Decimal(7)),
                                      ("A", dt.date(2025, 2, 1), Decimal(1)), ("A", None, Decimal(99))],
                                     "cuentaOrigen string, fecha date, importe decimal(13,3)")
    keys = spark.createDataFrame([(1, 1, 2025, 1), (1, 2, 2025, 1)], "idConsorcio bigint, numeroUnidadFuncional int, anio int, mes int")
    periods = spark.createDataFrame([(b, 2025, m) for b in (1, 2) for m in (1, 2, 3)], "idConsorcio bigint, anio int, mes int")
    found = {(r.idConsorcio, r.mes): tuple(map(str, r[3:])) for r in S.income_reconciliation(periods, payments, units, keys).collect()}
    zero = "0.000"
    assert found == {(1, 1): ("20.010", "10.005", "10.005", zero, zero), (2, 1): ("17.005", zero, zero, "10.005", "7.000"),
                     (1, 2): ("2.000", zero, zero, zero, "2.000"), (2, 2): ("1.000", zero, zero, zero, "1.000"),
                     (1, 3): (zero,) * 5, (2, 3): (zero,) * 5}
