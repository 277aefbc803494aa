"""A hand-computed ledger: one building, two units, April to July 2025."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from prorrata.operators import billing as B
from prorrata.operators import models as M
from prorrata.operators import reports as R
from prorrata.operators.calendar import billing_schedule, month_range
from prorrata.operators.statement import financial_statement

D = Decimal
ACC1, ACC2, ACC_X = "1" * 22, "2" * 22, "9" * 22
HOLIDAYS = ["2025-04-02", "2025-04-18", "2025-05-01", "2025-05-02", "2025-05-25", "2025-06-16", "2025-06-20",
            "2025-07-09"]
MONTHS = month_range((2025, 4), (2025, 7))


@pytest.fixture(scope="module")
def ledger(spark):
    units = spark.createDataFrame(
        [(1, 1, "1", "A", D("60.00"), 50, ACC1, None), (1, 2, "1", "B", D("40.00"), 40, ACC2, None)],
        "idConsorcio bigint, numeroUnidadFuncional int, piso string, departamento string, "
        "coeficiente decimal(5,2), metrosCuadrados int, cuentaOrigen string, fechaBaja date")
    periods = spark.createDataFrame([(1, 2025, m) for m in (4, 5, 6, 7)], "idConsorcio bigint, anio int, mes int")
    headers = spark.createDataFrame(
        [(1, 2025, 4, D("1000.00"), D("0.00")), (1, 2025, 5, D("1200.00"), D("0.00")),
         (1, 2025, 6, D("1000.00"), D("500.00"))],
        "idConsorcio bigint, anio int, mes int, subTotalOrdinarios decimal(12,2), subTotalExtraOrd decimal(12,2)")
    pays = [(1, "2025-04-09", ACC1, "600"), (2, "2025-05-12", ACC1, "500"), (3, "2025-06-10", ACC1, "1200"),
            (4, "2025-05-20", ACC2, "300"), (5, "2025-04-15", ACC_X, "99")]
    payments = spark.createDataFrame(
        [(i, dt.date.fromisoformat(f), a, D(v), False, None, dt.datetime(2025, 8, 1)) for i, f, a, v in pays],
        "idPago bigint, fecha date, cuentaOrigen string, importe decimal(13,3), estaAsociado boolean, "
        "idDetalleExpensa bigint, lote timestamp")
    holidays = spark.createDataFrame([(dt.date.fromisoformat(h),) for h in HOLIDAYS], "fecha date")
    schedule = billing_schedule(spark, holidays, MONTHS, 10, 25)
    bills = B.bill_history(units, periods, headers, payments, schedule)
    links = B.links_for_bills(payments, units, bills)
    return dict(units=units, periods=periods, headers=headers, payments=payments, schedule=schedule,
                bills=bills, links=links)


def test_schedule(ledger):
    got = {(r.mes): (r.fechaEmision.isoformat(), r.fechaPrimerVenc.isoformat(), r.fechaSegundoVenc.isoformat())
           for r in ledger["schedule"].collect()}
    assert got == {4: ("2025-04-08", "2025-04-10", "2025-04-25"), 5: ("2025-05-09", "2025-05-12", "2025-05-26"),
                   6: ("2025-06-06", "2025-06-10", "2025-06-25"), 7: ("2025-07-07", "2025-07-10", "2025-07-25")}


EXPECTED = {
    (1, 4): ("0.00", "0.00", "0.00", "0.00", "600.00", "0.00", "600.00"),
    (1, 5): ("600.00", "600.00", "0.00", "0.00", "720.00", "0.00", "720.00"),
    (1, 6): ("720.00", "500.00", "220.00", "11.00", "600.00", "300.00", "1131.00"),
    (1, 7): ("1131.00", "1200.00", "-69.00", "0.00", "0.00", "0.00", "-69.00"),
    (2, 4): ("0.00", "0.00", "0.00", "0.00", "400.00", "0.00", "400.00"),
    (2, 5): ("400.00", "0.00", "400.00", "20.00", "480.00", "0.00", "900.00"),
    (2, 6): ("900.00", "300.00", "600.00", "30.00", "400.00", "200.00", "1230.00"),
    (2, 7): ("1230.00", "0.00", "1230.00", "61.50", "0.00", "0.00", "1291.50"),
}
AMOUNTS = ["saldoAnterior", "pagoRecibido", "deuda", "interesPorMora", "expensasOrdinarias",
           "expensasExtraordinarias", "totalAPagar"]


def test_bills(ledger):
    got = {(r.numeroUnidadFuncional, r.mes): tuple(str(r[c]) for c in AMOUNTS) for r in ledger["bills"].collect()}
    assert got == EXPECTED


def test_links_leave_unknown_account_unapplied(ledger):
    assert sorted(r.idPago for r in ledger["links"].collect()) == [1, 2, 3, 4]


def test_monthly_runs_equal_fold(spark, ledger):
    """Billing month by month on stored state gives the same bills and links as the fold."""
    bills = spark.createDataFrame([], ledger["bills"].schema)
    links = ledger["links"].limit(0)
    payments = ledger["payments"]
    for row in ledger["schedule"].orderBy("anio", "mes").collect():
        new = B.generate_bills(ledger["units"], ledger["periods"], ledger["headers"], bills, links, row.anio,
                               row.mes, row.fechaEmision, row.fechaPrimerVenc, row.fechaSegundoVenc)
        bills = spark.createDataFrame(bills.unionByName(new).collect(), ledger["bills"].schema)
        flagged = B.flag_known_payments(B.with_links(payments, links), ledger["units"])
        links = B.apply_payments(flagged, ledger["units"], bills, links)
        links = spark.createDataFrame(links.collect(), links.schema)
        again = B.generate_bills(ledger["units"], ledger["periods"], ledger["headers"], bills, links, row.anio,
                                 row.mes, row.fechaEmision, row.fechaPrimerVenc, row.fechaSegundoVenc)
        assert again.count() == 0
    key = B.BILL_COLUMNS
    assert sorted(bills.select(*key).collect()) == sorted(ledger["bills"].select(*key).collect())
    assert sorted(links.select(*B.LINK_COLUMNS).collect()) == sorted(ledger["links"].select(*B.LINK_COLUMNS).collect())


def test_late_interest_tiers(spark):
    df = spark.createDataFrame([(1, 1, D("400.000"), True, dt.date(2025, 5, 10), dt.date(2025, 5, 25)),
                                (1, 2, D("400.000"), True, dt.date(2025, 5, 10), None)],
                               "idConsorcio bigint, numeroUnidadFuncional int, base decimal(14,3), tienePrevio boolean,"
                               " prevPrimerVenc date, prevSegundoVenc date")
    def run(day):
        return {r.numeroUnidadFuncional: str(r.interesPorMora) for r in
                B.late_interest(df, dt.date(2025, 5, day)).collect()}
    assert run(10) == {1: "0.00", 2: "0.00"}
    assert run(11) == {1: "8.00", 2: "8.00"}
    assert run(25)[1] == "8.00"
    assert run(26) == {1: "20.00", 2: "8.00"}


def test_statement(ledger):
    st = financial_statement(ledger["periods"], ledger["headers"], ledger["payments"], ledger["units"])
    rows = sorted(st.collect(), key=lambda r: r.mes)
    assert [str(r.ingresosEnTermino) for r in rows] == ["600.00", "800.00", "1200.00", "0.00"]
    assert [str(r.saldoCierre) for r in rows] == ["-400.00", "-800.00", "-1100.00", "-1100.00"]
    assert [str(r.saldoAnterior) for r in rows] == ["0.00", "-400.00", "-800.00", "-1100.00"]


def test_weekly_cash_flow(ledger):
    rows = sorted(R.weekly_cash_flow(ledger["bills"], ledger["links"]).collect(), key=lambda r: r.Semana)
    assert [r.Semana for r in rows] == [15, 20, 21, 24]
    assert [str(r.TotalSemanal) for r in rows] == ["600.00", "500.00", "160.00", "954.91"]
    assert str(rows[-1].RecaudadoOrdinario) == "636.60" and str(rows[-1].RecaudadoExtraordinario) == "318.30"
    assert {str(r.PromedioPeriodo) for r in rows} == {"553.73"}
    assert str(rows[-1].AcumuladoProgresivo) == "2214.91"


def test_top_debtors(spark, ledger):
    people = spark.createDataFrame([(1, 30000001, "Ana", "Uno", None, None, ACC1),
                                    (2, 30000002, "Bea", "Dos", None, None, ACC2)],
                                   "idPersona bigint, dni bigint, nombre string, apellido string, email string, "
                                   "telefono string, cuentaOrigen string")
    links = spark.createDataFrame([(1, 1, "propietario", 30000001), (1, 2, "propietario", 30000002)],
                                  "idConsorcio bigint, numeroUnidadFuncional int, rol string, dni bigint")
    rows = R.top_debtors(ledger["bills"], people, links, ledger["units"]).orderBy("posicion").collect()
    assert [(r.dni, str(r.Deuda_Total)) for r in rows] == [(30000002, "2230.00"), (30000001, "220.00")]


def test_payment_intervals(spark, ledger):
    buildings = spark.createDataFrame([(1, "Torre")], "idConsorcio bigint, nombre string")
    rows = R.payment_intervals(ledger["bills"], ledger["links"], ledger["units"], buildings).collect()
    gaps = {}
    for r in sorted(rows, key=lambda r: r.FechaPagoSiguiente):
        gaps.setdefault(r.numeroUnidadFuncional, []).append(r.DiasEntrePagos)
    assert gaps == {1: [None, 33, 29], 2: [None]}


def test_charges_by_period(ledger):
    long = R.charges_by_period_long(ledger["bills"], ledger["periods"], 2025, "Abril", "julio")
    got = {(r.mes, r.TipoIngreso): str(r.monto) for r in long.collect()}
    assert [got[(m, "3_InteresPorMora")] for m in (4, 5, 6, 7)] == ["0.00", "20.00", "41.00", "61.50"]
    wide = R.charges_by_period(ledger["bills"], ledger["periods"], 2025, "abril", "julio")
    assert wide.columns == ["idConsorcio", "TipoIngreso", "2025-abril", "2025-mayo", "2025-junio", "2025-julio"]
    with pytest.raises(R.ReportError):
        R.charges_by_period_long(ledger["bills"], ledger["periods"], 2025, "abrill", "julio")
    with pytest.raises(R.ReportError):
        R.charges_by_period_long(ledger["bills"], ledger["periods"], 2024, "enero", "julio")


def test_bill_keys_match_folded_bills(ledger):
    keys = B.bill_keys(ledger["units"], ledger["periods"], ledger["schedule"])
    folded = ledger["bills"].select(*B.BILL_KEY)
    assert keys.exceptAll(folded).count() == 0 and folded.exceptAll(keys).count() == 0


def test_links_need_the_billed_periods_only(ledger):
    billed = B.billed_periods(ledger["periods"], ledger["schedule"])
    found = B.links_for_bills(ledger["payments"], ledger["units"], billed, B.PERIOD)
    assert sorted(found.collect()) == sorted(ledger["links"].collect())


def test_risk_is_learned_and_scored_on_stored_features(spark, ledger):
    people = spark.createDataFrame([(1, 1, "inquilino", 7)], "idConsorcio bigint, numeroUnidadFuncional int, rol string, dni bigint")
    found = M.delinquency_risk(ledger["bills"], ledger["links"], ledger["units"], people)
    assert any("risk-features" in f for f in found.inputFiles())
    assert {(r.numeroUnidadFuncional, r.anioBase, r.mesBase) for r in found.collect()} == {(1, 2025, 7), (2, 2025, 7)}
