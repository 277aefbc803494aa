import pytest
from pyspark.sql import functions as F

from prorrata.operators import protect as X
from prorrata.plans import jobs
from prorrata.plans import protection as P

# Made-up passphrases for the test; not real credentials.
PHRASE, OTHER = "test phrase alpha", "test phrase beta"


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def clear(spark, sf):
    return P.long_form(jobs.personal_tables(spark, sf), "string").cache()


@pytest.fixture
def store(spark, sf, tmp_path):
    jobs.encrypt_personal_data(spark, sf, PHRASE, str(tmp_path))
    return str(tmp_path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_round_trip(spark, clear, store):
    tables = P.stored_tables(spark, store)
    assert dict(tables["persona"].dtypes)["dni"] == dict(tables["pago"].dtypes)["cuentaOrigen"] == "binary"
    assert _same(jobs.decrypt_personal_data(spark, store, PHRASE), clear)
    assert dict(P.stored_tables(spark, store)["persona"].dtypes)["dni"] == "bigint"


def test_ciphertext_differs_per_run(spark, sf, store):
    again = jobs.encrypt_personal_data(spark, sf, PHRASE)
    assert P.long_form(P.stored_tables(spark, store)).join(again, ["tabla", "clave", "columna", "valor"]).count() == 0


def test_wrong_passphrase_changes_nothing(spark, store):
    before = P.long_form(P.stored_tables(spark, store)).collect()
    for job in (lambda: P.unprotect_tables(spark, store, OTHER), lambda: P.change_passphrase(spark, store, OTHER, PHRASE)):
        with pytest.raises(X.DecryptionError):
            job()
    assert sorted(P.long_form(P.stored_tables(spark, store)).collect()) == sorted(before)


def test_moved_ciphertext_fails(spark):
    key = X.derive_key(PHRASE, b"salt made up for the test")
    table = spark.createDataFrame([(1, "11"), (2, "22"), (3, None)], "idPago bigint, cuentaOrigen string")
    hidden = X.encrypt_table(table, "pago", key)
    X.check_decrypted({"pago": X.decrypt_table(hidden, "pago", key)})
    with pytest.raises(X.DecryptionError):
        X.check_decrypted({"pago": X.decrypt_table(hidden.withColumn("idPago", F.col("idPago") + 1), "pago", key)})


def test_rotation(spark, clear, store):
    rotated = jobs.rotate_encryption_key(spark, store, OTHER, PHRASE)
    assert _same(rotated.select("tabla", "clave", "columna"), clear.select("tabla", "clave", "columna"))
    with pytest.raises(X.DecryptionError):
        P.unprotect_tables(spark, store, PHRASE)
    assert _same(jobs.decrypt_personal_data(spark, store, OTHER), clear)


def test_key_is_redacted_in_a_session_without_the_setting(spark):
    plain = spark.newSession()
    plain.conf.unset(X.REDACTION)
    plain.conf.set(X.REDACTION, "nothing-to-hide")
    X.hide_keys(plain)
    key = X.derive_key(PHRASE, b"salt made up for the test")
    df = X.encrypt_table(plain.createDataFrame([(1, "11")], "idPago bigint, cuentaOrigen string"), "pago", key)
    plan = plain._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "extended")
    assert "aes_encrypt" in plan and key not in plan.lower()
