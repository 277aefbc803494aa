"""Protected tables on shared storage: encrypt, decrypt, and change the passphrase.

A store holds a folder per written state of the three personal tables, and the table
`vigente` with one row per state that took effect; the last row is in force. A job
writes its state completely and adds the row at the end, so a job that fails or stops
changes nothing.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prorrata.operators import protect as X


def _put_in_force(spark: SparkSession, store: str, tables: dict[str, DataFrame], salt: bytes | None) -> dict[str, DataFrame]:
    state = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.parquet(f"{store}/{state}/{name}")
    spark.createDataFrame([(time.time_ns(), state, salt)], "orden bigint, estado string, sal binary").coalesce(1).write.mode(
        "append").parquet(f"{store}/vigente")
    return stored_tables(spark, store)


def _in_force(spark: SparkSession, store: str):
    return spark.read.parquet(f"{store}/vigente").orderBy(F.col("orden").desc()).first()


def stored_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The three tables as they are in force."""
    state = _in_force(spark, store)["estado"]
    return {name: spark.read.parquet(f"{store}/{state}/{name}") for name in X.PROTECTED}


def protect_tables(spark: SparkSession, tables: dict[str, DataFrame], store: str, passphrase: str) -> dict[str, DataFrame]:
    """Write `persona`, `unidad_funcional` and `pago` with encrypted columns, under a new random salt."""
    X.hide_keys(spark)
    salt = os.urandom(16)
    key = X.derive_key(passphrase, salt)
    return _put_in_force(spark, store, {t: X.encrypt_table(df, t, key) for t, df in tables.items()}, salt)


def _decrypted(spark: SparkSession, store: str, passphrase: str) -> dict[str, DataFrame]:
    """The clear tables, after a check that every value decrypts and every person has an id of their own."""
    X.hide_keys(spark)
    salt = _in_force(spark, store)["sal"]
    if salt is None:
        raise X.DecryptionError("the stored tables are not encrypted")
    key = X.derive_key(passphrase, bytes(salt))
    clear = {t: X.decrypt_table(df, t, key) for t, df in stored_tables(spark, store).items()}
    X.check_decrypted(clear)
    if not X.unique_not_null(clear["persona"], "dni"):
        raise X.DecryptionError("person dni is not unique and not null after decryption")
    return {t: df.drop("_fallos") for t, df in clear.items()}


def unprotect_tables(spark: SparkSession, store: str, passphrase: str) -> dict[str, DataFrame]:
    """Write the tables with clear, typed columns. A value that does not decrypt raises and changes nothing.

    An account that was null before encryption is null again.
    """
    return _put_in_force(spark, store, _decrypted(spark, store, passphrase), None)


def change_passphrase(spark: SparkSession, store: str, old: str, new: str) -> dict[str, DataFrame]:
    """Write the tables encrypted under another passphrase. Clear values are never written."""
    return protect_tables(spark, _decrypted(spark, store, old), store, new)


def long_form(tables: dict[str, DataFrame], value_type: str = "binary") -> DataFrame:
    """One row per protected value that is not null: tabla, clave, columna, valor."""
    return reduce(DataFrame.unionByName, [X.protected_values(df, t, value_type) for t, df in tables.items()])
