"""Column protection: personal and bank-account columns as ciphertext bound to their row.

Values are encrypted with AES-256-GCM inside Spark (`aes_encrypt`), with the
table, the row key and the column name as additional authenticated data, so a
ciphertext moved to another row or column fails to decrypt. The key is derived
from the passphrase with salted PBKDF2 on the driver; only the derived key enters
the plan, and `hide_keys` has the session redact it from plan strings and logs. NULL stays NULL.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PBKDF2_ROUNDS = 200_000
REDACTION = "spark.sql.redaction.string.regex"
KEY_PATTERN = "(?i)[0-9a-f]{64}"

# Protected columns per table, the row key columns, and the clear type of each column.
PROTECTED = {
    "persona": (["idPersona"], {"dni": "bigint", "email": "string", "telefono": "string", "cuentaOrigen": "string"}),
    "unidad_funcional": (["idConsorcio", "numeroUnidadFuncional"], {"cuentaOrigen": "string"}),
    "pago": (["idPago"], {"cuentaOrigen": "string"}),
}


class DecryptionError(RuntimeError):
    """Raised when any protected value fails to decrypt; nothing is written."""


def hide_keys(spark: SparkSession) -> None:
    """Have the session redact derived keys, beside whatever it redacts already."""
    known = spark.conf.get(REDACTION, None)
    if not known:
        spark.conf.set(REDACTION, KEY_PATTERN)
    elif KEY_PATTERN not in known:
        spark.conf.set(REDACTION, f"{known}|{KEY_PATTERN}")


def derive_key(passphrase: str, salt: bytes) -> str:
    """Hex of a 256-bit AES key derived from the passphrase."""
    if not passphrase:
        raise ValueError("a passphrase is required")
    return hashlib.pbkdf2_hmac("sha256", passphrase.encode("utf-8"), salt, PBKDF2_ROUNDS).hex()


def _key(hex_key: str) -> Column:
    return F.unhex(F.lit(hex_key))


def _aad(table: str, clave: Column, column: str) -> Column:
    return F.concat_ws("|", F.lit(table), clave, F.lit(column)).cast("binary")


def row_key(table: str) -> Column:
    keys, _ = PROTECTED[table]
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def encrypt_table(df: DataFrame, table: str, hex_key: str) -> DataFrame:
    """The table with each protected column replaced by binary ciphertext."""
    _, cols = PROTECTED[table]
    clave = row_key(table)
    out = df
    for c in cols:
        enc = F.aes_encrypt(F.col(c).cast("string").cast("binary"), _key(hex_key), F.lit("GCM"), F.lit("DEFAULT"),
                            F.lit(""), _aad(table, clave, c))
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), enc))
    return out


def decrypt_table(df: DataFrame, table: str, hex_key: str) -> DataFrame:
    """The table with protected columns decrypted to their clear types.

    A value that fails to decrypt becomes NULL and its column is flagged in
    `_fallos`; `check_decrypted` turns any failure into an error.
    """
    _, cols = PROTECTED[table]
    clave = row_key(table)
    out = df
    fails = []
    for c, typ in cols.items():
        dec = F.try_aes_decrypt(F.col(c), _key(hex_key), F.lit("GCM"), F.lit("DEFAULT"), _aad(table, clave, c))
        out = out.withColumn(f"_{c}_bad", F.col(c).isNotNull() & dec.isNull())
        out = out.withColumn(c, dec.cast("string").cast(typ))
        fails.append(F.col(f"_{c}_bad").cast("int"))
    return out.withColumn("_fallos", sum(fails[1:], fails[0])).drop(*[f"_{c}_bad" for c in cols])


def check_decrypted(tables: dict[str, DataFrame]) -> None:
    """Raise DecryptionError when any decrypted table has a failed value."""
    for name, df in tables.items():
        bad = df.filter(F.col("_fallos") > 0).limit(1).count()
        if bad:
            raise DecryptionError(f"values of {name} do not decrypt with this passphrase and row key")


def protected_values(df: DataFrame, table: str, value_type: str = "binary") -> DataFrame:
    """Long form of a protected table: tabla, clave, columna, valor; NULL values give no row."""
    _, cols = PROTECTED[table]
    items = F.explode(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).cast(value_type).alias("valor"))
                                for c in cols])).alias("x")
    return (df.select(F.lit(table).alias("tabla"), row_key(table).alias("clave"), items)
            .select("tabla", "clave", "x.columna", "x.valor").filter(F.col("valor").isNotNull()))


def unique_not_null(df: DataFrame, column: str) -> bool:
    """True when `column` has no NULL and no repeated value."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count(column).alias("nn"),
                 F.count_distinct(column).alias("d")).first()
    return row["n"] == row["nn"] == row["d"]
