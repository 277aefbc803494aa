"""Bills as they come out if an account's payments count for every unit that it pays for.

Billing credits what an account pays to a single unit. A trust that pays for many units
therefore leaves all others with debts, and interest, that they do not owe. Here each month's payments
are split among all units of the account, in proportion to their bills of that month.

The bills of one unit then depend on those of all units of its account, so the months are
billed one after the other, each stored before the next. Only units that share an account
take part. Units of one account are spread over a fixed number of slices, and only sums of
slices are brought together, so that no task gets all units of a large trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prorrata.functions import index_month, index_year, period_index
from prorrata.operators import billing as B
from prorrata.operators.loads import PLACEHOLDER_ACCOUNT
from prorrata.session import new_run_dir

#: Parts that the units of one account are spread over.
SLICES = 64
PART = "decimal(24,3)"


def units_sharing_accounts(units: DataFrame) -> DataFrame:
    """Active units whose account pays for other active units too."""
    held = B.active_units(units).where(F.col("cuentaOrigen").isNotNull() & (F.col("cuentaOrigen") != PLACEHOLDER_ACCOUNT))
    several = held.groupBy("cuentaOrigen").count().where("count > 1").select("cuentaOrigen")
    return held.join(several, "cuentaOrigen", "left_semi")


def split_payments(bills: DataFrame, paid: DataFrame) -> DataFrame:
    """Add `aplicado` to one month's `bills`: the unit's part of what its account paid.

    `bills` has the unit, `cuentaOrigen` and `totalAPagar`, `paid` one row with `paid` for each account.
    Parts follow the totals, negative ones counting as 0, or are equal if all are 0. They are
    cut to cents; what remains goes to the account's first unit.
    """
    spread = bills.withColumn("slice", F.pmod(F.xxhash64(*B.UNIT), F.lit(SLICES)))
    owed = F.greatest(F.col("totalAPagar") * 100, F.lit(0)).cast("decimal(18,0)")
    account = Window.partitionBy("cuentaOrigen")
    slices = (spread.groupBy("cuentaOrigen", "slice").agg(F.sum(owed).alias("owed"), F.count(F.lit(1)).alias("n"),
                                                          F.min(F.struct(*B.UNIT)).alias("first"))
              .select("cuentaOrigen", "slice", F.sum("owed").over(account).cast("decimal(20,0)").alias("all_owed"),
                      F.sum("n").over(account).alias("n"), F.min("first").over(account).alias("first"))
              .join(paid, "cuentaOrigen"))
    rated = (spread.join(slices, ["cuentaOrigen", "slice"], "left")
             .withColumn("mills", (F.col("paid") * 1000).cast("decimal(19,0)"))
             .withColumn("weight", F.when(F.col("all_owed") > 0, owed).otherwise(1).cast("decimal(18,0)"))
             .withColumn("weights", (F.when(F.col("all_owed") > 0, F.col("all_owed")).otherwise(F.col("n")) * 10).cast("decimal(22,0)"))
             .withColumn("part", (F.expr("(mills * weight) div weights").cast("decimal(20,0)") / 100).cast(PART)))
    rest = (rated.where("paid is not null").groupBy("cuentaOrigen", "first", "paid").agg(F.sum("part").alias("given"))
            .select("first.*", (F.col("paid") - F.col("given")).alias("rest")))
    part = F.coalesce("part", F.lit(0)) + F.coalesce("rest", F.lit(0))
    return rated.select(*bills.columns, "part").join(rest, B.UNIT, "left").select(*bills.columns, part.cast(PART).alias("aplicado"))


def replay_shared(units: DataFrame, periods: DataFrame, headers: DataFrame, payments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Bills of all units that share an account: the bill's key, `aplicado`, `deuda` and `totalAPagar`."""
    spark = units.sparkSession
    folder = new_run_dir(spark, "shared-payments")
    sharing = units_sharing_accounts(units)
    months = schedule.select("anio", "mes", "fechaEmision", "fechaPrimerVenc", "fechaSegundoVenc", period_index("anio", "mes").alias("k"))
    numbers = sorted(r.k for r in months.select("k").collect())

    shares = B.prorate_expenses(sharing, periods, headers).join(F.broadcast(months), ["anio", "mes"])
    (shares.join(sharing.select(*B.UNIT, "cuentaOrigen"), B.UNIT).repartition("k", F.pmod(F.xxhash64(*B.UNIT), F.lit(SLICES)))
     .write.partitionBy("k").parquet(f"{folder}/shares"))
    dated = payments.where(F.col("fecha").isNotNull()).join(sharing.select("cuentaOrigen").distinct(), "cuentaOrigen", "left_semi")
    (dated.groupBy("cuentaOrigen", period_index(F.year("fecha"), F.month("fecha")).alias("k")).agg(F.sum("importe").cast(PART).alias("paid"))
     .repartition("k").write.partitionBy("k").parquet(f"{folder}/paid"))

    shares = spark.read.schema(f"idConsorcio bigint, numeroUnidadFuncional int, anio int, mes int, expensasOrdinarias {B.MONEY}, "
                               f"expensasExtraordinarias {B.MONEY}, fechaEmision date, fechaPrimerVenc date, fechaSegundoVenc date, "
                               "cuentaOrigen string, k int").parquet(f"{folder}/shares")
    paid = spark.read.schema(f"cuentaOrigen string, paid {PART}, k int").parquet(f"{folder}/paid")
    billed = (f"idConsorcio bigint, numeroUnidadFuncional int, anio int, mes int, fechaPrimerVenc date, fechaSegundoVenc date, "
              f"cuentaOrigen string, deuda {B.MONEY}, totalAPagar {B.MONEY}, aplicado {PART}")
    done: dict[int, str] = {}
    for k in numbers:
        before = spark.read.schema(billed).parquet(done[k - 1]) if k - 1 in done else spark.createDataFrame([], billed)
        before = before.select(*B.UNIT, F.struct("totalAPagar", "fechaPrimerVenc", "fechaSegundoVenc", "aplicado").alias("prev"))
        amounts = B.bill_amounts(F.col("prev").isNotNull(), F.col("prev.totalAPagar"), F.col("prev.fechaPrimerVenc"),
                                 F.col("prev.fechaSegundoVenc"), F.col("prev.aplicado"), F.col("fechaEmision"),
                                 F.col("expensasOrdinarias"), F.col("expensasExtraordinarias"))
        bills = shares.where(F.col("k") == k).join(before, B.UNIT, "left").select(
            *B.BILL_KEY, "fechaPrimerVenc", "fechaSegundoVenc", "cuentaOrigen", amounts["deuda"].alias("deuda"),
            amounts["totalAPagar"].alias("totalAPagar"))
        done[k] = f"{folder}/bills/{k}"
        split_payments(bills, paid.where(F.col("k") == k).drop("k")).write.parquet(done[k])
    if not done:
        return spark.createDataFrame([], billed).select(*B.BILL_KEY, "aplicado", "deuda", "totalAPagar")
    return spark.read.schema(billed).parquet(*done.values()).select(*B.BILL_KEY, "aplicado", "deuda", "totalAPagar")


def split_shared_payments(units: DataFrame, periods: DataFrame, headers: DataFrame, payments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every bill with its part of the account's payments, beside the total that billing gave it (`totalOriginal`).

    Units that share their account with none keep their bills.
    """
    bills = B.bill_history(units, periods, headers, payments, schedule).select(
        *B.BILL_KEY, F.col("deuda").alias("deudaOriginal"), F.col("totalAPagar").alias("totalOriginal"))
    own = B.payments_by_unit_month(payments, units).withColumn("anio", index_year(F.col("k"))).withColumn(
        "mes", index_month(F.col("k"))).select(*B.BILL_KEY, "paid")
    replayed = replay_shared(units, periods, headers, payments, schedule)
    return bills.join(replayed, B.BILL_KEY, "left").join(own, B.BILL_KEY, "left").select(
        *B.BILL_KEY, F.coalesce("aplicado", "paid", F.lit(0)).cast(PART).alias("aplicado"),
        F.coalesce("deuda", "deudaOriginal").alias("deuda"), F.coalesce("totalAPagar", "totalOriginal").alias("totalAPagar"),
        "totalOriginal")
