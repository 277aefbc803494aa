"""Learned and statistical forecasts: delinquency risk per unit and next-month
expenses per building and category.

Both train on features built with DataFrame operations; the risk model is a
distributed logistic regression from Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prorrata.functions import index_month, index_year, period_index
from prorrata.operators.billing import BILL_KEY, UNIT, active_units
from prorrata.session import store

RISK_FEATURES = ["en_deuda", "deuda_rel", "interes_rel", "pagado_rel", "meses_deuda", "coeficiente", "con_inquilino"]


def risk_features(bills: DataFrame, links: DataFrame, units: DataFrame, people_links: DataFrame) -> DataFrame:
    """One feature row per bill, with the label `deuda_siguiente` (next month in debt)
    where the unit's bill of the next month exists."""
    paid = links.groupBy(*BILL_KEY).agg(F.sum("importe").alias("_paid"))
    tenant = (people_links.filter(F.col("rol") == "inquilino").select(*UNIT).distinct()
              .withColumn("con_inquilino", F.lit(1.0)))
    b = (bills.withColumn("k", period_index("anio", "mes"))
         .join(paid, BILL_KEY, "left")
         .join(units.select(*UNIT, F.col("coeficiente").cast("double").alias("coeficiente")), UNIT, "left")
         .join(tenant, UNIT, "left"))
    scale = F.greatest(F.abs(F.col("totalAPagar").cast("double")), F.lit(1.0))
    w = Window.partitionBy(*UNIT).orderBy("k")
    pos = (F.col("deuda") > 0).cast("double")
    b = b.withColumn("en_deuda", pos)
    # Months in a row with debt up to this bill: a running count reset by each paid-up month.
    b = b.withColumn("_reset", F.sum(1.0 - F.col("en_deuda")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    b = b.withColumn("meses_deuda", F.sum("en_deuda").over(
        Window.partitionBy(*UNIT, "_reset").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)))
    # The unit's next bill, if it is that of the next month.
    b = b.withColumn("deuda_siguiente", F.when(F.lead("k").over(w) == F.col("k") + 1, F.lead("en_deuda").over(w)))
    return (b.select(*BILL_KEY, "k",
                    "en_deuda",
                    (F.col("deuda").cast("double") / scale).alias("deuda_rel"),
                    (F.col("interesPorMora").cast("double") / scale).alias("interes_rel"),
                    (F.coalesce("_paid", F.lit(0)).cast("double") / scale).alias("pagado_rel"),
                    "meses_deuda", F.coalesce("coeficiente", F.lit(0.0)).alias("coeficiente"),
                    F.coalesce("con_inquilino", F.lit(0.0)).alias("con_inquilino"),
                    "deuda_siguiente"))


def _fit(train: DataFrame):
    """Fit on the assembled features, kept in memory and on disk for the iterations
    (lost blocks are recomputed from lineage) and released afterwards."""
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="deuda_siguiente", maxIter=50, regParam=0.01)
    data = assembler.transform(train).select("features", "deuda_siguiente").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = lr.fit(data)
    finally:
        data.unpersist()
    return assembler, model


def delinquency_risk(bills: DataFrame, links: DataFrame, units: DataFrame, people_links: DataFrame) -> DataFrame:
    """Probability that each active unit carries debt next month, from its latest bill.

    Trained on every pair of consecutive billed months in the history. A unit that was
    never billed is scored as one without debt or payments; its base month is null. The
    features are stored, as both training and scoring read them.
    """
    feats = store(risk_features(bills, links, units, people_links), "risk-features")
    train = feats.filter(F.col("deuda_siguiente").isNotNull())
    assembler, model = _fit(train)
    w = Window.partitionBy(*UNIT).orderBy(F.col("k").desc())
    last_bill = feats.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "coeficiente")
    latest = (active_units(units).select(*UNIT, F.col("coeficiente").cast("double").alias("coeficiente"))
              .join(last_bill, UNIT, "left").fillna(0.0, RISK_FEATURES))
    scored = model.transform(assembler.transform(latest))
    prob = vector_to_array("probability")[1]
    return scored.select(
        *UNIT, F.col("anio").alias("anioBase"), F.col("mes").alias("mesBase"),
        prob.alias("probabilidad"),
        F.when(prob >= 0.66, "alto").when(prob >= 0.33, "medio").otherwise("bajo").alias("riesgo"))


def evaluate_delinquency_model(bills: DataFrame, links: DataFrame, units: DataFrame, people_links: DataFrame,
                               holdout_months: int = 6) -> float:
    """Area under ROC on the last `holdout_months` of history, training on the months before."""
    feats = risk_features(bills, links, units, people_links).filter(F.col("deuda_siguiente").isNotNull())
    cut = feats.agg(F.max("k")).first()[0] - holdout_months
    assembler, model = _fit(feats.filter(F.col("k") <= cut))
    pred = model.transform(assembler.transform(feats.filter(F.col("k") > cut)))
    return BinaryClassificationEvaluator(labelCol="deuda_siguiente").evaluate(pred)


def expense_forecast(lines: DataFrame, extra_lines: DataFrame | None = None, window: int = 12) -> DataFrame:
    """Next-month expense forecast per building and category.

    The forecast blends the mean of the last three months with a least-squares
    trend over the last `window` months of the category, never below 0. Months
    without a line for the category count as 0 from its first month on.
    """
    monthly = lines.groupBy("idConsorcio", "categoria", period_index("anio", "mes").alias("k")).agg(
        F.sum("importe").cast("double").alias("y"))
    if extra_lines is not None:
        monthly = monthly.unionByName(
            extra_lines.groupBy("idConsorcio", F.lit("extraordinario").alias("categoria"),
                                period_index("anio", "mes").alias("k")).agg(F.sum("importe").cast("double").alias("y")))
    span = monthly.groupBy("idConsorcio").agg(F.max("k").alias("k_last"))
    since = monthly.groupBy("idConsorcio", "categoria").agg(F.min("k").alias("k_first")).join(span, "idConsorcio")
    months = since.select("idConsorcio", "categoria", "k_last", F.explode(F.sequence(
        F.greatest("k_first", F.col("k_last") - window + 1), "k_last")).alias("k"))
    series = months.join(monthly, ["idConsorcio", "categoria", "k"], "left").fillna(0.0, ["y"])
    w = Window.partitionBy("idConsorcio", "categoria").orderBy(F.col("k").desc())
    recent = series.withColumn("_r", F.row_number().over(w))
    stats = recent.groupBy("idConsorcio", "categoria", "k_last").agg(
        F.count(F.lit(1)).alias("meses"),
        (F.sum(F.when(F.col("k") > F.col("k_last") - 3, F.col("y")).otherwise(0)) / F.lit(3.0)).alias("promedio3"),
        F.regr_slope("y", "k").alias("tendencia"), F.regr_intercept("y", "k").alias("_b"))
    k_next = F.col("k_last") + 1
    trend = F.col("_b") + F.col("tendencia") * k_next
    forecast = F.greatest(F.lit(0.0), F.when(F.col("tendencia").isNull(), F.col("promedio3"))
                          .otherwise((F.col("promedio3") + trend) / 2))
    return stats.select("idConsorcio", "categoria", index_year(k_next).alias("anio"), index_month(k_next).alias("mes"),
                        F.round(forecast, 2).cast("decimal(18,2)").alias("pronostico"),
                        F.round("promedio3", 2).cast("decimal(18,2)").alias("promedio3"),
                        F.col("tendencia").cast("double").alias("tendencia"), F.col("meses").cast("int").alias("meses"))
