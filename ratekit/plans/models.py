"""A Poisson log-linear model of deaths with population as exposure.

``deaths ~ Poisson(population * exp(intercept + e[ethnicity] + s[gender] +
b[age_band] + c[cause]))``, fitted by Spark ML's generalized linear
regression (iteratively reweighted least squares; each iteration is one
distributed aggregation of the normal equations). Reference levels get
estimate 0; a level with no deaths at all has an unbounded estimate and is
reported as null.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.operators.grids import distinct_levels

FACTORS = ("ethnicity", "gender", "age_band", "icd_code")


def model_rows(tidy: DataFrame) -> DataFrame:
    """Complete rows with positive population, and the 10-year age band."""
    ok = (
        F.col("deaths").isNotNull()
        & F.col("age").isNotNull()
        & F.col("ethnicity").isNotNull()
        & F.col("gender").isNotNull()
        & F.col("icd_code").isNotNull()
        & (F.col("population") > 0)
    )
    band = F.when(F.col("age") >= 90, F.lit(9)).otherwise(F.floor(F.col("age") / 10)).cast("int")
    return tidy.where(ok).withColumn("age_band", band.cast("string"))


def fit_poisson_rates(
    tidy: DataFrame,
    reference: dict | None = None,
    max_iter: int = 50,
) -> DataFrame:
    """Fit the model and return ``term, level, estimate, rate_ratio`` rows."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    rows = model_rows(tidy).cache()
    spark = tidy.sparkSession
    levels = {f: [str(v) for v in distinct_levels(rows, f)] for f in FACTORS}
    ref = {"ethnicity": "white_nh", "gender": "Female", "age_band": "0"}
    ref["icd_code"] = levels["icd_code"][0] if levels["icd_code"] else None
    if reference:
        ref.update(reference)
    totals = {
        f: {str(r[0]): r[1] for r in rows.groupBy(f).agg(F.sum("deaths")).collect()} for f in FACTORS
    }
    dummies, names = [], []
    unbounded = set()
    for f in FACTORS:
        for lv in levels[f]:
            if lv == ref[f]:
                continue
            if totals[f].get(lv, 0.0) <= 0.0:
                unbounded.add((f, lv))
                continue
            name = f"x_{len(names)}"
            dummies.append(F.when(F.col(f).cast("string") == lv, F.lit(1.0)).otherwise(F.lit(0.0)).alias(name))
            names.append((f, lv, name))
    # Rows in a level with no deaths only pin that level's estimate at minus
    # infinity; they carry no information about the other parameters.
    keep = F.lit(True)
    for f, lv in unbounded:
        keep = keep & (F.col(f).cast("string") != lv)
    design = rows.where(keep).select(
        F.col("deaths").cast("double").alias("deaths"),
        F.ln(F.col("population").cast("double")).alias("log_exposure"),
        *dummies,
    )
    if names:
        design = VectorAssembler(inputCols=[n for _f, _lv, n in names], outputCol="features").transform(design)
    else:
        design = design.withColumn("features", F.array().cast("array<double>"))
    glm = GeneralizedLinearRegression(
        family="poisson", link="log", featuresCol="features", labelCol="deaths",
        offsetCol="log_exposure", maxIter=max_iter, tol=1e-10, regParam=0.0,
    )
    model = glm.fit(design)
    coef = {(f, lv): float(model.coefficients[i]) for i, (f, lv, _n) in enumerate(names)}
    out = [("intercept", None, float(model.intercept))]
    for f in FACTORS:
        for lv in levels[f]:
            if lv == ref[f]:
                out.append((f, lv, 0.0))
            elif (f, lv) in unbounded:
                out.append((f, lv, None))
            else:
                out.append((f, lv, coef[(f, lv)]))
    rows.unpersist()
    result = [(t, lv, est, None if est is None else math.exp(est)) for t, lv, est in out]
    return spark.createDataFrame(result, "term string, level string, estimate double, rate_ratio double")
