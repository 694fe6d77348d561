"""Outcome model: a binomial logit with backward-difference coded factors, fitted on Spark."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def backward_difference(levels: list[str], factor: str, column: str) -> list[tuple[str, F.Column]]:
    """Contrast columns of a factor: for k sorted levels, column j (1..k-1) is (j - k) / k for
    levels 1..j and j / k above. Named ``factor:level_{j+1}``."""
    k = len(levels)
    out = []
    for j in range(1, k):
        low = set(levels[:j])
        expr = F.when(F.col(column).isin(*low), F.lit((j - k) / k)).otherwise(F.lit(j / k))
        out.append((f"{factor}:{levels[j]}", expr))
    return out


def _identifiable(design: DataFrame, n: int) -> list[int]:
    """Indices of contrast columns that are not linear combinations of the intercept and earlier ones.

    Aliased columns are undefined terms of the model and are left out. Spark
    adds up the products of all columns; elimination on that small matrix leaves
    nothing of a column that earlier ones make up.
    """
    columns = [F.lit(1.0), *(F.col(f"c{i}") for i in range(n))]
    pairs = [(i, j) for i in range(n + 1) for j in range(i, n + 1)]
    sums = design.agg(*[F.sum(columns[i] * columns[j]).alias(f"{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((n + 1, n + 1))
    for i, j in pairs:
        products[i, j] = products[j, i] = sums[f"{i}_{j}"]
    sizes, kept = products.diagonal().copy(), []
    for j in range(n + 1):
        if products[j, j] > 1e-9 * sizes[j]:
            kept.append(j)
            products -= np.outer(products[:, j], products[j]) / products[j, j]
    return [j - 1 for j in kept[1:]]


def outcome_model(perspective: DataFrame, factors=("own_hero", "other_hero", "other_pick"), label: str = "won", max_iter: int = 50) -> DataFrame:
    """Logit of winning on the factors with an intercept; coefficients, errors, z and p-values.

    A fit that has not converged after ``max_iter`` rounds is an error.

    Rows are first grouped by factor levels into (wins, losses) weights, so the
    fit runs over at most one row per level combination and outcome; the
    likelihood equals that of the raw rows.
    """
    spark = perspective.sparkSession
    rows = perspective.where(F.col(label).isNotNull())
    for f in factors:
        rows = rows.where(F.col(f).isNotNull())
    grouped = rows.groupBy(*factors).agg(
        F.count_if(F.col(label)).cast("double").alias("wins"), F.count_if(~F.col(label)).cast("double").alias("losses")
    )
    # Levels per factor: one small distinct list each (bounded by the card catalogue).
    contrasts = []
    for f in factors:
        levels = sorted(r[0] for r in grouped.select(f).distinct().collect())
        contrasts += backward_difference(levels, f, f)
    names = [n for n, _ in contrasts]
    design = grouped.select(*[e.alias(f"c{i}") for i, (_, e) in enumerate(contrasts)], "wins", "losses")
    stacked = design.select(
        *[f"c{i}" for i in range(len(contrasts))],
        F.inline(F.array(F.struct(F.lit(1.0).alias("y"), F.col("wins").alias("w")), F.struct(F.lit(0.0).alias("y"), F.col("losses").alias("w")))),
    ).where(F.col("w") > 0)
    schema = "term string, coefficient double, std_error double, z double, p_value double"
    if stacked.isEmpty():
        return spark.createDataFrame([], schema)
    keep = _identifiable(design, len(contrasts))
    names = [names[i] for i in keep]
    stacked = stacked.select(*[F.col(f"c{i}").alias(f"k{j}") for j, i in enumerate(keep)], "y", "w")
    cols = [f"k{j}" for j in range(len(keep))]
    if cols:
        assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(stacked)
    else:
        from pyspark.ml.linalg import Vectors, VectorUDT

        empty = F.udf(lambda: Vectors.dense([]), VectorUDT())
        assembled = stacked.withColumn("features", empty())
    glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="y", weightCol="w", maxIter=max_iter, fitIntercept=True)
    model = glm.fit(assembled)
    if model.summary.numIterations >= max_iter:
        raise ValueError(f"the fit has not converged after {max_iter} rounds")
    errors = list(model.summary.coefficientStandardErrors)
    coefs = list(model.coefficients) + [model.intercept]
    terms = names + ["Intercept"]
    out = []
    for term, b, se in zip(terms, coefs, errors):
        if se is None or not math.isfinite(se) or se <= 0:
            continue
        z = b / se
        out.append((term, float(b), float(se), float(z), float(math.erfc(abs(z) / math.sqrt(2.0)))))
    return spark.createDataFrame(out, schema)
