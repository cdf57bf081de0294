"""Models over the cleaned panel, for the gaps the cleaning rules cannot fill.

Fitting is a distributed aggregation -- covariances for least squares, gradient
statistics for Spark ML's logistic regression -- and only small coefficient vectors
reach the driver; scoring is a plain column expression or a model transform.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.functions.numbers import to_decimal
from scour.operators._util import any_null

LIFE_FEATURES = ["adult_mortality", "bmi", "ln_gdp", "schooling", "year"]
STATUS_FEATURES = [
    "life", "adult_mortality", "infant_deaths", "under_five_deaths", "bmi", "ln_gdp", "schooling",
]


def _panel(clean: DataFrame) -> DataFrame:
    rows = clean.where(~any_null(["country", "year"]))
    return rows.withColumns(
        {
            "life": to_decimal("life_expectancy", blank="null").cast("double"),
            "ln_gdp": F.when(F.col("gdp") > 0, F.log(F.col("gdp").cast("double"))),
        }
    )


def fit_least_squares(df: DataFrame, features, label: str) -> tuple[float, list[float]]:
    """Ordinary least squares with an intercept, from one distributed aggregate.

    The slopes solve ``Cov(X) b = Cov(X, y)`` and the intercept is
    ``mean(y) - b . mean(X)``. Spark's covariance aggregates are computed with a
    numerically stable, mergeable update, so wide offsets such as calendar years lose
    no precision; only the small covariance matrix reaches the driver.
    """
    cols = [*features, label]
    aggs = [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[: i + 1]):
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c_{i}_{j}"))
    row = df.agg(*aggs).first()
    k = len(features)
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i + 1):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
    slopes = np.linalg.solve(cov[:k, :k], cov[:k, k])
    means = np.array([row[f"m_{i}"] for i in range(k + 1)])
    intercept = float(means[k] - slopes @ means[:k])
    return intercept, [float(b) for b in slopes]


def life_model_fill(clean: DataFrame) -> DataFrame:
    """Ordinary least squares of life expectancy on mortality, BMI, ln(GDP), schooling
    and year, fitted on rows where all are known and positive; predicts every row whose
    life expectancy is still blank and whose features meet the same conditions."""
    rows = _panel(clean)
    usable = (
        F.col("adult_mortality").isNotNull()
        & (F.col("bmi") > 0)
        & (F.col("gdp") > 0)
        & (F.col("schooling") > 0)
    )
    intercept, slopes = fit_least_squares(rows.where(usable & (F.col("life") > 0)), LIFE_FEATURES, "life")
    predicted = F.lit(intercept)
    for name, b in zip(LIFE_FEATURES, slopes):
        predicted = predicted + F.lit(b) * F.col(name).cast("double")
    target = rows.where(usable & (F.col("life_expectancy") == F.lit("")))
    return target.select("row_id", "country", "year", predicted.alias("predicted"))


def status_model(train: DataFrame):
    """A logistic-regression pipeline predicting ``Developed`` (1) against ``Developing``."""
    imputer = Imputer(inputCols=STATUS_FEATURES, outputCols=[f"{c}_f" for c in STATUS_FEATURES])
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in STATUS_FEATURES], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[imputer, assembler, scaler, lr]).fit(train)


def labelled_status_rows(clean: DataFrame) -> DataFrame:
    rows = _panel(clean).withColumns({c: F.col(c).cast("double") for c in STATUS_FEATURES})
    return rows.where(F.col("status").isin("Developing", "Developed")).withColumn(
        "label", F.when(F.col("status") == "Developed", 1.0).otherwise(0.0)
    )


def status_predictions(clean: DataFrame) -> DataFrame:
    """Predicted status for rows whose status is still ``''`` after cleaning."""
    rows = _panel(clean).withColumns({c: F.col(c).cast("double") for c in STATUS_FEATURES})
    blanks = rows.where(F.col("status") == F.lit(""))
    if blanks.isEmpty():
        # nothing left to predict: skip the fit, keep the output columns
        return blanks.select(
            "row_id", "country", "year",
            F.lit(None).cast("string").alias("predicted_status"),
            F.lit(None).cast("double").alias("developed_probability"),
        )
    model = status_model(labelled_status_rows(clean))
    scored = model.transform(blanks)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "row_id", "country", "year",
        F.when(F.col("prediction") == 1.0, F.lit("Developed")).otherwise(F.lit("Developing")).alias("predicted_status"),
        p.alias("developed_probability"),
    )
