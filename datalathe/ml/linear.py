"""Least-squares models: fits, full summaries, backward elimination, scoring
and error measures."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datalathe.functions.cleaning import relative_change


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Put the feature columns into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def linear_regression(train: DataFrame, features: Sequence[str], target: str) -> LinearRegressionModel:
    """Ordinary least squares with intercept and no penalty, solved from the
    normal equations in one distributed pass."""
    lr = LinearRegression(featuresCol="features", labelCol=target, predictionCol="prediction",
                          solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                          standardization=False)
    return lr.fit(assemble(train, features))


def predict(model: LinearRegressionModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Model predictions as a ``prediction`` column beside the input columns."""
    return model.transform(assemble(df, features)).drop("features")


def coefficients(spark, model: LinearRegressionModel, features: Sequence[str]) -> DataFrame:
    """One row per term: the intercept, then each feature's coefficient."""
    rows = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def residual_sums(pred: DataFrame, target: str, prediction: str = "prediction") -> dict:
    """n, SSE, SST and absolute-error sums. The target mean is a one-row
    aggregate read first, then all sums are taken in one more pass."""
    mean = F.lit(pred.agg(F.avg(target)).first()[0])
    e = F.col(prediction) - F.col(target)
    row = pred.agg(F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("sse"),
                   F.sum(F.abs(e)).alias("sae"),
                   F.sum((F.col(target) - mean) ** 2).alias("sst"),
                   F.sum(F.abs(F.col(target) - mean)).alias("sat")).first()
    return row.asDict()


def regression_metrics(pred: DataFrame, target: str, prediction: str = "prediction") -> DataFrame:
    """n, MAE, RMSE, relative absolute and squared error (against predicting
    the mean) and R-squared, as one row computed by Spark."""
    mean = F.lit(pred.agg(F.avg(target)).first()[0])
    e = F.col(prediction) - F.col(target)
    a = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                 F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(F.abs(e)).alias("sae"),
                 F.sum(F.abs(F.col(target) - mean)).alias("sat"), F.sum(e * e).alias("sse"),
                 F.sum((F.col(target) - mean) ** 2).alias("sst"))
    return a.select("n", "mae", "rmse", F.try_divide("sae", "sat").alias("rae"),
                    F.try_divide("sse", "sst").alias("rse"),
                    (F.lit(1.0) - F.try_divide("sse", "sst")).alias("r2"))


def r2_score(pred: DataFrame, target: str, prediction: str = "prediction") -> float | None:
    """1 - SSE / SST against the rows' own target mean; None when the
    target is constant or there are no rows."""
    s = residual_sums(pred, target, prediction)
    return 1.0 - s["sse"] / s["sst"] if s["sst"] else None


def ols_fit_stats(df: DataFrame, features: Sequence[str], target: str) -> dict:
    """Fit OLS on all rows and return coefficients, standard errors, t and
    two-sided p-values (Student's t, n - k - 1 degrees of freedom) plus R²,
    adjusted R², F, AIC and BIC from the residual sum of squares."""
    model = linear_regression(df, features, target)
    summary = model.summary
    n = int(summary.numInstances)
    k = len(features)
    s = residual_sums(predict(model, df, features), target)
    rss, tss = s["sse"], s["sst"]
    dof = n - k - 1
    se = list(summary.coefficientStandardErrors)
    tv = list(summary.tValues)
    coefs = [float(model.intercept)] + [float(c) for c in model.coefficients.toArray()]
    # The summary lists the intercept last; put it first to match ``coefs``.
    se = [se[-1]] + se[:-1]
    tv = [tv[-1]] + tv[:-1]
    pv = list(summary.pValues)
    pv = [pv[-1]] + pv[:-1]
    r2 = 1.0 - rss / tss
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof if dof > 0 else float("nan")
    f_stat = ((tss - rss) / k) / (rss / dof) if dof > 0 and rss > 0 else float("nan")
    loglik = -n / 2.0 * (math.log(2 * math.pi) + math.log(rss / n) + 1.0)
    return {"terms": ["intercept", *features], "coefficient": coefs, "std_error": se, "t_value": tv,
            "p_value": pv, "r2": r2, "adj_r2": adj, "f_stat": f_stat,
            "aic": -2 * loglik + 2 * (k + 1), "bic": -2 * loglik + (k + 1) * math.log(n), "n": n}


def ols_summary(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """One row per term with coefficient, standard error, t, p and the model fit statistics."""
    st = ols_fit_stats(df, features, target)
    rows = [(t, st["coefficient"][i], st["std_error"][i], st["t_value"][i], st["p_value"][i], st["r2"],
             st["adj_r2"], st["f_stat"], st["aic"], st["bic"]) for i, t in enumerate(st["terms"])]
    return df.sparkSession.createDataFrame(
        rows, "term string, coefficient double, std_error double, t_value double, p_value double, "
              "r2 double, adj_r2 double, f_stat double, aic double, bic double")


def backward_elimination(df: DataFrame, features: Sequence[str], target: str, alpha: float = 0.05,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Refit, dropping the feature with the highest p-value (never those in
    ``keep``) while it exceeds ``alpha``. One row per fit: step, number of
    features, adjusted R², the dropped feature and its p-value (NULL on the
    last fit). Each fit is one distributed pass; the loop runs on the driver."""
    current = list(features)
    trace = []
    step = 1
    df = df.cache()
    while True:
        st = ols_fit_stats(df, current, target)
        pv = dict(zip(st["terms"][1:], st["p_value"][1:]))
        candidates = [(p, f) for f, p in pv.items() if f not in set(keep)]
        worst = max(candidates, key=lambda x: (x[0], -current.index(x[1]))) if candidates else None
        if worst is not None and worst[0] > alpha and len(current) > 1:
            trace.append((step, len(current), st["adj_r2"], worst[1], worst[0]))
            current.remove(worst[1])
            step += 1
            continue
        trace.append((step, len(current), st["adj_r2"], None, None))
        break
    df.unpersist()
    return df.sparkSession.createDataFrame(
        trace, "step int, n_features int, adj_r2 double, dropped string, dropped_p double")


def score_rows(model: LinearRegressionModel, df: DataFrame, features: Sequence[str], baseline: str,
               pred_name: str = "pred_price", base_name: str = "zhvi_int",
               change_name: str = "percent_change") -> DataFrame:
    """Predict every row with its features present (targets may be missing);
    prediction and baseline are truncated to integers before the relative
    change, which is NULL for a zero baseline."""
    scored = predict(model, df, features)
    return (scored.withColumn(pred_name, F.col("prediction").cast("long"))
            .withColumn(base_name, F.col(baseline).cast("long"))
            .withColumn(change_name, relative_change(F.col(pred_name).cast("double"),
                                                     F.col(base_name).cast("double"))))


def linear_classifier(train: DataFrame, features: Sequence[str], label: str) -> LinearRegressionModel:
    """Least squares of a 0/1 label on the features (score with :func:`classify_linear`)."""
    return linear_regression(train, features, label)


def classify_linear(model: LinearRegressionModel, df: DataFrame, features: Sequence[str],
                    cut: float = 0.5) -> DataFrame:
    """``score`` is the fitted value and ``prediction`` is 1 at or above ``cut``; a
    row that lacks a feature has no score and prediction 0."""
    score = sum((float(c) * F.col(f) for f, c in zip(features, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return df.withColumn("score", score).withColumn("prediction", F.when(F.col("score") >= cut, 1).otherwise(0))


def compare_models(train: DataFrame, test: DataFrame, candidates: Sequence[tuple[str, Sequence[str]]],
                   target: str) -> DataFrame:
    """Train and test R-squared of least-squares models, one per
    ``(name, features)`` candidate, all on one shared split."""
    rows = []
    for name, feats in candidates:
        model = linear_regression(train, feats, target)
        rows.append((name, r2_score(predict(model, train, feats), target),
                     r2_score(predict(model, test, feats), target)))
    return train.sparkSession.createDataFrame(rows, "model string, train_r2 double, test_r2 double")
