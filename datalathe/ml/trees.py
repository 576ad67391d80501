"""Tree models on MLlib: entropy and Gini classifiers, regression trees and
forests, importances, and a bagged forest scored out of bag."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datalathe.ml.linear import assemble
from datalathe.session import cut_lineage


def tree_classifier(train: DataFrame, features: Sequence[str], label: str, max_depth: int = 10,
                    impurity: str = "entropy", seed: int = 42):
    """Binary classification tree with majority leaves; nodes under two rows
    are not split."""
    dt = DecisionTreeClassifier(featuresCol="features", labelCol=label, impurity=impurity,
                                maxDepth=max_depth, minInstancesPerNode=1, seed=seed)
    return dt.fit(assemble(train, features))


def forest_classifier(train: DataFrame, features: Sequence[str], label: str, trees: int = 100,
                      max_depth: int = 5, seed: int = 42, impurity: str = "gini"):
    """Seeded random-forest classifier (Gini impurity by default)."""
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=max_depth,
                                impurity=impurity, seed=seed)
    return rf.fit(assemble(train, features))


def classify(model, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Predictions with the probability of label 1 as a plain column."""
    out = model.transform(assemble(df, features))
    return (out.withColumn("probability_1", vector_to_array("probability")[1])
            .withColumn("prediction", F.col("prediction").cast("int"))
            .drop("features", "rawPrediction", "probability"))


def feature_importance(model, features: Sequence[str]) -> DataFrame:
    """Impurity importances ranked from highest (rank 1)."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    imp = model.featureImportances.toArray()
    rows = [(f, float(v)) for f, v in zip(features, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window

    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))


def tree_regressor(train: DataFrame, features: Sequence[str], target: str, max_depth: int = 10, seed: int = 42):
    """Squared-error regression tree."""
    dt = DecisionTreeRegressor(featuresCol="features", labelCol=target, maxDepth=max_depth,
                               minInstancesPerNode=1, seed=seed)
    return dt.fit(assemble(train, features))


def forest_regressor(train: DataFrame, features: Sequence[str], target: str, trees: int = 100,
                     max_depth: int = 10, seed: int = 42):
    """Regression forest averaging its trees."""
    rf = RandomForestRegressor(featuresCol="features", labelCol=target, numTrees=trees, maxDepth=max_depth,
                               seed=seed)
    return rf.fit(assemble(train, features))


def bagged_forest(bags: DataFrame, rows: DataFrame, key: str, features: Sequence[str], label: str,
                  trees: int, max_depth: int = 10, subset: str = "onethird", seed: int = 42,
                  parallelism: int = 8) -> DataFrame:
    """One entropy tree per bootstrap bag, random feature subsets at every
    node, each tree's votes cast only on the rows outside its bag.

    ``bags`` holds ``(replica, key, weight)`` with weight >= 1 for rows in the
    bag. Each tree is an MLlib fit on its bag with ``weightCol``; fits are
    submitted from a small thread pool so Spark runs several at once.
    Returns one row per (replica, key) out-of-bag vote.
    """
    rows = rows.cache()
    data = assemble(rows, features).select(key, label, "features").cache()

    def fit(r: int):
        bag = bags.filter(F.col("replica") == r).select(key, F.col("weight").cast("double").alias("w"))
        train = data.join(bag, key)
        rf = RandomForestClassifier(featuresCol="features", labelCol=label, weightCol="w", numTrees=1,
                                    bootstrap=False, featureSubsetStrategy=subset, impurity="entropy",
                                    maxDepth=max_depth, seed=seed + r)
        return r, rf.fit(train)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = list(pool.map(fit, range(trees)))
    votes = None
    for r, model in models:
        out_of_bag = data.join(bags.filter(F.col("replica") == r).select(key), key, "left_anti")
        v = model.transform(out_of_bag).select(F.lit(r).alias("replica"), key,
                                               F.col("prediction").cast("int").alias("vote"))
        votes = v if votes is None else votes.unionByName(v)
    votes = cut_lineage(votes)
    data.unpersist()
    rows.unpersist()
    return votes
