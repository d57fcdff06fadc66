"""Fit MLlib models on a materialized table and score all of its rows, with a holdout set for evaluation."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from giftatlas.operators.joins import skew_safe_join
from giftatlas.sources.workspace import materialize

NUM_FOLDS = 5
RIDGE_PENALTY = 1e-3

# Smooth each category's rate toward the global rate, as if it had this many additional average rows.
SMOOTHING_ROWS = 50


def is_held_out(*key_cols: Column | str) -> Column:
    """Flag about 20% of keys as holdout. Only the key is hashed, so labels and reruns cannot change the split."""
    return pmod(xxhash64(*key_cols), lit(NUM_FOLDS)) == 0


def _training_label(label: Column) -> Column:
    """Return the label as a double for training rows, and null for all other rows."""
    return when(~col("held_out"), label.cast("double")).alias("label")


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _fit_glm(
    df: DataFrame, features: Sequence[str], label: Column, family: str
) -> Column:
    """Fit a generalised linear model and return its prediction as a column expression.

    Returns a constant if there is only one distinct training label, or null if there are none. Each iteration
    aggregates one small matrix, and the fit converges in a few iterations.
    """
    train_df = df.select(*features, _training_label(label)).filter("label IS NOT NULL")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label).cast("double")
    estimator = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=0.01
    )
    model = estimator.fit(_assemble_features(train_df, features))
    linear = sum(
        (
            col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-linear)) if family == "binomial" else linear


def fit_predict_probability(
    df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Predict the probability of ``label`` with logistic regression fit on labelled rows that are not ``held_out``."""
    return coalesce(_fit_glm(df, features, label, "binomial"), lit(0.5))


def fit_predict_regression(
    df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Predict ``label`` with ridge regression fit on labelled rows that are not ``held_out``; null if there are none."""
    return _fit_glm(df, features, label, "gaussian")


def unpivot_categories(
    df: DataFrame, key: str, category_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``category_cols`` into distinct rows of key, ``kind`` and ``category``, dropping null categories."""
    stack_args = ", ".join(f"'{col_name}', {col_name}" for col_name in category_cols)
    categories = df.selectExpr(
        key, f"stack({len(category_cols)}, {stack_args}) AS (kind, category)"
    )
    return categories.filter("category IS NOT NULL").distinct()


def with_target_encoding(
    df: DataFrame, categories: DataFrame, kinds: Sequence[str], label: Column
) -> DataFrame:
    """Add a leave-one-out target encoding of ``label`` for each category type in ``kinds``.

    The encoding is the mean log lift of the label rate, computed on training rows, over the row's ``categories`` of
    that type. Each row's own label is excluded from its rates to prevent target leakage.
    """
    key = categories.columns[0]
    labels = df.select(key, _training_label(label))
    global_rate = labels.agg(avg("label")).first()[0] or 1.0
    categories = materialize(categories.join(labels, key), "mentions")
    counts = categories.groupBy("kind", "category").agg(
        F.sum("label").alias("hits"), count("label").alias("seen")
    )

    other_sum = expr("ifnull(hits, 0) - ifnull(label, 0)")
    other_count = expr("seen - nvl2(label, 1, 0)")
    log_lift = log(
        (other_sum / global_rate + SMOOTHING_ROWS) / (other_count + SMOOTHING_ROWS)
    )
    encodings = (
        skew_safe_join(
            categories, materialize(counts, "categories"), ["kind", "category"]
        )
        .groupBy(key)
        .agg(*(avg(when(col("kind") == kind, log_lift)).alias(kind) for kind in kinds))
    )
    return df.join(encodings, key, "left").fillna(0.0, list(kinds))


def fit_predict_cluster(
    df: DataFrame, features: Sequence[Column], k: int, seed: int = 1
) -> Column:
    """Fit k-means on standardized features and return the 0-based index of the nearest of the ``k`` centroids."""
    moments = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev
    ]
    if not scaled:
        return lit(0)
    points = df.select(
        *(value.alias(f"x{index}") for index, value in enumerate(scaled))
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(
        _assemble_features(points, points.columns)
    )

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (value - float(coordinate)) ** 2
            for value, coordinate in zip(scaled, centroid)
        )

    distances = array(*map(squared_distance, model.clusterCenters()))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
