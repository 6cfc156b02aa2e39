"""Train and evaluate binary classifiers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

# Round scores to hide floating-point noise from the order of distributed gradient aggregation.
_SCORE_DIGITS = 6


def fit_logistic_score(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Returns a constant 0.5 if the training data does not contain both classes.
    """
    if not _has_both_classes(df, label_col):
        return lit(0.5)
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    training = assembled.select(
        "features", col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.01).fit(training)
    terms = (
        float(weight) * col(name)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), _SCORE_DIGITS)


def area_under_roc(scored: DataFrame, label_col: str) -> float | None:
    """Compute ROC AUC for the ``score`` column, or return None if either class is missing."""
    if not _has_both_classes(scored, label_col):
        return None
    predictions = scored.select("score", col(label_col).cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(predictions)


def _has_both_classes(df: DataFrame, label_col: str) -> bool:
    return bool(df.select(F.min(label_col) != F.max(label_col)).first()[0])
