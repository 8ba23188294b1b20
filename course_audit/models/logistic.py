"""Distributed logistic regression classifier shared by the course risk models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from course_audit.workspace import materialize

# Feature hashing bounds the model size regardless of the cardinality of categorical features.
HASHED_FEATURES = 4096
# Round well above the floating-point noise caused by summation order, so that results are reproducible.
RISK_DECIMALS = 4


def with_risk(
    df: DataFrame, training_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add `risk`, the probability that `label` is true, fitted on numeric and categorical features of `training_df`.

    Each weight has a standard normal prior (L2 regularization), which shrinks rare categories toward the average.
    If the training data has fewer than two classes, every row gets the Laplace-smoothed positive rate.
    """
    training_df = materialize(
        training_df.select(*feature_cols, F.col("label").cast("double"))
    )
    total, positives = training_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if positives in (0, total):
        return df.withColumn("risk", F.lit((positives + 1) / (total + 2)))

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    model = LogisticRegression(regParam=1 / total, standardization=False).fit(
        hasher.transform(training_df)
    )
    risk = F.round(vector_to_array(F.col("probability"))[1], RISK_DECIMALS)
    return model.transform(hasher.transform(df)).select(*df.columns, risk.alias("risk"))
