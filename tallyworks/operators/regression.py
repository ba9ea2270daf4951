"""Linear models over categorical features of any cardinality, fitted with MLlib and scored with joins.

Feature hashing maps levels to a fixed number of buckets, which bounds model size without dropping any level.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.workspace import materialize

_NUM_HASH_BUCKETS = 1 << 16


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model that sums an intercept and the hash bucket weight of each input column's value."""

    inputs: list[str]
    intercept: float
    weights: np.ndarray

    def scored(self, df: DataFrame) -> DataFrame:
        """Add the linear predictor (log-odds for a binomial model) as a `score` column that is never null."""
        indices = np.flatnonzero(self.weights)
        weights = df.sparkSession.createDataFrame(
            pa.table({"_slot": indices, "_weight": self.weights[indices]})
        )
        df = df.withColumn("score", F.lit(self.intercept))
        for name in self.inputs:
            # `HashingTF` and `hash` produce the same hash for a bigint.
            df = df.join(
                F.broadcast(weights),
                F.col("_slot")
                == F.pmod(F.hash(_feature_hash(name)), _NUM_HASH_BUCKETS),
                "left",
            )
            df = df.withColumn("score", F.col("score") + F.zeroifnull("_weight")).drop(
                "_slot", "_weight"
            )
        return df


def fit_additive_model(
    df: DataFrame,
    inputs: list[str],
    label: Column,
    family: Literal["binomial", "gaussian"],
    penalty: float,
) -> AdditiveModel:
    """Fit a model that predicts `label` from the string columns `inputs`, which must not contain nulls.

    The ridge `penalty` is relative to the total loss rather than the mean, so a level's shrinkage depends on
    its own row count and not on the table size. Rows with identical features are first aggregated into
    weighted examples, which gives the same fit while each iteration scans far less data.
    """
    group_columns = (
        [*inputs, label.alias("outcome")] if family == "binomial" else inputs
    )
    examples = df.groupBy(*group_columns).agg(
        F.avg(label).alias("label"), F.count("*").alias("weight")
    )
    examples = materialize(
        examples.select(
            "label", "weight", F.array(*map(_feature_hash, inputs)).alias("terms")
        ),
        "examples",
    )
    row_count, label_sum, label_sum_sq = examples.selectExpr(
        *(f"sum(weight * pow(label, {n}))" for n in range(3))
    ).first()
    if not row_count:
        return AdditiveModel(inputs, 0.0, np.zeros(_NUM_HASH_BUCKETS))

    # `LinearRegression` divides its penalty by the standard deviation of the labels.
    label_stddev = math.sqrt(
        max(label_sum_sq / row_count - (label_sum / row_count) ** 2, 0)
    )
    estimator_cls, scale = (
        (LogisticRegression, 1)
        if family == "binomial"
        else (LinearRegression, label_stddev)
    )
    estimator = estimator_cls(
        regParam=scale * penalty / row_count,
        standardization=False,
        weightCol="weight",
        tol=1e-4,
    )
    model = estimator.fit(
        HashingTF(
            numFeatures=_NUM_HASH_BUCKETS, inputCol="terms", outputCol="features"
        ).transform(examples)
    )
    return AdditiveModel(inputs, model.intercept, model.coefficients.toArray())


def _feature_hash(name: str) -> Column:
    return F.xxhash64(F.lit(name), name)
